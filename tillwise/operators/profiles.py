"""Build the customer profile table and summarize its segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    desc,
    greatest,
    least,
    left,
    lit,
    lower,
    md5,
    nullifzero,
    regexp_replace,
    struct,
    when,
)

from tillwise.execution import join_lookup, pin
from tillwise.functions.numbers import rounded_quotient
from tillwise.functions.probabilities import DEFAULT_THRESHOLD, exceeds
from tillwise.operators.classifiers import ChurnModel
from tillwise.operators.features import with_rfm_measures
from tillwise.operators.ordering import with_rank
from tillwise.operators.quantiles import (
    QUARTILE_INDICES,
    compute_quartiles,
    with_outlier_fences,
)
from tillwise.operators.rfm import MEASURES
from tillwise.operators.segments import SEGMENT_NAMES, Segmentation

PROFILE_COLUMNS = (
    "customer_id",
    *MEASURES,
    "segment_label",
    "churn_probability",
    "country",
    "avg_order_value",
)


def get_latest_country(lines: DataFrame) -> DataFrame:
    """Return the ``country`` of each customer's latest line; ties go to the one that sorts last."""
    return (
        lines.groupBy("customer_id", "country")
        .agg(F.max("invoice_ts").alias("last_purchase"))
        .groupBy("customer_id")
        .agg(F.max(struct("last_purchase", "country"))["country"].alias("country"))
    )


def score_customers(
    features: DataFrame, segmentation: Segmentation, churn_model: ChurnModel
) -> DataFrame:
    """Add the RFM measures, the segment and ``churn_probability`` to churn features."""
    scored = churn_model.score(segmentation.assign(with_rfm_measures(features)))
    return scored.drop("prediction").withColumnRenamed(
        "probability", "churn_probability"
    )


def customer_profiles(scored: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the dashboard's profile table from ``score_customers`` output and the clean lines."""
    return scored.join(get_latest_country(lines), "customer_id", "left").select(
        *PROFILE_COLUMNS
    )


def filter_labelled_profiles(profiles: DataFrame) -> DataFrame:
    """Return profiles with a non-null segment label. Labels are case- and whitespace-sensitive."""
    return profiles.filter(col("segment_label").isNotNull())


def customer_landscape(profiles: DataFrame) -> DataFrame:
    """Return one point per labelled customer for scatter plots of the RFM measures."""
    return filter_labelled_profiles(profiles).select(
        "customer_id", "segment_label", *MEASURES
    )


def segment_summary(profiles: DataFrame, decimals: int = 1) -> DataFrame:
    """Return each segment's size, mean measures and percentage of labelled customers, rounded."""
    segments = pin(
        filter_labelled_profiles(profiles)
        .groupBy("segment_label")
        .agg(
            count("*").alias("customers"),
            *(F.sum(name).alias(name) for name in MEASURES),
        )
    )
    customer_count = col("customers")
    total_customers = lit(segments.agg(F.sum(customer_count)).first()[0] or 0)
    return segments.select(
        "segment_label",
        customer_count,
        *(
            rounded_quotient(col(n), customer_count, decimals).alias(f"avg_{n}")
            for n in MEASURES
        ),
        rounded_quotient(customer_count * 100, total_customers, decimals).alias("pct"),
    )


def compute_segment_box_plots(profiles: DataFrame) -> DataFrame:
    """Compute each segment's size, exact spend quartiles and box plot whiskers.

    A whisker extends to the furthest value within the fences, but never ends inside the box.
    ``display_order`` numbers the known segments that are present in business order.
    """
    spend = filter_labelled_profiles(profiles).select("segment_label", "monetary")
    box_stats = pin(
        with_outlier_fences(compute_quartiles(spend, ["segment_label"], "monetary"))
    )
    monetary = col("monetary")
    inlier = when(monetary.between(col("lower_fence"), col("upper_fence")), monetary)
    return (
        join_lookup(spend, box_stats, ["segment_label"])
        .groupBy("segment_label", *QUARTILE_INDICES)
        .agg(
            count("*").alias("customers"),
            F.min(inlier).alias("low"),
            F.max(inlier).alias("high"),
        )
        .select(
            "segment_label",
            _display_order(box_stats).alias("display_order"),
            "customers",
            least("low", "q1").alias("whisker_low"),
            *QUARTILE_INDICES,
            greatest("high", "q3").alias("whisker_high"),
        )
    )


def build_contact_list(
    profiles: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return customers above the churn threshold; ``priority`` ranks them by spend per segment."""
    at_risk = profiles.filter(exceeds(col("churn_probability"), threshold)).select(
        "customer_id",
        "segment_label",
        "country",
        "monetary",
        "recency",
        "churn_probability",
    )
    ranked = with_rank(at_risk, ["segment_label"], [desc("monetary"), "customer_id"])
    return ranked.select(*at_risk.columns, col("rank").alias("priority"))


def segment_folder_name() -> Column:
    """Return a directory name for the row's segment that is valid and unique on any file system.

    The raw label is unsafe: an empty label reads back as null, and some file systems ignore case.
    """
    label = col("segment_label")
    slug = left(regexp_replace(lower(label), "[^a-z0-9]+", "_"), lit(40))
    digest = left(md5(label), lit(12))
    return coalesce(concat(slug, lit("-"), digest), lit("none"))


def _display_order(segments: DataFrame) -> Column:
    label = col("segment_label")
    known_segments = segments.filter(label.isin(*SEGMENT_NAMES)).take(
        len(SEGMENT_NAMES)
    )
    ordered_labels = sorted(
        (row.segment_label for row in known_segments), key=SEGMENT_NAMES.index
    )
    position = array_position(lit(ordered_labels).cast("array<string>"), label)
    return nullifzero(position).cast("int")
