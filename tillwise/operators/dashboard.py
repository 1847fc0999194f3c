"""Build the customer dashboard tables for all saved views at once.

A view is a row of filter settings: ``filter_id``, the selected ``segments`` and ``countries``,
inclusive ``min_revenue`` and ``max_revenue``, and a ``churn_threshold``. A null setting applies no
filter; an empty list matches no customers. The threshold only sets the at-risk flag and does not
filter rows.
"""

from collections.abc import Sequence
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    row_number,
    struct,
    transform,
    zeroifnull,
)

from tillwise.execution import join_lookup, create_local_df, pin
from tillwise.functions.numbers import (
    MONEY,
    explode_literals,
    money_ratio,
    percent,
    sum_or_zero,
    sum_if,
)
from tillwise.functions.probabilities import (
    DEFAULT_THRESHOLD,
    exceeds,
    histogram_bin,
    is_probability,
    explode_slider_steps,
    slider_threshold,
    steps_exceeded,
)
from tillwise.operators.ordering import with_rank
from tillwise.operators.profiles import filter_labelled_profiles
from tillwise.operators.rfm import MEASURES
from tillwise.sources.inputs import SCHEMAS

HISTOGRAM_BINS = 30
TOP_CUSTOMERS = 10

# The recommended campaign actions for each segment.
PLAYBOOK = {
    "Champions": (
        "VIP loyalty programs",
        "Early access to products",
        "Referral incentives",
    ),
    "Loyal": ("Cross-sell campaigns", "Upsell higher tiers", "Membership offers"),
    "At Risk": ("Re-engagement emails", "Personalized discounts", "Win-back campaigns"),
    "Dormant": (
        "Final win-back offer",
        "Survey: why left?",
        "Consider de-prioritizing",
    ),
}

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_VOLUME_METRICS = ("customers", "total_revenue", "avg_order_value")
_RISK_METRICS = ("at_risk_customers", "revenue_at_risk")

# The wildcard join key, and the prefix that stops real values from colliding with it.
_ANY, _EXACTLY = "*", "="


def create_ad_hoc_view(
    spark: SparkSession,
    segments: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
    min_revenue: Decimal | float | None = None,
    max_revenue: Decimal | float | None = None,
    churn_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Create a single-row DataFrame for an unsaved view, with ``filter_id`` 0."""
    bounds = [
        (
            None
            if bound is None
            else Decimal(str(bound)).quantize(Decimal("0.0001"), rounding)
        )
        for bound, rounding in (
            (min_revenue, ROUND_CEILING),
            (max_revenue, ROUND_FLOOR),
        )
    ]
    view = (0, "Unsaved", segments, countries, *bounds, churn_threshold)
    return create_local_df(
        spark, [view], SCHEMAS["saved_filters"].replace("decimal(18,2)", MONEY)
    )


def select_customers(profiles: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per view and matching profile, with ``filter_id`` and ``at_risk`` added.

    Each view is exploded into the (segment, country) pairs it allows, and each profile into its
    own pair plus the three wildcard variants. This allows an equi-join for any number of views,
    and matches a profile at most once per view.
    """

    def explode_view_keys(filter_column: str) -> Column:
        values = array_distinct(array_compact(filter_column))
        exact_keys = transform(values, lambda value: concat(lit(_EXACTLY), value))
        return explode(coalesce(exact_keys, lit([_ANY])))

    def explode_profile_keys(column: str) -> Column:
        return explode(array(lit(_ANY), concat(lit(_EXACTLY), column)))

    join_keys = ["_segment", "_country"]
    keyed_views = (
        views.withColumn("_segment", explode_view_keys("segments"))
        .withColumn("_country", explode_view_keys("countries"))
        .select(
            *join_keys, "filter_id", "min_revenue", "max_revenue", "churn_threshold"
        )
    )
    keyed_profiles = profiles.withColumn(
        "_segment", explode_profile_keys("segment_label")
    ).withColumn("_country", explode_profile_keys("country"))
    at_risk = exceeds(
        col("churn_probability"), coalesce("churn_threshold", lit(DEFAULT_THRESHOLD))
    )
    return (
        join_lookup(keyed_profiles, keyed_views, join_keys)
        .filter("min_revenue IS NULL OR monetary >= min_revenue")
        .filter("max_revenue IS NULL OR monetary <= max_revenue")
        .select("filter_id", *profiles.columns, at_risk.alias("at_risk"))
    )


def scatter_points(selection: DataFrame) -> DataFrame:
    """Return the scatter chart columns for every selected customer."""
    return selection.select(
        "filter_id",
        "customer_id",
        "segment_label",
        "country",
        *MEASURES,
        "avg_order_value"
    )


def compute_kpis(selection: DataFrame, views: DataFrame) -> DataFrame:
    """Compute customer count, revenue, mean order value and risk per view, including empty views.

    The order value is the unweighted mean of the per-customer averages, and revenue at risk is
    not weighted by probability.
    """
    sums = selection.groupBy("filter_id").agg(*_kpi_aggregates())
    return _finalize_kpis(
        views.select("filter_id").join(sums, "filter_id", "left")
    ).select("filter_id", *_VOLUME_METRICS, "churn_risk_pct", *_RISK_METRICS)


def compute_segment_kpis(selection: DataFrame, views: DataFrame) -> DataFrame:
    """Compute KPIs per view and playbook segment, including empty segments, with view totals."""
    keys = ["filter_id", "segment_label"]
    segments = views.select(
        "filter_id", explode_literals(PLAYBOOK).alias("segment_label")
    )
    sums = segments.join(selection.groupBy(*keys).agg(*_kpi_aggregates()), keys, "left")
    revenue = col("total_revenue").alias("revenue")
    view_totals = compute_kpis(selection, views).withColumnRenamed(
        "customers", "total_customers"
    )
    return (
        _finalize_kpis(sums)
        .select(*keys, "customers", revenue, *_RISK_METRICS)
        .join(view_totals.drop(*_RISK_METRICS), "filter_id")
    )


def segment_revenue(selection: DataFrame) -> DataFrame:
    """Compute size, customer share, total and mean revenue per view and segment, ranked by size."""
    view_window = Window.partitionBy("filter_id")
    rank_window = view_window.orderBy(desc("customers"), "segment_label")
    return (
        filter_labelled_profiles(selection)
        .groupBy("filter_id", "segment_label")
        .agg(count("*").alias("customers"), F.sum("monetary").alias("total_revenue"))
        .select(
            "filter_id",
            "segment_label",
            "customers",
            percent("customers", F.sum("customers").over(view_window)).alias(
                "share_pct"
            ),
            "total_revenue",
            money_ratio(col("total_revenue"), col("customers")).alias("avg_revenue"),
            row_number().over(rank_window).alias("size_rank"),
        )
    )


def churn_histogram(selection: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count customers per view, segment and churn probability bin, omitting empty bins."""
    probability = col("churn_probability")
    return (
        filter_labelled_profiles(selection)
        .filter(is_probability(probability))
        .withColumn("bin", histogram_bin(probability, bins))
        .groupBy("filter_id", "segment_label", "bin")
        .agg(
            (col("bin") / bins).alias("bin_start"),
            ((col("bin") + 1) / bins).alias("bin_end"),
            count("*").alias("customers"),
        )
    )


def top_at_risk(selection: DataFrame, limit: int = TOP_CUSTOMERS) -> DataFrame:
    """Return each view's top ``limit`` at-risk customers by spend, breaking ties by lowest ID.

    Spark pushes a small window group limit below the shuffle, so each task sends only its local
    top rows. For a larger limit, the ranking is distributed across many tasks instead.
    """
    order_by = [desc("monetary"), "customer_id"]
    output_columns = [
        "customer_id",
        "segment_label",
        "monetary",
        "recency",
        "churn_probability",
    ]
    at_risk = selection.filter("at_risk").select("filter_id", *output_columns)
    if limit <= int(selection.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        rank_window = Window.partitionBy("filter_id").orderBy(*order_by)
        ranked = at_risk.withColumn("rank", row_number().over(rank_window))
    else:
        ranked = with_rank(at_risk, ["filter_id"], order_by)
    risk_rank = col("rank").cast("int").alias("risk_rank")
    return ranked.filter(col("rank") <= limit).select(
        "filter_id", risk_rank, *output_columns
    )


def campaign_audiences(selection: DataFrame, views: DataFrame) -> DataFrame:
    """Return audience size and actions per view and playbook segment, including empty segments."""
    sizes = selection.groupBy("filter_id", "segment_label").agg(
        count("*").alias("customers")
    )
    campaigns = [
        struct(
            lit(label).alias("segment_label"), lit("; ".join(actions)).alias("actions")
        )
        for label, actions in PLAYBOOK.items()
    ]
    return (
        views.select("filter_id", inline(array(*campaigns)))
        .join(sizes, ["filter_id", "segment_label"], "left")
        .fillna(0, "customers")
        .select("filter_id", "segment_label", "customers", "actions")
    )


def risk_threshold_sweep(selection: DataFrame, views: DataFrame) -> DataFrame:
    """Compute customers and revenue at risk per view at every step of the threshold slider."""
    exceeded = steps_exceeded(col("churn_probability")).alias("exceeded")
    bin_totals = selection.groupBy("filter_id", exceeded).agg(
        count("*").alias("customers"), F.sum("monetary").alias("revenue")
    )
    above_threshold = col("step") < col("exceeded")
    at_risk_count = sum_if(above_threshold, "customers")
    return (
        bin_totals.unionByName(views.select("filter_id"), allowMissingColumns=True)
        .withColumn("step", explode_slider_steps())
        .groupBy("filter_id", "step")
        .agg(
            slider_threshold(col("step")).alias("threshold"),
            at_risk_count.alias("at_risk_customers"),
            sum_if(above_threshold, "revenue").alias("revenue_at_risk"),
            percent(at_risk_count, sum_or_zero("customers")).alias("churn_risk_pct"),
        )
    )


def build_kpi_cube(
    profiles: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Aggregate KPIs by segment and country, with subtotals for each and a grand total.

    ``level`` distinguishes a subtotal from the group of profiles whose label or country is null.
    """
    dimensions = ["segment_label", "country"]
    cells = (
        profiles.withColumn("at_risk", exceeds(col("churn_probability"), threshold))
        .groupBy(*dimensions)
        .agg(*_kpi_aggregates())
    )
    sums = [F.sum(name).alias(name) for name in cells.columns if name not in dimensions]
    levels = lit(["segment_country", "segment", "country", "total"])
    # cube() has no grand total on empty input, so add a placeholder row and drop its other levels.
    placeholder = create_local_df(profiles.sparkSession, [(0,)], "customers bigint")
    return (
        cells.unionByName(placeholder, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(levels[grouping_id().cast("int")].alias("level"), *sums)
        .filter((col("customers") > 0) | (col("level") == "total"))
        .transform(_finalize_kpis)
        .select(
            "level", *dimensions, *_VOLUME_METRICS, *_RISK_METRICS, "churn_risk_pct"
        )
    )


def get_filter_options(profiles: DataFrame) -> DataFrame:
    """Return the dashboard filter options: sorted segments and countries, and the revenue range."""
    grouped = profiles.groupBy(col("segment_label").alias("segment"), "country")
    combinations = pin(grouped.agg(F.max("monetary").alias("monetary")))
    revenue_range = combinations.agg(
        lit("0").alias("revenue_min"),
        zeroifnull(F.max("monetary")).cast("long").cast("string").alias("revenue_max"),
    )
    options = (
        combinations.unpivot([], ["segment", "country"], "dimension", "value")
        .filter(col("value").isNotNull())
        .distinct()
        .unionByName(
            revenue_range.unpivot([], revenue_range.columns, "dimension", "value")
        )
    )
    return with_rank(options, ["dimension"], ["value"]).select(
        "dimension", "value", col("rank").cast("int").alias("sort_order")
    )


def _kpi_aggregates() -> list[Column]:
    return [
        count("*").alias("customers"),
        F.sum("monetary").alias("total_revenue"),
        F.sum("avg_order_value").alias("order_value_sum"),
        count("avg_order_value").alias("order_value_count"),
        count_if("at_risk").alias("at_risk_customers"),
        sum_if(col("at_risk"), "monetary").alias("revenue_at_risk"),
    ]


def _finalize_kpis(sums: DataFrame) -> DataFrame:
    avg_order_value = money_ratio(col("order_value_sum"), col("order_value_count"))
    return (
        sums.fillna(
            0, ["customers", "total_revenue", "at_risk_customers", "revenue_at_risk"]
        )
        .withColumn("avg_order_value", avg_order_value)
        .withColumn("churn_risk_pct", percent("at_risk_customers", "customers"))
    )
