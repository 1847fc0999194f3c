"""Approximate variants of the exact operators, using mergeable sketches with documented error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.execution import join_lookup, pin
from tillwise.functions.dates import month_start
from tillwise.functions.numbers import explode_literals, ratio
from tillwise.operators.evaluation import (
    BY_MODEL,
    class_count_aggregates,
    ranking_aggregates,
    compute_ranking_metrics,
)
from tillwise.operators.profiles import filter_labelled_profiles
from tillwise.operators.quantiles import QUARTILE_INDICES
from tillwise.operators.rfm import MEASURES, WORST_SCORE, total_score

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
DISTINCT_COUNTS = {
    "customers": "customer_id",
    "orders": "invoice_no",
    "products": "stock_code",
}

SCORE_BINS = 8192
METRIC_TOLERANCE = 0.005


def approx_rfm_scores(
    measures: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Add RFM scores from approximate quintile boundaries, without sorting or shuffling customers.

    Unlike with exact scoring, equal values always get the same score.
    """
    customer_count = max(measures.count(), 1)
    # Target the midpoint of each quintile's last rank, so results are exact for small tables.
    percentiles = [
        (score * (customer_count - 1) // WORST_SCORE + 0.5) / customer_count
        for score in range(1, WORST_SCORE)
    ]
    sort_keys = {
        name: col(name).cast("double") * (1 if name == "recency" else -1)
        for name in MEASURES
    }
    boundaries = measures.agg(
        *(
            percentile_approx(key, percentiles, accuracy).alias(n)
            for n, key in sort_keys.items()
        )
    ).first()

    def quintile_score(name: str) -> Column:
        exceeded = [
            (sort_keys[name] > boundary).cast("int")
            for boundary in boundaries[name] or []
        ]
        return sum(exceeded, lit(1))

    scored = measures.withColumns(
        {f"{name}_score": quintile_score(name) for name in MEASURES}
    )
    return scored.withColumn("rfm_score", total_score())


def approx_segment_quartiles(
    profiles: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute exact count, min and max, and approximate quartiles, per segment and measure."""
    percentiles = [index / 4 for index in QUARTILE_INDICES.values()]

    def box_plot_stats(name: str) -> Column:
        estimates = percentile_approx(col(name).cast("double"), percentiles, accuracy)
        return struct(
            lit(name).alias("measure"),
            count("*").alias("customers"),
            F.min(name).cast("double").alias("min_value"),
            *(
                estimates[i].alias(quartile)
                for i, quartile in enumerate(QUARTILE_INDICES)
            ),
            F.max(name).cast("double").alias("max_value"),
        )

    return (
        filter_labelled_profiles(profiles)
        .groupBy("segment_label")
        .agg(array(*map(box_plot_stats, MEASURES)).alias("boxes"))
        .select("segment_label", inline("boxes"))
    )


def approx_distinct_profile(
    lines: DataFrame, windows: Sequence[int] = (1, 3)
) -> DataFrame:
    """Compute line count, revenue and approximate distinct counts over trailing monthly windows.

    Sketches are built once per calendar month and merged for each window. Only months with at
    least one line are reported.
    """

    def hll_sketch(column: str) -> Column:
        # Hash first, because the sketch would ignore an empty string.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, HLL_LG_CONFIG_K)

    monthly_sketches = (
        lines.filter(col("invoice_ts").isNotNull())
        .groupBy(month_start(col("invoice_ts")).alias("month"))
        .agg(
            count("*").alias("clean_lines"),
            F.sum("revenue").alias("revenue"),
            *(
                hll_sketch(column).alias(name)
                for name, column in DISTINCT_COUNTS.items()
            ),
        )
    )
    return (
        monthly_sketches.withColumn("window_months", explode_literals(windows))
        .withColumn("age", explode(sequence(lit(0), col("window_months") - 1)))
        .groupBy(add_months("month", "age").alias("month_start"), "window_months")
        .agg(
            F.min("age").alias("newest"),
            F.sum("clean_lines").alias("clean_lines"),
            F.sum("revenue").alias("revenue"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in DISTINCT_COUNTS
            ),
        )
        .filter(col("newest") == 0)
        .drop("newest")
    )


def approx_ranking_metrics(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    tolerance: float = METRIC_TOLERANCE,
) -> DataFrame:
    """Estimate ROC AUC and average precision to within ``tolerance`` from a score histogram.

    Rows in the same probability bin are treated as ties. The bin counts also bound how much the
    order within bins could change either metric. Only models whose error bound exceeds
    ``tolerance`` fall back to the exact, sort-based computation.
    """
    score_bin = floor(col("probability") * SCORE_BINS).alias("band")
    has_mixed_scores = (F.min("probability") < F.max("probability")).alias("mixed")
    bin_window = Window.partitionBy(*by).orderBy(desc("band"))
    churned = col("churned")
    active = col("active")
    tp = col("running_churned")
    fp = col("running_active")
    max_precision = ratio(tp, tp + fp - active)
    min_precision = ratio(tp - churned + 1, tp - churned + 1 + fp)
    mixed_bin_churned = when(col("mixed"), churned.cast("double"))
    error_bound = greatest(
        ratio(
            ratio(F.sum(mixed_bin_churned * active / 2), F.sum(active)), F.sum(churned)
        ),
        ratio(
            F.sum(mixed_bin_churned * (max_precision - min_precision)), F.sum(churned)
        ),
        lit(0.0),
    )
    estimates = pin(
        predictions.groupBy(*by, score_bin)
        .agg(*class_count_aggregates(), has_mixed_scores)
        .withColumns(
            {f"running_{n}": F.sum(n).over(bin_window) for n in ("churned", "active")}
        )
        .groupBy(*by)
        .agg(*ranking_aggregates(), (error_bound <= tolerance).alias("sure"))
    )
    in_tolerance = estimates.filter("sure").drop("sure")
    out_of_tolerance = estimates.filter("NOT sure")
    if out_of_tolerance.isEmpty():
        return in_tolerance
    fallback_predictions = join_lookup(
        predictions, out_of_tolerance.select(*by), by, "semi"
    )
    return in_tolerance.unionByName(compute_ranking_metrics(fallback_predictions, by))
