"""Recency, frequency and monetary value (RFM) per customer, and their quintile scores.

A score of 1 is best and 5 is worst on all three measures. Ties go to the lower customer ID, so
equal values may score differently while each quintile contains a fifth of the customers.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from tillwise.execution import create_local_df, materialize, pin
from tillwise.functions.dates import elapsed_days, timestamp
from tillwise.functions.numbers import (
    MONEY,
    explode_literals,
    integer_divide,
    percent,
    round_half_even,
    rounded_quotient,
    sum_if,
)
from tillwise.operators.cleaning import reference_time
from tillwise.operators.ordering import with_rank
from tillwise.operators.quantiles import QUARTILE_INDICES, compute_quartiles

MEASURES = ("recency", "frequency", "monetary")
MEASURE_SCORES = tuple(f"{measure}_score" for measure in MEASURES)
SCORES = (*MEASURE_SCORES, "rfm_score")
WORST_SCORE = 5

# A customer with no purchases for more than this many whole days is considered churned.
CHURN_DAYS = 90


def churn_label(recency: Column, churn_days: int = CHURN_DAYS) -> Column:
    """Return 1 if ``recency`` is strictly greater than ``churn_days``, else 0."""
    return (recency > churn_days).cast("int")


def with_churn_label(measures: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Add ``is_churned`` based on the ``recency`` column."""
    return measures.withColumn("is_churned", churn_label(col("recency"), churn_days))


def compute_rfm_measures(
    lines: DataFrame, as_of: datetime | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute RFM measures for every customer with a dated clean line, per group of ``by``.

    ``as_of`` is the reference time, by default 24 hours after the latest line. It is not a
    filter: later lines are still included and make recency negative. The lines are scanned once
    and the totals are materialized, so the result is cheap to reuse.
    """
    totals = lines.groupBy(*by, "customer_id").agg(
        F.max("invoice_ts").alias("last_purchase"),
        count_distinct("invoice_no").alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )
    return with_recency(materialize(totals), as_of).select(
        *by, "customer_id", *MEASURES
    )


def with_recency(totals: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Drop rows with a null ``last_purchase`` and add ``recency``, the whole days since it."""
    as_of = as_of or reference_time(totals, "last_purchase")
    return totals.filter(col("last_purchase").isNotNull()).withColumn(
        "recency", elapsed_days(col("last_purchase"), timestamp(as_of))
    )


def quintile_score(rank: Column, customers: Column) -> Column:
    """Bucket ranks 1 to N by their interpolated quintiles: ceiling(5 (rank - 1) / (N - 1)).

    This differs from ``ntile(5)``, which assigns the remainder rows to the first buckets.
    """
    rank_range = greatest(customers - 1, lit(1))
    bucket = integer_divide((rank - 1) * WORST_SCORE + rank_range - 1, rank_range)
    return greatest(bucket, lit(1)).cast("int")


def total_score() -> Column:
    """Return the sum of the three RFM scores, from 3 (best) to 15."""
    return col("recency_score") + col("frequency_score") + col("monetary_score")


def compute_rfm_ranks(
    measures: DataFrame, by: Sequence[str] = (), num_partitions: int | None = None
) -> DataFrame:
    """Return the measures with a ``_rank`` for each (1 is best) and group size as ``customers``.

    Callers that know the row count can set ``num_partitions`` to control parallelism.
    """
    # Explode to one row per customer and measure, with the other two measures null, so a single
    # sort produces all three rankings while each measure keeps its exact data type.
    measure_index = col("ranking")
    stacked = measures.withColumn(
        "ranking", explode_literals(range(len(MEASURES)))
    ).select(
        *by,
        "ranking",
        "customer_id",
        *(
            when(measure_index == i, col(name)).alias(name)
            for i, name in enumerate(MEASURES)
        ),
    )
    order_by = ["recency", desc("frequency"), desc("monetary"), "customer_id"]
    ranks = [
        F.max(when(measure_index == i, col("rank"))).alias(f"{name}_rank")
        for i, name in enumerate(MEASURES)
    ]
    ranked = with_rank(stacked, [*by, "ranking"], order_by, num_partitions)
    if num_partitions:
        ranked = ranked.repartition(num_partitions, *by, "customer_id")
    return ranked.groupBy(*by, "customer_id").agg(
        *(F.max(name).alias(name) for name in MEASURES),
        *ranks,
        F.max("group_size").alias("customers"),
    )


def compute_rfm_scores(
    measures: DataFrame, by: Sequence[str] = (), num_partitions: int | None = None
) -> DataFrame:
    """Return the measures with their quintile scores and ``rfm_score``, ranked within ``by``."""
    scores = [
        quintile_score(col(f"{name}_rank"), col("customers")).alias(f"{name}_score")
        for name in MEASURES
    ]
    scored = compute_rfm_ranks(measures, by, num_partitions).select(
        *by, "customer_id", *MEASURES, *scores
    )
    return scored.withColumn("rfm_score", total_score())


def rfm_table(lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute RFM measures and scores for every customer from clean lines."""
    return compute_rfm_scores(compute_rfm_measures(lines, as_of))


def compute_measures_by_country(lines: DataFrame) -> DataFrame:
    """Compute RFM measures per customer and non-null country, using a shared reference time."""
    return compute_rfm_measures(lines, by=["country"]).filter(
        col("country").isNotNull()
    )


def summarize_measures(measures: DataFrame, decimals: int = 2) -> DataFrame:
    """Compute each measure's count and rounded mean, sample stddev, min and max in one pass."""

    def aggregate_stats(name: str) -> Column:
        value = col(name).cast(MONEY)
        return struct(
            lit(name).alias("measure"),
            count("*").alias("customers"),
            F.sum(value).alias("sum_value"),
            stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    columns_to_round = ("std_value", "min_value", "max_value")
    return (
        measures.agg(array(*map(aggregate_stats, MEASURES)).alias("rows"))
        .select(inline("rows"))
        .select(
            "measure",
            "customers",
            rounded_quotient(col("sum_value"), col("customers"), decimals).alias(
                "mean_value"
            ),
            *(
                round_half_even(col(name), decimals).alias(name)
                for name in columns_to_round
            ),
        )
    )


def describe_measures(measures: DataFrame, decimals: int = 2) -> DataFrame:
    """Return the ``summarize_measures`` statistics plus each measure's exact quartiles."""
    unpivoted = measures.select(*(col(name).cast(MONEY) for name in MEASURES)).unpivot(
        [], list(MEASURES), "measure", "value"
    )
    summary = summarize_measures(measures, decimals)
    return summary.join(
        compute_quartiles(unpivoted, ["measure"], "value"), "measure", "left"
    ).select(
        *summary.columns[:-1],
        *(
            round_half_even(col(name), decimals).alias(name)
            for name in QUARTILE_INDICES
        ),
        "max_value",
    )


def compute_churn_by_threshold(
    measures: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute churned customer counts and spend for each inactivity threshold in one pass."""

    def aggregate_churn(threshold: int) -> Column:
        is_churned = churn_label(col("recency"), threshold) == 1
        return struct(
            lit(threshold).alias("threshold_days"),
            count("*").alias("customers"),
            count_if(is_churned).alias("churned"),
            percent(count_if(is_churned), count("*")).alias("churn_pct"),
            sum_if(is_churned, "monetary").alias("churned_revenue"),
        )

    return measures.agg(array(*map(aggregate_churn, thresholds)).alias("rows")).select(
        inline("rows")
    )


def build_score_grid(rfm: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Aggregate customers, revenue and churn for every score combination, including empty ones."""
    totals = pin(
        with_churn_label(rfm, churn_days)
        .groupBy(*MEASURE_SCORES)
        .agg(
            count("*").alias("customers"),
            F.sum("monetary").alias("revenue"),
            F.sum("is_churned").alias("churned"),
        )
    )
    combinations = create_local_df(
        rfm.sparkSession,
        product(range(1, WORST_SCORE + 1), repeat=len(MEASURE_SCORES)),
        ", ".join(f"{name} int" for name in MEASURE_SCORES),
    )
    return (
        combinations.join(totals, list(MEASURE_SCORES), "left")
        .fillna(0)
        .withColumn(
            "revenue_pct", percent("revenue", totals.agg(F.sum("revenue")).scalar())
        )
        .withColumn("churn_pct", percent("churned", "customers"))
    )
