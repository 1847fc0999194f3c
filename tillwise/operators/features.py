"""Behavioural features and the inactivity label for churn models.

The label is derived from ``recency_days``, which is itself a feature, and the recency score and
recent revenue leak it almost as strongly. Models trained on these rows only describe past churn.
To predict future churn, train on ``history.build_backtest_examples``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, posexplode

from tillwise.execution import create_local_df, materialize
from tillwise.functions.dates import days, elapsed_days, is_weekend, timestamp
from tillwise.functions.numbers import money_ratio, percent, ratio, sum_or_zero, sum_if
from tillwise.operators.cleaning import reference_time
from tillwise.operators.rfm import (
    CHURN_DAYS,
    SCORES,
    churn_label,
    compute_rfm_scores,
    with_churn_label,
    with_recency,
)

# The model inputs, in the order in which models receive them.
FEATURES = (
    "total_orders",
    "total_revenue",
    "total_items",
    "unique_products",
    "avg_unit_price",
    "avg_order_value",
    "avg_basket_size",
    "tenure_days",
    "recency_days",
    "orders_per_month",
    "weekend_ratio",
    "recent_revenue",
    "prior_revenue",
    "revenue_trend",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_score",
)

# The features, split by whether they leak the label.
LEAKY_FEATURES = (
    "recency_days",
    "recent_revenue",
    "prior_revenue",
    "revenue_trend",
    "recency_score",
    "rfm_score",
)
NON_LEAKY_FEATURES = tuple(name for name in FEATURES if name not in LEAKY_FEATURES)

# Lookback window for recent revenue, independent of the churn threshold.
RECENT_DAYS = 90
DAYS_PER_MONTH = 30

# Maps each distinct-count feature to its source column.
DISTINCT_COUNTS = {"total_orders": "invoice_no", "unique_products": "stock_code"}


def extract_distinct_values(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the ``DISTINCT_COUNTS`` columns into distinct (``kind``, ``value``) rows per key.

    Null values are dropped. Shuffling on the value as well as the key avoids skew from
    high-volume customers.
    """
    values = posexplode(array(*DISTINCT_COUNTS.values())).alias("kind", "value")
    return lines.select(*keys, values).filter(col("value").isNotNull()).distinct()


def count_distinct_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``DISTINCT_COUNTS`` per key from the output of ``extract_distinct_values``."""
    counts = [
        count_if(col("kind") == i).alias(name) for i, name in enumerate(DISTINCT_COUNTS)
    ]
    return values.groupBy(*keys).agg(*counts)


def aggregate_customer_totals(
    lines: DataFrame, as_of: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate clean invoice lines into per-customer totals.

    Lines with a null timestamp are not counted as weekend, recent or prior, but are included
    everywhere else. Sums and distinct counts are aggregated separately; otherwise Spark would
    shuffle every partial sum with every distinct value.
    """
    keys = [*by, "customer_id"]
    is_recent = (col("invoice_ts") >= as_of - days(RECENT_DAYS)).alias("is_recent")
    period_totals = lines.groupBy(*keys, is_recent).agg(
        count("*").alias("lines"),
        count_if(is_weekend(col("invoice_ts"))).alias("weekend_lines"),
        *(F.sum(name).alias(name) for name in ("revenue", "quantity", "unit_price")),
        F.min("invoice_ts").alias("first_purchase"),
        F.max("invoice_ts").alias("last_purchase"),
    )
    sums = period_totals.groupBy(*keys).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("quantity").alias("total_items"),
        money_ratio(F.sum("unit_price"), F.sum("lines")).alias("avg_unit_price"),
        ratio(F.sum("weekend_lines"), F.sum("lines")).alias("weekend_ratio"),
        sum_if(col("is_recent"), "revenue").alias("recent_revenue"),
        sum_if(~col("is_recent"), "revenue").alias("prior_revenue"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    )
    distinct_counts = count_distinct_values(extract_distinct_values(lines, keys), keys)
    return sums.join(distinct_counts, keys, "left").fillna(0, list(DISTINCT_COUNTS))


def build_behaviour_features(
    lines: DataFrame, as_of: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Build all features except the RFM scores, for customers with a timestamped line.

    The underlying totals are materialized, so the result is cheap to reuse.
    """
    return derive_behaviour_features(aggregate_customer_totals(lines, as_of, by), as_of)


def derive_behaviour_features(totals: DataFrame, as_of: Column) -> DataFrame:
    """Derive behavioural features from a table with the ``aggregate_customer_totals`` schema."""
    orders = col("total_orders")
    tenure = elapsed_days(col("first_purchase"), as_of)
    return materialize(totals.filter(col("last_purchase").isNotNull())).withColumns(
        {
            "avg_order_value": money_ratio(col("total_revenue"), orders),
            "avg_basket_size": ratio("total_items", orders),
            "tenure_days": tenure,
            "recency_days": elapsed_days(col("last_purchase"), as_of),
            "orders_per_month": ratio(orders * DAYS_PER_MONTH, tenure + DAYS_PER_MONTH),
            "revenue_trend": money_ratio(
                col("recent_revenue"), col("prior_revenue") + 1
            ),
        }
    )


def with_rfm_measures(features: DataFrame) -> DataFrame:
    """Add ``recency``, ``frequency`` and ``monetary`` as aliases of the equivalent features."""
    return features.withColumns(
        {
            "recency": col("recency_days"),
            "frequency": col("total_orders"),
            "monetary": col("total_revenue"),
        }
    )


def with_rfm_scores(
    customers: DataFrame, rfm: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Left join the four RFM scores from ``rfm``, or compute them if it is not provided."""
    join_keys = [*by, "customer_id"]
    if rfm is None:
        rfm = compute_rfm_scores(with_rfm_measures(customers), by)
    return customers.join(rfm.select(*join_keys, *SCORES), join_keys, "left")


def build_labelled_features(
    lines: DataFrame, churn_days: int = CHURN_DAYS, as_of: datetime | None = None
) -> DataFrame:
    """Build behavioural features as of the reference time and add the ``is_churned`` label."""
    customers = build_behaviour_features(
        lines, timestamp(as_of or reference_time(lines))
    )
    return customers.withColumn(
        "is_churned", churn_label(col("recency_days"), churn_days)
    )


def finalize_features(customers: DataFrame, rfm: DataFrame | None = None) -> DataFrame:
    """Add RFM scores to the output of ``build_labelled_features`` and order the columns."""
    return with_rfm_scores(customers, rfm).select(
        "customer_id", *FEATURES, "first_purchase", "last_purchase", "is_churned"
    )


def churn_features(
    lines: DataFrame,
    rfm: DataFrame | None = None,
    churn_days: int = CHURN_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build one row per customer with ``FEATURES``, first and last purchase, and ``is_churned``."""
    return finalize_features(build_labelled_features(lines, churn_days, as_of), rfm)


def build_churn_labels(lines: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Build only ``customer_id`` and ``is_churned``; much cheaper than ``churn_features``."""
    last_purchases = lines.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase")
    )
    labelled = with_churn_label(with_recency(materialize(last_purchases)), churn_days)
    return labelled.select("customer_id", "is_churned")


def build_feature_index(
    spark: SparkSession, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each ``feature`` with its 1-based ``position`` in the model input."""
    return create_local_df(
        spark, enumerate(features, 1), "position int, feature string"
    )


def feature_value(name: str) -> Column:
    """Cast a feature to double for model input, replacing null and NaN with 0."""
    return expr(f"nanvl(coalesce(double(`{name}`), 0), 0)")


def build_feature_matrix(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Cast each column in ``features`` to double, replacing null and NaN with 0."""
    return df.withColumns({name: feature_value(name) for name in features})


def churn_rate(labelled: DataFrame, label: str = "is_churned") -> DataFrame:
    """Return a single row with the customer count, churned count and churn percentage."""
    return labelled.agg(
        count("*").alias("customers"),
        sum_or_zero(label).alias("churned"),
        percent(F.sum(label), count("*")).alias("churn_pct"),
    )
