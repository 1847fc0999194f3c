"""Streaming RFM metrics for all customers, and win-back metrics for churned customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillwise.execution import materialize
from tillwise.functions.dates import elapsed_days, timestamp
from tillwise.operators.cleaning import clean_lines, reference_time
from tillwise.operators.rfm import CHURN_DAYS, MEASURES, with_churn_label, with_recency
from tillwise.sources.tables import KeyedTable
from tillwise.streaming.queries import (
    start_query,
    create_upsert_writer,
    append_distinct_markers,
)


class CustomerRfm:
    """Maintains each customer's last purchase time, exact order count and total spend."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._customers = KeyedTable(spark, f"{folder}/customers", ["customer_id"])

    def start(
        self, raw_lines_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query; each micro-batch upserts only the affected customers."""
        lines_df = clean_lines(raw_lines_df)
        sales_df = lines_df.select("customer_id", "invoice_ts", "revenue")
        totals_df = (
            append_distinct_markers(
                sales_df, lines_df, "customer_id", "invoice_no", "new_order"
            )
            .groupBy("customer_id")
            .agg(
                F.max("invoice_ts").alias("last_purchase"),
                count("new_order").alias("frequency"),
                F.sum("revenue").alias("monetary"),
            )
        )
        writer = create_upsert_writer(totals_df, self._customers)
        return start_query(self._spark, writer, self._folder, interval)

    def read(self) -> DataFrame:
        """Return RFM metrics. Recency is computed on read, since it changes without a purchase."""
        customers_df = with_recency(self._customers.read())
        return customers_df.select("customer_id", "last_purchase", *MEASURES)


class Winbacks:
    """Tracks new purchases by customers who had churned by the end of the historical data."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._churned = KeyedTable(spark, f"{folder}/churned", ["customer_id"])
        self._winbacks = KeyedTable(spark, f"{folder}/winbacks", ["customer_id"])

    def watch(self, history_df: DataFrame, churn_days: int = CHURN_DAYS) -> None:
        """Snapshot churned customers from the clean lines in ``history_df``, if not yet done."""
        if self._churned.exists():
            return
        customers_df = materialize(
            history_df.groupBy("customer_id").agg(
                F.max("invoice_ts").alias("last_purchase"),
                F.sum("revenue").alias("past_revenue"),
            )
        )
        cutoff = reference_time(customers_df, "last_purchase") or datetime.max
        labelled_df = with_churn_label(with_recency(customers_df, cutoff), churn_days)
        churned_df = labelled_df.filter(col("is_churned") == 1).select(
            *customers_df.columns
        )
        self._churned.upsert(churned_df, {"since": cutoff.isoformat()})

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``feed_df``, ignoring sales dated before the history cutoff.

        Messages are aggregated per customer before the join with churned customers, so even a
        high-volume customer contributes only one row to the join.
        """
        if not self._churned.exists():
            raise ValueError(
                "Call watch() with the history before starting the stream."
            )
        cutoff = timestamp(datetime.fromisoformat(self._churned.progress()["since"]))
        lines_df = clean_lines(feed_df).filter(col("invoice_ts") >= cutoff)
        messages_df = lines_df.select(
            "message_id", "customer_id", "invoice_ts", "revenue"
        )
        sales_df = messages_df.dropDuplicates(["message_id"])
        totals_df = (
            append_distinct_markers(
                sales_df, lines_df, "customer_id", "invoice_no", "new_order"
            )
            .groupBy("customer_id")
            .agg(
                F.min("invoice_ts").alias("returned_at"),
                count("new_order").alias("orders"),
                F.sum("revenue").alias("revenue"),
            )
        )
        writer = create_upsert_writer(totals_df, self._winbacks, self._formerly_churned)
        return start_query(self._spark, writer, self._folder, interval)

    def read(self) -> DataFrame:
        """Return one row per customer who has been won back."""
        return self._winbacks.read()

    def _formerly_churned(self, totals_df: DataFrame) -> DataFrame:
        totals_df = materialize(totals_df)
        days_away = elapsed_days(col("last_purchase"), col("returned_at"))
        return totals_df.join(self._churned.read_keys(totals_df), "customer_id").select(
            "customer_id",
            "last_purchase",
            "past_revenue",
            "returned_at",
            days_away.alias("days_away"),
            "orders",
            "revenue",
        )
