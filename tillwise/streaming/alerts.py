"""Streaming churn alerts for customers who have stopped buying."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    get,
    inline,
    sort_array,
    struct,
    transform,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.execution import materialize
from tillwise.functions.dates import days, elapsed_days, timestamp
from tillwise.operators.cleaning import clean_lines, reference_time
from tillwise.operators.rfm import CHURN_DAYS
from tillwise.sources.tables import KeyedTable
from tillwise.streaming.queries import start_query


class ChurnAlerts:
    """Raises an alert when a customer churns, and closes it when they buy again.

    The reference time is based on event time: the latest sale seen, plus 24 hours. A late line can
    fall into any past inactivity gap, so history must be retained, though not every purchase. Time
    is bucketed into periods as long as the shortest gap that counts as churn. No such gap fits
    within one period, so only a customer's first and last purchase in each are stored: about four
    timestamp pairs a year by default.
    """

    def __init__(self, spark: SparkSession, folder: str, churn_days: int = CHURN_DAYS):
        self._spark = spark
        self._folder = folder
        self._silent_days = churn_days + 1
        self._customers = KeyedTable(spark, f"{folder}/customers", ["customer_id"])

    def start(
        self, raw_lines_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``raw_lines_df``."""
        sales_df = (
            clean_lines(raw_lines_df).select("customer_id", "invoice_ts").dropna()
        )
        writer = sales_df.writeStream.foreachBatch(self._apply)
        return start_query(self._spark, writer, self._folder, interval)

    def read(self) -> DataFrame:
        """Return all alerts.

        An open alert has a null ``returned_at``, and its ``days_away`` runs to the reference time.
        """
        end_ts = coalesce("returned_at", timestamp(self._clock()))
        return (
            self._customers.read()
            .select("customer_id", inline("alerts"))
            .withColumn("days_away", elapsed_days(col("last_purchase"), end_ts))
        )

    def _clock(self) -> datetime | None:
        iso_timestamp = self._customers.progress().get("clock")
        return iso_timestamp and datetime.fromisoformat(iso_timestamp)

    def _apply(self, sales_df: DataFrame, batch_id: int) -> None:
        """Upsert the customers who made a purchase or crossed the churn threshold in this batch."""
        if batch_id <= self._customers.progress().get("batch_id", -1):
            return
        period = floor(unix_date(col("invoice_ts").cast("date")) / self._silent_days)
        periods_df = materialize(
            sales_df.groupBy("customer_id", period.alias("period")).agg(
                F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last")
            )
        )
        prev_as_of = self._clock()
        as_of = max(
            filter(None, [prev_as_of, reference_time(periods_df, "last")]), default=None
        )
        if prev_as_of:
            min_gap = timedelta(self._silent_days)
            churn_candidates_df = self._customers.keys_ever_matching(
                col("latest").between(
                    timestamp(prev_as_of - min_gap), timestamp(as_of - min_gap)
                )
            )
            stored_df = self._customers.read_keys(
                periods_df.select("customer_id").union(churn_candidates_df)
            )
            periods_df = periods_df.unionByName(
                stored_df.select("customer_id", inline("periods"))
            )

        customers_df = (
            periods_df.repartition("customer_id")
            .groupBy("customer_id", "period")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("customer_id")
            .agg(
                F.max("last").alias("latest"),
                sort_array(collect_list(struct("period", "first", "last"))).alias(
                    "periods"
                ),
            )
            .withColumn("alerts", self._alerts(as_of))
        )
        self._customers.upsert(
            customers_df, {"batch_id": batch_id, "clock": as_of and as_of.isoformat()}
        )

    def _alerts(self, as_of: datetime | None) -> Column:
        def build_inactivity_gap(period: Column, index: Column) -> Column:
            return struct(
                period["last"].alias("last_purchase"),
                (period["last"] + days(self._silent_days)).alias("churned_at"),
                get("periods", index + 1)["first"].alias("returned_at"),
            )

        def meets_churn_threshold(gap: Column) -> Column:
            return gap["churned_at"] <= coalesce(gap["returned_at"], timestamp(as_of))

        return F.filter(
            transform("periods", build_inactivity_gap), meets_churn_threshold
        )
