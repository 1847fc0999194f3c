"""Update the dashboard's customer profiles from the live feed using stored models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillwise.execution import materialize, pin, run_concurrently
from tillwise.functions.dates import days, is_weekend, timestamp
from tillwise.functions.numbers import MONEY, money_ratio, ratio, sum_if
from tillwise.operators import features
from tillwise.operators.cleaning import SALE_COLUMNS, clean_lines, reference_time
from tillwise.operators.linear_models import score_with_coefficients
from tillwise.operators.profiles import PROFILE_COLUMNS
from tillwise.operators.rfm import MEASURES
from tillwise.operators.stored_segments import assign_stored_segments
from tillwise.operators.totals import CustomerTotals
from tillwise.sources.tables import KeyedTable, Table
from tillwise.streaming.queries import start_query

_BEHAVIOUR_SUM_COLUMNS = ("lines", "weekend_lines", "prices", "dated_revenue")


class CustomerProfiles:
    """Streaming job that publishes ``customer_profiles`` under ``folder`` after each micro-batch.

    Ranks, recency and recent revenue change for all customers over time, so each batch rescores
    every customer. The history is read only once: features are derived from per-customer running
    totals and the sales within the recent-revenue window.

    ``centres`` holds the cluster centres of one stored segmentation, and ``terms`` holds the
    coefficients of one linear churn model. If either is empty, its output column is null.
    """

    def __init__(
        self, spark: SparkSession, folder: str, centres: DataFrame, terms: DataFrame
    ):
        self._spark = spark
        self._folder = folder
        self._centres = pin(centres)
        self._terms = pin(terms)
        self._totals = CustomerTotals(spark, f"{folder}/state")
        self._habits = KeyedTable(spark, f"{folder}/state/habits", ["customer_id"])
        self._recent = Table(spark, f"{folder}/state/recent_sales")
        self._profiles = Table(spark, f"{folder}/customer_profiles")

    def initialize(self, history_df: DataFrame) -> None:
        """Build the profiles table from cleaned historical lines if it does not exist yet."""
        if not self._profiles.exists():
            self._totals.initialize(history_df)
            self._absorb(history_df, 0)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that updates the profiles from ``stream_df``."""
        if not self._profiles.exists():
            raise ValueError(
                "Call initialize() with the history before starting the stream."
            )
        cleaned_df = clean_lines(stream_df).select(
            "message_id", "country", *SALE_COLUMNS
        )
        writer = cleaned_df.dropDuplicates(["message_id"]).writeStream.foreachBatch(
            lambda batch_df, batch_id: self._absorb(materialize(batch_df), batch_id + 1)
        )
        return start_query(self._spark, writer, self._folder, interval)

    def read(self) -> DataFrame:
        """Return the current customer profiles."""
        return self._profiles.read()

    def _absorb(self, lines_df: DataFrame, batch_number: int) -> None:
        """Apply a batch to the state tables and republish the profiles.

        Each state table tracks its last committed batch, so retries are idempotent.
        """
        _, _, reference_ts = run_concurrently(
            self._spark,
            [
                lambda: self._totals.add(lines_df, batch_number),
                lambda: self._add_habits(lines_df, batch_number),
                lambda: self._add_recent_sales(lines_df, batch_number),
            ],
        )
        self._profiles.replace(self._score(self._customers(reference_ts)))

    def _add_habits(self, lines_df: DataFrame, batch_number: int) -> None:
        if batch_number <= self._habits.progress().get("batch", -1):
            return
        behaviour_df = lines_df.groupBy("customer_id", "country").agg(
            count("*").alias("lines"),
            count_if(is_weekend(col("invoice_ts"))).alias("weekend_lines"),
            F.sum("unit_price").cast(MONEY).alias("prices"),
            sum_if(col("invoice_ts").isNotNull(), "revenue").alias("dated_revenue"),
            F.max("invoice_ts").alias("seen_at"),
        )
        if self._habits.exists():
            behaviour_df = behaviour_df.unionByName(self._habits.read_keys(lines_df))
        merged_df = behaviour_df.groupBy("customer_id").agg(
            *(F.sum(name).alias(name) for name in _BEHAVIOUR_SUM_COLUMNS),
            F.max(struct("seen_at", "country")).alias("latest"),
        )
        updates_df = merged_df.select(
            "customer_id", *_BEHAVIOUR_SUM_COLUMNS, "latest.*"
        )
        self._habits.upsert(updates_df, {"batch": batch_number})

    def _add_recent_sales(
        self, lines_df: DataFrame, batch_number: int
    ) -> datetime | None:
        """Update the recent sales table and return the reference time.

        The reference time never decreases, so sales older than the window can be evicted.
        """
        progress = self._recent.progress()
        reference_ts = progress.get("now") and datetime.fromisoformat(progress["now"])
        if batch_number > progress.get("batch", -1):
            reference_ts = max(
                filter(None, [reference_ts, reference_time(lines_df)]), default=None
            )
            sales_df = lines_df.select("customer_id", "invoice_ts", "revenue")
            if self._recent.exists():
                sales_df = self._recent.read().unionByName(sales_df)
            recent_df = (
                sales_df.filter(
                    col("invoice_ts")
                    >= timestamp(reference_ts) - days(features.RECENT_DAYS)
                )
                .groupBy("customer_id", "invoice_ts")
                .agg(F.sum("revenue").alias("revenue"))
            )
            self._recent.replace(
                recent_df,
                progress={
                    "batch": batch_number,
                    "now": reference_ts and reference_ts.isoformat(),
                },
            )
        return reference_ts

    def _customers(self, reference_ts: datetime | None) -> DataFrame:
        recent_df = (
            self._recent.read()
            .groupBy("customer_id")
            .agg(F.sum("revenue").alias("recent"))
        )
        recent_revenue = zeroifnull("recent")
        totals_df = (
            self._totals.read()
            .join(self._habits.read(), "customer_id")
            .join(recent_df, "customer_id", "left")
            .withColumns(
                {
                    "avg_unit_price": money_ratio(col("prices"), col("lines")),
                    "weekend_ratio": ratio("weekend_lines", "lines"),
                    "recent_revenue": recent_revenue,
                    "prior_revenue": col("dated_revenue") - recent_revenue,
                }
            )
        )
        return features.with_rfm_measures(
            features.derive_behaviour_features(totals_df, timestamp(reference_ts))
        )

    def _score(self, customers_df: DataFrame) -> DataFrame:
        segments_df = assign_stored_segments(
            customers_df.select("customer_id", *MEASURES), self._centres
        )
        scores_df = score_with_coefficients(
            features.with_rfm_scores(customers_df), self._terms
        )
        probabilities_df = scores_df.selectExpr(
            "customer_id", "probability AS churn_probability"
        )
        return (
            customers_df.join(
                segments_df.select("customer_id", "segment_label"),
                "customer_id",
                "left",
            )
            .join(probabilities_df, "customer_id", "left")
            .select(*PROFILE_COLUMNS)
        )
