"""Streaming jobs on the live feed of invoice lines, which has at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.dates import days
from tillwise.functions.numbers import MONEY, sum_or_zero
from tillwise.operators.cleaning import (
    KEPT,
    is_cancellation,
    is_clean,
    line_revenue,
    outcome,
)
from tillwise.sources.inputs import SCHEMAS
from tillwise.sources.tables import KeyedTable
from tillwise.streaming.queries import (
    start_query,
    create_upsert_writer,
    append_distinct_markers,
)

# A message is late if it was sent more than this many days after the sale.
LATE_DAYS = 1


class CleanFeed:
    """Deduplicates messages and appends them to a table partitioned by cleaning outcome."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._table = f"{folder}/messages"

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``feed_df``."""
        messages_df = feed_df.dropDuplicates(["message_id"]).withColumns(
            {"revenue": line_revenue(), "outcome": outcome()}
        )
        writer = messages_df.writeStream.format("parquet").partitionBy("outcome")
        return start_query(
            self._spark, writer.option("path", self._table), self._folder, interval
        )

    def read(self) -> DataFrame:
        """Return the clean messages with their ``revenue``."""
        return self._messages().filter(col("outcome") == KEPT).drop("outcome")

    def read_dropped(self) -> DataFrame:
        """Return the dropped messages, with the cleaning rule that rejected each as ``outcome``."""
        return self._messages().filter(col("outcome") != KEPT).drop("revenue")

    def _messages(self) -> DataFrame:
        schema = f"{SCHEMAS['invoice_feed']}, revenue {MONEY}, outcome string"
        return self._spark.read.schema(schema).parquet(self._table)


class DailyIngestionStats:
    """Maintains volume, data quality, customer and revenue metrics per sale date.

    Late messages update the metrics of past dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._days = KeyedTable(spark, f"{folder}/days", ["sale_date"])

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``feed_df``."""
        flags = {
            "missing_customer": col("customer_id").isNull(),
            "cancelled": is_cancellation(),
            "late": col("sent_at") > col("invoice_ts") + days(LATE_DAYS),
            "clean_lines": is_clean(),
        }
        dated_df = feed_df.withColumn("sale_date", col("invoice_ts").cast("date"))
        flagged_df = dated_df.select(
            "message_id",
            "sale_date",
            *(flag.alias(name) for name, flag in flags.items()),
            when(is_clean(), line_revenue()).alias("revenue"),
        )
        deduped_df = flagged_df.dropDuplicates(["message_id"])
        sales_df = dated_df.filter(is_clean())
        totals_df = (
            append_distinct_markers(
                deduped_df, sales_df, "sale_date", "customer_id", "new_customer"
            )
            .groupBy("sale_date")
            .agg(
                count("message_id").alias("messages"),
                *(count_if(name).alias(name) for name in flags),
                count("new_customer").alias("customers"),
                sum_or_zero("revenue").alias("revenue"),
            )
        )
        return start_query(
            self._spark,
            create_upsert_writer(totals_df, self._days),
            self._folder,
            interval,
        )

    def read(self) -> DataFrame:
        """Return one row per sale date; undated messages are grouped under a null ``sale_date``."""
        return self._days.read()
