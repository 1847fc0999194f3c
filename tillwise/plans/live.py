"""Jobs that build incrementally updated tables from the stored history, feed and exports.

Each job processes all available input and returns the current table. Rerunning with the same
``output`` resumes from the previous run. To consume live input instead of replaying a table,
use the classes in ``tillwise.streaming`` directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillwise.operators.totals import DAYS_PER_BATCH, CustomerTotals
from tillwise.plans.common import (
    JobOutputs,
    cast_decimals_to_double,
    read_clean_lines,
    restore_archive,
)
from tillwise.session import FILE_LISTING_SETTINGS, session_defaults
from tillwise.sources.archive import archived_file_id
from tillwise.sources.inputs import SCHEMAS, input_path, read_input
from tillwise.streaming.alerts import ChurnAlerts
from tillwise.streaming.customers import CustomerRfm, Winbacks
from tillwise.streaming.feed import CleanFeed, DailyIngestionStats
from tillwise.streaming.files import FileIngest
from tillwise.streaming.profiles import CustomerProfiles
from tillwise.streaming.replay import get_files_per_batch, replay_as_stream


def merge_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Initialize customer totals from the history once, then merge unprocessed feed days."""
    totals = CustomerTotals(
        spark, JobOutputs(spark, output, "merge_customer_totals").folder
    )
    totals.initialize(read_clean_lines(spark, data_dir))
    totals.merge(read_input(spark, data_dir, "invoice_feed"), days_per_batch)
    return cast_decimals_to_double(totals.read())


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archived exports from a landing folder, and summarize each file's clean lines."""
    outputs = JobOutputs(spark, output, "stream_file_ingest")
    landing_dir = restore_archive(spark, data_dir, outputs.path("landing"))
    file_count = read_input(spark, data_dir, "invoice_files").count()
    job = FileIngest(spark, outputs.folder)
    with session_defaults(spark, FILE_LISTING_SETTINGS):
        job.start(
            landing_dir, files_per_batch=get_files_per_batch(file_count)
        ).awaitTermination()
    lines_by_file = job.intake.clean_lines().groupBy(archived_file_id())
    return cast_decimals_to_double(
        lines_by_file.agg(
            count("*").alias("clean_lines"),
            count_distinct("customer_id").alias("customers"),
            F.sum("revenue").alias("revenue"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        )
    )


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed into a clean, deduplicated table, and also store the rejected messages."""
    outputs = JobOutputs(spark, output, "stream_clean_feed")
    job = CleanFeed(spark, outputs.folder)
    job.start(
        _replay_input(spark, data_dir, "invoice_feed", outputs)
    ).awaitTermination()
    return cast_decimals_to_double(job.read())


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track feed volume, data quality, late messages, customers and revenue by sale date."""
    outputs = JobOutputs(spark, output, "stream_daily_intake")
    job = DailyIngestionStats(spark, outputs.folder)
    job.start(
        _replay_input(spark, data_dir, "invoice_feed", outputs)
    ).awaitTermination()
    return cast_decimals_to_double(job.read())


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each customer's RFM metrics from a stream of invoice lines."""
    outputs = JobOutputs(spark, output, "stream_customer_rfm")
    job = CustomerRfm(spark, outputs.folder)
    job.start(
        _replay_input(spark, data_dir, "invoice_lines", outputs)
    ).awaitTermination()
    return cast_decimals_to_double(job.read())


def stream_churn_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Open an alert after more than 90 days of inactivity, and close it on the next purchase."""
    outputs = JobOutputs(spark, output, "stream_churn_alerts")
    job = ChurnAlerts(spark, outputs.folder)
    job.start(
        _replay_input(spark, data_dir, "invoice_lines", outputs)
    ).awaitTermination()
    return job.read()


def stream_winbacks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track churned customers with new purchases in the feed, and their win-back revenue."""
    outputs = JobOutputs(spark, output, "stream_winbacks")
    job = Winbacks(spark, outputs.folder)
    job.watch(read_clean_lines(spark, data_dir))
    job.start(
        _replay_input(spark, data_dir, "invoice_feed", outputs)
    ).awaitTermination()
    return cast_decimals_to_double(job.read())


def stream_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segmentation: str = "four_way",
    churn_model: str = "all_features",
) -> DataFrame:
    """Update the dashboard's customer profiles from the feed using the named stored models."""
    outputs = JobOutputs(spark, output, "stream_customer_profiles")
    centroids = read_input(spark, data_dir, "segment_centres").filter(
        col("model") == segmentation
    )
    coefficients = read_input(spark, data_dir, "churn_weights").filter(
        col("model") == churn_model
    )
    job = CustomerProfiles(spark, outputs.folder, centroids, coefficients)
    job.initialize(read_clean_lines(spark, data_dir))
    job.start(
        _replay_input(spark, data_dir, "invoice_feed", outputs)
    ).awaitTermination()
    return cast_decimals_to_double(job.read())


def _replay_input(
    spark: SparkSession, data_dir: str, table: str, outputs: JobOutputs
) -> DataFrame:
    return replay_as_stream(
        spark, input_path(data_dir, table), SCHEMAS[table], outputs.path("input")
    )
