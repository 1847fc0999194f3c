"""Jobs that load, clean and profile invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwise.execution import create_local_df
from tillwise.operators import anomalies, cleaning, estimates
from tillwise.operators.intake import IngestionStore, build_file_report
from tillwise.plans.common import (
    CLEAN_LINES,
    JobOutputs,
    cast_decimals_to_double,
    load_exports,
    log,
    read_clean_lines,
    read_lines,
    restore_archive,
)
from tillwise.sources import exports
from tillwise.sources.archive import archived_file_id
from tillwise.sources.inputs import LINE_COLUMNS, read_input


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the valid sales lines with their revenue, along with a ``row_counts`` table."""
    raw_lines = read_lines(spark, data_dir)
    outputs = JobOutputs(spark, output, "clean_transactions")
    lines = outputs.publish(CLEAN_LINES, cleaning.clean_lines(raw_lines))
    counts = lines.count(), raw_lines.count()
    log.info("Cleaning kept %d of %d lines", *counts)
    outputs.publish(
        "row_counts", create_local_df(spark, [counts], "clean_rows long, raw_rows long")
    )
    return cast_decimals_to_double(lines)


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the transaction history before and after cleaning, including its reference time."""
    return cast_decimals_to_double(
        cleaning.transaction_profile(read_lines(spark, data_dir))
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count lines by the first cleaning rule they fail, and publish the dropped lines for review."""
    raw_lines = read_lines(spark, data_dir)
    JobOutputs(spark, output, "cleaning_funnel").publish(
        "dropped_lines", cleaning.dropped_lines(raw_lines)
    )
    return cast_decimals_to_double(cleaning.cleaning_funnel(raw_lines))


def customer_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's ratio of returned items to purchased items."""
    return anomalies.return_rates(read_lines(spark, data_dir))


def spend_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend with and without quantity outliers."""
    return cast_decimals_to_double(
        anomalies.spend_without_outliers(read_clean_lines(spark, data_dir))
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, orders and products per month and per trailing quarter."""
    return cast_decimals_to_double(
        estimates.approx_distinct_profile(read_clean_lines(spark, data_dir))
    )


def validate_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived export and report its status, missing columns and record counts."""
    file_contents = read_input(spark, data_dir, "invoice_files").select(
        "file_id", "body"
    )
    return build_file_report(exports.parse_bodies(file_contents), "file_id")


def read_transaction_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the archived exports into typed records and flag the malformed ones.

    The published table also includes each malformed record's raw text and parse error.
    """
    parsed_rows = exports.read_exports(spark, restore_archive(spark, data_dir))
    records = parsed_rows.filter(exports.is_record()).select(
        archived_file_id(),
        *LINE_COLUMNS,
        exports.is_malformed().alias("malformed"),
        "defect",
        when(exports.is_malformed(), col("record")).alias("record"),
    )
    published_records = JobOutputs(spark, output, "read_transaction_files").publish(
        "records", records
    )
    return cast_decimals_to_double(published_records.drop("defect", "record"))


def load_and_clean_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived exports as clean lines, quarantining unparseable files and records."""
    lines = _load_archive(
        spark, data_dir, JobOutputs(spark, output, "load_files")
    ).clean_lines()
    return cast_decimals_to_double(
        lines.select(archived_file_id(), *LINE_COLUMNS, "revenue")
    )


def set_aside_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived exports and return the rejected files and malformed records with reasons."""
    quarantined = _load_archive(
        spark, data_dir, JobOutputs(spark, output, "load_files")
    ).set_aside()
    return quarantined.select(archived_file_id(), "reason", "record")


def _load_archive(
    spark: SparkSession, data_dir: str, outputs: JobOutputs
) -> IngestionStore:
    return load_exports(spark, restore_archive(spark, data_dir), outputs)
