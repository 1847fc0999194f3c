"""Validate parsed CSV exports and store their records as clean, dropped or quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count_if, lit, when

from tillwise.execution import create_local_df
from tillwise.functions.numbers import MONEY
from tillwise.operators.cleaning import is_clean, line_revenue, outcome
from tillwise.sources.exports import OK, is_malformed, is_record
from tillwise.sources.inputs import LINE_COLUMNS, LINE_SCHEMA
from tillwise.sources.tables import Table

CLEAN, DROPPED, SET_ASIDE = SHELVES = ("clean", "dropped", "set_aside")

_SCHEMA = (
    f"source_file string, reason string, record string, {LINE_SCHEMA}, revenue {MONEY}"
)


def build_file_report(
    entries: DataFrame, file_column: str = "source_file"
) -> DataFrame:
    """Report each file's status, missing columns, and total, malformed and clean record counts."""
    return entries.groupBy(file_column, "status", "missing_columns").agg(
        count_if(is_record()).alias("records"),
        count_if(is_malformed()).alias("malformed_records"),
        count_if(is_clean()).alias("clean_records"),
    )


class IngestionStore:
    """Stores ingested records in three categories, written in one pass and committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = Table(spark, path)

    def has(self, batch_id: str = "all") -> bool:
        """Return whether the given batch has been stored."""
        return f"{CLEAN}-{batch_id}" in self._table.parts()

    def store(self, entries: DataFrame, batch_id: str = "all") -> None:
        """Write a batch of entries, overwriting any existing batch with the same ID."""
        is_rejected = col("status") != OK
        is_unreadable = is_rejected | is_malformed()
        file_reason = when(is_rejected, concat_ws(": ", "status", "missing_columns"))
        category = (
            when(is_unreadable, SET_ASIDE).when(is_clean(), CLEAN).otherwise(DROPPED)
        )
        categorized = entries.filter(is_rejected | is_record()).select(
            category.alias("shelf"),
            "source_file",
            coalesce(file_reason, "defect", outcome()).alias("reason"),
            when(is_unreadable, col("record")).alias("record"),
            *LINE_COLUMNS,
            line_revenue().alias("revenue"),
        )
        partition = concat("shelf", lit(f"-{batch_id}"))
        self._table.put_many(
            categorized, partition, [f"{name}-{batch_id}" for name in SHELVES]
        )

    def merge_deliveries(self, last_batch_id: int) -> None:
        """Compact batch partitions. Batches must be numbered, and final up to ``last_batch_id``."""
        for category in SHELVES:
            self._table.merge_parts(f"{category}-", last_batch_id)

    def clean_lines(self) -> DataFrame:
        """Return the valid sales lines, with their ``source_file`` and ``revenue``."""
        return self._read(CLEAN).select("source_file", *LINE_COLUMNS, "revenue")

    def dropped_lines(self) -> DataFrame:
        """Return parsed lines that failed validation, with the failed rule as ``reason``."""
        return self._read(DROPPED).select("source_file", *LINE_COLUMNS, "reason")

    def raw_lines(self) -> DataFrame:
        """Return all successfully parsed lines, both clean and dropped."""
        return self._read(CLEAN, DROPPED).select("source_file", *LINE_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Return rejected files and malformed records, with the ``reason`` and any record text."""
        return self._read(SET_ASIDE).select("source_file", "reason", "record")

    def _read(self, *categories: str) -> DataFrame:
        if not self._table.exists():
            return create_local_df(self._spark, [], _SCHEMA)
        return self._table.read(
            [p for p in self._table.parts() if p.split("-")[0] in categories]
        )
