"""Shared job utilities for reading inputs, publishing outputs, logging and formatting results."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tillwise.execution import materialize, run_concurrently, new_scratch_path
from tillwise.operators.classifiers import ChurnModel
from tillwise.operators.cleaning import clean_lines, transaction_profile
from tillwise.operators.intake import IngestionStore
from tillwise.operators.segments import Segmentation
from tillwise.sources import exports
from tillwise.sources.archive import restore_exports
from tillwise.sources.inputs import LINE_COLUMNS, has_input, read_input
from tillwise.sources.tables import Table

log = logging.getLogger("tillwise")

MAX_LOGGED_ROWS = 50
INTAKE, CLEAN_LINES = "intake", "clean_lines"

Output = DataFrame | Callable[[], DataFrame] | ChurnModel | Segmentation


class JobOutputs:
    """The output directory where a job publishes its tables and models."""

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str):
        self._spark = spark
        self.folder = (
            folder.rstrip("/") if folder else new_scratch_path(spark, job_name)
        )
        log.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        """Return the output table ``name``."""
        return Table(self._spark, self.path(name))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the persisted rows."""
        table = self.table(name)
        table.replace(df, partition_by)
        return table.read()

    def report(self, name: str, summary_df: DataFrame) -> None:
        """Publish a small summary table as ``name`` and log its rows."""
        log_rows(name, self.publish(name, summary_df.coalesce(1)))

    def publish_model(self, model: ChurnModel) -> None:
        """Publish a churn model, using its ``kind`` as the output name."""
        model.save(self._spark, self.path(model.kind))

    def publish_all(self, outputs: Mapping[str, Output]) -> None:
        """Publish independent tables and models concurrently, invoking callables to build tables."""

        def publish(name: str, output: Output) -> None:
            if isinstance(output, ChurnModel | Segmentation):
                output.save(self._spark, self.path(name))
            else:
                self.table(name).replace(
                    output if isinstance(output, DataFrame) else output()
                )

        run_concurrently(
            self._spark, [partial(publish, *item) for item in outputs.items()]
        )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines of the sales history.

    ``data_dir`` contains the ``invoice_lines`` table or the output of an ingestion or cleaning
    job. It may also be a single CSV export, or a directory of exports whose name ends in ``.csv``.
    """
    if re.search(r"\.csv(\.\w+)?/?$", data_dir):
        raw_df = exports.read_exports(spark, data_dir)
        valid_df = raw_df.filter(exports.is_record() & ~exports.is_malformed())
        return materialize(valid_df.select(*LINE_COLUMNS))
    if not has_input(spark, data_dir, "invoice_lines"):
        if Table(spark, f"{data_dir}/{INTAKE}").exists():
            return (
                IngestionStore(spark, f"{data_dir}/{INTAKE}")
                .raw_lines()
                .select(*LINE_COLUMNS)
            )
        if (clean_table := Table(spark, f"{data_dir}/{CLEAN_LINES}")).exists():
            return clean_table.read().select(*LINE_COLUMNS)
    return read_input(spark, data_dir, "invoice_lines")


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the invoice lines of the sales history."""
    return clean_lines(read_lines(spark, data_dir))


def load_exports(spark: SparkSession, path: str, outputs: JobOutputs) -> IngestionStore:
    """Ingest the CSV exports at ``path`` into a job's output and publish their data ``profile``."""
    store = IngestionStore(spark, outputs.path(INTAKE))
    store.store(exports.read_exports(spark, path))
    outputs.report("profile", transaction_profile(store.raw_lines()))
    return store


def restore_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Restore archived exports as CSV files and return their directory, a new one by default."""
    archive_df = read_input(spark, data_dir, "invoice_files")
    return restore_exports(archive_df, path or new_scratch_path(spark, "landing"))


def log_rows(title: str, summary_df: DataFrame) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows of a published summary if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        rows = cast_decimals_to_double(summary_df).take(MAX_LOGGED_ROWS + 1)
        for row in rows[:MAX_LOGGED_ROWS]:
            log.info(
                "%s: %s", title, ", ".join(f"{k}={v}" for k, v in row.asDict().items())
            )
        if len(rows) > MAX_LOGGED_ROWS:
            log.info("%s: see the published table for the other rows", title)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Call only after all arithmetic, as this loses precision."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
