"""Replay a stored table as a stream, to backfill a streaming job before it goes live."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.versions import VersionStore

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def replay_as_stream(
    spark: SparkSession, table_path: str, schema: str, staging_dir: str
) -> DataFrame:
    """Read a Parquet table as a stream of multiple micro-batches.

    A table with at least ``MIN_BATCHES`` files is streamed in place, and files added later are
    picked up. Otherwise it is first split into smaller files under ``staging_dir``. The source
    path is persisted in ``staging_dir`` so that a restarted job reads the same files.
    """
    version_store = VersionStore(spark, staging_dir)
    if version_store.current() is None:
        source_path = table_path
        file_count = _count_files(spark, table_path)
        if file_count < MIN_BATCHES:
            table_df = spark.read.schema(schema).parquet(table_path)
            source_path = version_store.locate(version_store.new_folder())
            rows_per_file = math.ceil(table_df.count() / MIN_BATCHES)
            table_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                source_path
            )
            file_count = _count_files(spark, source_path)
        version_store.publish(
            {"source": source_path, "files_per_batch": get_files_per_batch(file_count)}
        )
    replay_config = version_store.require()
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", replay_config["files_per_batch"]
    )
    return reader.parquet(replay_config["source"])


def get_files_per_batch(file_count: int) -> int:
    """Return the number of files per micro-batch, sized to checkpoint progress during replay."""
    return max(1, min(file_count // MIN_BATCHES, MAX_FILES_PER_BATCH))


def _count_files(spark: SparkSession, path: str) -> int:
    return spark.read.format("binaryFile").load(path).count()
