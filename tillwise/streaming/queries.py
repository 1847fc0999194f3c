"""Shared streaming helpers for query startup, deduplication and keyed table upserts."""

import threading
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.session import session_defaults
from tillwise.sources.paths import get_local_path
from tillwise.sources.tables import KeyedTable

# Defaults, applied only when the session does not set these keys.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, Spark's default checkpoint file manager spawns several processes
# per file. Renames are already atomic there, and Hadoop maintains its own checksums.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_query_start_lock = threading.Lock()


def start_query(
    spark: SparkSession, writer: DataStreamWriter, base_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``base_dir``.

    Trigger every ``interval`` if given; otherwise process the available data and stop.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = STATE_STORE_SETTINGS | (
        LOCAL_CHECKPOINT_SETTINGS if get_local_path(spark, base_dir) else {}
    )
    # The query copies the session configuration at startup.
    with _query_start_lock, session_defaults(spark, defaults):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{base_dir}/checkpoint"
        )


def create_upsert_writer(
    stream_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's changed rows into ``table`` exactly once."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.progress().get("batch_id", -1):
            table.upsert(transform(batch_df), {"batch_id": batch_id})
        else:
            # Already written before a restart. Evaluate it anyway, or its state updates are lost.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` over the lifetime of the stream, keeping the first row per key.

    Streaming deduplication shuffles all rows with the same key to one task. Deduplicating within
    each Arrow record batch first keeps a hot key from overloading that task.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def append_distinct_markers(
    facts_df: DataFrame,
    source_df: DataFrame,
    key_col: str,
    value_col: str,
    marker_col: str,
) -> DataFrame:
    """Append a marker row for each distinct non-null ``value_col`` per key in ``source_df``.

    Structured Streaming does not support ``count_distinct``. Counting ``marker_col`` per
    ``key_col`` gives the exact distinct count instead.
    """
    pairs_df = source_df.filter(col(value_col).isNotNull()).select(key_col, value_col)
    markers_df = deduplicate_stream(pairs_df, [key_col, value_col]).select(
        key_col, lit(True).alias(marker_col)
    )
    return facts_df.unionByName(markers_df, allowMissingColumns=True)
