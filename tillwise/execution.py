"""Helpers for reliable checkpointing, size-checked broadcasts and concurrent Spark actions."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import batched
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    octet_length,
    to_json,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_PINNED_ROWS = 10_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

T = TypeVar("T")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory when none is set.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillwise/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context; lost blocks are recomputed."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with at least one partition per core, ahead of CPU-intensive stages."""
    checkpointed_df = materialize(df)
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    if checkpointed_df.rdd.getNumPartitions() >= min_partitions:
        return checkpointed_df
    return materialize(checkpointed_df.repartition(min_partitions))


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Spark job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def pin(df: DataFrame) -> DataFrame:
    """Materialize a summary table as a local relation if it is small, otherwise as a checkpoint."""
    if df.isLocal():
        return df
    max_rows = df._jdf.queryExecution().optimizedPlan().maxRows()
    if max_rows.isDefined() and max_rows.get() <= MAX_PINNED_ROWS:
        return create_local_df(df.sparkSession, df.collect(), df.schema)
    checkpointed_df = materialize(df)
    rows = checkpointed_df.coalesce(1).take(MAX_PINNED_ROWS + 1)
    return (
        checkpointed_df
        if len(rows) > MAX_PINNED_ROWS
        else create_local_df(df.sparkSession, rows, df.schema)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a pinned or materialized ``df`` if it fits the row and byte limits."""
    has_nested_types = any(
        not isinstance(field.dataType, AtomicType) for field in df.schema
    )
    if df.isLocal() and not has_nested_types:
        return broadcast(df)
    row_bytes = sum(
        _estimate_size_bytes(col(f"`{field.name}`"), field.dataType)
        for field in df.schema
    )
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    can_broadcast = (
        row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES
    )
    return broadcast(df) if can_broadcast else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table of per-group values onto ``df`` using null-safe equality on ``keys``.

    A small ``lookup_df`` is broadcast, so ``df`` is not shuffled and key skew adds no cost.
    A large one uses a shuffle join, where adaptive query execution splits skewed partitions.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    right_df = broadcast_if_small(pin(lookup_df)).withColumnsRenamed(aliases)
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(right_df, join_condition, how).drop(*aliases.values())


def iter_model_batches(models: DataFrame) -> Iterator[tuple[Row, ...]]:
    """Fetch model parameters to the driver in batches of at most ``MAX_PINNED_ROWS`` rows."""
    models = pin(models)
    rows = models.collect() if models.isLocal() else models.toLocalIterator()
    return batched(rows, MAX_PINNED_ROWS)


def cross_join_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Return the Cartesian product of ``df`` and ``models``.

    Each batch of models is embedded in the query plan as one literal, avoiding a join or shuffle.
    """

    def cross_join_batch(batch: Sequence[Row]) -> DataFrame:
        models_json = lit(json.dumps([row.asDict(recursive=True) for row in batch]))
        return df.select("*", inline(from_json(models_json, ArrayType(models.schema))))

    batch_dfs = [cross_join_batch(batch) for batch in iter_model_batches(models)]
    return reduce(DataFrame.union, batch_dfs) if batch_dfs else cross_join_batch([])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    payload_bytes = lit(0)
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            payload_bytes,
        )
    elif isinstance(kind, ArrayType):
        element_sizes = transform(
            value, lambda element: _estimate_size_bytes(element, kind.elementType)
        )
        payload_bytes = aggregate(
            element_sizes, payload_bytes.cast("long"), lambda acc, size: acc + size
        )
    elif isinstance(kind, MapType):
        payload_bytes = octet_length(to_json(value))
    return coalesce(payload_bytes.cast("long"), lit(0)) + 8
