"""Skew-tolerant aggregation, with helpers for checkpointing and Arrow batch processing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillwise.execution import materialize
from tillwise.session import session_defaults

NUM_SALTS = 256
ARROW_BATCH_BYTES = 2 * 1024 * 1024


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_defaults(spark, {config_key: "true"})


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and delete its upstream shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df.select("*"))


def ensure_deterministic(df: DataFrame) -> DataFrame:
    """Ensure ``df`` yields the same rows in the same order on every evaluation and task retry.

    A deterministic file scan is returned as is. Anything else is checkpointed.
    """
    source = plan = df._jdf.queryExecution().optimizedPlan()
    while source.nodeName() in ("Project", "Filter"):
        source = source.child()
    is_scan = (
        source.children().isEmpty()
        and plan.deterministic()
        and len(df._jdf.inputFiles())
    )
    return df if is_scan else checkpoint_and_free_shuffles(df)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows while keeping off-heap memory use low.

    Both the JVM and Python retain buffers as large as the largest batch. Spark reads the batch size
    limit only at execution time, so if none is configured, the default set here stays in effect for
    the rest of the session.
    """
    conf = df.sparkSession.conf
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf.set(config_key, conf.get(config_key, None) or ARROW_BATCH_BYTES)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield result
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, given as (``sum``, ``min`` or ``max``, value).

    To handle skew, each group is salted into ``NUM_SALTS`` buckets by hashing ``salt_col``. Only the
    partial aggregates are combined in one task, and the results are joined back on the salted key.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_col), lit(NUM_SALTS)))
    partial_aggs = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_func(name).over(window) for name, (agg_func, _) in aggregates.items()
    }
    return salted_df.join(partial_aggs.withColumns(final_aggs), [*keys, "_salt"]).drop(
        "_salt"
    )
