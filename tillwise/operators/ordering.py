"""Exact ranks and running totals within groups of any size.

A window partitioned by group would sort each group in one task. Here the rows are
range-partitioned on the group and the full sort key instead, so a large group spans many
partitions. Each partition is ranked or summed independently, and a small table of per-partition
totals supplies the offset from the preceding partitions.

The sort key must be unique within a group. The partitions are materialized because Spark
resamples the range boundaries each time it evaluates a plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillwise.execution import join_lookup, materialize


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` within each group of ``by``, and ``group_size``.

    ``num_partitions`` does not affect the ranks and is chosen by Spark by default.
    """
    partitioned = _range_partition_and_sort(df, by, order_by, num_partitions)
    group_window = Window.partitionBy(*by)
    preceding_rows = F.sum("rows").over(group_window.orderBy("_slice")) - col("rows")
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(count("*").alias("rows"), F.min("_position").alias("first_position"))
        .select(
            *by,
            "_slice",
            (preceding_rows + 1 - col("first_position")).alias("_offset"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    return join_lookup(partitioned, offsets, [*by, "_slice"]).select(
        *df.columns, (col("_position") + col("_offset")).alias("rank"), "group_size"
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Add the running total, group total and next value of each column ``x`` in ``count_columns``.

    ``running_x`` sums the group up to and including the row, ``total_x`` sums the whole group,
    and ``next_x`` is the next row's value, or null in the group's last row. ``x`` must be non-null.
    """
    partitioned = _range_partition_and_sort(df, by, order_by)
    group_window = Window.partitionBy(*by)
    offset_window = group_window.orderBy("_slice")
    partition_window = Window.partitionBy(*by, "_slice").orderBy("_position")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    agg_exprs, offset_exprs, result_exprs = [], [], []
    for name in count_columns:
        agg_exprs += [
            F.sum(name).alias(name),
            min_by(name, "_position").alias(f"_first_{name}"),
        ]
        offset_exprs += [
            (F.sum(name).over(offset_window) - col(name)).alias(f"_before_{name}"),
            lead(f"_first_{name}").over(offset_window).alias(f"_after_{name}"),
            F.sum(name).over(group_window).alias(f"total_{name}"),
        ]
        result_exprs += [
            (F.sum(name).over(running_window) + col(f"_before_{name}")).alias(
                f"running_{name}"
            ),
            coalesce(lead(name).over(partition_window), f"_after_{name}").alias(
                f"next_{name}"
            ),
            col(f"total_{name}"),
        ]
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(*agg_exprs)
        .select(*by, "_slice", *offset_exprs)
    )
    return join_lookup(partitioned, offsets, [*by, "_slice"]).select(
        *df.columns, *result_exprs
    )


def _range_partition_and_sort(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Range-partition and sort; ``_position`` is consecutive within each partition (``_slice``)."""
    keys = [*by, *order_by]
    partitioned = (
        df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else df.repartitionByRange(*keys)
    )
    ordered = partitioned.sortWithinPartitions(*keys)
    return materialize(
        ordered.withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
