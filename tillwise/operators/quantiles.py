"""Exact, interpolated quartiles computed without collecting a group's values into one task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillwise.functions.numbers import integer_divide
from tillwise.operators.ordering import with_running_totals

QUARTILE_INDICES = {"q1": 1, "median": 2, "q3": 3}

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = Decimal("1.5")


def compute_quartiles(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute ``q1``, ``median`` and ``q3`` of the non-null values of ``column`` in each group.

    Quantile p lies at position p(n - 1) of the n ascending values, interpolated linearly.
    Integer and decimal columns give exact decimal results.
    """
    value = col(column)
    value_counts = (
        df.filter(value.isNotNull()).groupBy(*by, column).agg(count("*").alias("rows"))
    )
    cumulative = with_running_totals(value_counts, by, [column], ["rows"])

    def interpolate_quartile(quartile_index: int) -> Column:
        position = integer_divide((col("total_rows") - 1) * quartile_index, 4)
        lower = F.min(when(col("running_rows") > position, value))
        upper = F.min(when(col("running_rows") > position + 1, value))
        fraction = ((F.max("total_rows") - 1) * quartile_index % 4).cast("byte") * lit(
            Decimal("0.25")
        )
        return lower + (coalesce(upper, lower) - lower) * fraction

    return cumulative.groupBy(*by).agg(
        *(interpolate_quartile(q).alias(name) for name, q in QUARTILE_INDICES.items())
    )


def with_outlier_fences(group_quartiles: DataFrame) -> DataFrame:
    """Add each group's IQR outlier bounds as ``lower_fence`` and ``upper_fence``."""
    margin = (col("q3") - col("q1")) * lit(IQR_MULTIPLIER)
    return group_quartiles.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )
