"""Aggregate any number of points into a bounded number of weighted grid cells.

Every point belongs to exactly one cell, and each cell stores its points' count, centroid and
variance. That is enough to choose good initial centres for K-Means and to bound mean distances.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    count,
    expr,
    greatest,
    least,
    var_pop,
)

from tillwise.execution import join_lookup

# Candidate resolutions, in cells per unit. The highest separates all distinct points. If none is
# coarse enough, all points fall into a single cell.
RESOLUTIONS = [2.0**power for power in (*range(-2, 11), 13, 16, 20, 56)]


def aggregate_to_grid(
    points: DataFrame, coordinates: Sequence[str], by: Sequence[str], max_cells: int
) -> DataFrame:
    """Aggregate each group's standardized points on the finest grid within about ``max_cells``.

    Returns ``by``, ``cell``, ``weight``, ``centroid`` and ``variance``, the mean squared distance
    to the centroid. Cells widen away from the origin, so that long tails need few of them.
    """

    def cell_index_sql(resolution: str) -> str:
        return ", ".join(
            f"rint(`_warped_{name}` * {resolution})" for name in coordinates
        )

    points = points.withColumns(
        {f"_warped_{name}": asinh(name) for name in coordinates}
    )
    candidates_sql = ", ".join(
        f"if(approx_count_distinct(xxhash64({cell_index_sql(r)}), 0.1) <= {max_cells}, {r}, 0)"
        for r in (f"{resolution!r}D" for resolution in RESOLUTIONS)
    )
    finest_resolution = points.groupBy(*by).agg(
        expr(f"greatest({candidates_sql}) AS resolution")
    )
    if by:
        with_resolution = join_lookup(points, finest_resolution, by)
    else:
        with_resolution = points.withColumn("resolution", finest_resolution.scalar())
    # Clamp to the min/max range so that a cell of identical points has no rounding error.
    means = [greatest(F.min(x), least(avg(x), F.max(x))) for x in coordinates]
    variances = [least(var_pop(x), (F.max(x) - F.min(x)) ** 2) for x in coordinates]
    return with_resolution.groupBy(
        *by, expr(f"array({cell_index_sql('resolution')}) AS cell")
    ).agg(
        count("*").alias("weight"),
        array(*means).alias("centroid"),
        sum(variances).alias("variance"),
    )
