"""K-Means with restarts, for several values of k or many groups at once.

A sweep over k with ten initializations each, or a model per country, would require hundreds of
separate MLlib fits, each with its own passes over the data. Here all initializations are computed
on a bounded summary of the points and evaluated in one full pass. Each model's lowest-inertia
initialization is then iterated on all points until no assignment changes (see ``lloyd``).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    expr,
    lit,
    sqrt,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from tillwise.execution import cross_join_models, join_lookup, pin, spread
from tillwise.functions.geometry import as_matrix, init_centres
from tillwise.functions.numbers import explode_literals
from tillwise.operators.grid import aggregate_to_grid
from tillwise.operators.lloyd import MAX_ITERATIONS, run_lloyd
from tillwise.operators.scaling import fit_scaling_by_group

SEED = 42
STARTS = 10
SEEDING_CELLS = 32_768


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    by: Sequence[str] = (),
    starts: int = STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Fit K-Means on standardized ``features`` per group and k, keeping the best initialization.

    Returns one model per group and ``k``, with its ``inertia`` and the columns of ``run_lloyd``.
    A group with fewer than k distinct points gets fewer centres. Features must be non-null.
    """
    if min(ks) < 1 or starts < 1:
        raise ValueError("K-Means needs at least one cluster and one start.")
    points = spread(
        points.select(*by, *(col(name).cast("double") for name in features))
    )
    initial_models = _initialize_centres(points, features, ks, by, starts, seed)
    total_inertia = aggregate("inertias", lit(0.0), lambda acc, x: acc + x)
    best_start = F.min(struct(total_inertia, "start", "scales", "means")).alias(
        "tightest"
    )
    best_models = (
        run_lloyd(points, initial_models, features, by, max_iterations=1)
        .groupBy(*by, "k")
        .agg(best_start)
        .select(*by, "k", "tightest.scales", col("tightest.means").alias("centres"))
    )
    return run_lloyd(points, best_models, features, by).withColumn(
        "inertia", total_inertia
    )


def assign(
    points: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each point to its group's models and add the nearest ``cluster`` and its ``distance``.

    Clusters are indexed from 0 in the order of ``centres``. Ties go to the lowest index.
    """
    terms = (
        f"pow((_point[{i}] - c[{i}]) / scales[{i}], 2)" for i in range(len(features))
    )
    min_squared_distance = array_min("_squared")
    nearest_cluster = (array_position("_squared", min_squared_distance) - 1).cast("int")
    assembled = points.withColumn(
        "_point", array(*(col(n).cast("double") for n in features))
    )
    return (
        _join_models(assembled, models, by)
        .withColumn("_squared", expr(f"transform(centres, c -> {' + '.join(terms)})"))
        .withColumns(
            {"cluster": nearest_cluster, "distance": sqrt(min_squared_distance)}
        )
        .drop("scales", "centres", "_point", "_squared")
    )


def _join_models(points: DataFrame, models: DataFrame, by: Sequence[str]) -> DataFrame:
    return join_lookup(points, models, by) if by else cross_join_models(points, models)


def _initialize_centres(
    points: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    by: Sequence[str],
    starts: int,
    seed: int,
) -> DataFrame:
    """Compute initial centres on a grid summary to reduce the number of full passes.

    Initializations that produce the same centres are deduplicated.
    """
    scaling = pin(fit_scaling_by_group(points, features, by))
    standardized = _join_models(points, scaling, by).withColumns(
        {
            x: expr(f"(`{x}` - offsets[{i}]) / scales[{i}]")
            for i, x in enumerate(features)
        }
    )
    cells = aggregate_to_grid(standardized, features, by, SEEDING_CELLS).withColumn(
        "k", explode_literals(ks)
    )
    keys = [*by, "k"]

    def initialize_group(group: pa.Table) -> pa.Table:
        order = np.lexsort(as_matrix(group["cell"]).T)
        centroids = np.asfortranarray(as_matrix(group["centroid"])[order])
        weights = group["weight"].to_numpy()[order]
        k = group["k"][0].as_py()
        start_by_centres = {}
        for start in range(starts):
            rng = np.random.default_rng([seed, k, start])
            centres = init_centres(centroids, weights, k, rng, MAX_ITERATIONS)
            start_by_centres.setdefault(tuple(sorted(map(tuple, centres))), start)
        return (
            group.select(keys)
            .take([0] * len(start_by_centres))
            .append_column("start", pa.array(start_by_centres.values(), pa.int32()))
            .append_column("centres", pa.array(list(start_by_centres)))
        )

    schema = (
        StructType(list(cells.select(*keys).schema))
        .add("start", IntegerType())
        .add("centres", ArrayType(ArrayType(DoubleType())))
    )
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    models = (
        cells.repartition(parallelism, *keys)
        .groupBy(*keys)
        .applyInArrow(initialize_group, schema)
    )
    unscaled = expr(
        "transform(centres, c -> transform(c, (z, i) -> z * scales[i] + offsets[i]))"
    )
    return (
        _join_models(models, scaling, by)
        .withColumn("centres", unscaled)
        .drop("offsets")
    )
