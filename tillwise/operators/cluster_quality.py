"""Cluster quality metrics (inertia and silhouette) and sweeps over the number of clusters."""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    col,
    concat,
    count,
    lit,
    pmod,
    var_pop,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructType

from tillwise.execution import (
    join_lookup,
    create_local_df,
    materialize,
    pin,
    run_concurrently,
    spread,
)
from tillwise.functions.geometry import as_matrix, distance_sums, silhouette_bounds
from tillwise.functions.numbers import ratio, sum_or_zero
from tillwise.operators import kmeans
from tillwise.operators.grid import aggregate_to_grid
from tillwise.operators.scaling import Scaling

K_RANGE = range(2, 11)
SILHOUETTE_TOLERANCE = 0.02

# Initial number of grid cells per cluster, and its multiplier when the grid is too coarse.
FIRST_CELLS, REFINEMENT = 512, 8
CELLS_PER_WAVE = 500_000

CURVE_COLUMNS = ("k", "customers", "inertia", "silhouette")
_SWEEP_SCHEMA = (
    "k int, customers bigint, inertia double, silhouette double, "
    "sizes array<bigint>, means array<array<double>>"
)


def compute_cluster_inertia(
    points: DataFrame, coordinates: Sequence[str], cluster: str
) -> DataFrame:
    """Compute each cluster's size, centroid and inertia (sum of squares), plus total inertia."""
    cluster_stats = pin(
        points.groupBy(cluster).agg(
            count("*").alias("customers"),
            *(avg(name).alias(name) for name in coordinates),
            (count("*") * sum(map(var_pop, coordinates))).alias("inertia"),
        )
    )
    return cluster_stats.withColumn(
        "total_inertia", cluster_stats.agg(F.sum("inertia")).scalar()
    )


def cluster_silhouette(
    points: DataFrame,
    coordinates: Sequence[str],
    cluster: str,
    by: Sequence[str] = (),
    tolerance: float = SILHOUETTE_TOLERANCE,
    per_cluster: bool = True,
) -> DataFrame:
    """Compute each cluster's ``customers``, mean Euclidean ``silhouette`` and ``error_bound``.

    The exact value requires all pairwise distances. Instead, each point is compared with a grid
    summary of each cluster, which gives lower and upper bounds on its silhouette in linear time.
    The error bound is guaranteed, and is within ``tolerance`` for each cluster or, if
    ``per_cluster`` is false, for the overall mean. A clustering's grid is refined until the
    tolerance is met, down to one cell per point if necessary.

    The ``by`` columns identify a small number of independent clusterings. A clustering with a
    single cluster has a null silhouette.
    """
    if tolerance < 1e-9:
        raise ValueError("The tolerance must leave room for rounding.")
    points = spread(points.select(*by, cluster, *coordinates))
    budget = FIRST_CELLS
    converged = []
    while True:
        result = _bracket_silhouette(points, coordinates, [*by, cluster], budget)
        estimates = result if per_cluster else overall_silhouette(result, by)
        unconverged = (
            estimates.where(col("error_bound") > tolerance).select(*by).distinct()
        )
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged, result)
        if by:
            converged.append(join_lookup(result, unconverged, by, "anti"))
            points = join_lookup(points, unconverged, by, "semi")
        budget *= REFINEMENT


def overall_silhouette(per_cluster: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate per-cluster silhouettes into a size-weighted mean for each clustering."""
    customers = col("customers")
    return per_cluster.groupBy(*by).agg(
        sum_or_zero(customers).alias("customers"),
        *(
            ratio(F.sum(col(name) * customers), F.sum(customers)).alias(name)
            for name in ("silhouette", "error_bound")
        ),
    )


def k_sweep(
    points: DataFrame,
    features: Sequence[str],
    ks: Sequence[int] = K_RANGE,
    starts: int = kmeans.STARTS,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Compute inertia and silhouette of the best K-Means fit on standardized features, per k.

    Values of k greater than or equal to the number of distinct points are skipped.
    """
    return sweep_clusterings(points, features, ks, starts, seed).select(*CURVE_COLUMNS)


def sweep_clusterings(
    points: DataFrame,
    features: Sequence[str],
    ks: Sequence[int] = K_RANGE,
    starts: int = kmeans.STARTS,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Compute the ``k_sweep`` metrics plus the cluster ``sizes`` and unscaled ``means``, per k."""
    inputs = points.select(*features)
    schema = StructType.fromDDL(_SWEEP_SCHEMA)
    points, scaling, distinct_count = run_concurrently(
        inputs.sparkSession,
        [
            partial(spread, inputs),
            partial(Scaling.fit, inputs, features),
            inputs.distinct().count,
        ],
    )
    ks = sorted({k for k in ks if k < distinct_count})
    if not ks:
        return create_local_df(points.sparkSession, [], schema)

    models = kmeans.fit_kmeans(points, features, ks, starts=starts, seed=seed)
    clustered = kmeans.assign(points, models.select("k", "scales", "centres"), features)
    standardized = scaling.apply(clustered)
    silhouettes = cluster_silhouette(
        standardized, features, "cluster", ["k"], per_cluster=False
    )
    return models.join(overall_silhouette(silhouettes, ["k"]), "k").select(
        *schema.names
    )


def _bracket_silhouette(
    points: DataFrame, coordinates: Sequence[str], keys: Sequence[str], budget: int
) -> DataFrame:
    """Estimate each cluster's silhouette and error bound at one grid resolution.

    The last of ``keys`` identifies the cluster; the others identify the clustering. Grid cells
    are broadcast in chunks (waves) of bounded size, and distance sums are accumulated per point.
    """
    spark = points.sparkSession
    cells = materialize(aggregate_to_grid(points, coordinates, keys, budget))
    cluster_stats = cells.groupBy(*keys).agg(F.sum("weight"), count("*")).collect()
    clusterings, id_rows = {}, []
    for *clustering, cluster, size, _ in cluster_stats:
        clustering_id, sizes = clusterings.setdefault(
            tuple(clustering), (len(clusterings), [])
        )
        id_rows.append((*clustering, cluster, clustering_id, len(sizes)))
        sizes.append(size)
    sizes = [np.array(sizes) for _, sizes in clusterings.values()]
    schema = (
        StructType(list(points.select(*keys).schema))
        .add("_clustering", IntegerType())
        .add("_cluster", IntegerType())
    )
    id_lookup = create_local_df(spark, id_rows, schema)
    id_columns = ["_clustering", "_cluster"]
    summary = concat(array("weight", "variance"), "centroid").alias("summary")
    cells = join_lookup(cells, id_lookup, keys).select(*id_columns, summary)
    position = array(*coordinates).cast("array<double>").alias("position")
    initial_sums = array_repeat(lit(0.0), 2 * max(map(len, sizes), default=0)).alias(
        "sums"
    )
    point_sums = join_lookup(points, id_lookup, keys).select(
        *id_columns, position, initial_sums
    )

    wave_count = max(
        1, math.ceil(sum(row[-1] for row in cluster_stats) / CELLS_PER_WAVE)
    )
    for wave in range(wave_count):
        wave_cells = cells.where(
            pmod(xxhash64(*cells.columns), lit(wave_count)) == wave
        )
        broadcast_cells = spark.sparkContext.broadcast(wave_cells.toArrow())
        point_sums = point_sums.mapInArrow(
            partial(_accumulate_distance_sums, broadcast_cells),
            point_sums.schema.toNullable(),
        )
        if wave < wave_count - 1:
            point_sums = materialize(point_sums)
            broadcast_cells.destroy()

    lower, upper = avg("lower"), avg("upper")
    bounds_schema = "_clustering int, _cluster int, lower double, upper double"
    silhouettes = (
        point_sums.mapInArrow(partial(_compute_silhouette_bounds, sizes), bounds_schema)
        .groupBy(*id_columns)
        .agg(
            count("*").alias("customers"),
            ((lower + upper) / 2).alias("silhouette"),
            ((upper - lower) / 2).alias("error_bound"),
        )
    )
    result = pin(broadcast(id_lookup).join(silhouettes, id_columns).drop(*id_columns))
    broadcast_cells.destroy()
    return result


def _accumulate_distance_sums(
    wave: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells = wave.value
    cluster_ids = cells.select(["_clustering", "_cluster"]).to_pandas()
    rows_by_cluster = cluster_ids.groupby(list(cluster_ids)).indices
    summaries = {
        key: as_matrix(cells["summary"].take(i)) for key, i in rows_by_cluster.items()
    }
    for batch in batches:
        positions = as_matrix(batch["position"])
        sums = as_matrix(batch["sums"]).reshape(len(batch), -1, 2)
        for (clustering_id, cluster_id), summary in summaries.items():
            mask = batch["_clustering"].to_numpy() == clustering_id
            sums[mask, cluster_id] += distance_sums(positions[mask], summary)
        updated_sums = pa.ListArray.from_arrays(batch["sums"].offsets, sums.ravel())
        yield batch.drop_columns("sums").append_column("sums", updated_sums)


def _compute_silhouette_bounds(
    sizes: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = as_matrix(batch["sums"]).reshape(len(batch), -1, 2)
        clustering_ids = batch["_clustering"].to_numpy()
        labels = batch["_cluster"].to_numpy()
        bounds = np.full((2, len(batch)), np.nan)
        for clustering_id in np.unique(clustering_ids):
            mask = clustering_ids == clustering_id
            k = len(sizes[clustering_id])
            if k > 1:
                bounds[:, mask] = silhouette_bounds(
                    sums[mask, :k], labels[mask], sizes[clustering_id]
                )
        columns = [
            clustering_ids,
            labels,
            *(pa.array(bound, from_pandas=True) for bound in bounds),
        ]
        yield pa.record_batch(columns, ["_clustering", "_cluster", "lower", "upper"])
