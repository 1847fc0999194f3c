"""Minimum covariance determinant (MCD) estimation for any number of groups, without sampling.

The estimate is the mean and covariance of a group's most concentrated subset. Each concentration
step (C-step) refits on the rows closest to the current estimate, which cannot increase the
determinant. To avoid sorting a group, a step aggregates its rows into narrow distance bins
(shells), selects bins in order of increasing distance, and gives the last one a fractional weight.

Every covariance is regularized by adding the identity matrix. Scale vectors so that one unit is
the smallest meaningful spread. Features that are constant within a group are handled safely.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, least, lit, log, struct

from tillwise.execution import broadcast_if_small
from tillwise.llm.arrays import as_list_array
from tillwise.llm.groups import checkpoint_and_free_shuffles

# Each distance bin's outer radius is 1.6% larger than its inner radius.
SHELLS_PER_LOG_UNIT = 32

# An initialization has converged once a step reduces its log-determinant by less than this.
TOLERANCE = 0.01

_ESTIMATE_SCHEMA = "model string, start int, log_det double, centre array<double>, whitening array<double>"


def fit_mcd(
    vectors_df: DataFrame, feature_cols: Sequence[str], support_fraction: float
) -> DataFrame:
    """Return one row per ``model`` in ``vectors_df``, with its ``centre`` and ``whitening`` matrix.

    ``support_fraction`` is the fraction of rows used for each estimate; the rest may be outliers.
    Each group is fitted from two initializations: its empirical covariance, and a spherical
    covariance around its mean. The result with the lower determinant is returned.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("The support must be at least 0.5 and below 1.")
    n_dims = len(feature_cols)
    products = [
        f"{a} * {b}" for a, b in combinations_with_replacement(["1D", *feature_cols], 2)
    ]
    moments = [expr(f"sum({product}) AS m{i}") for i, product in enumerate(products)]
    # Correct for the variance lost by truncating a normal distribution to its central region.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )

    initial_df = (
        vectors_df.groupBy("model")
        .agg(*moments)
        .select(
            "*", explode(lit([0, 1])).alias("start"), lit(math.inf).alias("previous")
        )
    )
    active_df = _estimate_from_moments(initial_df, n_dims, 1.0, is_start=True)
    converged_dfs = []
    while True:
        distance_bin = floor(
            log(squared_mahalanobis_distance(feature_cols) + 0.01) * SHELLS_PER_LOG_UNIT
        )
        bins_df = (
            vectors_df.join(broadcast_if_small(active_df), "model")
            .groupBy(
                "model",
                "start",
                col("log_det").alias("previous"),
                distance_bin.alias("shell"),
            )
            .agg(*moments)
        )
        updated_df = _estimate_from_moments(
            _sum_support_moments(bins_df, len(products), support_fraction),
            n_dims,
            consistency_factor,
        )
        converged_dfs.append(updated_df.filter("NOT improved"))
        active_df = updated_df.filter("improved")
        if active_df.isEmpty():
            break
    best = F.min(struct("log_det", "start", "centre", "whitening")).alias("best")
    estimates_df = reduce(lambda a, b: a.unionByName(b), converged_dfs)
    return checkpoint_and_free_shuffles(
        estimates_df.groupBy("model").agg(best).select("model", "best.*").drop("start")
    )


def squared_mahalanobis_distance(feature_cols: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance for rows already joined to their estimate."""
    n_dims = len(feature_cols)
    deviations = [f"({name} - centre[{j}])" for j, name in enumerate(feature_cols)]
    whitened = [
        " + ".join(
            f"whitening[{i * n_dims + j}] * {deviations[j]}" for j in range(i + 1)
        )
        for i in range(n_dims)
    ]
    return expr(" + ".join(f"pow({term}, 2)" for term in whitened))


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF: the Gaussian mass within a squared Mahalanobis distance."""
    shape, half = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1)
        for k in range(1000)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance enclosing ``probability`` of a Gaussian's mass."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _sum_support_moments(
    bins_df: DataFrame, n_moments: int, support_fraction: float
) -> DataFrame:
    window = Window.partitionBy("model", "start")
    preceding_count = F.sum("m0").over(window.orderBy("shell")) - col("m0")
    bin_weight = least(
        (support_fraction * F.sum("m0").over(window) - preceding_count) / col("m0"),
        lit(1.0),
    )
    return (
        bins_df.withColumn("share", bin_weight)
        .filter("share > 0")
        .groupBy("model", "start", "previous")
        .agg(*(expr(f"sum(share * m{i}) AS m{i}") for i in range(n_moments)))
    )


def _estimate_from_moments(
    moments_df: DataFrame, n_dims: int, scale: float, is_start: bool = False
) -> DataFrame:
    """Compute estimates from moment sums and flag those that ``improved`` on the previous step."""

    def estimate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((len(batch), n_dims + 1, n_dims + 1))
            for k, (i, j) in enumerate(zip(*np.triu_indices(n_dims + 1))):
                sums[:, i, j] = sums[:, j, i] = batch[f"m{k}"].to_numpy()
            means = sums / sums[:, :1, :1]
            centre = means[:, 0, 1:]
            covariance = means[:, 1:, 1:] - centre[:, :, None] * centre[:, None, :]
            if is_start:
                covariance[batch["start"].to_numpy() == 1] = 0
            scatter = scale * covariance + np.eye(n_dims)
            prev_log_det = batch["previous"].to_numpy()
            log_det = prev_log_det if is_start else np.linalg.slogdet(scatter).logabsdet
            whitening = np.linalg.inv(np.linalg.cholesky(scatter))
            row_offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "model": batch["model"],
                    "start": batch["start"],
                    "log_det": log_det,
                    "centre": as_list_array(centre.ravel(), row_offsets * n_dims),
                    "whitening": as_list_array(
                        whitening.ravel(), row_offsets * n_dims * n_dims
                    ),
                    "improved": log_det < prev_log_det - TOLERANCE,
                }
            )

    # Estimates are cheap to compute, so one Python task per core is enough.
    n_cores = moments_df.sparkSession.sparkContext.defaultParallelism
    return checkpoint_and_free_shuffles(
        moments_df.coalesce(n_cores).mapInArrow(
            estimate_batches, f"{_ESTIMATE_SCHEMA}, improved boolean"
        )
    )
