"""Lloyd's algorithm for many K-Means models at once.

A model is a row with ``scales`` (the divisor for each feature's differences) and ``centres``
(in the original feature units); its other columns identify it. One pass over the points
advances every model by one iteration: each task computes partial sums by nearest centre, and
only those sums are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructType

from tillwise.execution import (
    cached,
    iter_model_batches,
    join_lookup,
    create_local_df,
    materialize,
)
from tillwise.functions.geometry import cluster_sums

MAX_ITERATIONS = 300

_RESULT_COLUMNS = (
    "centres array<array<double>>, sizes array<bigint>, "
    "means array<array<double>>, inertias array<double>"
)

# Per-centre statistics that precede the coordinate sums in the output of ``cluster_sums``.
_COUNTERS = ("members", "newcomers", "squared_distances")


def run_lloyd(
    points: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Iterate each model on its group's points until assignments converge or ``max_iterations``.

    Returns the models with the ``centres`` used for the final assignment and, in the same order,
    the cluster ``sizes``, ``means`` and ``inertias`` about those means. Ties go to the first
    centre, and an empty cluster keeps its previous centre.
    """
    if max_iterations < 1:
        raise ValueError("K-Means needs at least one iteration.")
    spark = points.sparkSession
    schema = StructType(
        [*models.drop("centres").schema, *StructType.fromDDL(_RESULT_COLUMNS)]
    )
    fitted_models = create_local_df(spark, [], schema)
    for batch_index, batch in enumerate(iter_model_batches(models)):
        states = [_ModelState(model, by) for model in batch]
        _iterate_until_converged(points, states, features, by, max_iterations)
        results = create_local_df(spark, (state.result() for state in states), schema)
        fitted_models = (
            materialize(fitted_models.union(results)) if batch_index else results
        )
    return fitted_models


class _ModelState:
    """The state of one model between iterations."""

    def __init__(self, model: Row, by: Sequence[str]):
        self._identity = [
            value for name, value in model.asDict().items() if name != "centres"
        ]
        self.group = tuple(model[key] for key in by)
        self.scales = np.array(model.scales)
        self.means = np.array(model.centres)
        self.centres = self.sizes = self.inertias = None
        self.settled = False

    def advance(self, sums: np.ndarray) -> None:
        """Update the state from ``cluster_sums`` of all points, assigned to the current means."""
        counters, coordinate_sums = np.hsplit(sums, [len(_COUNTERS)])
        sizes, reassigned_counts, squared_distances = counters.T
        self.settled = not reassigned_counts.any()
        self.centres, self.sizes = self.means, sizes
        divisor = sizes[:, None]
        self.means = np.divide(
            coordinate_sums, divisor, out=self.centres.copy(), where=divisor > 0
        )
        squared_shifts = (((self.means - self.centres) / self.scales) ** 2).sum(axis=1)
        self.inertias = np.maximum(squared_distances - sizes * squared_shifts, 0)

    def result(self) -> tuple:
        """Return the model's input columns except ``centres``, followed by the result columns."""
        arrays = (self.centres, self.sizes.astype(int), self.means, self.inertias)
        return (*self._identity, *(array.tolist() for array in arrays))


def _iterate_until_converged(
    points: DataFrame,
    states: Sequence[_ModelState],
    features: Sequence[str],
    by: Sequence[str],
    max_iterations: int,
) -> None:
    group_ids = {group: i for i, group in enumerate({state.group for state in states})}
    with cached(_index_groups(points, features, by, group_ids)) as indexed_points:
        for _ in range(max_iterations):
            unconverged = [state for state in states if not state.settled]
            if not unconverged:
                return
            for state, sums in zip(
                unconverged,
                _compute_cluster_sums(indexed_points, unconverged, group_ids),
            ):
                state.advance(sums)


def _index_groups(
    points: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    group_ids: Mapping[tuple, int],
) -> DataFrame:
    """Return the ``_group`` ID and the features as doubles for each point in the given groups."""
    coordinates = [col(name).cast("double") for name in features]
    if not by:
        return points.select(lit(0).alias("_group"), *coordinates)
    schema = StructType([*points.select(*by).schema]).add("_group", IntegerType())
    groups = create_local_df(
        points.sparkSession, [(*key, i) for key, i in group_ids.items()], schema
    )
    indexed_points = join_lookup(points, groups, by).select("_group", *coordinates)
    return indexed_points.sortWithinPartitions("_group")


def _compute_cluster_sums(
    indexed_points: DataFrame,
    states: Sequence[_ModelState],
    group_ids: Mapping[tuple, int],
) -> list[np.ndarray]:
    """Compute every model's ``cluster_sums`` in one pass, with one slot per model and centre."""
    end_offsets = np.cumsum([len(state.means) for state in states])
    columns = [*_COUNTERS, *(f"coordinate_{i}" for i in range(len(states[0].scales)))]
    shape = (end_offsets[-1], len(columns))
    models_by_group = defaultdict(list)
    for state, end in zip(states, end_offsets):
        slots = slice(end - len(state.means), end)
        models_by_group[group_ids[state.group]].append(
            (slots, state.means, state.centres, state.scales)
        )

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(shape)
        for batch in batches:
            for group_id, rows in batch.set_index("_group").groupby("_group"):
                points = np.asfortranarray(rows)
                for slots, centres, prev_centres, scales in models_by_group.get(
                    group_id, ()
                ):
                    sums[slots] += cluster_sums(points, centres, prev_centres, scales)
        partial_sums = pd.DataFrame(sums, columns=columns).reset_index(names="slot")
        yield partial_sums[partial_sums.members > 0]

    schema = ", ".join(["slot long", *(f"{name} double" for name in columns)])
    aggregated = (
        indexed_points.mapInPandas(sum_partition, schema).groupBy("slot").sum(*columns)
    )
    totals = np.zeros(shape)
    for slot, *sums in aggregated.collect():
        totals[slot] = sums
    return np.split(totals, end_offsets[:-1])
