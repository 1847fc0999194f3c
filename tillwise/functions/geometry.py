"""NumPy helpers that run inside tasks, on a batch of points or a bounded set of grid cells."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distances are computed in blocks of about this many, to stay within the processor's cache.
BLOCK_SIZE = 65_536


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists, with a row for each."""
    return np.array(pc.list_flatten(lists)).reshape(len(lists), -1)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The matrix of squared Euclidean distances, one row per point."""
    return sum(np.subtract.outer(x, y) ** 2 for x, y in zip(points.T, others.T))


def nearest_centres(
    points: np.ndarray, centres: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, the first of equals, and its squared scaled distance.

    Differences are scaled, not coordinates, so that a point midway between centres ties exactly.
    """
    squared = sum(
        (np.subtract.outer(c, x) / scale) ** 2
        for c, x, scale in zip(centres.T, points.T, scales)
    )
    return squared.argmin(axis=0), squared.min(axis=0)


def cluster_sums(
    points: np.ndarray,
    centres: np.ndarray,
    centres_before: np.ndarray | None,
    scales: np.ndarray,
) -> np.ndarray:
    """Per centre: members, those who came from elsewhere, squared distances, and coordinates."""
    nearest, squared = nearest_centres(points, centres, scales)
    before = (
        -1
        if centres_before is None
        else nearest_centres(points, centres_before, scales)[0]
    )
    terms = [None, nearest != before, squared, *points.T]
    return np.column_stack([np.bincount(nearest, term, len(centres)) for term in terms])


def init_centres(
    cells: np.ndarray,
    weights: np.ndarray,
    k: int,
    random: np.random.Generator,
    iterations: int,
) -> np.ndarray:
    """Up to ``k`` centres for weighted cells: greedy k-means++ picks, settled on the cells."""
    centres = cells[random.choice(len(cells), 1, p=weights / weights.sum())]
    cost = squared_distances(centres, cells)[0] * weights
    while len(centres) < k and cost.sum() > 0:
        candidates = cells[
            random.choice(len(cells), 2 + int(np.log(k)), p=cost / cost.sum())
        ]
        costs = np.minimum(cost, squared_distances(candidates, cells) * weights)
        best = costs.sum(axis=1).argmin()
        centres, cost = np.vstack([centres, candidates[best]]), costs[best]

    nearest = np.full(len(cells), -1)
    margins = np.zeros(len(cells))
    terms = [weights, *(weights * x for x in cells.T)]
    for _ in range(iterations):
        # A cell keeps its centre until the centres have moved by that centre's lead over the next.
        unsure = np.flatnonzero(margins <= 0)
        squared = squared_distances(centres, np.asfortranarray(cells[unsure]))
        chosen = squared.argmin(axis=0)
        least = squared.min(axis=0)
        if np.array_equal(chosen, nearest[unsure]):
            break
        squared[chosen, np.arange(len(unsure))] = np.inf
        nearest[unsure], margins[unsure] = chosen, np.sqrt(
            squared.min(axis=0)
        ) - np.sqrt(least)
        sums = np.column_stack(
            [np.bincount(nearest, term, len(centres)) for term in terms]
        )
        means = np.divide(
            sums[:, 1:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
        )
        shifts, centres = np.linalg.norm(means - centres, axis=1), means
        margins -= (shifts + shifts.max())[nearest]
    return centres


def distance_sums(points: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """For each point, lower and upper bounds on the sum of its distances to the cells' members.

    A cell is a row of weight, variance, then the centroid. By Jensen's inequality, the mean
    distance to its members lies between d and sqrt(d² + variance), where d is that to the centroid.
    """
    sums = np.empty((len(points), 2))
    weights = cells[:, 0].copy()
    variances = cells[:, 1].copy()
    centroids = np.asfortranarray(cells[:, 2:])
    step = BLOCK_SIZE // len(cells) + 1
    for start in range(0, len(points), step):
        block = slice(start, start + step)
        squared = squared_distances(points[block], centroids)
        sums[block, 0] = np.sqrt(squared) @ weights
        sums[block, 1] = np.sqrt(squared + variances) @ weights
    return sums


def silhouette_bounds(
    sums: np.ndarray, own: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds on points' silhouettes, from their ``distance_sums`` by cluster."""
    near, far = sums[:, :, 0], sums[:, :, 1]
    is_own = own[:, None] == np.arange(len(sizes))

    def silhouette(own_sums: np.ndarray, other_sums: np.ndarray) -> np.ndarray:
        within = own_sums[is_own] / np.maximum(sizes[own] - 1, 1)
        between = np.where(is_own, np.inf, other_sums / sizes).min(axis=1)
        larger = np.maximum(within, between)
        defined = (larger > 0) & (sizes[own] > 1)
        return np.divide(
            between - within, larger, out=np.zeros(len(own)), where=defined
        )

    return silhouette(far, near), silhouette(near, far)
