"""Single-machine reference implementations used to validate the distributed operators."""

import csv
import io
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np


def pairwise_distances(points) -> np.ndarray:
    points = np.asarray(points, float)
    return (points - points.mean(0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(0), 1
    )


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def fit_lloyd_kmeans(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's K-Means to convergence and return the cluster assignments and centroids."""
    assignment = None
    while True:
        previous, assignment = assignment, distances(points, centres).argmin(1)
        if np.array_equal(previous, assignment):
            return assignment, centres
        clusters = [points[assignment == i] for i in range(len(centres))]
        centres = np.array(
            [m.mean(0) if len(m) else c for m, c in zip(clusters, centres)]
        )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == c].var(0).sum() * (labels == c).sum() for c in set(labels)
    )


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten k-means++ initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centres = points[rng.choice(len(points), 1)]
        while len(centres) < k:
            cost = distances(points, centres).min(1) ** 2
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=cost / cost.sum())]]
            )
        inertias.append(inertia(points, fit_lloyd_kmeans(points, centres)[0]))
    return min(inertias)


def nearest_centroid_agreement(points: np.ndarray, labels: np.ndarray) -> float:
    cluster_ids = np.unique(labels)
    centroids = np.array(
        [points[labels == cluster_id].mean(0) for cluster_id in cluster_ids]
    )
    return (cluster_ids[distances(points, centroids).argmin(1)] == labels).mean()


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    masks = {label: labels == label for label in set(labels)}
    scores = np.zeros(len(points))
    for i, (point, own_label) in enumerate(zip(points, labels)):
        dists = np.linalg.norm(points - point, axis=1)
        if masks[own_label].sum() > 1:
            a = dists[masks[own_label]].sum() / (masks[own_label].sum() - 1)
            b = min(
                dists[mask].mean()
                for label, mask in masks.items()
                if label != own_label
            )
            scores[i] = (b - a) / max(a, b) if a or b else 0
    return scores


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def logistic_loss(design: np.ndarray, labels: np.ndarray, terms: np.ndarray) -> float:
    """Return the class-balanced log loss with an L2 penalty; ``terms[0]`` is the intercept."""
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    margins = (2 * labels - 1) * (design @ terms)
    return weights @ np.logaddexp(0, -margins) + terms[1:] @ terms[1:] / 2


def fit_logistic(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize ``logistic_loss`` by Newton's method."""
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    terms = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ terms))
        gradient = design.T @ (weights * (probs - labels)) + penalty @ terms
        hessian = (design.T * weights * probs * (1 - probs)) @ design + penalty
        terms -= np.linalg.solve(hessian, gradient)
    return terms


def parse_export(content: str | None) -> list[tuple]:
    """Parse an export with Python's CSV reader into eight values and a malformed flag per row."""
    text = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(text) if record] or [[]]
    aliases = {
        "InvoiceNo": "Invoice",
        "UnitPrice": "Price",
        "CustomerID": "Customer ID",
    }
    columns = [aliases.get(name, name) for name in header]
    if {"Invoice", "Quantity", "InvoiceDate", "Price", "Customer ID"} - set(columns):
        return []
    return [_parse_record(columns, record) for record in records]


def _parse_record(columns: list[str], record: list[str]) -> tuple:
    converters = {
        "Invoice": str,
        "StockCode": str,
        "Description": str,
        "Quantity": _parse_integer,
        "InvoiceDate": _parse_timestamp,
        "Price": lambda text: _parse_decimal(text).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        ),
        "Customer ID": lambda text: int(_parse_decimal(text)),
        "Country": str,
    }
    null_values = {"", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"}
    try:
        fields = dict(zip(columns[: len(record)], record, strict=True))
        non_null = {
            name: text for name, text in fields.items() if text not in null_values
        }
        values = [
            parse(non_null[n]) if n in non_null else None
            for n, parse in converters.items()
        ]
        return (*values, False)
    except ValueError:
        return (None,) * 8 + (True,)


def _parse_decimal(text: str) -> Decimal:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        raise ValueError(text)
    return Decimal(text)


def _parse_integer(text: str) -> int:
    if _parse_decimal(text) % 1:
        raise ValueError(text)
    return int(_parse_decimal(text))


def _parse_timestamp(text: str) -> datetime:
    return datetime.strptime(
        text, "%m/%d/%Y %H:%M" if "/" in text else "%Y-%m-%d %H:%M:%S"
    )
