"""Synthetic input tables with many ties, boundary values, duplicates and nulls."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tillwise.operators.features import FEATURES

LAST_SALE = datetime(2025, 3, 31)
TICK = timedelta(microseconds=1)
LABELS = [
    "Champions",
    "At Risk",
    "Dormant",
    "dormant",
    "Dormant ",
    "",
    "*",
    "a/b=c",
    None,
]
COUNTRIES = ["UK", "UK", "UK", "uk", "Île", "Zed", "", "*", "=UK", None]
PROBABILITIES = [
    0.0,
    0.05,
    0.15,
    0.1 + 0.2,
    0.35,
    0.5,
    0.7,
    1.0,
    -1.0,
    1.5,
    float("nan"),
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for each input table except the CSV archive."""
    rng = random.Random(seed)
    return {
        "invoice_lines": _add_duplicates(
            rng, [_random_line(rng, 60, 0) for _ in range(700)]
        ),
        "invoice_feed": _add_duplicates(
            rng, [_random_message(rng, message_id) for message_id in range(200)]
        ),
        "customer_profiles": [
            _random_profile(rng, customer_id) for customer_id in range(-5, 200)
        ],
        "model_scores": _add_duplicates(rng, _random_scores(rng)),
        "saved_filters": [_random_view(rng, view_id) for view_id in range(25)],
        "segment_centres": [
            ("one", 9, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0),
            ("twins", -4, 50.0, 2.0, 20.0, 3.0, 1.0, 7.0),
            ("twins", 2, 50.0, 2.0, 20.0, 3.0, 1.0, 7.0),
            ("twins", 1, 130.0, 2.0, 20.0, 3.0, 1.0, 7.0),
            *(
                ("six", 10 * i, 60.0 * i, 5.0 - i, 10.0 * i, 90.0, 2.0, 1e9)
                for i in range(6)
            ),
        ],
        "churn_weights": [
            *(("full", name, 3.0, 50.0, rng.uniform(-1, 1)) for name in FEATURES),
            ("full", "intercept", 5.0, 2.0, -0.2),
            ("steep", "recency_days", 90.0, 0.001, 5.0),
            ("unknown", "Recency_Days", 0.0, 1.0, 1.0),
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_line(rng: random.Random, num_customers: int, offset_days: int) -> tuple:
    # These offsets fall on the churn, trend and backtest cutoffs and on month boundaries.
    days_ago = rng.choice([0, 30, 89, 90, 91, 121, 179, 180, 181, rng.randrange(500)])
    jitter = rng.choice([0, 0, -1, 1]) * TICK if days_ago else timedelta()
    timestamp = LAST_SALE + timedelta(offset_days - days_ago) + jitter
    price = rng.choice(
        ["0.0001", "0.005", "1.1", "1.1", "2.2", "2.2", "9.99", "0", "-1", None]
    )
    return (
        rng.choice([*"1234567", "C1", "C2", "c1", " C1", "", None]),
        rng.choice(["A", "A", "a", "A ", "B", "", None]),
        rng.choice(["Mug", 'Mug, 9"\nwide', None]),
        rng.choices([1, 2, 3, 7, 10**9, 0, -2, None], [20, 20, 10, 3, 1, 2, 2, 2])[0],
        None if rng.random() < 0.1 else timestamp,
        price and Decimal(price),
        rng.choices([rng.randrange(-2, num_customers), 2**62, None], [12, 6, 1])[0],
        rng.choice(COUNTRIES),
    )


def _random_message(rng: random.Random, message_id: int) -> tuple:
    offset_days = rng.choice([1, 40, 91])
    delay = rng.choice([timedelta(), timedelta(1), timedelta(1) + TICK])
    return (
        message_id,
        LAST_SALE + timedelta(offset_days) + delay,
        *_random_line(rng, 75, offset_days),
    )


def _random_profile(rng: random.Random, customer_id: int) -> tuple:
    spend = Decimal(
        rng.choice(["-3.7", "0", "0.05", "10", "10", "10.25", "50", "900.99"])
    )
    return (
        customer_id,
        rng.randrange(4),
        rng.randrange(3),
        spend,
        rng.choice(LABELS),
        rng.choice([*PROBABILITIES, float("inf")]),
        rng.choice(COUNTRIES),
        rng.choice([spend, None]),
    )


def _random_scores(rng: random.Random) -> list[tuple]:
    samplers = {
        "tied": lambda: (rng.choice([0, 1, 2, None]), rng.choice(PROBABILITIES)),
        "Tied": lambda: (rng.choice([0, 1]), 0.5),
        "distinct": lambda: (rng.choice([0, 0, 1]), rng.random()),
        "all active": lambda: (0, rng.random()),
        "all churned": lambda: (1, rng.random()),
        "failed": lambda: (1, None),
    }
    return [
        (model, i, *sample())
        for model, sample in samplers.items()
        for i in range(120, 220)
    ]


def _random_view(rng: random.Random, view_id: int) -> tuple:
    return (
        view_id,
        f"View {view_id}",
        rng.choice(
            [None, None, [], rng.choices(LABELS, k=6), rng.choices(LABELS, k=6)]
        ),
        rng.choice([None, rng.choices(COUNTRIES, k=6)]),
        rng.choice([None, None, Decimal(10), Decimal(60)]),
        rng.choice([None, None, Decimal(10), Decimal(50)]),
        rng.choice([None, 0.0, 0.3, 0.7, 1.0]),
    )
