import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tillwise.execution import create_local_df
from tillwise.functions import parsing
from tillwise.functions.dates import elapsed_days, is_weekend
from tillwise.functions.numbers import money_ratio, rounded_quotient
from tillwise.functions.probabilities import exceeds, histogram_bin, steps_exceeded
from tillwise.operators.rfm import quintile_score


def evaluate(spark, column_fn, column_types: list[str], rows) -> list:
    column_names = [f"argument_{i}" for i in range(len(column_types))]
    schema = ", ".join(map(" ".join, zip(column_names, column_types)))
    result_df = create_local_df(spark, rows, schema).select(
        column_fn(*map(col, column_names))
    )
    return [value for (value,) in result_df.collect()]


def test_elapsed_days_counts_24_hour_periods_across_daylight_saving(spark):
    intervals = [
        (datetime(2024, 3, 9, 12), datetime(2024, 3, 10, 12)),
        (datetime(2024, 11, 2, 12), datetime(2024, 11, 3, 11, 30)),
        (datetime(2024, 6, 28, 18), datetime(2024, 6, 30, 12)),
        (datetime(2024, 7, 1, 6), datetime(2024, 7, 1)),
    ]
    assert evaluate(spark, elapsed_days, ["timestamp_ntz"] * 2, intervals) == [
        1,
        0,
        1,
        -1,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    spans=st.lists(
        st.tuples(*[st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1))] * 2)
    )
)
def test_elapsed_days_matches_python_timedelta(spark, spans):
    expected = [(end - start).days for start, end in spans]
    assert evaluate(spark, elapsed_days, ["timestamp_ntz"] * 2, spans) == expected


def test_weekend_is_saturday_and_sunday(spark):
    friday_to_monday = [(datetime(2024, 6, day, 23, 59),) for day in range(7, 11)]
    flags = evaluate(spark, is_weekend, ["timestamp_ntz"], friday_to_monday)
    assert flags == [False, True, True, False]


def test_rounded_quotient_is_exact_at_and_near_ties(spark):
    cases = [(Decimal(n) / 100, d) for n in range(-60, 60, 5) for d in (1, 2, 3)]
    cases += [(Decimal(10**12 // 4) + Decimal("0.0001"), 10**12)]
    expected = [float(round(Fraction(n) / d, 1)) for n, d in cases]

    def divide_and_round(numerator, denominator):
        return rounded_quotient(numerator, denominator, 1)

    assert (
        evaluate(spark, divide_and_round, ["decimal(38,4)", "long"], cases) == expected
    )


def test_money_ratio_returns_same_double_for_equal_ratios(spark):
    cases = [(Decimal("1.45") * count, count) for count in range(1, 200)]
    assert set(evaluate(spark, money_ratio, ["decimal(38,4)", "long"], cases)) == {1.45}


@pytest.mark.parametrize(
    "scores", [[1], [1, 5], [1, 3, 5], [1, 1, 2, 3, 4, 5, 5], [1, 1, 2, 3, 3, 4, 5, 5]]
)
def test_quintile_score_uses_interpolated_bin_edges(spark, scores):
    ranks = [(rank + 1, len(scores)) for rank in range(len(scores))]
    assert evaluate(spark, quintile_score, ["long", "long"], ranks) == scores


def test_steps_exceeded_is_exact_at_threshold_boundaries(spark):
    thresholds = [step / 20 for step in range(21)]
    values = [math.nextafter(t, toward) for t in thresholds for toward in (-1, t, 2)]
    values += [-math.inf, -3.0, 7.0, math.inf, math.nan]
    expected = [sum(value > t for t in thresholds) for value in values]
    assert evaluate(spark, steps_exceeded, ["double"], zip([*values, None])) == [
        *expected,
        0,
    ]


def test_exceeds_is_false_for_null_nan_and_exact_threshold(spark):
    values = zip([None, math.nan, 0.5, 0.51])
    assert evaluate(spark, exceeds, ["double"], values) == [False, False, False, True]


def test_probability_of_one_falls_in_last_bin(spark):
    bins = evaluate(
        spark, lambda p: histogram_bin(p, 30), ["double"], zip([0.0, 0.5, 1.0])
    )
    assert bins == [0, 15, 29]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_whole_number,
            {"7": 7, "+7.00": 7, "-007": -7, ".0": 0, str(2**63 - 1): 2**63 - 1},
            ["1.5", " 7", "7\n", "1e3", "7L", "-", ".", "٧", str(2**63)],
        ),
        (
            parsing.parse_identifier,
            {
                "13085.0": 13085,
                "9.99": 9,
                "-0.5": 0,
                "9007199254740993.0": 9007199254740993,
            },
            ["guest", "1,0", "9" * 45],
        ),
        (
            parsing.parse_price,
            {
                "0.00005": Decimal("0.0001"),
                "-2.": Decimal(-2),
                "0.00004" + "9" * 45: Decimal(0),
            },
            ["free", "1e2", "Infinity", "1" + "0" * 14],
        ),
        (
            parsing.parse_time,
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "3/6/2025 8:26": datetime(2025, 3, 6, 8, 26),
                "02/29/2024 00:05": datetime(2024, 2, 29, 0, 5),
            },
            [
                "2025-02-29 10:00:00",
                "2025-01-01 24:00:00",
                "2025-01-01 10:00:60",
                "0000-01-01 00:00:00",
                "2025-01-01",
                "13/1/2025 8:26",
                "3/6/25 8:26",
                "now",
            ],
        ),
        (
            lambda text: parsing.parse_time(text, "dd.MM.yyyy HH:mm"),
            {"10.03.2024 02:30": datetime(2024, 3, 10, 2, 30)},
            ["2024-03-10 02:30:00", "31.02.2024 10:00", "1.3.2024 2:30"],
        ),
    ],
)
def test_parsers_are_strict_and_never_raise(spark, parse, readable, unreadable):
    inputs = [*readable, *unreadable]
    parsed = dict(zip(inputs, evaluate(spark, parse, ["string"], zip(inputs))))
    assert parsed == {**readable, **dict.fromkeys(unreadable)}
