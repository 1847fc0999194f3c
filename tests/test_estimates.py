"""Test that approximate results stay within their documented error bounds."""

import math
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, make_line, run_duckdb_query, table
from tillwise.execution import create_local_df, materialize
from tillwise.operators import estimates, evaluation
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.rfm import MEASURE_SCORES, MEASURES
from tillwise.plans import (
    metrics,
    metrics_sql,
    reports,
    scores,
    transactions,
    transactions_sql,
)


def test_approx_rfm_scores_are_within_one_percent_rank_error(spark, medium_data):
    customers_pdf = scores.approx_rfm_scores(spark, medium_data).toPandas()
    count = len(customers_pdf)
    rank_tolerance = math.ceil(len(customers_pdf) / 100)

    def rank_to_score(rank: float) -> int:
        return min(5, max(1, math.ceil(5 * (rank - 1) / (count - 1))))

    for measure in MEASURES:
        sort_key = (
            customers_pdf[measure] if measure == "recency" else -customers_pdf[measure]
        )
        min_rank = sort_key.rank(method="min")
        max_rank = sort_key.rank(method="max")
        score = customers_pdf[f"{measure}_score"]
        assert score.between(
            (min_rank - rank_tolerance).map(rank_to_score),
            (max_rank + rank_tolerance).map(rank_to_score),
        ).all()
        assert score.groupby(min_rank).nunique().max() == 1
    assert (
        customers_pdf.rfm_score == customers_pdf[list(MEASURE_SCORES)].sum(axis=1)
    ).all()


@pytest.mark.parametrize(
    "expected", [[], [1], [1, 5], [1, 2, 4, 5], [1, 1, 2, 3, 4, 5, 5]]
)
def test_approx_rfm_scores_are_exact_for_small_inputs(spark, expected):
    rows = [(i, 9 - i, Decimal(9 - i)) for i in range(len(expected))]
    measures_df = create_local_df(
        spark, rows, "recency long, frequency long, monetary decimal(38,4)"
    )
    scores_df = estimates.approx_rfm_scores(measures_df).select(
        "recency", *MEASURE_SCORES
    )
    assert_rows_equal(
        scores_df, [(i, score, score, score) for i, score in enumerate(expected)]
    )


def test_approx_quartiles_are_within_one_percent_rank_error(spark, medium_data):
    profiles_pdf = run_duckdb_query(medium_data, "FROM customer_profiles").df()
    quartile_rows = reports.approx_segment_quartiles(spark, medium_data).collect()

    assert len(quartile_rows) == len(MEASURES) * profiles_pdf.segment_label.nunique()
    for row in quartile_rows:
        values = profiles_pdf[row.measure][
            profiles_pdf.segment_label == row.segment_label
        ]
        size = len(values)
        assert (row.customers, row.min_value, row.max_value) == (
            size,
            values.min(),
            values.max(),
        )
        for quantile, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert (values < estimate).sum() <= (quantile + 0.01) * size + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * size - 1


def test_approx_distinct_counts_are_within_five_percent(spark, medium_data):
    estimated = transactions.approx_distinct_profile(spark, medium_data).collect()
    exact = run_duckdb_query(
        medium_data, transactions_sql.EXACT_DISTINCT_PROFILE
    ).fetchall()

    assert_rows_equal([row[:4] for row in estimated], [row[:4] for row in exact])
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact)):
        assert estimated_row[4:] == pytest.approx(exact_row[4:], rel=0.05)


def test_windows_span_calendar_months_and_count_empty_strings_but_not_nulls(spark):
    rows = [
        make_line(time="2024-01-31 23:59", invoice="", code=None),
        make_line(time="2024-03-01 00:00", invoice="", code=None),
        make_line(time="2024-04-01 00:00", invoice=None),
        make_line(time=None),
    ]
    lines_df = clean_lines(table(spark, "invoice_lines", rows))
    profile_df = estimates.approx_distinct_profile(lines_df, windows=[3])
    counts_df = profile_df.selectExpr(
        "month(month_start)", "clean_lines", "orders", "products"
    )
    assert_rows_equal(counts_df, [(1, 1, 1, 0), (3, 2, 1, 0), (4, 2, 1, 1)])


def test_approx_model_metrics_are_within_tolerance_for_stored_scores(
    spark, medium_data
):
    exact = run_duckdb_query(medium_data, metrics_sql.MODEL_RANKING_METRICS).fetchall()
    assert_rows_equal(
        metrics.approx_model_metrics(spark, medium_data), exact, tolerance=0.005
    )


def test_approx_ranking_metrics_handle_narrow_score_ranges_ties_and_class_imbalance(
    spark,
):
    models_expr = """stack(5,
        'crowded', int(y < x), 0.5 + x * 1e-9,
        'tied', int(y < x), if(x < 0.9, round(x * 2) / 4, x),
        'rare', int(y < pow(x, 400)), x,
        'inverted', int(y > x), x,
        'no churn', 0, x
    ) AS (model, label, probability)"""
    random_df = spark.range(60_000).selectExpr("rand(1) AS x", "rand(2) AS y")
    predictions_df = materialize(random_df.selectExpr(models_expr))

    exact = evaluation.compute_ranking_metrics(predictions_df).collect()
    assert_rows_equal(
        estimates.approx_ranking_metrics(predictions_df), exact, tolerance=0.001
    )
