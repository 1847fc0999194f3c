"""Tests for the secondary outputs and logs of jobs, and how downstream jobs read those outputs."""

import logging
import shutil
from datetime import datetime

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, run_duckdb_query
from tillwise.operators.features import FEATURES
from tillwise.operators.rfm import MEASURES
from tillwise.plans import (
    analysis,
    examples,
    examples_sql,
    models,
    reports,
    scores,
    scores_sql,
    segmentation,
    transactions,
)
from tillwise.plans.common import cast_decimals_to_double
from tillwise.plans.transactions_sql import CLEAN_TRANSACTIONS
from tillwise.sources.tables import Table


def read_published_table(spark, output_dir, name: str):
    return Table(spark, str(output_dir / name)).read()


def compute_scaling_stats(pdf, columns) -> list[tuple]:
    return [(name, pdf[name].mean(), pdf[name].std(ddof=0)) for name in columns]


def test_cleaning_is_idempotent_and_logs_row_counts(
    spark, small_data, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tillwise")
    for _ in range(2):
        transactions.clean_transactions(spark, small_data, str(tmp_path))

    expected = run_duckdb_query(small_data, CLEAN_TRANSACTIONS).fetchall()
    assert_rows_equal(read_published_table(spark, tmp_path, "clean_lines"), expected)
    assert f"Cleaning kept {len(expected)} of" in caplog.text


def test_standardized_rfm_publishes_scaling_stats(spark, small_data, tmp_path):
    scores.standardized_rfm(spark, small_data, str(tmp_path))

    customers = run_duckdb_query(small_data, scores_sql.RFM_TABLE).df()
    assert_rows_equal(
        read_published_table(spark, tmp_path, "scaling"),
        compute_scaling_stats(customers, MEASURES),
    )


def test_published_feature_scaling_uses_only_training_rows(spark, small_data, tmp_path):
    split = examples.scaled_feature_matrix(spark, small_data, str(tmp_path)).toPandas()

    matrix = run_duckdb_query(small_data, examples_sql.FEATURE_MATRIX).df()
    training = matrix[
        matrix.customer_id.isin(split.customer_id[split.split == "train"])
    ]
    assert_rows_equal(
        read_published_table(spark, tmp_path, "scaling"),
        compute_scaling_stats(training, FEATURES),
    )


def test_segment_report_publishes_all_labelled_customers(spark, small_data, tmp_path):
    reports.segment_report(spark, small_data, str(tmp_path))

    query = """SELECT customer_id, segment_label, recency, frequency, monetary
                FROM customer_profiles WHERE segment_label IS NOT NULL"""
    expected = run_duckdb_query(small_data, query).fetchall()
    assert_rows_equal(
        read_published_table(spark, tmp_path, "customer_landscape"), expected
    )


def test_measure_summary_matches_rfm_describe(spark, small_data, tmp_path):
    scores.rfm_table(spark, small_data, str(tmp_path))

    summary = read_published_table(spark, tmp_path, "measure_summary")
    query = f"SELECT {', '.join(summary.columns)} FROM ({scores_sql.RFM_DESCRIBE})"
    assert_rows_equal(summary, run_duckdb_query(small_data, query).fetchall())


def test_feature_job_publishes_feature_names_and_churn_rate(
    spark, small_data, tmp_path
):
    as_of = datetime(2025, 7, 1)
    features = examples.churn_features(
        spark, small_data, 60, as_of, str(tmp_path)
    ).toPandas()

    assert (features.recency_days == (as_of - features.last_purchase).dt.days).all()
    is_churned = features.recency_days > 60
    assert_rows_equal(
        read_published_table(spark, tmp_path, "feature_names"), enumerate(FEATURES, 1)
    )
    expected_row = (len(features), is_churned.sum(), 100 * is_churned.mean())
    assert_rows_equal(
        read_published_table(spark, tmp_path, "churn_rate"), [expected_row]
    )


def test_segment_sizes_and_forecast_metrics_are_published(spark, small_data, tmp_path):
    customers = segmentation.customer_segments(spark, small_data, output=str(tmp_path))
    sizes = read_published_table(spark, tmp_path, "segment_summary").select(
        "segment_label", "customers"
    )
    assert_rows_equal(sizes, customers.groupBy("segment_label").count().collect())

    forecast = models.churn_forecast(spark, small_data, output=str(tmp_path)).toPandas()
    auc = brute_force.roc_auc(forecast.will_churn, forecast.probability)
    assert read_published_table(
        spark, tmp_path, "forecast_metrics"
    ).first().roc_auc == pytest.approx(auc)


def test_downstream_jobs_read_load_and_cleaning_outputs(spark, small_data, tmp_path):
    lines = transactions.load_and_clean_files(
        spark, small_data, str(tmp_path / "loaded")
    )
    customer_count = (
        lines.dropna(subset="invoice_ts").select("customer_id").distinct().count()
    )
    assert (
        read_published_table(spark, tmp_path / "loaded", "profile").first().clean_rows
        == lines.count()
    )
    curve = segmentation.k_sweep(spark, str(tmp_path / "loaded"), ks=[2, 3])
    assert_rows_equal(
        curve.select("k", "customers"), [(2, customer_count), (3, customer_count)]
    )

    transactions.clean_transactions(spark, small_data, str(tmp_path / "cleaned"))
    expected = run_duckdb_query(small_data, scores_sql.RFM_TABLE).fetchall()
    assert_rows_equal(scores.rfm_table(spark, str(tmp_path / "cleaned")), expected)


def test_jobs_run_directly_on_csv_export(spark, tmp_path):
    csv_path = tmp_path / "sales.csv"
    # Synthetic data with one deliberately malformed record.
    records = [
        "1,2,6/1/2024 9:00,1.5,7",
        "2,two,6/1/2024 9:00,1,7",
        "3,1,6/11/2024 9:00,4,8",
    ]
    csv_path.write_text(
        "\n".join(["Invoice,Quantity,InvoiceDate,Price,CustomerID", *records])
    )

    measures = scores.rfm_table(spark, str(csv_path)).select("customer_id", *MEASURES)
    assert_rows_equal(measures, [(7, 11, 1, 3.0), (8, 1, 1, 4.0)])
    as_of = datetime(2024, 6, 6)
    features = examples.features_from_export(
        spark, str(csv_path), 3, as_of, str(tmp_path)
    )
    assert_rows_equal(
        features.select("customer_id", "recency_days", "is_churned"),
        [(7, 4, 1), (8, -6, 0)],
    )
    assert read_published_table(spark, tmp_path, "profile").first().clean_rows == 2


def test_dashboard_uses_published_customer_profiles(spark, medium_data, tmp_path):
    summary = analysis.dashboard_from_transactions(
        spark, medium_data, str(tmp_path)
    ).toPandas()

    profiles = cast_decimals_to_double(
        read_published_table(spark, tmp_path, "customer_profiles")
    ).toPandas()
    in_home_market = profiles.country.isin(analysis.HOME_MARKETS)
    selected = profiles[in_home_market & profiles.monetary.between(100, 20_000)]
    assert len(summary) == 4 and 0 < len(selected) < len(profiles)
    for row in summary.itertuples(index=False):
        members = selected[selected.segment_label == row.segment_label]
        at_risk = members[members.churn_probability > 0.5]
        totals = [
            x
            for subset in (members, at_risk, selected)
            for x in (len(subset), subset.monetary.sum())
        ]
        means = (
            selected.avg_order_value.mean(),
            100 * (selected.churn_probability > 0.5).mean(),
        )
        assert row[1:] == pytest.approx((*totals, *means))
    assert read_published_table(spark, tmp_path, "top_at_risk").count() == 10

    shutil.copy(f"{medium_data}/saved_filters.parquet", tmp_path)
    overall_totals = run_duckdb_query(
        medium_data, f"SELECT count(*), sum(monetary) FROM ({scores_sql.RFM_TABLE})"
    )
    views = reports.dashboard_report(spark, str(tmp_path)).select(
        "customers", "total_revenue"
    )
    assert_rows_equal([max(views.collect())], overall_totals.fetchall())

    (parquet_dir,) = (tmp_path / "customer_profiles" / "data").iterdir()
    shutil.copytree(parquet_dir, tmp_path / "plain" / "customer_profiles.parquet")
    box_plots = reports.segment_report(spark, str(tmp_path / "plain")).toPandas()
    assert box_plots.customers.sum() == len(profiles)


def test_invalid_input_layout_or_schema_raises(spark, tmp_path):
    spark.range(3).write.parquet(
        str(tmp_path / "customer_profiles.parquet" / "nested" / "deeper")
    )
    spark.range(3).write.parquet(str(tmp_path / "invoice_lines.parquet"))

    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        reports.segment_summary(spark, str(tmp_path))
    with pytest.raises(ValueError, match="none of the columns"):
        scores.rfm_table(spark, str(tmp_path))
