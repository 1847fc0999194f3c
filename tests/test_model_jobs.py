"""Test the training jobs on sample data with their full default settings."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests import brute_force
from tests.support import assert_rows_equal, make_line, run_duckdb_query, write_inputs
from tillwise.operators.classifiers import (
    BOOSTED,
    FOREST,
    KINDS,
    ChurnModel,
    top_features,
)
from tillwise.operators.features import FEATURES, NON_LEAKY_FEATURES
from tillwise.operators.rfm import MEASURES
from tillwise.operators.segments import Segmentation
from tillwise.plans import analysis, examples_sql, models, scores_sql, transactions
from tillwise.plans.transactions_sql import ALL_LINES, LINES
from tillwise.sources.tables import Table

LEAKING_FEATURES = {"recency_days", "recency_score", "recent_revenue", "revenue_trend"}


def select_rows(pdf, *columns):
    return pdf[list(columns)].replace({np.nan: None}).itertuples(index=False)


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (models.random_forest_churn_scores, FOREST),
        (models.boosted_trees_churn_scores, BOOSTED),
    ],
)
def test_tree_models_predict_churn_on_test_split(
    spark, medium_data, tmp_path, job, kind
):
    scored = job(spark, medium_data, str(tmp_path)).toPandas()

    expected_split = run_duckdb_query(
        medium_data, examples_sql.STRATIFIED_SPLIT
    ).fetchall()
    assert_rows_equal(
        select_rows(scored, "customer_id", "is_churned", "split"), expected_split
    )
    assert scored.probability.between(0, 1).all()
    test_set = scored[scored.split == "test"]
    assert brute_force.roc_auc(test_set.is_churned, test_set.probability) > 0.99
    assert (test_set.prediction == test_set.is_churned).mean() > 0.98

    saved_model = ChurnModel.load(spark, str(tmp_path / kind))
    importances = top_features(spark, [saved_model]).collect()
    assert (saved_model.classifier.getNumTrees, saved_model.features) == (
        200,
        list(FEATURES),
    )
    assert len(importances) == 15 and importances[0].feature in LEAKING_FEATURES


@pytest.fixture(scope="module")
def compared(spark, medium_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("compared")
    metrics = models.compare_churn_models(
        spark, medium_data, str(output_dir)
    ).toPandas()
    return (
        metrics.set_index("model"),
        lambda name: Table(spark, str(output_dir / name)).read(),
    )


def test_comparison_matches_split_counts_and_meets_metric_thresholds(
    medium_data, compared
):
    metrics, _ = compared
    splits = (
        run_duckdb_query(medium_data, examples_sql.SPLIT_SUMMARY)
        .df()
        .set_index("split")
    )

    assert set(metrics.index) == set(KINDS)
    assert (metrics.train_rows == splits.customers["train"]).all()
    assert (
        metrics[["tn", "fp", "fn", "tp"]].sum(axis=1) == splits.customers["test"]
    ).all()
    assert (metrics.fn + metrics.tp == splits.churned["test"]).all()
    assert (
        metrics[["roc_auc", "average_precision", "cv_auc_mean"]].min(axis=None) >= 0.97
    )


def test_standalone_cross_validation_matches_comparison_fold_scores(
    spark, medium_data, compared
):
    folds = models.cross_validated_auc(spark, medium_data).toPandas()

    assert len(folds) == 15 and folds.auc.min() >= 0.95
    assert max(np.ptp(folds.fold_rows), np.ptp(folds.fold_churned)) <= 1
    assert_rows_equal(compared[1]("fold_scores"), folds.itertuples(index=False))


def test_standalone_feature_importances_match_comparison(spark, medium_data, compared):
    importances = models.top_feature_importances(spark, medium_data).toPandas()

    assert_rows_equal(
        compared[1]("feature_importances"), importances.itertuples(index=False)
    )
    for _, rows in importances.groupby("model"):
        assert list(rows.importance_rank) == list(range(1, 16))
        assert rows.importance.is_monotonic_decreasing
        assert 15 / 18 <= rows.importance.sum() <= 1 + 1e-9


def test_roc_curve_areas_match_comparison_auc(spark, medium_data, compared):
    curves = models.fitted_model_roc_curves(spark, medium_data).toPandas()

    assert set(curves.model) == set(KINDS)
    for kind, curve in curves.sort_values(["fpr", "tpr"]).groupby("model"):
        metrics = compared[0].loc[kind]
        assert np.allclose(
            [np.trapezoid(curve.tpr, curve.fpr), *curve.roc_auc], metrics.roc_auc
        )
        assert curve.threshold[1:].is_monotonic_decreasing
        assert curve.true_positives.iloc[[0, -1]].tolist() == [
            0,
            metrics.fn + metrics.tp,
        ]


def test_features_target_test_share_and_seed_are_configurable(
    spark, medium_data, tmp_path, monkeypatch
):
    # This test checks the training configuration, so a few trees are enough.
    small_settings = partial(models.ModelSettings, forest_trees=10, boosting_trees=3)
    monkeypatch.setattr(models, "ModelSettings", small_settings)

    def run_comparison(name: str, **options):
        job = models.compare_models_on_chosen_features
        output_dir = tmp_path / name
        metrics = job(spark, medium_data, str(output_dir), **options).toPandas()
        predictions = (
            Table(spark, str(output_dir / "test_predictions")).read().toPandas()
        )
        return metrics, dict(zip(predictions.customer_id, predictions.label))

    customers = (
        run_duckdb_query(medium_data, examples_sql.CHURN_FEATURES)
        .df()
        .set_index("customer_id")
    )
    default_metrics, default_labels = run_comparison("default")
    saved_model = ChurnModel.load(spark, str(tmp_path / "default" / FOREST))
    assert saved_model.features == list(NON_LEAKY_FEATURES)
    assert set(zip(default_metrics.features, default_metrics.test_rows)) == {
        (12, np.ceil(len(customers) / 5))
    }
    assert (
        default_metrics.fn + default_metrics.tp == default_metrics.test_churned
    ).all()
    assert default_metrics.roc_auc.between(0.6, 0.97).all()

    custom_metrics, custom_labels = run_comparison(
        "other",
        features=["total_items"],
        target="total_orders > 3",
        test_share=0.5,
        seed=1,
    )
    assert set(zip(custom_metrics.features, custom_metrics.test_rows)) == {
        (1, np.ceil(len(customers) / 2))
    }
    assert custom_labels == (customers.total_orders[list(custom_labels)] > 3).to_dict()
    assert len(default_labels.keys() & custom_labels) < 0.7 * len(default_labels)


def test_full_analysis_scores_every_customer_in_exports(spark, medium_data):
    customers = analysis.full_analysis_run(spark, medium_data).toPandas()

    lines_by_customer = (
        transactions.load_and_clean_files(spark, medium_data)
        .toPandas()
        .groupby("customer_id")
    )
    expected_revenue = lines_by_customer.revenue.sum()[
        lines_by_customer.invoice_ts.count() > 0
    ]
    assert_rows_equal(
        select_rows(customers, "customer_id", "monetary"), expected_revenue.items()
    )
    assert customers.segment_label.nunique() == 4
    assert (
        brute_force.roc_auc(customers.is_churned, customers.churn_probability) >= 0.97
    )


def test_logistic_coefficients_minimize_regularized_loss(spark, medium_data):
    matrix = run_duckdb_query(medium_data, examples_sql.FEATURE_MATRIX).df()
    values = matrix[list(FEATURES)].to_numpy()
    labels = matrix.is_churned.to_numpy()
    design = np.c_[np.ones(len(values)), brute_force.pairwise_distances(values)]

    coefficients = (
        models.logistic_churn_model(spark, medium_data).toPandas().set_index("feature")
    )
    coefficients = coefficients.loc[["intercept", *FEATURES]]

    assert np.allclose(coefficients.feature_mean, [0, *values.mean(0)])
    assert np.allclose(coefficients.feature_scale, [1, *values.std(0)])
    min_loss = brute_force.logistic_loss(
        design, labels, brute_force.fit_logistic(design, labels)
    )
    loss = brute_force.logistic_loss(design, labels, coefficients.weight.to_numpy())
    assert loss == pytest.approx(min_loss, rel=1e-4)


def test_forecast_auc_is_at_least_recency_baseline(spark, medium_data):
    forecast = models.churn_forecast(spark, medium_data).toPandas()

    examples = run_duckdb_query(medium_data, examples_sql.CHURN_BACKTEST_EXAMPLES).df()
    latest_examples = examples[examples.cutoff == examples.cutoff.max()]
    shared_columns = ["customer_id", "recency_days", "will_churn"]
    assert_rows_equal(
        select_rows(forecast, *shared_columns),
        select_rows(latest_examples, *shared_columns),
    )
    baseline_auc = brute_force.roc_auc(forecast.will_churn, forecast.recency_days)
    assert (
        brute_force.roc_auc(forecast.will_churn, forecast.probability) >= baseline_auc
    )


def test_profile_build_returns_one_row_per_customer(spark, medium_data):
    profiles = models.customer_profile_build(spark, medium_data).toPandas()

    expected_sql = f"""
        SELECT customer_id, recency, frequency, monetary, monetary / nullif(frequency, 0), country
        FROM ({scores_sql.RFM_TABLE}) JOIN {LINES} USING (customer_id)
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY invoice_ts DESC NULLS LAST, country DESC NULLS LAST
        ) = 1"""
    actual = select_rows(
        profiles, "customer_id", *MEASURES, "avg_order_value", "country"
    )
    assert_rows_equal(actual, run_duckdb_query(medium_data, expected_sql).fetchall())
    assert brute_force.roc_auc(profiles.recency > 90, profiles.churn_probability) > 0.99
    points = brute_force.pairwise_distances(profiles[list(MEASURES)])
    assert (
        brute_force.nearest_centroid_agreement(
            points, profiles.segment_label.to_numpy()
        )
        >= 0.99
    )


def test_profile_build_succeeds_after_session_uses_observation(spark, tmp_path):
    spark.range(1).observe(Observation(), count("*")).collect()
    sales = [make_line(i, f"2024-{i % 12 + 1:02}-01", str(i), i + 1) for i in range(48)]
    data_dir = write_inputs(spark, tmp_path, invoice_lines=sales)

    profiles = models.customer_profile_build(spark, data_dir).toPandas()

    assert sorted(profiles.customer_id) == list(range(48))
    assert profiles.churn_probability.between(0, 1).all()


def test_rescoring_uses_saved_models_without_refitting(
    spark, medium_data, tmp_path, monkeypatch
):
    result_df = models.rescore_with_saved_models(spark, medium_data, str(tmp_path))
    customers = result_df.toPandas()

    expected_sql = f"""
        SELECT customer_id, customer_id NOT IN (SELECT customer_id FROM {scores_sql.RFM}),
               count(DISTINCT invoice_no), sum(revenue)::DOUBLE
        FROM {ALL_LINES} GROUP BY customer_id HAVING count(invoice_ts) > 0"""
    actual = select_rows(customers, "customer_id", "is_new", "frequency", "monetary")
    assert_rows_equal(actual, run_duckdb_query(medium_data, expected_sql).fetchall())
    assert (
        brute_force.roc_auc(customers.recency > 90, customers.churn_probability) > 0.97
    )

    saved_model = Segmentation.load(spark, str(tmp_path / models.SEGMENTATION))
    points = customers[list(MEASURES)].to_numpy() / saved_model.scales
    cluster_ids = brute_force.distances(
        points, np.array(saved_model.centres) / saved_model.scales
    ).argmin(1)
    assert list(customers.segment_label) == [saved_model.labels[i] for i in cluster_ids]

    monkeypatch.delattr(Segmentation, "fit")
    rerun_df = models.rescore_with_saved_models(spark, medium_data, str(tmp_path))
    assert_rows_equal(rerun_df, result_df.collect())
