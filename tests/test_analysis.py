from dataclasses import replace
from datetime import datetime

import pytest

from tests import brute_force
from tests.support import assert_rows_equal
from tillwise.operators.classifiers import FOREST, KINDS, ChurnModel, ModelSettings
from tillwise.operators.intake import IngestionStore
from tillwise.operators.rfm import rfm_table, with_churn_label
from tillwise.plans import reports
from tillwise.plans.analysis import CUSTOMER_COLUMNS, Analysis, AnalysisSettings
from tillwise.plans.common import restore_archive
from tillwise.sources.tables import Table
from tillwise.sources.versions import VersionStore

# These tests cover stage orchestration, so small models are sufficient.
SETTINGS = AnalysisSettings(
    folds=2, models=ModelSettings(forest_trees=10, boosting_trees=2)
)


@pytest.fixture(scope="module")
def exports(spark, small_data) -> str:
    return restore_archive(spark, small_data)


@pytest.fixture(scope="module")
def finished(spark, exports, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("analysis")
    Analysis(spark, exports, str(output_dir), SETTINGS).run()
    return output_dir


def read(spark, output_dir, table_name: str):
    return Table(spark, str(output_dir / table_name)).read()


def test_stage_outputs_are_consistent(spark, finished):
    customers_df = read(spark, finished, "customers")
    scores_df = with_churn_label(
        rfm_table(IngestionStore(spark, str(finished / "intake")).clean_lines())
    )
    rfm_columns = CUSTOMER_COLUMNS[:-2]

    assert_rows_equal(
        customers_df.select(*rfm_columns), scores_df.select(*rfm_columns).collect()
    )
    audiences_df = read(spark, finished, "campaign_audiences").drop("actions")
    assert_rows_equal(
        audiences_df, customers_df.groupBy("segment_label").count().collect()
    )
    assert_rows_equal(
        read(spark, finished, "model_comparison").select("model"), zip(KINDS)
    )
    assert read(spark, finished, "feature_importances").count() == 30
    customers_pdf = customers_df.toPandas()
    assert (
        brute_force.roc_auc(customers_pdf.is_churned, customers_pdf.churn_probability)
        > 0.97
    )


def test_interrupted_run_resumes_to_same_result_without_rerunning_completed_stages(
    spark, exports, finished, tmp_path, monkeypatch
):
    original_publish = VersionStore.publish
    pending_failures = {"rfm", "segments", "customer_profiles"}

    def fail_once_before_publish(store: VersionStore, manifest: dict):
        table_name = store.path.rpartition("/")[2]
        if table_name in pending_failures:
            pending_failures.remove(table_name)
            raise InterruptedError(table_name)
        original_publish(store, manifest)

    monkeypatch.setattr(VersionStore, "publish", fail_once_before_publish)
    while pending_failures:
        with pytest.raises(InterruptedError):
            Analysis(spark, exports, str(tmp_path), SETTINGS).run()
    resumed_df = Analysis(spark, exports, str(tmp_path), SETTINGS).run()

    assert_rows_equal(resumed_df, read(spark, finished, "customers").collect())
    assert {int(manifest.stem) for manifest in tmp_path.glob("*/manifests/*.json")} == {
        1
    }


def test_resume_rejects_changed_settings(spark, exports, finished):
    with pytest.raises(ValueError, match="other settings"):
        Analysis(spark, exports, str(finished), replace(SETTINGS, churn_days=30)).run()


def test_dashboard_reads_analysis_output(spark, finished):
    scores_df = read(spark, finished, "rfm")
    customer_count, revenue = scores_df.selectExpr("count(*)", "sum(monetary)").first()

    view_df = reports.dashboard_view(spark, str(finished))

    assert_rows_equal(
        view_df.select("total_customers", "total_revenue").distinct(),
        [(customer_count, revenue)],
    )
    assert (
        reports.segment_report(spark, str(finished)).toPandas().customers.sum()
        == customer_count
    )


def test_k_sweep_as_of_time_and_features_are_configurable(spark, exports, tmp_path):
    selected_features = ["tenure_days", "total_items"]
    settings = replace(
        SETTINGS, sweep=True, as_of=datetime(2025, 7, 1), features=selected_features
    )

    customers_df = Analysis(spark, exports, str(tmp_path), settings).run()

    assert customers_df.toPandas().recency.min() < 0
    assert ChurnModel.load(spark, str(tmp_path / FOREST)).features == selected_features
    sweep_df = read(spark, tmp_path, "k_sweep").select("k", "customers")
    assert_rows_equal(sweep_df, [(k, customers_df.count()) for k in range(2, 11)])
