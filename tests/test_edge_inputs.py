"""Test that jobs without a reference SQL query handle empty and single-customer inputs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.support import make_line, make_profile, write_inputs
from tillwise.plans.catalog import JOBS

EXPORT = "Invoice,Quantity,InvoiceDate,Price,CustomerID\n1,1,6/1/2024 9:00,1,1"
ONE_CUSTOMER = {
    "invoice_lines": [make_line()],
    "invoice_files": [(1, "a.csv", datetime(2024, 6, 2), EXPORT)],
    "customer_profiles": [make_profile(1)],
    "model_scores": [("m", 1, 0, 0.5)],
    "segment_centres": [("m", 0, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0)],
}

# Expected row counts per job: (no customers, one customer).
ROW_COUNTS = {
    "approx_distinct_profile": (0, 2),
    "approx_model_metrics": (0, 1),
    "approx_rfm_scores": (0, 1),
    "approx_segment_quartiles": (0, 3),
    "boosted_trees_churn_scores": (0, 1),
    "churn_forecast": (0, 0),
    "cluster_silhouette": (1, 2),
    "compare_churn_models": (0, 3),
    "compare_models_on_chosen_features": (0, 3),
    "cross_validated_auc": (0, 0),
    "customer_profile_build": (0, 1),
    "customer_segments": (0, 1),
    "dashboard_from_transactions": (4, 4),
    "fitted_model_roc_curves": (0, 0),
    "full_analysis_run": (0, 1),
    "k_sweep": (0, 0),
    "load_and_clean_files": (0, 1),
    "logistic_churn_model": (19, 19),
    "read_transaction_files": (0, 1),
    "refine_centres": (0, 1),
    "rescore_with_saved_models": (0, 1),
    "segment_choices_from_exports": (0, 0),
    "segments_by_country": (0, 1),
    "stream_file_ingest": (0, 1),
    "top_feature_importances": (30, 30),
    "validate_transaction_files": (0, 1),
}


@pytest.mark.parametrize("customers", [0, 1])
def test_jobs_return_expected_row_counts(spark, tmp_path, customers):
    data_dir = write_inputs(spark, tmp_path, **(ONE_CUSTOMER if customers else {}))

    def count_rows(job: str) -> int:
        return len(JOBS[job](spark, data_dir).collect())

    with ThreadPoolExecutor(4) as pool:
        futures = {job: pool.submit(count_rows, job) for job in ROW_COUNTS}

    actual = {
        job: future.exception() or future.result() for job, future in futures.items()
    }
    assert actual == {job: counts[customers] for job, counts in ROW_COUNTS.items()}
