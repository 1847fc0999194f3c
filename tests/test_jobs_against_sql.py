"""Check that each job with a reference SQL query matches it on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import assert_rows_equal, run_duckdb_query, write_inputs
from tillwise.plans import (
    examples_sql,
    live_sql,
    metrics_sql,
    models_sql,
    reports_sql,
    scores_sql,
    segmentation_sql,
    transactions_sql,
)
from tillwise.plans.catalog import JOBS

SQL_MODULES = (
    transactions_sql,
    scores_sql,
    segmentation_sql,
    examples_sql,
    models_sql,
    metrics_sql,
    reports_sql,
    live_sql,
)
STATEMENTS = {
    job: getattr(module, job.upper())
    for module in SQL_MODULES
    for job in JOBS
    if hasattr(module, job.upper())
}
DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, tmp_path_factory, medium_data) -> str:
    if request.param == "sample":
        return medium_data
    tables = generate_edge_case_tables() if request.param == "odd" else {}
    return write_inputs(spark, tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a (dtypes, rows) future per selected job, running jobs concurrently to save time."""

    def run_job(job: str):
        result_df = JOBS[job](spark, data_dir)
        return result_df.dtypes, result_df.collect()

    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(data_dir, results, job):
    dtypes, rows = results[job].result()
    expected = run_duckdb_query(data_dir, STATEMENTS[job])

    columns = [(name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in dtypes]
    assert columns == [(name, str(dtype)) for name, dtype, *_ in expected.description]
    assert_rows_equal(rows, expected.fetchall())
