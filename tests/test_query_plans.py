"""Tests for physical plan properties that affect scalability."""

import re
from datetime import datetime
from functools import partial

import pytest

from tests.support import write_inputs
from tillwise.operators import classifiers, cleaning
from tillwise.operators.totals import is_sent_on_days
from tillwise.plans import models, reports
from tillwise.plans.catalog import JOBS
from tillwise.sources.buckets import BucketedTable
from tillwise.sources.inputs import read_input
from tillwise.sources.tables import KeyedTable


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plans(session, monkeypatch) -> list[str]:
    """Capture the plan of every DataFrame checkpointed, written or collected during the test."""
    df_class = type(session.range(1))
    captured_plans = []

    def capture_plan(action):
        def wrapper(df):
            captured_plans.append(get_executed_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(classifiers, "MIN_PARTITION_ROWS", 20)
    # The number of trees does not affect the query plans before or after model fitting.
    small_model_settings = partial(
        models.ModelSettings, forest_trees=2, boosting_trees=2
    )
    monkeypatch.setattr(models, "ModelSettings", small_model_settings)
    return captured_plans


@pytest.mark.parametrize(
    "job",
    [
        "approx_model_metrics",
        "churn_features",
        "clean_transactions",
        "cluster_silhouette",
        "compare_churn_models",
        "customer_segments",
        "dashboard_report",
        "k_sweep",
        "load_and_clean_files",
        "model_ranking_metrics",
        "monthly_churn_flow",
        "rfm_table",
        "risk_threshold_sweep",
        "roc_curve",
        "scaled_feature_matrix",
        "segment_migration",
        "segment_report",
        "spend_without_outliers",
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    session, plans, small_data, job
):
    JOBS[job](session, small_data).collect()

    for plan in plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
        ), plan
        assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan), plan


@pytest.mark.parametrize(
    ("job", "options"),
    [
        ("load_and_clean_files", {}),
        ("segment_choices_from_exports", {"ks": [2]}),
        ("set_aside_records", {}),
    ],
)
def test_loaded_lines_are_written_without_a_sort(session, tmp_path, job, options):
    # Synthetic data: twelve sales and one record with an extra field.
    sales = [f"{i},{i + 1},2024-06-{i + 10} 10:00:00,1.5,{i}" for i in range(12)]
    body = "\n".join(
        ["Invoice,Quantity,InvoiceDate,Price,Customer ID", *sales, f"{sales[0]},"]
    )
    files = [(1, "1.csv", datetime(2024, 7, 1), body)]
    data_dir = write_inputs(session, tmp_path / "in", invoice_files=files)

    assert JOBS[job](session, data_dir, str(tmp_path / "out"), **options).count()

    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        session._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(300)
    )
    physical_plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    (load_plan,) = [
        p
        for p in physical_plans
        if f"{tmp_path}/out/intake" in p and "Scan binaryFile" in p
    ]
    assert "WriteFiles" in load_plan and not re.search(r"\bSort\b", load_plan)


def test_rescoring_deduplicates_feed_only_once(session, plans, small_data):
    assert models.rescore_with_saved_models(session, small_data).collect()
    assert sum("message_id" in plan for plan in plans) == 1


def test_cleaning_pushes_down_filters_and_prunes_columns(session, small_data):
    lines = cleaning.clean_lines(read_input(session, small_data, "invoice_lines"))
    pushed_filters, read_schema = re.search(
        "PushedFilters: (.*) ReadSchema: (.*)",
        get_executed_plan(lines.select("revenue")),
    ).groups()

    assert all(
        name in pushed_filters
        for name in ("customer_id", "invoice_no", "quantity", "unit_price")
    )
    assert "description" not in read_schema


def test_batch_date_and_key_filters_are_pushed_down(session, small_data, tmp_path):
    batch = read_input(session, small_data, "invoice_feed").filter(
        is_sent_on_days(["2026-01-05"])
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(sent_at.*LessThan",
        get_executed_plan(batch),
    )

    table = KeyedTable(session, str(tmp_path), ["id"])
    table.upsert(session.range(1000))
    assert re.search(
        r"PushedFilters: .*In\(id", get_executed_plan(table.read_keys(session.range(3)))
    )
    large_lookup = table.read_keys(session.range(200, 500))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(id,499", get_executed_plan(large_lookup)
    )
    assert large_lookup.count() == 300


def test_large_top_n_is_ranked_without_a_window(session, small_data):
    large_top_n = reports.top_at_risk(session, small_data, count=5000)
    assert "Window" not in get_executed_plan(large_top_n)
    default_top_n = reports.top_at_risk(session, small_data)
    assert large_top_n.filter("risk_rank <= 10").exceptAll(default_top_n).isEmpty()


def test_views_filter_customers_without_a_shuffle(session, small_data):
    assert "hashpartitioning" not in get_executed_plan(
        reports.filtered_customers(session, small_data)
    )


def test_top_n_applies_window_group_limit_before_shuffle(session, small_data):
    plan = get_executed_plan(reports.top_at_risk(session, small_data))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_join_does_not_shuffle_bucketed_table(session, tmp_path):
    path = str(tmp_path / "it's bucketed")
    BucketedTable(session, path, ["id"]).put(session.range(0, 50), "first")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    table = BucketedTable(session, path, ["id"])
    table.put(session.range(50, 100), "second")

    with table.bucketed(["first", "second"]) as bucketed_df:
        joined_df = bucketed_df.join(session.range(40, 200), "id", "semi")
        assert get_executed_plan(joined_df).count("Exchange") == 1
        assert joined_df.count() == 60

    assert table.read().count() == 100
    assert not session.catalog.listTables()
