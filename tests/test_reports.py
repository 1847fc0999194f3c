from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    make_line,
    make_profile,
    run_duckdb_query,
    table,
    write_inputs,
)
from tillwise.operators import dashboard, profiles
from tillwise.plans import reports, reports_sql, scores
from tillwise.sources.tables import Table


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    rows = [
        make_profile(i, monetary) for i, monetary in enumerate(["1", "2", "3", "10"])
    ]
    box_plots = profiles.compute_segment_box_plots(
        table(spark, "customer_profiles", rows)
    )
    assert_rows_equal(box_plots, [("Loyal", 1, 4, 1.0, 1.75, 2.5, 4.75, 4.75)])


@pytest.mark.parametrize(
    ("settings", "selected"),
    [
        ({}, [1, 2, 3]),
        ({"segments": []}, []),
        ({"segments": ["Loyal", "Loyal", None]}, [1, 2]),
        ({"segments": ["Loyal"], "countries": ["UK"]}, [1]),
        ({"min_revenue": 10, "max_revenue": 20.5}, [1, 2]),
        ({"min_revenue": 20, "max_revenue": 10}, []),
    ],
)
def test_ad_hoc_view_selects_each_matching_profile_once(spark, settings, selected):
    rows = [
        make_profile(1, "10"),
        make_profile(2, "20.5", country=None),
        make_profile(3, "30", label=None),
    ]
    view = dashboard.create_ad_hoc_view(spark, **settings)
    selection = dashboard.select_customers(
        table(spark, "customer_profiles", rows), view
    )
    assert_rows_equal(selection.select("customer_id"), zip(selected))


def test_dashboard_publishes_every_panel(spark, small_data, tmp_path):
    reports.dashboard_report(spark, small_data, str(tmp_path))

    for panel in (
        "segment_revenue",
        "churn_histogram",
        "top_at_risk",
        "campaign_audiences",
    ):
        expected = run_duckdb_query(
            small_data, getattr(reports_sql, panel.upper())
        ).fetchall()
        assert_rows_equal(Table(spark, str(tmp_path / panel)).read(), expected)
    points = dashboard.scatter_points(
        Table(spark, str(tmp_path / "scatter_points")).read()
    )
    assert_rows_equal(
        points, run_duckdb_query(small_data, reports_sql.FILTERED_CUSTOMERS).fetchall()
    )


def test_contact_list_is_partitioned_by_segment_and_replaced_on_rerun(spark, tmp_path):
    data_dir = write_inputs(spark, tmp_path / "input", **generate_edge_case_tables())
    output = tmp_path / "output"
    reports.at_risk_customers(spark, data_dir, str(output), threshold=0.0)

    contacts = reports.at_risk_customers(spark, data_dir, str(output)).collect()

    assert_rows_equal(
        contacts, run_duckdb_query(data_dir, reports_sql.AT_RISK_CUSTOMERS).fetchall()
    )
    (location,) = Table(spark, str(output / "contacts")).folders()
    export_dir = Path(location.removeprefix("file:"))
    partitions = {path.name.lower() for path in export_dir.glob("segment=*")}
    assert len(partitions) == len({contact.segment_label for contact in contacts})
    for file in export_dir.rglob("*.parquet"):
        priorities = pq.ParquetFile(file).read()["priority"].to_pylist()
        assert priorities == sorted(priorities)


def test_backfill_computes_only_missing_and_requested_months(spark, tmp_path):
    def backfill_monthly_spend(price: str, **options):
        sales = [
            make_line(time="2024-01-15 10:00", price=price),
            make_line(time="2024-04-10 10:00"),
        ]
        data_dir = write_inputs(spark, tmp_path / price, invoice_lines=sales)
        snapshots = scores.rfm_monthly_snapshots(
            spark, data_dir, str(tmp_path / "out"), **options
        )
        return {row.snapshot_date.month: row.monetary for row in snapshots.collect()}

    assert backfill_monthly_spend("1", months=2, months_per_pass=1) == {3: 1, 4: 1}
    assert backfill_monthly_spend("2") == {2: 2, 3: 1, 4: 1}
    assert backfill_monthly_spend("3", redo=[date(2024, 3, 1)]) == {2: 2, 3: 3, 4: 1}
