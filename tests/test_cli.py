from unittest.mock import Mock

from tests.support import assert_rows_equal
from tillwise import cli
from tillwise.plans.analysis import AnalysisSettings
from tillwise.plans.catalog import JOBS
from tillwise.sources.tables import Table


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(JOBS)


def test_run_publishes_result_and_side_outputs(spark, small_data, tmp_path, capsys):
    cli.main(["run", "cleaning_funnel", small_data, "--output", str(tmp_path)])
    capsys.readouterr()
    cli.main(["show", str(tmp_path / "result")])

    assert "missing_customer" in capsys.readouterr().out
    funnel = Table(spark, str(tmp_path / "result")).read().collect()
    dropped_count = sum(step.line_count for step in funnel if step.outcome != "kept")
    assert Table(spark, str(tmp_path / "dropped_lines")).read().count() == dropped_count


def test_job_parameters_are_exposed_as_cli_options(spark, small_data, tmp_path):
    args = ["run", "churn_rate_by_threshold", small_data, "--output", str(tmp_path)]
    cli.main([*args, "--thresholds", "7", "14"])
    result_df = Table(spark, str(tmp_path / "result")).read()
    assert_rows_equal(result_df.select("threshold_days"), [(7,), (14,)])


def test_analyse_maps_cli_options_to_settings(spark, monkeypatch):
    monkeypatch.setattr(cli, "Analysis", mock_analysis := Mock())
    cli.main(["analyse", "exports", "results", "--segments", "6", "--churn-days", "60"])
    settings = AnalysisSettings(segments=6, churn_days=60)
    mock_analysis.assert_called_once_with(spark, "exports", "results", settings)


def test_optional_job_parameters_are_exposed_as_cli_options(
    spark, small_data, tmp_path
):
    args = ["run", "dashboard_view", small_data, "--output", str(tmp_path)]
    cli.main([*args, "--segments", "Loyal", "At Risk", "--min-revenue", "500.005"])
    points_pdf = Table(spark, str(tmp_path / "scatter_points")).read().toPandas()
    assert (
        set(points_pdf.segment_label) == {"Loyal", "At Risk"}
        and points_pdf.monetary.min() > 500
    )


def test_unused_lists_superseded_folders(spark, tmp_path, capsys):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    superseded_folders = table.folders()
    table.replace(spark.range(2))
    cli.main(["unused", str(tmp_path)])
    assert capsys.readouterr().out.split() == superseded_folders
