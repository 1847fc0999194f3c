"""Jobs that compute customer recency, frequency and monetary (RFM) measures and scores."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.execution import run_concurrently
from tillwise.operators import estimates, history, rfm
from tillwise.operators.cleaning import clean_messages, reference_time
from tillwise.operators.scaling import Scaling
from tillwise.plans.common import JobOutputs, cast_decimals_to_double, read_clean_lines
from tillwise.sources.inputs import read_input

MID_2025 = datetime(2025, 7, 1)
INACTIVITY_THRESHOLDS = (30, 60, 90, 120, 180, 365)
SNAPSHOT_MONTHS = 12


def rfm_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every customer from 1 (best) to 5 on recency, frequency and monetary value.

    Publishes a ``measure_summary``. Use ``rfm_describe`` for a summary that includes quartiles.
    """
    measures = rfm.compute_rfm_measures(read_clean_lines(spark, data_dir))
    outputs = JobOutputs(spark, output, "rfm_table")
    scores, _ = run_concurrently(
        spark,
        [
            lambda: rfm.compute_rfm_scores(measures),
            lambda: outputs.report("measure_summary", rfm.summarize_measures(measures)),
        ],
    )
    return cast_decimals_to_double(scores)


def rfm_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's exact rank (1 is best) on each RFM measure."""
    return cast_decimals_to_double(
        rfm.compute_rfm_ranks(
            rfm.compute_rfm_measures(read_clean_lines(spark, data_dir))
        )
    )


def rfm_at_reference_time(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = MID_2025,
    churn_days: int = rfm.CHURN_DAYS,
) -> DataFrame:
    """Compute RFM scores and churn labels relative to ``as_of``; later lines are still included."""
    scores = rfm.rfm_table(read_clean_lines(spark, data_dir), as_of)
    return cast_decimals_to_double(rfm.with_churn_label(scores, churn_days))


def rfm_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores within each country of purchase."""
    measures = rfm.compute_measures_by_country(read_clean_lines(spark, data_dir))
    return cast_decimals_to_double(rfm.compute_rfm_scores(measures, ["country"]))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using approximate quintile boundaries to avoid a global sort."""
    measures = rfm.compute_rfm_measures(read_clean_lines(spark, data_dir))
    return cast_decimals_to_double(estimates.approx_rfm_scores(measures))


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for the RFM measures."""
    return rfm.describe_measures(
        rfm.compute_rfm_measures(read_clean_lines(spark, data_dir))
    )


def standardized_rfm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize the RFM measures to z-scores and publish the fitted means and scales."""
    measures = rfm.compute_rfm_measures(read_clean_lines(spark, data_dir))
    scaling = Scaling.fit(measures, rfm.MEASURES)
    JobOutputs(spark, output, "standardized_rfm").publish(
        "scaling", scaling.to_frame(spark)
    )
    return scaling.apply(measures, prefix="z_").drop(*rfm.MEASURES)


def churn_rate_by_threshold(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = INACTIVITY_THRESHOLDS,
) -> DataFrame:
    """Compute the churn rate and churned revenue for each inactivity threshold, given in days."""
    measures = rfm.compute_rfm_measures(read_clean_lines(spark, data_dir))
    return cast_decimals_to_double(rfm.compute_churn_by_threshold(measures, thresholds))


def rfm_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, revenue and churn for every combination of RFM scores."""
    return cast_decimals_to_double(
        rfm.build_score_grid(rfm.rfm_table(read_clean_lines(spark, data_dir)))
    )


def rfm_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: int = SNAPSHOT_MONTHS,
    redo: Sequence[date] = (),
    months_per_pass: int = SNAPSHOT_MONTHS,
) -> DataFrame:
    """Backfill snapshots of RFM scores and churn status as of the start of each recent month.

    Each month is one partition of the published table. Only months that are missing or listed
    in ``redo`` are computed. A smaller ``months_per_pass`` loses less work if the job is
    interrupted, but requires more scans.
    """
    lines = read_clean_lines(spark, data_dir)
    as_of = reference_time(lines)
    if as_of is None:
        return cast_decimals_to_double(history.build_rfm_snapshots(lines, []))
    target_months = history.get_month_starts(as_of, months)
    table = JobOutputs(spark, output, "rfm_monthly_snapshots").table("snapshots")
    completed_months = set(table.parts()) - {str(day.replace(day=1)) for day in redo}
    pending_months = [
        month for month in target_months if str(month) not in completed_months
    ]
    partition_key = col("snapshot_date").cast("string")
    for dates in batched(pending_months, months_per_pass):
        table.put_many(
            history.build_rfm_snapshots(lines, dates),
            partition_key,
            list(map(str, dates)),
        )
    return cast_decimals_to_double(table.read(map(str, target_months)))


def monthly_churn_flow(
    spark: SparkSession, data_dir: str, churn_days: int = rfm.CHURN_DAYS
) -> DataFrame:
    """Count new, retained, churned and reactivated customers per month."""
    return history.monthly_churn_flow(read_clean_lines(spark, data_dir), churn_days)


def rfm_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose scores or churn status change when the invoice feed is included."""
    feed_lines = clean_messages(read_input(spark, data_dir, "invoice_feed"))
    return history.detect_score_changes(read_clean_lines(spark, data_dir), feed_lines)
