"""Jobs that fit, apply and evaluate customer segmentations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.execution import materialize, pin, run_concurrently
from tillwise.functions.dates import timestamp
from tillwise.operators import cluster_quality, kmeans, rfm, stored_segments
from tillwise.operators.cleaning import reference_time
from tillwise.operators.history import compute_prior_and_current_measures
from tillwise.operators.profiles import compute_segment_box_plots, segment_summary
from tillwise.operators.scaling import Scaling
from tillwise.operators.segments import (
    SEGMENT_COUNT,
    SEGMENT_NAMES,
    Segmentation,
    summarize_candidate_segments,
    segment_by_group,
)
from tillwise.plans.common import (
    JobOutputs,
    cast_decimals_to_double,
    load_exports,
    read_clean_lines,
    restore_archive,
)
from tillwise.sources.inputs import read_input

MIGRATION_DAYS = 90
STANDARDIZED = tuple(f"z_{name}" for name in rfm.MEASURES)


def k_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = cluster_quality.K_RANGE,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Compute inertia and silhouette score for each k, to help choose the number of segments."""
    measures = rfm.compute_rfm_measures(read_clean_lines(spark, data_dir))
    return cluster_quality.k_sweep(measures, rfm.MEASURES, ks, seed=seed)


def segment_choices_from_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = SEGMENT_COUNT,
    ks: Sequence[int] = cluster_quality.K_RANGE,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Load the archived exports and summarize the labeled segments for each candidate k.

    Publishes the loaded lines, the ``k_sweep`` curves, and ``customer_segments``, which assigns
    each customer to one of ``segments`` clusters.
    """
    outputs = JobOutputs(spark, output, "segment_choices")
    load_exports(spark, restore_archive(spark, data_dir), outputs)
    measures = rfm.compute_rfm_measures(read_clean_lines(spark, outputs.folder))
    sweep, segmentation = run_concurrently(
        spark,
        [
            lambda: pin(
                cluster_quality.sweep_clusterings(measures, rfm.MEASURES, ks, seed=seed)
            ),
            lambda: Segmentation.fit(measures, segments, seed=seed),
        ],
    )
    curves = sweep.select(*cluster_quality.CURVE_COLUMNS)
    outputs.publish_all(
        {"k_sweep": curves, "customer_segments": segmentation.assign(measures)}
    )
    return summarize_candidate_segments(sweep)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = SEGMENT_COUNT,
    seed: int = kmeans.SEED,
    output: str | None = None,
) -> DataFrame:
    """Cluster all customers on the RFM measures and label the segments by mean spend.

    Publishes each segment's size, share and mean measures as ``segment_summary``.
    """
    measures = rfm.compute_rfm_measures(read_clean_lines(spark, data_dir))
    segmentation, scores = run_concurrently(
        spark,
        [
            lambda: Segmentation.fit(measures, segments, seed=seed),
            lambda: rfm.compute_rfm_scores(measures),
        ],
    )
    summary = segment_summary(segmentation.assign(measures))
    JobOutputs(spark, output, "customer_segments").report("segment_summary", summary)
    return cast_decimals_to_double(segmentation.assign(scores))


def learned_segment_report(
    spark: SparkSession,
    data_dir: str,
    segments: int = SEGMENT_COUNT,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Fit a segmentation and report each segment's share, means and spend box plot statistics."""
    measures = rfm.compute_rfm_measures(read_clean_lines(spark, data_dir))
    customers = materialize(
        Segmentation.fit(measures, segments, seed=seed).assign(measures)
    )
    box_plot_stats = compute_segment_box_plots(customers).drop("customers")
    return cast_decimals_to_double(
        segment_summary(customers).join(box_plot_stats, "segment_label")
    )


def segments_by_country(
    spark: SparkSession,
    data_dir: str,
    segments: int = SEGMENT_COUNT,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Fit a separate segmentation for every country."""
    measures = rfm.compute_measures_by_country(read_clean_lines(spark, data_dir))
    return cast_decimals_to_double(
        segment_by_group(measures, ["country"], segments, seed=seed)
    )


def assign_stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer to a segment in each stored model, without refitting."""
    measures = rfm.compute_rfm_measures(read_clean_lines(spark, data_dir))
    centroids = read_input(spark, data_dir, "segment_centres")
    return stored_segments.assign_stored_segments(measures, centroids).drop(
        *rfm.MEASURES
    )


def refine_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each stored model's centroids on the current customers, preserving cluster numbers."""
    measures = rfm.compute_rfm_measures(read_clean_lines(spark, data_dir))
    return stored_segments.refine_centres(
        measures, read_input(spark, data_dir, "segment_centres")
    )


def segment_migration(
    spark: SparkSession, data_dir: str, days: int = MIGRATION_DAYS
) -> DataFrame:
    """Summarize customer and spend migration between stored segments over the last ``days`` days."""
    lines = read_clean_lines(spark, data_dir)
    as_of = reference_time(lines)
    cutoff = as_of and as_of - timedelta(days)
    prior, current = compute_prior_and_current_measures(
        lines, col("invoice_ts") < timestamp(cutoff), cutoff
    )
    centroids = read_input(spark, data_dir, "segment_centres")
    return cast_decimals_to_double(
        stored_segments.segment_migration(prior, current, centroids)
    )


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia (within-cluster sum of squares) for the four customer profile segments."""
    points = _read_standardized_profiles(spark, data_dir)
    return cluster_quality.compute_cluster_inertia(
        points, STANDARDIZED, "segment_label"
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the four customer profile segments and overall (``All``)."""
    points = _read_standardized_profiles(spark, data_dir)
    per_segment = cluster_quality.cluster_silhouette(
        points, STANDARDIZED, "segment_label"
    )
    overall = cluster_quality.overall_silhouette(per_segment).withColumn(
        "segment_label", lit("All")
    )
    return per_segment.unionByName(overall).drop("error_bound")


def _read_standardized_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = read_input(spark, data_dir, "customer_profiles")
    labeled_profiles = profiles.filter(col("segment_label").isin(*SEGMENT_NAMES))
    return Scaling.fit(labeled_profiles, rfm.MEASURES).apply(
        labeled_profiles, prefix="z_"
    )
