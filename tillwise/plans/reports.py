"""Jobs that report on customer profiles: segment statistics and dashboard panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.probabilities import DEFAULT_THRESHOLD
from tillwise.operators import dashboard, estimates, profiles
from tillwise.plans.common import JobOutputs, cast_decimals_to_double
from tillwise.sources.inputs import read_input


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment's size, share of customers and mean RFM metrics."""
    return profiles.segment_summary(_profiles(spark, data_dir))


def segment_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each segment's size and spend box plot statistics, and publish RFM scatter points."""
    customers = _profiles(spark, data_dir)
    outputs = JobOutputs(spark, output, "segment_report")
    outputs.publish("customer_landscape", profiles.customer_landscape(customers))
    return cast_decimals_to_double(profiles.compute_segment_box_plots(customers))


def approx_segment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the RFM metrics for each segment."""
    return estimates.approx_segment_quartiles(_profiles(spark, data_dir))


def at_risk_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Publish the retention contact list, partitioned by segment and sorted by descending spend."""
    contacts = (
        profiles.build_contact_list(_profiles(spark, data_dir), threshold)
        .withColumn("segment", profiles.segment_folder_name())
        .sortWithinPartitions("segment", "priority")
    )
    published = JobOutputs(spark, output, "at_risk_customers").publish(
        "contacts", contacts, ["segment"]
    )
    return cast_decimals_to_double(published.drop("segment"))


def dashboard_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the dashboard for every saved view: return its KPIs and publish its panels.

    The filtered customers are published first, as ``scatter_points``. Every other panel is
    computed from that table, so all panels describe the same customers.
    """
    outputs = JobOutputs(spark, output, "dashboard_report")
    views = _read_views(spark, data_dir)
    filtered_profiles = _publish_panels(_profiles(spark, data_dir), views, outputs)
    return cast_decimals_to_double(dashboard.compute_kpis(filtered_profiles, views))


def dashboard_view(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
    min_revenue: float | None = None,
    max_revenue: float | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return per-segment KPIs and publish all dashboard panels for an ad hoc view.

    Omitted filters are not applied.
    """
    outputs = JobOutputs(spark, output, "dashboard_view")
    view = dashboard.create_ad_hoc_view(
        spark, segments, countries, min_revenue, max_revenue, threshold
    )
    filtered_profiles = _publish_panels(_profiles(spark, data_dir), view, outputs)
    return cast_decimals_to_double(
        dashboard.compute_segment_kpis(filtered_profiles, view).drop("filter_id")
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available options for the dashboard filters."""
    return dashboard.get_filter_options(_profiles(spark, data_dir))


def filtered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers in each saved view."""
    return cast_decimals_to_double(
        dashboard.scatter_points(_read_filtered_customers(spark, data_dir))
    )


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's size, share of customers and revenue in each saved view."""
    return cast_decimals_to_double(
        dashboard.segment_revenue(_read_filtered_customers(spark, data_dir))
    )


def churn_histogram(
    spark: SparkSession, data_dir: str, bins: int = dashboard.HISTOGRAM_BINS
) -> DataFrame:
    """Compute the churn probability histogram per segment in each saved view."""
    return dashboard.churn_histogram(_read_filtered_customers(spark, data_dir), bins)


def top_at_risk(
    spark: SparkSession, data_dir: str, count: int = dashboard.TOP_CUSTOMERS
) -> DataFrame:
    """List the at-risk customers with the highest spend in each saved view."""
    return cast_decimals_to_double(
        dashboard.top_at_risk(_read_filtered_customers(spark, data_dir), count)
    )


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and recommended actions of the four campaign audiences in each saved view."""
    return dashboard.campaign_audiences(
        _read_filtered_customers(spark, data_dir), _read_views(spark, data_dir)
    )


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute at-risk customer counts and revenue per churn threshold in each saved view."""
    filtered_profiles = _read_filtered_customers(spark, data_dir)
    return cast_decimals_to_double(
        dashboard.risk_threshold_sweep(filtered_profiles, _read_views(spark, data_dir))
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute KPIs by segment and country, with subtotals and a grand total."""
    return cast_decimals_to_double(
        dashboard.build_kpi_cube(_profiles(spark, data_dir), threshold)
    )


def _publish_panels(
    customers: DataFrame, views: DataFrame, outputs: JobOutputs
) -> DataFrame:
    filtered_profiles = outputs.publish(
        "scatter_points", dashboard.select_customers(customers, views)
    )
    outputs.publish_all(
        {
            "segment_revenue": dashboard.segment_revenue(filtered_profiles),
            "churn_histogram": dashboard.churn_histogram(filtered_profiles),
            "top_at_risk": dashboard.top_at_risk(filtered_profiles),
            "campaign_audiences": dashboard.campaign_audiences(
                filtered_profiles, views
            ),
        }
    )
    return filtered_profiles


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "customer_profiles")


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "saved_filters")


def _read_filtered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.select_customers(
        _profiles(spark, data_dir), _read_views(spark, data_dir)
    )
