"""Apply, update and compare segmentations that are stored as a table of cluster centres.

The table has one row per ``model`` and ``cluster_no``. It holds the centre's three RFM measures
and, in ``<measure>_scale``, the divisor used to scale differences in each measure.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    get,
    inline,
    sort_array,
    struct,
)

from tillwise.functions.numbers import percent
from tillwise.operators import kmeans, lloyd
from tillwise.operators.rfm import MEASURES
from tillwise.operators.segments import with_segment_labels

NEW_CUSTOMER_LABEL = "New"


def assign_stored_segments(rfm_df: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the nearest ``cluster_no``, its ``distance`` and its label per model and customer."""
    clustered_df = kmeans.assign(
        rfm_df, _group_centres_by_model(centres), MEASURES
    ).select(
        "model",
        *rfm_df.columns,
        get("cluster_nos", "cluster").alias("cluster_no"),
        "distance",
    )
    return with_segment_labels(clustered_df, "cluster_no", ["model"])


def refine_centres(
    rfm_df: DataFrame, centres: DataFrame, max_iterations: int = lloyd.MAX_ITERATIONS
) -> DataFrame:
    """Warm-start K-Means from each model's centres and run to convergence or ``max_iterations``.

    Cluster numbers and scales are preserved, so reports on the model remain comparable.
    """
    refined_df = lloyd.run_lloyd(
        rfm_df,
        _group_centres_by_model(centres),
        MEASURES,
        max_iterations=max_iterations,
    )
    clusters = arrays_zip("cluster_nos", "sizes", "means", "inertias")
    return refined_df.select("model", inline(clusters)).select(
        "model",
        col("cluster_nos").alias("cluster_no"),
        col("sizes").alias("customers"),
        *(col("means")[i].alias(name) for i, name in enumerate(MEASURES)),
        col("inertias").alias("inertia"),
    )


def segment_migration(
    previous_df: DataFrame, current_df: DataFrame, centres: DataFrame
) -> DataFrame:
    """Aggregate customer counts and current spend by model and segment transition.

    Clusters are labelled independently for each RFM snapshot. Customers that appear only in
    ``current_df`` get the source segment ``New``.
    """
    previous_labels_df = assign_stored_segments(previous_df, centres).select(
        "model", "customer_id", col("segment_label").alias("from_label")
    )
    source_window = Window.partitionBy("model", "from_label")
    return (
        assign_stored_segments(current_df, centres)
        .join(previous_labels_df, ["model", "customer_id"], "left")
        .fillna({"from_label": NEW_CUSTOMER_LABEL})
        .groupBy("model", "from_label", col("segment_label").alias("to_label"))
        .agg(count("*").alias("customers"), F.sum("monetary").alias("monetary"))
        .withColumn(
            "from_pct", percent("customers", F.sum("customers").over(source_window))
        )
    )


def _group_centres_by_model(centres: DataFrame) -> DataFrame:
    """Return one row per model, with its centres sorted by cluster number."""
    centre = struct("cluster_no", array(*MEASURES).alias("position"))
    sorted_centres = sort_array(collect_list(centre))
    return centres.groupBy("model").agg(
        array(*(F.max(f"{name}_scale") for name in MEASURES)).alias("scales"),
        sorted_centres["position"].alias("centres"),
        sorted_centres["cluster_no"].alias("cluster_nos"),
    )
