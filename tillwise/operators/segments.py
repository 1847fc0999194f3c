"""Customer segmentation: K-Means clusters of recency, frequency and spend, labelled by spend.

Labels depend only on mean spend. "At Risk" is the cluster with the third-highest mean spend and
does not indicate a customer's churn probability.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    element_at,
    get,
    least,
    lit,
    posexplode,
    row_number,
)

from tillwise.execution import join_lookup, create_local_df
from tillwise.operators import kmeans
from tillwise.operators.rfm import MEASURES
from tillwise.sources.versions import VersionStore

# Ordered by descending mean spend. Any additional clusters share the last name.
SEGMENT_NAMES = ("Champions", "Loyal", "At Risk", "Dormant")
SEGMENT_COUNT = len(SEGMENT_NAMES)


@dataclass(frozen=True)
class Segmentation:
    """A fitted segmentation model: the scales, centres and labels used to assign customers."""

    scales: list[float]
    centres: list[list[float]]
    labels: list[str]

    @classmethod
    def fit(
        cls,
        rfm_df: DataFrame,
        k: int = SEGMENT_COUNT,
        starts: int = kmeans.STARTS,
        seed: int = kmeans.SEED,
        names: Sequence[str] = SEGMENT_NAMES,
    ) -> "Segmentation":
        """Cluster all customers. Segments are numbered from 0 by descending mean spend."""
        model = kmeans.fit_kmeans(
            rfm_df, MEASURES, [k], starts=starts, seed=seed
        ).first()
        if model is None:
            return cls([1.0] * len(MEASURES), [], [])
        spend_idx = MEASURES.index("monetary")
        non_empty = [cluster for cluster, size in enumerate(model.sizes) if size]
        centres = [
            model.centres[c]
            for c in sorted(non_empty, key=lambda c: -model.means[c][spend_idx])
        ]
        labels = [*names, *[names[-1]] * len(centres)][: len(centres)]
        return cls(model.scales, centres, labels)

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add the nearest centre's ``segment`` number and ``segment_label``."""
        model_df = create_local_df(
            rfm_df.sparkSession,
            [(self.scales, self.centres, self.labels)],
            "scales array<double>, centres array<array<double>>, labels array<string>",
        )
        return kmeans.assign(rfm_df, model_df, MEASURES).select(
            *rfm_df.columns,
            col("cluster").alias("segment"),
            get("labels", "cluster").alias("segment_label"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the segmentation at ``path``."""
        VersionStore(spark, path).publish(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        """Load the latest segmentation published at ``path``."""
        return cls(**VersionStore(spark, path).require())


def label_clusters(
    clustered_df: DataFrame,
    cluster_col: str,
    by: Sequence[str] = (),
    names: Sequence[str] = SEGMENT_NAMES,
) -> DataFrame:
    """Label each non-empty cluster by mean spend rank, breaking ties by lower cluster number."""
    spend_window = Window.partitionBy(*by).orderBy(desc("mean_spend"), cluster_col)
    label = _label_for_rank(row_number().over(spend_window), names)
    return (
        clustered_df.groupBy(*by, cluster_col)
        .agg(avg("monetary").alias("mean_spend"))
        .select(*by, cluster_col, label.alias("segment_label"))
    )


def with_segment_labels(
    clustered_df: DataFrame,
    cluster_col: str,
    by: Sequence[str] = (),
    names: Sequence[str] = SEGMENT_NAMES,
) -> DataFrame:
    """Add the ``segment_label`` of each customer's cluster."""
    return join_lookup(
        clustered_df,
        label_clusters(clustered_df, cluster_col, by, names),
        [*by, cluster_col],
    )


def summarize_candidate_segments(
    models_df: DataFrame, names: Sequence[str] = SEGMENT_NAMES
) -> DataFrame:
    """Summarize the labelled segments of each candidate model in a k sweep over RFM measures."""
    clusters_df = models_df.select("*", posexplode("sizes").alias("cluster", "size"))
    means = {name: col("means")[col("cluster")][i] for i, name in enumerate(MEASURES)}
    rank = row_number().over(
        Window.partitionBy("k").orderBy(-means["monetary"], "cluster")
    )
    return clusters_df.filter(col("size") > 0).select(
        "k",
        rank.alias("spend_rank"),
        _label_for_rank(rank, names).alias("segment_label"),
        col("size").alias("customers"),
        *(mean.alias(f"avg_{name}") for name, mean in means.items()),
        "inertia",
        "silhouette",
    )


def segment_by_group(
    rfm_df: DataFrame,
    by: Sequence[str],
    k: int = SEGMENT_COUNT,
    starts: int = kmeans.STARTS,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Add ``segment_label`` by scaling and clustering each ``by`` group independently."""
    models_df = kmeans.fit_kmeans(rfm_df, MEASURES, [k], by, starts, seed)
    clustered_df = kmeans.assign(
        rfm_df, models_df.select(*by, "scales", "centres"), MEASURES, by
    )
    return with_segment_labels(clustered_df, "cluster", by).select(
        *rfm_df.columns, "segment_label"
    )


def _label_for_rank(spend_rank: Column, names: Sequence[str]) -> Column:
    return element_at(lit(list(names)), least(spend_rank, lit(len(names))))
