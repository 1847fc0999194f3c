"""Class-weighted churn classifiers, fitted with MLlib and saved with their feature metadata."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml import classification as ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, rint, struct
from pyspark.sql.types import NumericType

from tillwise.execution import create_local_df, materialize
from tillwise.functions.probabilities import exceeds
from tillwise.operators.features import FEATURES, build_feature_matrix
from tillwise.operators.scaling import Scaling
from tillwise.operators.splits import SEED, ClassCounts, stratified_sample
from tillwise.sources.versions import VersionStore

LOGISTIC, FOREST, BOOSTED = KINDS = (
    "logistic_regression",
    "random_forest",
    "boosted_trees",
)
TREE_KINDS = (FOREST, BOOSTED)
TOP_FEATURES = 15

_MODEL_CLASSES = {
    LOGISTIC: ml.LogisticRegressionModel,
    FOREST: ml.RandomForestClassificationModel,
    BOOSTED: ml.GBTClassificationModel,
}
_COLUMNS = {"featuresCol": "_features", "labelCol": "_label", "weightCol": "_weight"}
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# A fit runs hundreds of short jobs, so a partition needs enough rows to justify the task overhead.
# Each partition also shuffles a full histogram per tree node, regardless of its row count.
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 300_000
FEW_PARTITIONS = 4

# Weights rounded to binary fractions sum exactly, regardless of the order partial sums are merged.
WEIGHT_STEPS = 2**24


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the classifiers.

    MLlib only considers splits at bin boundaries. Its default of 32 bins would miss sharp
    thresholds, such as a specific recency in days, and grow much larger trees to compensate.

    By default, every model is fitted on all training rows. If ``max_tree_rows`` is set, tree
    models use a seeded, stratified sample of that size; every customer is still scored.
    """

    seed: int = SEED
    max_tree_rows: int | None = None
    logistic_c: float = 1.0
    logistic_iterations: int = 1000
    forest_trees: int = 200
    forest_depth: int = 10
    forest_bins: int = 256
    boosting_trees: int = 200
    boosting_depth: int = 6
    boosting_rate: float = 0.1
    boosting_bins: int = 1024

    def estimator(self, kind: str, rows: int) -> Estimator:
        """Build the MLlib estimator of ``kind`` for a training set of size ``rows``."""
        if kind == LOGISTIC:
            # MLlib averages the loss, whereas C applies to its sum, so divide by the row count.
            return ml.LogisticRegression(
                regParam=1 / (self.logistic_c * rows),
                maxIter=self.logistic_iterations,
                standardization=False,
                **_COLUMNS,
            )
        if kind == FOREST:
            return ml.RandomForestClassifier(
                numTrees=self.forest_trees,
                maxDepth=self.forest_depth,
                maxBins=self.forest_bins,
                featureSubsetStrategy="sqrt",
                seed=self.seed,
                **_COLUMNS,
            )
        # A tiny minInfoGain prevents floating-point noise from splitting pure nodes.
        return ml.GBTClassifier(
            maxIter=self.boosting_trees,
            maxDepth=self.boosting_depth,
            stepSize=self.boosting_rate,
            maxBins=self.boosting_bins,
            minInfoGain=1e-12,
            seed=self.seed,
            **_COLUMNS,
        )


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier with the feature list and scaling needed to prepare its input.

    If either class is missing from the training data, no ``classifier`` is fitted and the model
    predicts ``base_rate`` for every customer.
    """

    kind: str
    features: list[str]
    scaling: Scaling | None
    base_rate: float
    classifier: Model | None

    def score(self, customers: DataFrame) -> DataFrame:
        """Add the churn ``probability`` and a ``prediction`` that is 1 when it exceeds 0.5."""
        self._require_features(customers)
        customers = customers.drop("probability", "prediction")
        if self.classifier is None:
            scored = customers.withColumn("probability", lit(self.base_rate))
        else:
            packed = customers.select(struct("*").alias("_row"), *self.features)
            matrix = build_feature_matrix(packed, self.features)
            inputs = _with_vector(matrix, self.features, self.scaling)
            scored = self.classifier.transform(
                inputs.select("_row", "_features")
            ).select("_row.*", vector_to_array("probability")[1].alias("probability"))
        return scored.withColumn("prediction", exceeds(col("probability")).cast("int"))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the split gain, averaged over trees for a forest."""
        if self.kind not in TREE_KINDS:
            raise ValueError(f"A {self.kind} model has no feature importances.")
        if self.classifier is None:
            return dict.fromkeys(self.features, 0.0)
        return dict(
            zip(self.features, self.classifier.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a new version at ``path``."""
        store = VersionStore(spark, path)
        folder = None
        if self.classifier is not None:
            folder = store.new_folder()
            self.classifier.save(store.locate(folder))
        scaling = self.scaling and asdict(self.scaling)
        store.publish({**vars(self), "scaling": scaling, "classifier": folder})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load the latest model version published at ``path``."""
        store = VersionStore(spark, path)
        metadata = store.require()
        scaling = metadata["scaling"] and Scaling(**metadata["scaling"])
        folder = metadata["classifier"]
        classifier = folder and _MODEL_CLASSES[metadata["kind"]].load(
            store.locate(folder)
        )
        return cls(**{**metadata, "scaling": scaling, "classifier": classifier})

    def _require_features(self, customers: DataFrame) -> None:
        numeric_columns = {
            f.name for f in customers.schema if isinstance(f.dataType, NumericType)
        }
        invalid_features = [
            name for name in self.features if name not in numeric_columns
        ]
        if invalid_features:
            raise ValueError(
                f"Features missing or not numeric: {', '.join(invalid_features)}."
            )


class Trainer:
    """Fits models on feature vectors that are materialized once. Scans ``examples`` three times.

    Random forest bootstrap sampling depends on partitioning and row order. Rows are therefore
    partitioned and sorted by customer ID, with a partition count based on the row count rather
    than the cluster size.
    """

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str] = FEATURES,
        label: str = "is_churned",
        settings: ModelSettings = ModelSettings(),
        fold_col: str | None = None,
    ):
        self._features = list(features)
        self._settings = settings
        rows = build_feature_matrix(examples, features).withColumns(
            {
                "_label": col(label).cast("double"),
                "_fold": col(fold_col) if fold_col else lit(0),
            }
        )
        self.scaling = Scaling.fit(rows, self._features)
        self._everyone = self._for_trees = self._store(rows)
        limit = settings.max_tree_rows
        if limit is not None and self._everyone.counts().customers > limit:
            self._for_trees = self._store(
                stratified_sample(rows, "_label", limit, settings.seed)
            )

    def tasks_per_fit(self) -> int:
        """Return the minimum number of tasks in one pass over the training data."""
        return _choose_partition_count(self._for_trees.counts().customers)

    def fit(self, kind: str, holdout_fold: int | None = None) -> ChurnModel:
        """Fit a model of ``kind`` on the training rows, excluding ``holdout_fold`` if given.

        Balanced class weights are computed from the rows being fitted. The scaling (used only by
        logistic regression) and the boosting weight always come from the full training set.
        """
        if kind not in KINDS:
            raise ValueError(f"Unknown model {kind!r}; choose from {', '.join(KINDS)}.")
        dataset = self._everyone if kind == LOGISTIC else self._for_trees
        counts = dataset.counts(holdout_fold)
        classifier = None
        if counts.active and counts.churned:
            weights = {
                LOGISTIC: counts.balanced_weight("_label"),
                FOREST: rint(counts.balanced_weight("_label") * WEIGHT_STEPS)
                / WEIGHT_STEPS,
                BOOSTED: self._everyone.counts().boosting_weight("_label"),
            }
            inputs = dataset.vectors.filter(
                ~col("_fold").eqNullSafe(holdout_fold)
            ).select(
                col("_scaled" if kind == LOGISTIC else "_raw").alias("_features"),
                col("_label").alias("_label", metadata=_TWO_CLASSES),
                weights[kind].alias("_weight"),
            )
            classifier = self._settings.estimator(kind, counts.customers).fit(inputs)
            _drop_summary(classifier)
        scaling = self.scaling if kind == LOGISTIC else None
        base_rate = counts.churned / (counts.customers or 1)
        return ChurnModel(kind, self._features, scaling, base_rate, classifier)

    def _store(self, rows: DataFrame) -> "_StoredRows":
        counts_by_fold = ClassCounts.by_group(rows, "_label", "_fold")
        row_count = sum(counts.customers for counts in counts_by_fold.values())
        unscaled = rows.withColumn("_values", array(*self._features))
        vectors = (
            self.scaling.apply(unscaled)
            .repartition(_choose_partition_count(row_count), "customer_id")
            .sortWithinPartitions("customer_id", "_values", "_label")
            .select(
                array_to_vector(col("_values")).alias("_raw"),
                array_to_vector(array(*self._features)).alias("_scaled"),
                "_label",
                "_fold",
            )
        )
        return _StoredRows(materialize(vectors), counts_by_fold)


@dataclass(frozen=True)
class _StoredRows:
    vectors: DataFrame
    by_fold: dict[int, ClassCounts]

    def counts(self, holdout_fold: int | None = None) -> ClassCounts:
        fold_counts = [
            counts for fold, counts in self.by_fold.items() if fold != holdout_fold
        ]
        return ClassCounts(
            sum(c.active for c in fold_counts), sum(c.churned for c in fold_counts)
        )


def top_features(
    spark: SparkSession, models: Sequence[ChurnModel], count: int = TOP_FEATURES
) -> DataFrame:
    """Return each tree model's ``count`` most important features, breaking ties by name."""
    rows = []
    for model in models:
        if model.kind in TREE_KINDS:
            ranked = sorted(
                model.importances().items(), key=lambda item: (-item[1], item[0])
            )
            rows += [
                (model.kind, rank, *item) for rank, item in enumerate(ranked[:count], 1)
            ]
    return create_local_df(
        spark,
        rows,
        "model string, importance_rank int, feature string, importance double",
    )


def _drop_summary(classifier: Model) -> None:
    """Remove MLlib's training summary so its SparkSession isn't serialized into scoring tasks.

    A session can't be serialized once any query in it has used an ``Observation``.
    """
    if isinstance(classifier, HasTrainingSummary):
        classifier._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())


def _with_vector(
    matrix: DataFrame, features: Sequence[str], scaling: Scaling | None
) -> DataFrame:
    scaled = scaling.apply(matrix) if scaling else matrix
    return scaled.withColumn("_features", array_to_vector(array(*features)))


def _choose_partition_count(rows: int) -> int:
    """Choose a partition count that grows with the square root of the row count.

    Beyond ``FEW_PARTITIONS``, add partitions only to stay within ``MAX_PARTITION_ROWS``.
    """
    base_count = min(math.isqrt(rows // MIN_PARTITION_ROWS), FEW_PARTITIONS)
    return max(1, base_count, math.ceil(rows / MAX_PARTITION_ROWS))
