"""Compare churn classifiers on held-out customers and by cross-validation."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop

from tillwise.execution import materialize, pin, run_concurrently
from tillwise.operators import evaluation, splits
from tillwise.operators.classifiers import (
    KINDS,
    ChurnModel,
    ModelSettings,
    Trainer,
    top_features,
)
from tillwise.operators.features import FEATURES

# MLlib caches the binned rows of each running fit, plus per-tree sample counts for a forest. Limit
# the concurrency of large fits to what is needed to keep the cores busy.
CONCURRENT_FITS = 8
TASKS_PER_CORE = 2

# Sentinel fold value for the final model, which is fitted on all training rows.
FINAL_FIT = None


@dataclass(frozen=True)
class Comparison:
    """The fitted models and their evaluation results."""

    models: dict[str, ChurnModel]
    split_summary: DataFrame
    predictions: DataFrame
    fold_scores: DataFrame
    metrics: DataFrame

    def details(self) -> dict[str, Callable[[], DataFrame]]:
        """Return a builder for each detail table underlying ``metrics``, keyed by output name."""
        spark = self.predictions.sparkSession
        return {
            "roc_curves": partial(evaluation.roc_curve, self.predictions),
            "classification_report": partial(
                evaluation.classification_report, self.predictions
            ),
            "confusion_matrix": partial(evaluation.confusion_matrix, self.predictions),
            "feature_importances": partial(
                top_features, spark, list(self.models.values())
            ),
            "split_summary": lambda: self.split_summary,
            "test_predictions": lambda: self.predictions,
            "fold_scores": lambda: self.fold_scores,
        }


class Experiment:
    """Fits and evaluates models on one stratified split of labelled customers."""

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str] = FEATURES,
        label: str = "is_churned",
        test_share: float = splits.TEST_SHARE,
        folds: int = splits.FOLDS,
        settings: ModelSettings = ModelSettings(),
        concurrent_fits: int = CONCURRENT_FITS,
    ):
        if label in features or len(set(features)) < len(features) or not features:
            raise ValueError("List at least one feature, each once, and not the label.")
        self._spark = examples.sparkSession
        self._label = label
        self._test_share = test_share
        self._folds = range(folds)
        dataset = examples.select("customer_id", label, *features)
        self.split = splits.stratified_split(
            dataset, label, test_share, folds, settings.seed
        )
        self._trainer = Trainer(
            splits.filter_training_rows(self.split), features, label, settings, "fold"
        )
        target_tasks = max(
            TASKS_PER_CORE * self._spark.sparkContext.defaultParallelism,
            concurrent_fits,
        )
        target_concurrency = math.ceil(target_tasks / self._trainer.tasks_per_fit())
        self._concurrent_fits = min(concurrent_fits, target_concurrency)

    def fit(self, kinds: Sequence[str] = KINDS) -> dict[str, ChurnModel]:
        """Fit each kind of model on the training set."""
        fit_jobs = [partial(self._trainer.fit, kind) for kind in kinds]
        return dict(
            zip(kinds, run_concurrently(self._spark, fit_jobs, self._concurrent_fits))
        )

    def test(self, kinds: Sequence[str] = KINDS) -> DataFrame:
        """Fit each kind of model on the training set and score the test set."""
        return self._fit_and_predict(kinds, [FINAL_FIT]).drop("fold")

    def cross_validate(self, kinds: Sequence[str] = KINDS) -> DataFrame:
        """Compute each model's AUC per training fold, with the mean and standard deviation."""
        predictions = self._fit_and_predict(kinds, self._folds)
        return _summarize_fold_metrics(
            evaluation.compute_ranking_metrics(predictions, ["model", "fold"])
        )

    def compare(
        self,
        kinds: Sequence[str] = KINDS,
        deliver: Callable[[ChurnModel], None] | None = None,
    ) -> Comparison:
        """Fit, test and cross-validate each kind of model, without selecting a best model.

        The ``deliver`` callback receives each final model as soon as it is fitted, while other
        fits may still be running.
        """
        models = dict.fromkeys(kinds)

        def record_model(model: ChurnModel) -> None:
            models[model.kind] = model
            if deliver:
                deliver(model)

        predictions = self._fit_and_predict(
            kinds, [FINAL_FIT, *self._folds], record_model
        )
        ranking_metrics = pin(
            evaluation.compute_ranking_metrics(predictions, ["model", "fold"])
        )
        is_test = col("fold").isNull()
        test_predictions = predictions.filter(is_test).drop("fold")
        fold_scores = _summarize_fold_metrics(ranking_metrics.filter(~is_test))
        summary = splits.split_summary(self.split, self._label, self._test_share)
        train_rows = lit(splits.filter_training_rows(summary).first().customers).cast(
            "long"
        )
        cv_metrics = fold_scores.groupBy("model").agg(
            F.max("mean_auc").alias("cv_auc_mean"), F.max("std_auc").alias("cv_auc_std")
        )
        metrics = (
            ranking_metrics.filter(is_test)
            .select(
                "model",
                train_rows.alias("train_rows"),
                col("customers").alias("test_rows"),
                "roc_auc",
                "average_precision",
            )
            .join(evaluation.compute_confusion_matrix(test_predictions), "model")
            .join(cv_metrics, "model", "left")
        )
        return Comparison(models, summary, test_predictions, fold_scores, metrics)

    def _fit_and_predict(
        self,
        kinds: Sequence[str],
        folds: Sequence[int | None],
        on_final_fit: Callable[[ChurnModel], None] | None = None,
    ) -> DataFrame:
        """Fit each kind of model with each fold held out, and score the held-out rows.

        Test rows have a null fold. A single fit leaves most cores idle, so fits run concurrently
        and faster models are scored while slower ones are still training.
        """

        def run_fold(kind: str, fold: int | None) -> DataFrame:
            model = self._trainer.fit(kind, fold)
            if on_final_fit and fold is FINAL_FIT:
                on_final_fit(model)
            scored = model.score(
                self.split.filter(col("fold").eqNullSafe(fold))
            ).select(
                lit(kind).alias("model"),
                "fold",
                "customer_id",
                col(self._label).alias("label"),
                "probability",
                "prediction",
            )
            return materialize(scored)

        jobs_slowest_first = [
            partial(run_fold, kind, fold) for kind in reversed(kinds) for fold in folds
        ]
        predictions = run_concurrently(
            self._spark, jobs_slowest_first, self._concurrent_fits
        )
        return reduce(DataFrame.unionByName, predictions).coalesce(
            self.split.rdd.getNumPartitions() or 1
        )


def _summarize_fold_metrics(fold_metrics: DataFrame) -> DataFrame:
    model_window = Window.partitionBy("model")
    return fold_metrics.select(
        "model",
        "fold",
        col("customers").alias("fold_rows"),
        col("churned").alias("fold_churned"),
        col("roc_auc").alias("auc"),
        avg("roc_auc").over(model_window).alias("mean_auc"),
        stddev_pop("roc_auc").over(model_window).alias("std_auc"),
    )
