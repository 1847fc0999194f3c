"""Jobs that evaluate stored hold-out predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.probabilities import DEFAULT_THRESHOLD
from tillwise.operators import estimates, evaluation
from tillwise.plans.common import cast_decimals_to_double
from tillwise.sources.inputs import read_input


def model_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision."""
    return evaluation.compute_ranking_metrics(_read_predictions(spark, data_dir))


def approx_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and average precision to within 0.005."""
    return estimates.approx_ranking_metrics(_read_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return evaluation.roc_curve(_read_predictions(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct probability threshold."""
    return evaluation.compute_precision_recall_curve(_read_predictions(spark, data_dir))


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count customers by model, actual class and predicted class."""
    return evaluation.confusion_matrix(
        _read_predictions(spark, data_dir), threshold=threshold
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, plus accuracy and averages."""
    return evaluation.classification_report(
        _read_predictions(spark, data_dir), threshold=threshold
    )


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flagged customers, true positives and their revenue at each campaign threshold."""
    profiles = read_input(spark, data_dir, "customer_profiles")
    return cast_decimals_to_double(
        evaluation.compute_threshold_tradeoff(
            _read_predictions(spark, data_dir), profiles
        )
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_predictions(
        read_input(spark, data_dir, "model_scores")
    )
