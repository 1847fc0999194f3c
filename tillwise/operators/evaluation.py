"""Exact evaluation metrics for churn predictions.

The input has one row per prediction, with a ``label`` of 0 (active) or 1 (churned) and a
``probability``. ``by`` names the columns that identify a model. Probabilities are never binned
or rounded, and tied rows always fall on the same side of a threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillwise.execution import create_local_df
from tillwise.functions.numbers import ratio, ratio_or_zero, sum_or_zero, sum_if
from tillwise.functions.probabilities import (
    DEFAULT_THRESHOLD,
    exceeds,
    is_probability,
    explode_slider_steps,
    slider_threshold,
    steps_exceeded,
)
from tillwise.operators.features import FEATURES, build_feature_matrix
from tillwise.operators.ordering import with_running_totals

ACTIVE, CHURNED = "Active", "Churned"
BY_MODEL = ("model",)


def filter_valid_predictions(scores: DataFrame) -> DataFrame:
    """Return deduplicated predictions that have a valid label and probability."""
    is_valid = col("label").isin(0, 1) & is_probability(col("probability"))
    return (
        scores.filter(is_valid)
        .select("model", "customer_id", "label", "probability")
        .distinct()
    )


def compute_ranking_metrics(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute ``customers``, ``churned``, ``roc_auc`` and ``average_precision`` per model."""
    return _count_by_threshold(predictions, by).groupBy(*by).agg(*ranking_aggregates())


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count ``churned`` and ``active`` labels."""
    label = col("label")
    return [count_if(label == 1).alias("churned"), count_if(label == 0).alias("active")]


def ranking_aggregates() -> list[Column]:
    """Return aggregate expressions for the ranking metrics.

    Expects class counts and running totals by descending threshold. The AUC counts a tied pair as
    0.5 and is null if a class is absent. Average precision is the step-wise sum, without
    interpolation, and is 0 if there are no churned rows.
    """
    churned = F.sum("churned")
    active = F.sum("active")
    concordant_pairs = F.sum(
        col("active") * (col("running_churned") - col("churned") / 2)
    )
    return [
        (churned + active).alias("customers"),
        churned.alias("churned"),
        ratio(concordant_pairs, churned.cast("double") * active).alias("roc_auc"),
        ratio_or_zero(F.sum(col("churned") * _precision()), churned).alias(
            "average_precision"
        ),
    ]


def roc_curve(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the ROC curve, from (0, 0) to (1, 1), for each model that has both classes.

    An intermediate point is dropped if the steps before and after it are equal.
    """

    def roc_point(
        false_positives: Column, true_positives: Column, threshold: Column
    ) -> Column:
        return struct(
            false_positives.alias("false_positives"),
            true_positives.alias("true_positives"),
            threshold.alias("threshold"),
        )

    current_point = roc_point(
        col("running_active"), col("running_churned"), col("threshold")
    )
    origin = roc_point(lit(0), lit(0), lit(None))
    is_first = _predicted_positives() == col("churned") + col("active")
    points = when(is_first, array(origin, current_point)).otherwise(
        array(current_point)
    )
    is_redundant = expr("next_churned <=> churned AND next_active <=> active")
    return (
        _count_by_threshold(predictions, by)
        .filter((col("total_churned") > 0) & (col("total_active") > 0))
        .filter(is_first | ~is_redundant)
        .withColumn("at", explode(points))
        .select(
            *by,
            "at.*",
            ratio("at.false_positives", "total_active").alias("fpr"),
            ratio("at.true_positives", "total_churned").alias("tpr"),
        )
    )


def compute_precision_recall_curve(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute precision and recall at each distinct probability, for models with churned rows."""
    return (
        _count_by_threshold(predictions, by)
        .filter(col("total_churned") > 0)
        .select(
            *by,
            _predicted_positives().alias("flagged"),
            "threshold",
            col("running_churned").alias("true_positives"),
            _precision().alias("precision"),
            ratio("running_churned", "total_churned").alias("recall"),
        )
    )


def compute_confusion_matrix(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per model, predicting churn above ``threshold``."""
    churned = col("label") == 1
    flagged = exceeds(col("probability"), threshold)
    return predictions.groupBy(*by).agg(
        count_if(~churned & ~flagged).alias("tn"),
        count_if(~churned & flagged).alias("fp"),
        count_if(churned & ~flagged).alias("fn"),
        count_if(churned & flagged).alias("tp"),
    )


def confusion_matrix(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count ``customers`` by ``actual`` and ``predicted`` class, returning four rows per model."""
    cells = {
        "tn": (ACTIVE, ACTIVE),
        "fp": (ACTIVE, CHURNED),
        "fn": (CHURNED, ACTIVE),
        "tp": (CHURNED, CHURNED),
    }
    rows = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(cell).alias("customers"),
        )
        for cell, (actual, predicted) in cells.items()
    ]
    return compute_confusion_matrix(predictions, by, threshold).select(
        *by, inline(array(*rows))
    )


def classification_report(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute per-class precision, recall and F1, their averages, and accuracy; 0/0 yields 0."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    active_support, churned_support = tn + fp, fn + tp
    total_support = active_support + churned_support

    def class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        return [
            ratio_or_zero(true_pos, true_pos + false_pos),
            ratio_or_zero(true_pos, true_pos + false_neg),
            ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        ]

    def report_row(name: str, values: Sequence[Column], support: Column) -> Column:
        metrics = [
            value.alias(n) for value, n in zip(values, ("precision", "recall", "f1"))
        ]
        return struct(lit(name).alias("report_row"), *metrics, support.alias("support"))

    active_metrics = class_metrics(tn, fn, fp)
    churned_metrics = class_metrics(tp, fp, fn)
    metric_pairs = list(zip(active_metrics, churned_metrics))
    weighted = [
        (a * active_support + c * churned_support) / total_support
        for a, c in metric_pairs
    ]
    rows = array(
        report_row(ACTIVE, active_metrics, active_support),
        report_row(CHURNED, churned_metrics, churned_support),
        report_row(
            "accuracy", [lit(None), lit(None), (tn + tp) / total_support], total_support
        ),
        report_row("macro avg", [(a + c) / 2 for a, c in metric_pairs], total_support),
        report_row("weighted avg", weighted, total_support),
    )
    return compute_confusion_matrix(predictions, by, threshold).select(
        *by, inline(rows)
    )


def compute_threshold_tradeoff(
    predictions: DataFrame, profiles: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute flagged customers, true positives, and caught and missed revenue per slider step.

    Customers without a profile are counted but contribute no revenue. Only churned customers'
    revenue is needed, so only they are joined to ``profiles``.
    """
    binned = predictions.withColumn("exceeded", steps_exceeded(col("probability")))
    counts = binned.groupBy(*by, "exceeded").agg(*class_count_aggregates())
    churned_revenue = (
        binned.filter(col("label") == 1)
        .join(profiles.select("customer_id", "monetary"), "customer_id")
        .groupBy(*by, "exceeded")
        .agg(F.sum("monetary").alias("revenue"))
    )
    above_threshold = col("step") < col("exceeded")
    true_positives = sum_if(above_threshold, "churned")
    predicted_positives = true_positives + sum_if(above_threshold, "active")
    return (
        counts.unionByName(churned_revenue, allowMissingColumns=True)
        .withColumn("step", explode_slider_steps())
        .groupBy(*by, "step")
        .agg(
            slider_threshold(col("step")).alias("threshold"),
            predicted_positives.alias("flagged"),
            true_positives.alias("caught"),
            ratio_or_zero(true_positives, predicted_positives).alias("precision"),
            ratio_or_zero(true_positives, sum_or_zero("churned")).alias("recall"),
            sum_if(above_threshold, "revenue").alias("caught_revenue"),
            sum_if(~above_threshold, "revenue").alias("missed_revenue"),
        )
    )


def compute_feature_separation(
    examples: DataFrame, features: Sequence[str] = FEATURES, label: str = "is_churned"
) -> DataFrame:
    """Compute each feature's univariate ROC AUC and its mean for each class.

    A ``separation`` near 1 indicates that the feature leaks the label.
    """
    matrix = build_feature_matrix(
        examples.select(col(label).alias("label"), *features), features
    )
    unpivoted = matrix.unpivot("label", list(features), "feature", "value")

    def class_mean(name: str) -> Column:
        return ratio(F.sum(col("threshold") * col(name)), F.sum(name)).alias(
            f"mean_{name}"
        )

    metrics = (
        _count_by_threshold(unpivoted, ["feature"], "value")
        .groupBy("feature")
        .agg(class_mean("active"), class_mean("churned"), *ranking_aggregates())
    )
    auc = col("roc_auc")
    feature_names = create_local_df(
        examples.sparkSession, zip(features), "feature string"
    )
    return feature_names.join(metrics, "feature", "left").select(
        "feature",
        "mean_active",
        "mean_churned",
        auc.alias("auc"),
        greatest(auc, 1 - auc).alias("separation"),
    )


def _count_by_threshold(
    predictions: DataFrame, by: Sequence[str], score: str = "probability"
) -> DataFrame:
    """Count each class per distinct score, with running totals in descending score order."""
    counts = predictions.groupBy(*by, col(score).alias("threshold")).agg(
        *class_count_aggregates()
    )
    return with_running_totals(counts, by, [desc("threshold")], ["churned", "active"])


def _predicted_positives() -> Column:
    return col("running_churned") + col("running_active")


def _precision() -> Column:
    return ratio("running_churned", _predicted_positives())
