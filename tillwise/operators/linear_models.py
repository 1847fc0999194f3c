"""Export and score linear churn models as portable coefficient tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    element_at,
    exp,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tillwise.execution import cross_join_models, create_local_df
from tillwise.functions.numbers import sum_if
from tillwise.operators.classifiers import LOGISTIC, ChurnModel
from tillwise.operators.features import FEATURES, feature_value

INTERCEPT = "intercept"

# Clip terms to this magnitude so that overflows to +inf and -inf cannot sum to NaN.
_MAX_TERM_MAGNITUDE = 1e300


def build_coefficient_table(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return a logistic model's intercept and each feature's mean, scale and weight."""
    if model.kind != LOGISTIC:
        raise ValueError(f"A {model.kind} model has no coefficients.")
    weights = [0.0] * len(model.features)
    intercept = 0.0
    if model.classifier is not None:
        weights = model.classifier.coefficients.toArray().tolist()
        intercept = model.classifier.intercept
    terms = zip(model.features, model.scaling.means, model.scaling.scales, weights)
    return create_local_df(
        spark,
        [(INTERCEPT, 0.0, 1.0, intercept), *terms],
        "feature string, feature_mean double, feature_scale double, weight double",
    )


def score_with_coefficients(
    customers: DataFrame, terms: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute churn ``probability`` and ``prediction`` per customer and ``model`` in ``terms``.

    The stored means and scales are applied without refitting. Terms for unknown features are
    ignored, as are features that have no term in the model.
    """
    position = array_position(lit(list(features)), col("feature")).cast("int")
    term = struct(position.alias("position"), "feature_mean", "feature_scale", "weight")
    models = terms.groupBy("model").agg(
        sum_if(col("feature") == INTERCEPT, "weight").alias(INTERCEPT),
        sort_array(collect_list(when(position > 0, term))).alias("terms"),
    )

    def add_term(acc: Column, term: Column) -> Column:
        value = element_at("values", term.position)
        standardized = _clip_to_finite((value - term.feature_mean) / term.feature_scale)
        return acc + _clip_to_finite(term.weight * standardized)

    inputs = customers.select(
        "customer_id", array(*map(feature_value, features)).alias("values")
    )
    return (
        cross_join_models(inputs, models)
        .withColumn("log_odds", aggregate("terms", col(INTERCEPT), add_term))
        .select(
            "model",
            "customer_id",
            (1 / (1 + exp(-col("log_odds")))).alias("probability"),
            (col("log_odds") > 0).cast("int").alias("prediction"),
        )
    )


def _clip_to_finite(value: Column) -> Column:
    return greatest(lit(-_MAX_TERM_MAGNITUDE), least(lit(_MAX_TERM_MAGNITUDE), value))
