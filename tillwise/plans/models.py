"""Jobs that train, compare and apply churn models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillwise.execution import join_lookup, materialize, run_concurrently
from tillwise.functions.dates import timestamp
from tillwise.operators import evaluation, history, profiles, splits
from tillwise.operators.classifiers import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    TOP_FEATURES,
    TREE_KINDS,
    ChurnModel,
    ModelSettings,
    Trainer,
    top_features,
)
from tillwise.operators.cleaning import SALE_COLUMNS, clean_messages
from tillwise.operators.comparison import Experiment
from tillwise.operators.features import (
    FEATURES,
    NON_LEAKY_FEATURES,
    churn_features,
    with_rfm_measures,
)
from tillwise.operators.linear_models import (
    build_coefficient_table,
    score_with_coefficients,
)
from tillwise.operators.rfm import CHURN_DAYS, MEASURES
from tillwise.operators.segments import Segmentation
from tillwise.plans.common import (
    JobOutputs,
    cast_decimals_to_double,
    log_rows,
    read_clean_lines,
)
from tillwise.sources.inputs import read_input

SEGMENTATION = "segmentation"
CHURN_MODEL = "churn_model"
KNOWN_CUSTOMERS = "known_customers"


def compare_churn_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = FEATURES,
    target: str = "is_churned",
    test_share: float = splits.TEST_SHARE,
    seed: int = splits.SEED,
    max_tree_rows: int | None = ModelSettings.max_tree_rows,
) -> DataFrame:
    """Compare logistic, random forest and boosted models on a test set and by cross-validation.

    ``target`` is a 0/1 column of the churn features, or a SQL predicate over them. Publishes the
    models, train/test split, test predictions, classification reports and fold scores.
    """
    examples = churn_features(read_clean_lines(spark, data_dir))
    label_col = target if target in examples.columns else "target"
    labelled = examples.withColumn(label_col, expr(target).cast("int"))
    settings = ModelSettings(seed=seed, max_tree_rows=max_tree_rows)
    experiment = Experiment(
        labelled, features, label_col, test_share, settings=settings
    )
    outputs = JobOutputs(spark, output, "compare_churn_models")
    comparison = experiment.compare(deliver=outputs.publish_model)
    outputs.publish_all(
        {**comparison.details(), "model_comparison": comparison.metrics}
    )
    for name in ("split_summary", "classification_report"):
        log_rows(name, outputs.table(name).read())
    return outputs.table("model_comparison").read()


def compare_models_on_chosen_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = NON_LEAKY_FEATURES,
    target: str = "is_churned",
    test_share: float = 0.2,
    seed: int = 7,
) -> DataFrame:
    """Compare the three models, by default excluding features that cause target leakage."""
    metrics = compare_churn_models(
        spark, data_dir, output, features, target, test_share, seed
    )
    return metrics.select(
        "model",
        lit(len(features)).alias("features"),
        "train_rows",
        "test_rows",
        (col("fn") + col("tp")).alias("test_churned"),
        *metrics.drop("model", "train_rows", "test_rows").columns,
    )


def fitted_model_roc_curves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the three models and return each one's ROC curve and AUC on the test set.

    Publishes the underlying labels and probabilities as ``test_predictions``.
    """
    predictions = Experiment(churn_features(read_clean_lines(spark, data_dir))).test()
    published = JobOutputs(spark, output, "fitted_model_roc_curves").publish(
        "test_predictions", predictions
    )
    auc_by_model = evaluation.compute_ranking_metrics(published).select(
        "model", "roc_auc"
    )
    return join_lookup(evaluation.roc_curve(published), auc_by_model, ["model"])


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC on five training folds, with the mean and standard deviation."""
    return Experiment(
        churn_features(read_clean_lines(spark, data_dir))
    ).cross_validate()


def top_feature_importances(
    spark: SparkSession, data_dir: str, count: int = TOP_FEATURES
) -> DataFrame:
    """Return the top features by importance for the random forest and boosted trees."""
    models = Experiment(churn_features(read_clean_lines(spark, data_dir))).fit(
        TREE_KINDS
    )
    return top_features(spark, list(models.values()), count)


def random_forest_churn_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and publish the class-balanced random forest, and score every customer with it."""
    return _train_and_score(spark, data_dir, FOREST, output)


def boosted_trees_churn_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and publish the class-weighted boosted trees, and score every customer with them."""
    return _train_and_score(spark, data_dir, BOOSTED, output)


def logistic_churn_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit balanced logistic regression on all customers; publish its coefficients and scaling."""
    examples = materialize(churn_features(read_clean_lines(spark, data_dir)))
    coefficients = build_coefficient_table(spark, Trainer(examples).fit(LOGISTIC))
    return JobOutputs(spark, output, "logistic_churn_model").publish(
        "coefficients", coefficients
    )


def score_with_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with each stored linear model, without training."""
    customers = churn_features(read_clean_lines(spark, data_dir))
    return score_with_coefficients(
        customers, read_input(spark, data_dir, "churn_weights")
    )


def churn_forecast(
    spark: SparkSession,
    data_dir: str,
    model: str = LOGISTIC,
    horizon_days: int = CHURN_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Predict churn (no purchase within the horizon): train on one period and test on the next.

    Publishes the test period's ROC AUC and average precision as ``forecast_metrics``.
    """
    lines = read_clean_lines(spark, data_dir)
    cutoffs = history.get_backtest_cutoffs(lines, horizon_days)
    examples = materialize(
        history.build_backtest_examples(lines, cutoffs, horizon_days)
    )
    is_test_period = col("cutoff") == timestamp(max(cutoffs, default=None))
    fitted_model = Trainer(examples.filter(~is_test_period), label="will_churn").fit(
        model
    )
    forecast = fitted_model.score(examples.filter(is_test_period))
    predictions = forecast.withColumnRenamed("will_churn", "label")
    metrics = evaluation.compute_ranking_metrics(predictions, ["cutoff"])
    JobOutputs(spark, output, "churn_forecast").report("forecast_metrics", metrics)
    return forecast.select(
        "customer_id", "recency_days", "will_churn", "probability", "prediction"
    )


def customer_profile_build(
    spark: SparkSession, data_dir: str, output: str | None = None, model: str = LOGISTIC
) -> DataFrame:
    """Publish dashboard customer profiles: RFM metrics, segment, churn probability and country."""
    lines = read_clean_lines(spark, data_dir)
    examples = materialize(churn_features(lines))
    scored = profiles.score_customers(
        examples, *_fit_segmentation_and_churn_model(examples, model)
    )
    customers = profiles.customer_profiles(scored, lines)
    outputs = JobOutputs(spark, output, "customer_profile_build")
    return cast_decimals_to_double(outputs.publish("customer_profiles", customers))


def rescore_with_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None, model: str = LOGISTIC
) -> DataFrame:
    """Score customers from both the history and the feed with models fitted on the history only.

    The first run trains the models and saves them in ``output``. Later runs only load them.
    """
    outputs = JobOutputs(spark, output, "rescore_with_saved_models")
    lines = read_clean_lines(spark, data_dir)
    if not outputs.table(KNOWN_CUSTOMERS).exists():
        _train_and_save(lines, model, outputs)
    # Building features scans the lines three times, so materialize the feed to deduplicate once.
    messages = clean_messages(read_input(spark, data_dir, "invoice_feed")).select(
        *SALE_COLUMNS
    )
    feed_lines = JobOutputs(spark, None, "feed_sales").publish("lines", messages)
    all_lines = lines.select(*SALE_COLUMNS).union(feed_lines)
    return cast_decimals_to_double(_load_and_score(all_lines, outputs))


def _train_and_score(
    spark: SparkSession, data_dir: str, kind: str, output: str | None
) -> DataFrame:
    experiment = Experiment(churn_features(read_clean_lines(spark, data_dir)))
    model = experiment.fit([kind])[kind]
    model.save(spark, JobOutputs(spark, output, kind).path(kind))
    scored = model.score(experiment.split)
    return scored.select(
        "customer_id", "is_churned", "split", "probability", "prediction"
    )


def _fit_segmentation_and_churn_model(
    examples: DataFrame, kind: str
) -> list[Segmentation | ChurnModel]:
    return run_concurrently(
        examples.sparkSession,
        [
            lambda: Segmentation.fit(with_rfm_measures(examples)),
            lambda: Experiment(examples).fit([kind])[kind],
        ],
    )


def _train_and_save(lines: DataFrame, kind: str, outputs: JobOutputs) -> None:
    examples = materialize(churn_features(lines))
    outputs.publish_all(
        dict(
            zip(
                (SEGMENTATION, CHURN_MODEL),
                _fit_segmentation_and_churn_model(examples, kind),
            )
        )
    )
    # Publish this table last because it is also the completion marker for training.
    outputs.publish(KNOWN_CUSTOMERS, examples.select("customer_id"))


def _load_and_score(lines: DataFrame, outputs: JobOutputs) -> DataFrame:
    spark = lines.sparkSession
    segmentation = Segmentation.load(spark, outputs.path(SEGMENTATION))
    churn_model = ChurnModel.load(spark, outputs.path(CHURN_MODEL))
    known_customers = (
        outputs.table(KNOWN_CUSTOMERS).read().withColumn("is_new", lit(False))
    )
    return (
        profiles.score_customers(churn_features(lines), segmentation, churn_model)
        .join(known_customers, "customer_id", "left")
        .fillna({"is_new": True})
        .select(
            "customer_id", "is_new", *MEASURES, "segment_label", "churn_probability"
        )
    )
