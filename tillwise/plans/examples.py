"""Jobs that build labelled datasets for churn models from invoice lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.execution import run_concurrently
from tillwise.functions.dates import timestamp
from tillwise.operators import evaluation, features, history, splits
from tillwise.operators.cleaning import reference_time
from tillwise.operators.features import FEATURES
from tillwise.operators.rfm import CHURN_DAYS
from tillwise.operators.scaling import Scaling
from tillwise.plans.common import (
    JobOutputs,
    cast_decimals_to_double,
    load_exports,
    read_clean_lines,
)


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, spend, items, products, weekend share and recent revenue per customer."""
    lines_df = read_clean_lines(spark, data_dir)
    return cast_decimals_to_double(
        features.aggregate_customer_totals(
            lines_df, timestamp(reference_time(lines_df))
        )
    )


def churn_features(
    spark: SparkSession,
    data_dir: str,
    churn_days: int = CHURN_DAYS,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build each customer's 18 behavioural features and inactivity-based churn label.

    ``as_of`` sets the reference time but does not filter rows. Publishes ``feature_names`` and
    ``churn_rate``.
    """
    outputs = JobOutputs(spark, output, "churn_features")
    return _build_features(
        read_clean_lines(spark, data_dir), churn_days, as_of, outputs
    )


def features_from_export(
    spark: SparkSession,
    export: str,
    churn_days: int = CHURN_DAYS,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the churn features from a CSV export of any size, quarantining malformed records.

    Publishes the ingested lines and their ``profile``, ``feature_names`` and ``churn_rate``.
    """
    outputs = JobOutputs(spark, output, "features_from_export")
    lines_df = load_exports(spark, export, outputs).clean_lines()
    return _build_features(lines_df, churn_days, as_of, outputs)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled model input: the 18 features as non-null doubles, and the label."""
    features_df = features.churn_features(read_clean_lines(spark, data_dir))
    return features.build_feature_matrix(features_df).select(
        "customer_id", *FEATURES, "is_churned"
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = splits.TEST_SHARE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Split customers into deterministic training and test sets, stratified by churn label."""
    return stratified_folds(spark, data_dir, test_share, seed=seed).drop("fold")


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    test_share: float = splits.TEST_SHARE,
    folds: int = splits.FOLDS,
    seed: int = splits.SEED,
) -> DataFrame:
    """Assign training customers to deterministic folds, stratified by churn label."""
    labels_df = features.build_churn_labels(read_clean_lines(spark, data_dir))
    return splits.stratified_split(
        labels_df, test_share=test_share, folds=folds, seed=seed
    )


def split_summary(
    spark: SparkSession, data_dir: str, test_share: float = splits.TEST_SHARE
) -> DataFrame:
    """Return the size and churn rate of the training and test sets, and the class weights."""
    labels_df = features.build_churn_labels(read_clean_lines(spark, data_dir))
    return splits.split_summary(labels_df, test_share=test_share)


def scaled_feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize the features using training set statistics only, and publish the scaling."""
    split_df = splits.stratified_split(feature_matrix(spark, data_dir))
    scaling = Scaling.fit(splits.filter_training_rows(split_df), FEATURES)
    JobOutputs(spark, output, "scaled_feature_matrix").publish(
        "scaling", scaling.to_frame(spark)
    )
    return scaling.apply(split_df).select(
        "customer_id", "is_churned", "split", *FEATURES
    )


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature alone predicts the label, to detect target leakage."""
    return evaluation.compute_feature_separation(
        features.churn_features(read_clean_lines(spark, data_dir))
    )


def churn_backtest_examples(
    spark: SparkSession, data_dir: str, horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Build leakage-free examples at two past cutoffs, labelled over the horizon after each."""
    lines_df = read_clean_lines(spark, data_dir)
    cutoffs = history.get_backtest_cutoffs(lines_df, horizon_days)
    return cast_decimals_to_double(
        history.build_backtest_examples(lines_df, cutoffs, horizon_days)
    )


def _build_features(
    lines_df: DataFrame, churn_days: int, as_of: datetime | None, outputs: JobOutputs
) -> DataFrame:
    spark = lines_df.sparkSession
    labelled_df = features.build_labelled_features(lines_df, churn_days, as_of)
    features_df, *_ = run_concurrently(
        spark,
        [
            lambda: features.finalize_features(labelled_df),
            lambda: outputs.report(
                "feature_names", features.build_feature_index(spark)
            ),
            lambda: outputs.report("churn_rate", features.churn_rate(labelled_df)),
        ],
    )
    return cast_decimals_to_double(features_df)
