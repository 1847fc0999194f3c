from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr, lit

from tests import brute_force
from tests.support import assert_rows_equal
from tillwise.execution import pin, run_concurrently
from tillwise.operators.classifiers import (
    BOOSTED,
    FOREST,
    KINDS,
    LOGISTIC,
    TREE_KINDS,
    ChurnModel,
    ModelSettings,
    Trainer,
    top_features,
)
from tillwise.operators.comparison import Experiment
from tillwise.operators.linear_models import (
    build_coefficient_table,
    score_with_coefficients,
)
from tillwise.operators.splits import stratified_sample

FEATURES = ["signal", "noise", "constant"]

# Small models suffice to test training and evaluation; test_model_jobs fits full-size ones.
SMALL_MODEL_SETTINGS = ModelSettings(
    forest_trees=10, forest_depth=4, boosting_trees=3, boosting_depth=2
)


@pytest.fixture(scope="module")
def examples(spark):
    """Generate customers with about 20% churn, where churn probability increases with `signal`."""
    return pin(
        spark.range(0, 2000, numPartitions=1).selectExpr(
            "id AS customer_id",
            "randn(1) * 100 AS signal",
            "if(id % 9 = 0, NULL, randn(2)) AS noise",
            "7 AS constant",
            "int(signal / 100 + randn(3) / 2 > 0.94) AS is_churned",
        )
    )


@pytest.fixture(scope="module")
def comparison(examples):
    return Experiment(examples, FEATURES, settings=SMALL_MODEL_SETTINGS).compare()


def test_default_hyperparameters(spark):
    logistic, forest, boosted = (
        ModelSettings().estimator(kind, rows=500) for kind in KINDS
    )
    assert (logistic.getMaxIter(), logistic.getRegParam()) == (1000, 1 / 500)
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        200,
        10,
        42,
    )
    assert (boosted.getMaxIter(), boosted.getMaxDepth(), boosted.getStepSize()) == (
        200,
        6,
        0.1,
    )


def test_metrics_match_holdout_predictions_and_fold_scores(comparison):
    predictions = comparison.predictions.toPandas()
    folds = comparison.fold_scores.toPandas()
    metrics = comparison.metrics.collect()

    assert {row.model for row in metrics} == set(KINDS)
    for row in metrics:
        test_set = predictions[predictions.model == row.model]
        scores = folds[folds.model == row.model]
        confusion_counts = np.bincount(
            2 * test_set.label + test_set.prediction
        ).tolist()
        assert (row.train_rows, row.test_rows, scores.fold_rows.sum()) == (
            1500,
            500,
            1500,
        )
        assert [row.tn, row.fp, row.fn, row.tp] == confusion_counts
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(test_set.label, test_set.probability)
        )
        assert row.cv_auc_mean == pytest.approx(scores.auc.mean())
        assert row.cv_auc_std == pytest.approx(scores.auc.std(ddof=0))
        assert min(row.roc_auc, *scores.auc) > 0.85


def test_class_weights_give_high_minority_class_recall(comparison):
    for row in comparison.metrics.collect():
        assert row.tp / (row.tp + row.fn) > 0.8


def test_holdout_labels_do_not_leak_into_training(examples):
    random_labels_df = examples.withColumn(
        "is_churned", expr("pmod(hash(customer_id), 2)")
    )
    overfit_settings = replace(SMALL_MODEL_SETTINGS, forest_depth=14)

    result = Experiment(
        random_labels_df, FEATURES, folds=3, settings=overfit_settings
    ).compare([FOREST])

    metrics = result.metrics.first()
    assert (metrics.roc_auc, metrics.cv_auc_mean) == pytest.approx((0.5, 0.5), abs=0.07)


def test_feature_importances_rank_signal_first(spark, comparison):
    importances = top_features(spark, list(comparison.models.values())).toPandas()

    assert set(importances.model) == set(TREE_KINDS)
    for _, rows in importances.groupby("model"):
        assert (rows.feature.iloc[0], list(rows.importance_rank)) == (
            "signal",
            [1, 2, 3],
        )
        assert rows.importance.sum() == pytest.approx(1)
        assert rows.importance[rows.feature == "constant"].item() == 0


@pytest.mark.parametrize("kind", KINDS)
def test_save_load_round_trip_preserves_scores(
    spark, tmp_path, examples, comparison, kind
):
    model = comparison.models[kind]
    model.save(spark, str(tmp_path))
    loaded_model = ChurnModel.load(spark, str(tmp_path))
    assert_rows_equal(loaded_model.score(examples), model.score(examples).collect())


@pytest.mark.parametrize("kind", KINDS)
def test_scoring_succeeds_after_session_uses_observation(examples, kind):
    observation = Observation()
    examples.observe(observation, count("*").alias("rows")).collect()
    model = Trainer(examples, FEATURES, settings=SMALL_MODEL_SETTINGS).fit(kind)
    # Repartition because a local relation would be scored without serializing the model to tasks.
    scored = model.score(examples.repartition(2)).collect()
    assert (
        sum(0 <= row.probability <= 1 for row in scored)
        == observation.get["rows"]
        == 2000
    )


def test_forest_does_not_depend_on_input_partitioning(examples):
    input_dfs = (examples, examples.repartition(7))
    first, second = (
        Trainer(df, FEATURES, settings=SMALL_MODEL_SETTINGS).fit(FOREST)
        for df in input_dfs
    )
    assert_rows_equal(first.score(examples), second.score(examples).collect())


def test_distributed_forest_does_not_depend_on_cluster_size(spark, monkeypatch):
    def fit_and_score(num_cores: int):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        df = spark.range(0, 80_000, numPartitions=num_cores).selectExpr(
            "id AS customer_id",
            "hash(id, 1) / 1e9 AS signal",
            "hash(id, 2) / 1e9 AS noise",
            "int(signal + hash(id, 3) / 1e9 > 1) AS is_churned",
        )
        trainer = Trainer(df, FEATURES[:2], settings=SMALL_MODEL_SETTINGS)
        assert trainer._for_trees.vectors.rdd.getNumPartitions() > 1
        return sorted(
            trainer.fit(FOREST).score(df.where("customer_id < 2000")).collect()
        )

    assert fit_and_score(1) == fit_and_score(7)


def test_large_training_set_uses_few_partitions_to_limit_histograms(spark):
    df = spark.range(600_000).selectExpr(
        "id AS customer_id", "id AS x", "id % 2 AS is_churned"
    )
    vectors_df = Trainer(df, ["x"])._for_trees.vectors
    assert (vectors_df.count(), vectors_df.rdd.getNumPartitions()) == (600_000, 4)


def test_concurrency_is_limited_when_fits_saturate_cluster(
    spark, examples, monkeypatch
):
    recorded_parallelism = []

    def run_concurrently_spy(spark, actions, parallelism):
        recorded_parallelism.append(parallelism)
        return run_concurrently(spark, actions, parallelism)

    monkeypatch.setattr(
        "tillwise.operators.comparison.run_concurrently", run_concurrently_spy
    )
    monkeypatch.setattr("tillwise.operators.classifiers.MAX_PARTITION_ROWS", 375)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)

    folds = (
        Experiment(examples, FEATURES, settings=SMALL_MODEL_SETTINGS)
        .cross_validate([FOREST])
        .toPandas()
    )

    assert recorded_parallelism == [2]
    assert (sorted(folds.fold), folds.fold_rows.sum()) == ([0, 1, 2, 3, 4], 1500)


def test_trees_train_on_all_rows_by_default(spark):
    num_rows = 2_000_001
    df = spark.range(num_rows).selectExpr(
        "id AS customer_id", "id AS x", "id % 2 AS is_churned"
    )
    assert Trainer(df, ["x"])._for_trees.vectors.count() == num_rows


def test_max_tree_rows_trains_on_stratified_sample_and_scores_all_rows(examples):
    sample = stratified_sample(examples, "is_churned", 400).toPandas()
    assert len(sample) == 400
    assert sample.is_churned.sum() == pytest.approx(
        examples.toPandas().is_churned.sum() / 5, abs=1
    )

    capped_trainer = Trainer(
        examples, FEATURES, settings=replace(SMALL_MODEL_SETTINGS, max_tree_rows=400)
    )
    sampled_df = examples.where(examples.customer_id.isin(*sample.customer_id))
    expected = (
        Trainer(sampled_df, FEATURES, settings=SMALL_MODEL_SETTINGS)
        .fit(FOREST)
        .score(examples)
        .collect()
    )
    assert len(expected) == 2000
    assert_rows_equal(capped_trainer.fit(FOREST).score(examples), expected)


@pytest.mark.parametrize("kind", TREE_KINDS)
def test_feature_importances_match_weighted_gains_of_saved_nodes(
    spark, tmp_path, comparison, kind
):
    model = comparison.models[kind]
    model.save(spark, str(tmp_path))
    nodes = pd.read_parquet(next(tmp_path.glob("data/*/data")))
    gains = np.zeros((nodes.treeID.max() + 1, len(FEATURES)))
    for tree_id, node in zip(nodes.treeID, nodes.nodeData):
        if node["leftChild"] >= 0:
            weight = (
                node["impurityStats"].sum()
                if kind == FOREST
                else node["impurityStats"][0]
            )
            gains[tree_id, node["split"]["featureIndex"]] += node["gain"] * weight
    if kind == FOREST:
        gains = np.array(
            [tree_gains / tree_gains.sum() for tree_gains in gains if tree_gains.any()]
        )
    assert list(model.importances().values()) == pytest.approx(
        gains.sum(0) / gains.sum()
    )


def test_exported_coefficients_reproduce_model_scores(spark, examples, comparison):
    model = comparison.models[LOGISTIC]
    coefficients_df = build_coefficient_table(spark, model).withColumn(
        "model", lit("exported")
    )
    expected = (
        model.score(examples)
        .select("customer_id", "probability", "prediction")
        .collect()
    )
    assert_rows_equal(
        score_with_coefficients(examples, coefficients_df, FEATURES).drop("model"),
        expected,
    )


def test_scoring_error_lists_missing_and_non_numeric_features(examples, comparison):
    invalid_df = examples.drop("signal").withColumn("noise", lit("loud"))
    with pytest.raises(ValueError, match="signal, noise"):
        comparison.models[BOOSTED].score(invalid_df)


@pytest.mark.parametrize("kind", KINDS)
def test_single_class_training_data_gives_constant_model(
    spark, tmp_path, examples, kind
):
    Trainer(examples.where("is_churned = 1"), FEATURES).fit(kind).save(
        spark, str(tmp_path)
    )
    scored_df = ChurnModel.load(spark, str(tmp_path)).score(examples)
    assert_rows_equal(
        scored_df.select("probability", "prediction").distinct(), [(1.0, 1)]
    )
