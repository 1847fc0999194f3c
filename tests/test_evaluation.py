import pytest

from tests.support import assert_rows_equal, table
from tillwise.operators import evaluation


def predictions(spark, labels, probabilities):
    rows = [("m", i, *pair) for i, pair in enumerate(zip(labels, probabilities))]
    return table(spark, "model_scores", rows)


@pytest.fixture(scope="module")
def textbook(spark):
    return predictions(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])


def test_average_precision_is_not_interpolated(textbook):
    assert_rows_equal(
        evaluation.compute_ranking_metrics(textbook), [("m", 4, 2, 0.75, 5 / 6)]
    )


def test_roc_auc_gives_half_credit_to_tied_pairs(spark):
    tied_df = predictions(spark, [0, 1, 1], [0.0, -0.0, 0.0])
    assert_rows_equal(
        evaluation.compute_ranking_metrics(tied_df), [("m", 3, 2, 0.5, 2 / 3)]
    )


def test_roc_curve_drops_redundant_intermediate_points(spark):
    separable_df = predictions(
        spark, [1] * 50 + [0] * 50, [1 - i / 100 for i in range(100)]
    )
    curve_df = evaluation.roc_curve(separable_df)
    points_df = curve_df.select("false_positives", "true_positives", "threshold")
    assert_rows_equal(
        points_df, [(0, 0, None), (0, 1, 1.0), (0, 50, 0.51), (50, 50, 0.01)]
    )


def test_classification_report(textbook):
    expected = [
        ("m", "Active", 2 / 3, 1.0, 0.8, 2),
        ("m", "Churned", 1.0, 0.5, 2 / 3, 2),
        ("m", "accuracy", None, None, 0.75, 4),
        ("m", "macro avg", 5 / 6, 0.75, 11 / 15, 4),
        ("m", "weighted avg", 5 / 6, 0.75, 11 / 15, 4),
    ]
    assert_rows_equal(evaluation.classification_report(textbook), expected)


def test_probability_equal_to_threshold_predicts_active(textbook):
    assert_rows_equal(
        evaluation.compute_confusion_matrix(textbook, threshold=0.35),
        [("m", 1, 1, 1, 1)],
    )
