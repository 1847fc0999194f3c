import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    collect_sorted_rows,
    split_words,
)
from tillwise.llm.label_model import LabelModel
from tillwise.llm.quality_classifier import (
    FEATURE_BITS,
    QualityScorer,
    classify_quality,
)


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.7, 0.6, 0.85])
    specificity = np.array([0.9, 0.6, 0.8, 0.55, 0.95])
    labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((30_000, 5)) < np.where(
        labels == 1, sensitivity, specificity
    )
    votes = np.where(is_correct, labels, -labels) * (rng.random((30_000, 5)) < 0.8)
    votes_df = spark.createDataFrame(
        pa.table({"votes": votes.tolist(), "truth": labels.ravel()})
    )
    model = LabelModel.fit(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.02)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.02)
    num_correct = votes_df.filter(
        (model.posterior() > 0.5) == (votes_df.truth == 1)
    ).count()
    assert num_correct > ((votes.sum(axis=1) >= 0) == (labels.ravel() == 1)).sum()


def test_scorer_fitted_on_sample_generalizes_to_full_corpus(spark):
    kinds = ["symbols", "table", "shouting", "stuffing"]
    clean = [
        (i, generate_prose(i, 30 + i % 200, ["north", "south", "east"][i % 3]))
        for i in range(800)
    ]
    spam = [
        (800 + i, generate_low_quality_text(f"spam {i}", kinds[i % 4]))
        for i in range(160)
    ]
    rows = clean + spam + make_edge_case_rows()
    result = classify_quality(
        create_documents_df(spark, rows), max_documents=400
    ).collect()
    kept_by_id = {row.doc_id: row.kept for row in result}
    assert len(result) == len(drop_null_ids(rows))
    assert all(0 <= row.score <= 1 and 0 <= row.posterior <= 1 for row in result)
    assert np.mean([kept_by_id[i] for i, _ in clean]) > 0.99
    assert np.mean([kept_by_id[i] for i, _ in spam]) < 0.02
    assert not any(
        kept_by_id[i] for i, text in drop_null_ids(rows) if not split_words(text)
    )


@pytest.mark.parametrize("spread", [0, 1])
def test_save_and_load_preserves_scores(spark, tmp_path, spread):
    scorer = QualityScorer(
        np.random.default_rng(0).normal(0, spread, 1 << FEATURE_BITS), 0.25
    )
    scorer.save(spark, str(tmp_path))
    loaded = QualityScorer.load(spark, str(tmp_path))
    input_df = create_documents_df(spark, make_edge_case_rows(), 1)
    assert collect_sorted_rows(loaded.score(input_df), "*") == collect_sorted_rows(
        scorer.score(input_df), "*"
    )


@pytest.mark.parametrize(
    "rows, kept",
    [([], []), ([(1, None)], [False]), ([(1, generate_prose(1, 80))], [True])],
)
def test_handles_empty_and_single_row_tables(spark, rows, kept):
    assert [
        row.kept for row in classify_quality(create_documents_df(spark, rows)).collect()
    ] == kept
