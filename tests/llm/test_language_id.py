from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_prose,
    collect_sorted_rows,
)
from tillwise.llm import crf
from tillwise.llm.language_id import LanguageTagger


@pytest.fixture(scope="module")
def tagger(spark):
    languages = list(SYLLABLES) * 20
    rows = [(i, generate_prose(i, 150, lang), lang) for i, lang in enumerate(languages)]
    return LanguageTagger.fit(
        create_documents_df(
            spark, [*rows, (99, None, "silent"), *make_edge_case_rows()]
        )
    )


@pytest.mark.parametrize("stretch", [2, 256])
def test_forward_backward_matches_brute_force_marginals(monkeypatch, stretch):
    monkeypatch.setattr(crf, "STRETCH", stretch)
    rng = np.random.default_rng(0)
    offsets = [0, 7, 8, 13]
    emissions = rng.normal(size=(3, 13))
    transitions = rng.normal(size=(3, 3)) * 2
    expected = np.zeros_like(emissions)
    for start, end in pairwise(offsets):
        for labels in product(range(3), repeat=end - start):
            indices = labels, range(start, end)
            transition_score = sum(transitions[pair] for pair in pairwise(labels))
            expected[indices] += np.exp(emissions[indices].sum() + transition_score)
    actual = crf.marginals(emissions, transitions, np.isin(range(13), offsets))
    assert actual == pytest.approx(expected / expected.sum(axis=0))


def test_identifies_language_of_unseen_texts_ignoring_input_label(spark, tagger):
    true_langs = list(SYLLABLES) * 30
    rows = [
        (i, generate_prose(f"new {i}", 6 + i, lang), "north")
        for i, lang in enumerate(true_langs)
    ]
    result = tagger.identify(create_documents_df(spark, rows)).collect()
    assert all(
        row.lang == true_langs[row.doc_id] and 0.9 < row.score <= 1 for row in result
    )
    assert tagger.languages == ("east", "north", "south")
    assert (tagger.transitions.argmax(axis=1) == range(3)).all()


def test_language_spans_cover_long_code_switched_text(spark, tagger):
    text = f"{generate_prose(1, 3000, 'south')} {generate_prose(2, 6990)} 1 2 3 4 {generate_prose(3, 3)} {generate_prose(4, 7, 'east')}"
    (row,) = tagger.identify(create_documents_df(spark, [(1, text)])).collect()
    expected_spans = [(0, 3000, "south"), (3000, 9997, "north"), (9997, 10_004, "east")]
    assert list(map(tuple, row.spans)) == expected_spans
    assert (row.lang, row.score) == ("north", pytest.approx(0.7, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, tagger):
    result = tagger.identify(
        create_documents_df(spark, make_edge_case_rows(), 16)
    ).collect()
    assert len(result) == len(drop_null_ids(make_edge_case_rows()))
    for row in result:
        has_letter = any(
            map(str.isalpha, dict(make_edge_case_rows())[row.doc_id] or "")
        )
        assert (row.lang != "und") == (row.score > 0) == bool(row.spans) == has_letter


def test_save_and_load_preserves_predictions(spark, tmp_path, tagger):
    tagger.save(spark, str(tmp_path))
    loaded = LanguageTagger.load(spark, str(tmp_path))
    input_df = create_documents_df(
        spark,
        [
            (1, f"{generate_prose(1, 20, 'east')} {generate_prose(2, 30, 'south')}"),
            *make_edge_case_rows(),
        ],
        1,
    )
    assert collect_sorted_rows(loaded.identify(input_df), "*") == collect_sorted_rows(
        tagger.identify(input_df), "*"
    )


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    untrained = LanguageTagger.fit(create_documents_df(spark, []))
    assert untrained.identify(create_documents_df(spark, [])).collect() == []
    assert collect_sorted_rows(
        untrained.identify(create_documents_df(spark, [(1, "word")])), "lang"
    ) == [("und",)]
