import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    sort_rows,
    make_edge_case_rows,
)
from tillwise.llm import bpe
from tillwise.llm.backtracking import BacktrackingEncoder

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \t\n\x1c\x85\u00a0\u3000'.,!<>/×÷ßÿÉİΣ\u0301\u212a²٣",
    *"'s 'LL the ing aaaa </w> <|endoftext|> <|ENDOFTEXT|> <|startoftext|> 2025 😀".split(),
]
PIECES = st.sampled_from(FRAGMENTS) | st.text("aeinorst", max_size=9)
TEXTS = st.text() | st.lists(PIECES).map("".join)


@cache
def both(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(str(path))


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_and_decode_match_tokenizers_library(name, texts):
    tokenizer, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert tokenizer.decode(ids, offsets) == [
        reference.decode(e, False) for e in expected
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.randoms(use_true_random=False), st.text("abc", min_size=1, max_size=30))
def test_backtracking_matches_naive_bpe_on_random_merges(rng, word):
    vocab, ranks = list("abc"), {}
    for _ in range(15):
        left, right = rng.choice(vocab), rng.choice(vocab)
        if left + right not in vocab:
            ranks[left, right] = len(ranks)
            vocab.append(left + right)
    tokens = list(word)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in ranks
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    merges = [tuple(map(vocab.index, (a, b, a + b))) for a, b in ranks]
    encoder = BacktrackingEncoder({"a": 0, "b": 1, "c": 2}, merges)
    assert encoder.encode(word) == list(map(vocab.index, tokens))


def test_edge_case_rows_round_trip_exactly(spark):
    tokenizer = both("byte_bpe_50k.json")[0]
    rows = make_edge_case_rows()
    decoded = bpe.decode(
        bpe.encode(create_documents_df(spark, rows), tokenizer), tokenizer
    ).collect()
    expected = [(doc_id, text or "") for doc_id, text in drop_null_ids(rows)]
    assert sort_rows((row.doc_id, row.text) for row in decoded) == sort_rows(expected)
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_null_and_unknown_ids_are_skipped(spark):
    rows = [(1, None), (2, [64, None, -5, 10**6, 65])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = bpe.decode(encoded_df, both("byte_bpe_50k.json")[0]).collect()
    assert [row.text for row in decoded] == ["", "ab"]


def test_rejects_unsupported_vocabulary_type(tmp_path):
    path = tmp_path / "words.json"
    tokenizers.Tokenizer(tokenizers.models.WordLevel({"a": 0}, "a")).save(str(path))
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.Tokenizer(path)
