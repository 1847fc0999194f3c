import random

import pytest

from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tillwise.llm import parcels
from tillwise.llm.substrings import remove_repeated_passages


def brute_force(rows, width):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(drop_null_ids(rows), key=lambda row: row[0]):
        words = split_words(text)
        duplicate_positions = set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                duplicate_positions.update(range(start, start + width))
        yield doc_id, len(words), len(duplicate_positions), [
            w for i, w in enumerate(words) if i not in duplicate_positions
        ]


@pytest.mark.parametrize(
    "width, bucket_bytes, fan_out",
    [(7, 5_000, parcels.MAX_FAN_OUT), (7, 5_000, 4), (50, 10**9, parcels.MAX_FAN_OUT)],
)
def test_matches_brute_force_with_frequently_repeated_passage(
    spark, monkeypatch, width, bucket_bytes, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    rng = random.Random(1)
    passage = generate_prose("everywhere", 60)
    rows = [
        (
            i,
            " ".join(rng.choices("abc", k=rng.randrange(90)))
            + f" {passage}" * (i % 3 == 0),
        )
        for i in rng.sample(range(150), 150)
    ] + make_edge_case_rows()
    result = remove_repeated_passages(
        create_documents_df(spark, rows), width, bucket_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, width))


def test_merges_adjacent_intervals_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c x d e f"),
        (2, " keep\ta b c d e f\nthis\n\na b c and  this "),
        (3, None),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(
            create_documents_df(spark, rows), 3
        ).collect()
    }
    assert list(map(tuple, result[2].passages)) == [(1, 7), (8, 11)]
    assert [result[i].text for i in (1, 2, 3)] == [
        rows[0][1],
        " keep\tthis\n\nand  this ",
        "",
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
