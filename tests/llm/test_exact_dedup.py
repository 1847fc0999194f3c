from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq

from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    collect_sorted_rows,
    table,
)
from tillwise.llm import documents, exact_dedup

SHARED_PREFIX = generate_prose("opening", 80)
ROWS = [
    *(
        (i, generate_prose("hot", 30) if i % 3 == 0 else generate_prose(i % 200, 30))
        for i in range(600)
    ),
    (700, SHARED_PREFIX + " same"),
    (701, SHARED_PREFIX + " sane"),
    (702, SHARED_PREFIX + " same"),
    (703, "Case"),
    (704, "case"),
    (705, "case "),
    *make_edge_case_rows(),
]


def groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in drop_null_ids(rows):
        ids_by_text[text or ""].append(doc_id)
    return {text: sorted(ids, reverse=True) for text, ids in ids_by_text.items()}


def brute_force(rows):
    return sort_rows(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups(rows).items()
        for rank, doc_id in enumerate(ids)
    )


def test_matches_group_by_text_when_prefilter_passes_all_rows(spark, monkeypatch):
    monkeypatch.setattr(documents, "SIEVE_ROWS", 1)
    assert collect_sorted_rows(
        exact_dedup.find_exact_duplicates(create_documents_df(spark, ROWS)), "*"
    ) == brute_force(ROWS)


def test_distinct_texts_with_same_id_are_grouped_separately(spark):
    rows = [
        *ROWS,
        (1, "old"),
        (1, "new"),
        (2, "new"),
        (800, "a first draft"),
        (800, "the last"),
    ]
    assert collect_sorted_rows(
        exact_dedup.find_exact_duplicates(create_documents_df(spark, rows)), "*"
    ) == brute_force(rows)


def test_unique_text_scan_prunes_text_column_when_digest_is_dropped(
    spark, tmp_path, capsys
):
    pq.write_table(table(ROWS[600:606]), tmp_path / "documents.parquet")
    result_df = exact_dedup.find_exact_duplicates(
        documents.read_documents(spark, str(tmp_path))
    )
    result_df.drop("text_sha256").explain("formatted")
    assert "ReadSchema: struct<doc_id:bigint>" in capsys.readouterr().out


def test_hashes_only_candidates_with_matching_length_and_prefix(spark, monkeypatch):
    hashed_dfs = []

    def sieve_spy(corpus_df, keys_df, how="semi"):
        filtered_df = documents.sieve(corpus_df, keys_df, how)
        if how == "semi":
            hashed_dfs.append(filtered_df)
        return filtered_df

    monkeypatch.setattr(exact_dedup, "sieve", sieve_spy)
    exact_dedup.find_exact_duplicates(create_documents_df(spark, ROWS[600:606]))
    assert collect_sorted_rows(hashed_dfs[0], "doc_id") == [(700,), (701,), (702,)]


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    input_df = create_documents_df(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        ids[:1] for ids in groups(ROWS).values()
    )


def test_dedup_preserves_distinct_texts_with_same_id(spark):
    rows = [
        (1, "old"),
        (1, "new"),
        (2, "new"),
        (3, "draft"),
        (3, "draft"),
        (3, "final"),
        (3, None),
    ]
    deduped_df = exact_dedup.drop_exact_duplicates(create_documents_df(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        set(rows) - {(1, "new")}
    )


def test_empty_table(spark):
    assert (
        exact_dedup.find_exact_duplicates(create_documents_df(spark, [])).collect()
        == []
    )
