"""Tests for the reporting queries against the sample documents."""

import hashlib
import os
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, collect_sorted_rows, table
from tests.llm.test_simhash import brute_force_components, fingerprint
from tillwise.llm import bpe, queries, queries_sql


@pytest.fixture(scope="module")
def documents(medium_data):
    sample = pq.read_table(f"{medium_data}/documents.parquet")
    return pa.concat_tables(
        [sample, table(enumerate(EDGE_CASE_TEXTS, 10**6)).cast(sample.schema)]
    )


@pytest.fixture(scope="module")
def folder(documents, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(documents, path / "documents.parquet")
    return str(path)


def index_by_doc_id(documents, column):
    return dict(zip(documents["doc_id"].to_pylist(), documents[column].to_pylist()))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.quality_verdicts, queries_sql.BASE_QUALITY_RULES),
    ],
    ids=["substrings", "exact", "quality"],
)
def test_query_matches_reference_sql(spark, documents, folder, query, sql):
    expected = duckdb.connect().register("documents", documents).sql(sql)
    assert collect_sorted_rows(query(spark, folder), *expected.columns) == sort_rows(
        expected.fetchall()
    )


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.quality_scores])
def test_quality_filters_agree_with_ground_truth_labels(
    spark, documents, medium_data, query
):
    kept_by_id = dict(collect_sorted_rows(query(spark, medium_data), "doc_id", "kept"))
    texts = index_by_doc_id(documents, "text")
    labels = index_by_doc_id(pq.read_table(f"{medium_data}/labels.parquet"), "quality")
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        ids = [
            i
            for i, label in labels.items()
            if label == quality and len(texts[i].split()) >= 20
        ]
        assert sum(kept_by_id[i] == quality for i in ids) >= min_recall * len(ids)


def test_bpe_digests_and_packed_token_counts_match_reference(spark, documents, folder):
    reference = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )
    expected = []
    for doc_id, text in index_by_doc_id(documents, "text").items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, folder), "*") == sort_rows(
        expected
    )
    token_counts_df = (
        queries.packed_pieces(spark, folder).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {row[0]: row[1] + 1 for row in expected}


def test_language_id_accuracy_on_held_out_documents(spark, documents, folder):
    true_langs = index_by_doc_id(documents, "lang")
    result = queries.language_predictions(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    test_rows = [row for row in result if row.held_out and true_langs[row.doc_id]]
    assert sum(
        row.lang_pred == true_langs[row.doc_id] for row in test_rows
    ) >= 0.96 * len(test_rows)


def test_basic_secret_spans_match_reference_regexes(spark, documents, folder):
    assignment_pattern = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    expected = []
    for doc_id, text in index_by_doc_id(documents, "text").items():
        spans = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[1]) >= min_length
        ]
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append(
            (doc_id, *counts, digest(",".join(span[2] for span in sorted(spans))))
        )
    assert collect_sorted_rows(
        queries.secret_spans(spark, folder).drop("spans"), "*"
    ) == sort_rows(expected)


def test_fingerprints_are_hex_encoded(spark, small_data):
    texts = index_by_doc_id(pq.read_table(f"{small_data}/documents.parquet"), "text")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (i, f"{fingerprints[i]:016x}", root)
        for i, root in brute_force_components(fingerprints, 4).items()
    ]
    assert collect_sorted_rows(
        queries.simhash_components(spark, small_data), "*"
    ) == sort_rows(expected)


def test_language_model_training_excludes_only_held_out_documents(spark, folder):
    result = queries.language_model_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in result
    )
    train_rows = [row for row in result if not row.held_out]
    assert {row.train_tokens for row in result} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0
