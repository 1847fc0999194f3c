import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    collect_sorted_rows,
)
from tillwise.llm import trigrams
from tillwise.llm.secret_scan import (
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
    scan_secrets,
)

# All of these credentials are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "secret'",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "é😀İ",
    ],
    *["short", "made-up.value", HEX, HEX[:23], ACCESS, ACCESS[:19], "ghp_" + "x" * 36],
    *["https://someone:madeup@example.org", "-----BEGIN PRIVATE KEY-----"],
]
rng = random.Random(0)
ROWS = [
    (i * 37 - 999, "".join(rng.choices(FRAGMENTS, k=25))) for i in range(300)
] + make_edge_case_rows(10**6)


def brute_force(text, rules=RULES):
    return sorted(
        (match.start(rule.group), rule_index, match.end(rule.group), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def satisfies(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(text, part) for part in query.parts
    )


def test_spans_match_brute_force_without_python_udfs(spark):
    scanned_df = scan_secrets(create_documents_df(spark, ROWS))
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in scanned_df.collect()]
    assert sort_rows(actual) == sort_rows(
        (i, brute_force(text)) for i, text in drop_null_ids(ROWS)
    )
    assert not re.search(
        "Python|Pandas|Arrow", scanned_df._jdf.queryExecution().toString()
    )


def test_whole_match_starts_at_keyword_and_applies_min_length_to_value(spark):
    documents_df = create_documents_df(
        spark, [(1, f'😀 token = "{HEX}" password=short')]
    )
    scanned_df = scan_secrets(documents_df, whole_matches=["assign"])
    assert collect_sorted_rows(
        scanned_df, "spans.kind", "spans.start", "spans.end"
    ) == [(["assign", "hex"], [2, 11], [43, 43])]


PATTERN_TEMPLATES = [
    "{}{}",
    "(?:{}|{})",
    "(?:{})?{}",
    "({})+{}",
    "(?:{}){{2,4}}{}",
    "(?i:{}){}",
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "ab", "Bca", "cab", "[ab]", "[^a]", ".", r"\b", "(?=a)", "[a-c]"]
    ),
    lambda subpattern: st.builds(
        str.format, st.sampled_from(PATTERN_TEMPLATES), subpattern, subpattern
    ),
    max_leaves=7,
)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    query = trigrams.build_trigram_query(pattern)
    text_rng = random.Random(0)
    for _ in range(200):
        text = "".join(text_rng.choices(["a", "b", "c", "B", "ab", "Bca", "cab"], k=5))
        assert satisfies(text, query) or not re.search(pattern, text)


def test_only_rules_without_required_trigrams_need_full_scan():
    full_scan_kinds = [
        r.kind
        for r in RULES
        if trigrams.build_trigram_query(r.pattern) == trigrams.MATCH_ALL
    ]
    assert full_scan_kinds == ["hex"]
    assert trigrams.build_trigram_query("AKIA[A-Z]+").trigrams() == {"aki", "kia"}


def test_persisted_trigram_index_supports_new_rule(spark, tmp_path):
    rows = [(i, generate_prose(i, 20)) for i in range(100)]
    rows += [(100, "a PIN#1234"), (101, "pin in#"), (102, "pin")]
    documents_df, rule = create_documents_df(spark, rows), Rule(
        "pin", r"PIN#(\d+)", group=1
    )
    trigrams.build_index(documents_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    candidates_df = trigrams.find_candidates(
        index_df, {"pin": trigrams.build_trigram_query(rule.pattern)}
    )
    assert collect_sorted_rows(candidates_df, "doc_id") == [(100,), (101,)]
    assert collect_sorted_rows(find_secrets(documents_df, [rule], index_df), "*") == [
        (100, "pin", 0, 6, 10)
    ]


def test_redaction_replaces_exactly_the_secret_characters(spark):
    def redact(text):
        secret_positions = {
            i for start, _, end, _ in brute_force(text) for i in range(start, end)
        }
        return "".join(
            (
                "[REDACTED]" * (i - 1 not in secret_positions)
                if i in secret_positions
                else character
            )
            for i, character in enumerate(text)
        )

    rows = [*ROWS, (-5000, f"\ufeff😀 {HEX}\ufeff " * 3000)]
    expected = [(i, text and redact(text)) for i, text in drop_null_ids(rows)]
    documents_df = create_documents_df(spark, rows)
    result_df = redact_secrets(documents_df)
    assert result_df.dtypes == documents_df.dtypes
    expected_with_lengths = [
        (i, text, None if text is None else len(text)) for i, text in expected
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_chars") == sort_rows(
        expected_with_lengths
    )


def test_rows_with_duplicate_doc_id_are_scanned_and_redacted_independently(spark):
    clean_text = generate_prose(1, 30)
    documents_df = create_documents_df(
        spark, [(1, clean_text), (1, f"{HEX} opens it"), (1, f"it opens with {HEX}")]
    )
    starts = collect_sorted_rows(scan_secrets(documents_df), "spans.start")
    assert starts == sort_rows([([],), ([0],), ([14],)])
    expected = [(clean_text,), ("[REDACTED] opens it",), ("it opens with [REDACTED]",)]
    assert collect_sorted_rows(redact_secrets(documents_df), "text") == sort_rows(
        expected
    )


def test_handles_empty_input_and_rejects_rule_matching_empty_string(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="empty string"):
        Rule("anything", "a*")
