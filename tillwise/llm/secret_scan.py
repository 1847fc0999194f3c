"""Find and redact credentials in texts using only built-in Spark functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on
those. A rule with no required trigrams falls back to a full scan.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    inline,
    lead,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillwise.llm import trigrams
from tillwise.llm.documents import apply_updates, sieve, text_version, texts
from tillwise.llm.groups import checkpoint_and_free_shuffles

REDACTION_MARKER = "[REDACTED]"

_TEXT_KEY_COLUMNS = ["doc_id", "version"]


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret, using leftmost non-overlapping regex matches.

    ``pattern`` must behave the same in Java and Python and never match an empty string. The secret
    is capture group ``group``, which must end where the match ends. Secrets shorter than
    ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"The pattern for {self.kind} matches an empty string.")


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``kind``, ``rule`` index, ``start`` and ``end``.

    Offsets are zero-based, end-exclusive and in code points. Secrets of different kinds may
    overlap. Null and empty texts have none, and secrets in duplicate rows are reported once.
    ``index`` is a precomputed trigram index of the documents; if omitted, one is built for
    ``rules``.
    """
    return _locate_secrets(documents, rules, index).drop("version", "match_start")


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    whole_matches: Collection[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start offset and then rule.

    A span covers only the secret, except for the kinds in ``whole_matches``, where it covers the
    full regex match, such as an assignment including its keyword.
    """
    use_whole_match = col("kind").isin(*whole_matches)
    start = (
        when(use_whole_match, col("match_start")).otherwise(col("start")).alias("start")
    )
    spans = sort_array(collect_list(struct(start, "rule", "end", "kind")))
    spans_by_text = (
        _locate_secrets(documents, rules)
        .groupBy(_TEXT_KEY_COLUMNS)
        .agg(spans.alias("spans"))
    )
    with_spans = (
        texts(documents)
        .select("doc_id", text_version())
        .join(spans_by_text, _TEXT_KEY_COLUMNS, "left")
    )
    return with_spans.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets with ``marker``.

    ``n_chars``, if present, is updated for redacted texts. Rows without secrets, including null
    texts, are unchanged even if they share an id with a redacted row.
    """
    redacted_row = col("row").withField("text", col("redacted"))
    if length_type := dict(documents.dtypes).get("n_chars"):
        redacted_row = redacted_row.withField(
            "n_chars", length("redacted").cast(length_type)
        )

    def prepend_marker(gap: Column) -> Column:
        byte_length = coalesce(4 * (gap.stop - gap.begin), length("wide"))
        gap_bytes = substring(
            "wide", (4 * gap.begin + 1).cast("int"), byte_length.cast("int")
        )
        # Prepend a byte-order mark so the decoder does not strip one that belongs to the text.
        return decode(
            concat(lit(f"\ufeff{marker}".encode("utf-32-be")), gap_bytes), "UTF-32"
        )

    def redact(df: DataFrame) -> DataFrame:
        has_secret = col("gaps").isNotNull()
        text = make_valid_utf8("row.text")
        prefix = left(text, col("first_secret").cast("int"))
        redacted = concat(prefix, array_join(transform("gaps", prepend_marker), ""))
        # UTF-32 is fixed-width, so each gap can be sliced by offset without scanning the text.
        return (
            df.withColumn("wide", when(has_secret, encode(text, "UTF-32")))
            .withColumn("redacted", when(has_secret, redacted))
            .select(when(has_secret, redacted_row).otherwise(col("row")).alias("row"))
        )

    return apply_updates(
        documents,
        checkpoint_and_free_shuffles(
            _find_unredacted_spans(_locate_secrets(documents, rules))
        ),
        redact,
    )


def _locate_secrets(
    documents: DataFrame, rules: Sequence[Rule], index: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``find_secrets`` plus the ``version`` and ``match_start`` columns."""
    if not rules:
        raise ValueError("At least one rule is needed.")
    corpus = texts(documents)
    queries = {
        i: trigrams.build_trigram_query(rule.pattern) for i, rule in enumerate(rules)
    }
    indexed_queries = {
        i: query for i, query in queries.items() if query != trigrams.MATCH_ALL
    }
    scans = []
    if indexed_queries:
        if index is None:
            query_trigrams = set().union(
                *(query.trigrams() for query in indexed_queries.values())
            )
            index = trigrams.build_index(documents, query_trigrams)
        candidates = checkpoint_and_free_shuffles(
            trigrams.find_candidates(index, indexed_queries)
        )
        indexed_matches = [
            when(array_contains("names", i), _extract_matches(i, rules[i]))
            for i in indexed_queries
        ]
        scans.append(
            _explode_matches(
                sieve(corpus, candidates).join(candidates, "doc_id"), indexed_matches
            )
        )
    if unindexed_matches := [
        _extract_matches(i, rule)
        for i, rule in enumerate(rules)
        if i not in indexed_queries
    ]:
        scans.append(_explode_matches(corpus, unindexed_matches))

    matches = (
        reduce(lambda a, b: a.unionByName(b), scans).repartition("doc_id").distinct()
    )
    cumulative_window = Window.partitionBy(*_TEXT_KEY_COLUMNS, "rule").orderBy("number")
    end = F.sum("advance").over(cumulative_window)
    offsets = {
        "match_start": end - col("matched"),
        "start": end - col("length"),
        "end": end,
    }
    with_offsets = matches.withColumns(offsets)
    meets_min_length = (
        col("length") >= lit([rule.min_length for rule in rules])[col("rule")]
    )
    kind = lit([rule.kind for rule in rules])[col("rule")]
    return with_offsets.filter(meets_min_length).select(
        *_TEXT_KEY_COLUMNS, kind.alias("kind"), "rule", *offsets
    )


def _find_unredacted_spans(secrets: DataFrame) -> DataFrame:
    """Return each text's ``first_secret`` offset and the non-secret ``gaps`` that follow it."""
    span_window = Window.partitionBy(_TEXT_KEY_COLUMNS).orderBy("start", "end")
    begin = F.max("end").over(span_window)
    stop = lead("start").over(span_window)
    gap = when(
        stop.isNull() | (stop > begin), struct(begin.alias("begin"), stop.alias("stop"))
    )
    return (
        secrets.withColumn("gap", gap)
        .groupBy(_TEXT_KEY_COLUMNS)
        .agg(
            F.min("start").alias("first_secret"),
            sort_array(collect_list("gap")).alias("gaps"),
        )
    )


def _extract_matches(rule_index: int, rule: Rule) -> Column:
    """Return each match's length, secret length and end offset relative to the previous end."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("before"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match_struct(match: Column, position: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            position.alias("number"),
            (length(match["before"]) + length(match["whole"])).alias("advance"),
            length(match["whole"]).alias("matched"),
            length(match["secret"]).alias("length"),
        )

    matches = transform(
        F.filter(parts, lambda match: match["whole"].isNotNull()), build_match_struct
    )
    return when(col("text").rlike(rule.pattern), matches)


def _explode_matches(corpus: DataFrame, matches: Sequence[Column]) -> DataFrame:
    """Return one row per match; ``version`` distinguishes different texts that share an id."""
    all_matches = flatten(array_compact(array(*matches)))
    return corpus.select("*", text_version()).select(
        *_TEXT_KEY_COLUMNS, inline(all_matches)
    )
