"""A trigram inverted index and the Boolean queries that select candidate documents for a regex.

A text can only match ``passw(or)?d`` if it contains ``pas``, ``ass`` and ``ssw``, and either
``swd`` or all of ``swo``, ``wor`` and ``ord``. Trigrams are three lowercased ASCII characters.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    try_element_at,
    when,
)

from tillwise.llm.documents import id_bit, id_block, texts

# A subpattern that matches more distinct strings than this is treated as if it matched anything.
MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class Query:
    """A Boolean AND (if ``needs_all``) or OR of trigrams and subqueries."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )

    def evaluate(self, postings: Mapping[str, Column]) -> Column:
        """Evaluate the query by combining the trigrams' posting bitmaps with bitwise AND or OR."""
        bitmaps = [
            postings[p] if isinstance(p, str) else p.evaluate(postings)
            for p in self.parts
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that all matching texts satisfy, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyse_sequence(syntax.parse(pattern, re.ASCII)))


def build_index(
    documents: DataFrame, allowlist: Collection[str] | None = None
) -> DataFrame:
    """Build ``trigram``, ``block``, ``bitmap`` postings, optionally limited to ``allowlist``.

    A bitmap marks which of the block's 64 consecutive ids have a text containing the trigram, so
    the postings of a frequent trigram are spread over one row per block. Persist the full index
    to try new patterns without rescanning the corpus.
    """
    # Substrings of a binary value take constant time, unlike those of UTF-8 text.
    lowercased = texts(documents).select(
        "doc_id", lower("text").cast("binary").alias("bytes")
    )
    positions = sequence(lit(1), greatest(length("bytes") - 2, lit(1)))
    trigram = substring("bytes", col("position"), 3).cast("string").alias("trigram")
    occurrences = lowercased.withColumn("position", explode(positions)).select(
        "doc_id", trigram
    )
    trigram_col = col("trigram")
    should_index = (
        trigram_col.rlike(r"\A\p{ASCII}{3}\z")
        if allowlist is None
        else trigram_col.isin(sorted(allowlist))
    )
    return (
        occurrences.filter(should_index)
        .groupBy("trigram", id_block().alias("block"))
        .agg(bit_or(id_bit()).alias("bitmap"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str | int, Query]) -> DataFrame:
    """Return each ``doc_id`` that matches any query, with the ``names`` of the matching queries."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    blocks = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
    )
    empty_bitmap = lit(0).cast("long")
    postings = {
        t: coalesce(try_element_at("postings", lit(t)), empty_bitmap)
        for t in query_trigrams
    }
    result_bitmaps = array(*(query.evaluate(postings) for query in queries.values()))
    first_id = shiftleft("block", 6)
    matched_names = [
        when(col("answers")[i].bitwiseAND(id_bit()) != 0, name)
        for i, name in enumerate(queries)
    ]
    return (
        blocks.withColumn("answers", result_bitmaps)
        .select("answers", explode(sequence(first_id, first_id + 63)).alias("doc_id"))
        .select("doc_id", array_compact(array(*matched_names)).alias("names"))
        .filter(size("names") > 0)
    )


# The analysis of a subpattern: the exact set of strings it matches if small, otherwise a query.
_RegexInfo = set[str] | Query


def _analyse_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    required, exact_strings = [], {""}
    for info in (_analyse_node(*node) for node in nodes):
        if isinstance(info, Query):
            required += [_as_query(exact_strings), info]
            exact_strings = {""}
        elif len(exact_strings) * len(info) > MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyse_node(opcode: int, value) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyse_node(syntax.RANGE, (value, value))
        case syntax.RANGE if value[1] < 128:
            return _analyse_alternation(
                [
                    {chr(code_point).lower()}
                    for code_point in range(value[0], value[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyse_alternation([_analyse_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_alternation([{""}, _analyse_sequence(body)])
            info = _analyse_sequence(list(body) * min(min_repeats, 3))
            return info if min_repeats == max_repeats <= 3 else _as_query(info)
    return MATCH_ALL


def _analyse_alternation(alternatives: list[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        exact_strings = set().union(*alternatives)
        if len(exact_strings) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, alternatives))


def _as_query(known: _RegexInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)
