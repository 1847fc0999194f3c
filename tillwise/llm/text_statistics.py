"""Word, character and repetition statistics used to evaluate text quality."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tillwise.llm.arrays import RollingHash, mix_bits, run_offsets
from tillwise.llm.documents import map_slices, text_version, texts
from tillwise.llm.words import Characters, Words

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?"
REPEAT_WORDS = 8

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_letterless_words",
    "n_doubled_words",
    "n_sentences",
    "n_distinct_words",
    "n_top_word",
)


def compute_text_statistics(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each row's ``doc_id``, ``version``, ``extra_columns`` and the ``COUNTS`` columns.

    All counts are 0 for a text with no words. ``word_chars`` counts code points in words. Blank
    lines are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts words covered by a window of ``REPEAT_WORDS`` words that occurs more than once in the
    text. ``n_doubled_words`` counts words equal to the previous word, and ``n_top_word`` is the
    count of the most frequent word.
    """
    columns = [
        "doc_id long, version long",
        *(f"{name} string" for name in extra_columns),
    ]
    schema = ", ".join(columns + [f"{name} long" for name in COUNTS])
    return map_slices(
        texts(documents, *extra_columns).select("*", text_version()), _count, schema
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Divide one count column by another, clamping the denominator to at least 1 so 0/0 is 0."""
    return col(numerator) / greatest(denominator, lit(1))


def _count(part: pa.RecordBatch) -> dict:
    words = Words(part["text"])
    characters = Characters(words.vocabulary)
    letter_counts = characters.count(str.isalpha)
    last_code_points = characters.points[characters.bounds[1:] - 1]
    vocabulary_stats = {
        "word_chars": characters.counts,
        "n_symbols": characters.count(SYMBOLS.__contains__),
        "n_letters": letter_counts,
        "n_capitals": characters.count(str.isupper),
        "n_letterless_words": letter_counts == 0,
        "n_sentences": np.isin(last_code_points, list(map(ord, SENTENCE_ENDS))),
    }
    return {
        "n_words": words.counts,
        "n_doubled_words": words.totals(
            np.diff(words.codes_by_text(), prepend=-1) == 0
        ),
        "n_repeat_words": _count_repeated_words(words),
        **{
            name: words.totals(values[words.codes])
            for name, values in vocabulary_stats.items()
        },
        **_compute_word_frequency_stats(words),
        **_count_lines(part["text"]),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WORDS)
    window_hashes = RollingHash(mix_bits(words.codes_by_text())).of(
        starts, REPEAT_WORDS
    )
    order = np.argsort(window_hashes)
    occurrences = np.diff(run_offsets(window_hashes[order]))
    repeated_starts = starts[order[np.repeat(occurrences > 1, occurrences)]]
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int8)
    coverage_deltas[repeated_starts] += 1
    coverage_deltas[repeated_starts + REPEAT_WORDS] -= 1
    return words.totals(np.cumsum(coverage_deltas[:-1]) > 0)


def _compute_word_frequency_stats(words: Words) -> dict:
    row_word_keys = np.sort(words.codes_by_text())
    offsets = run_offsets(row_word_keys)
    row_indices = row_word_keys[offsets[:-1]] >> 32
    max_frequencies = np.zeros_like(words.counts)
    np.maximum.at(max_frequencies, row_indices, np.diff(offsets))
    return {
        "n_distinct_words": np.bincount(row_indices, minlength=len(max_frequencies)),
        "n_top_word": max_frequencies,
    }


def _count_lines(strings: pa.Array) -> dict:
    lines = pc.split_pattern(strings, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    row_indices = (
        lines.value_parent_indices().filter(has_word).to_numpy().astype(np.int64)
    )
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    line_counts = np.bincount(row_indices, minlength=len(strings))
    distinct_counts = np.bincount(
        np.unique(row_indices << 32 | codes) >> 32, minlength=len(strings)
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}
