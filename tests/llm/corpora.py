"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa

SYLLABLES = {
    "north": "sk ov ek fj or um st vi ag ru".split(),
    "south": "la mi ño ca te rí do pe su na".split(),
    "east": "ка ро ми шу не то ли ва зо бы".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "12 34 !!",
    "no\u00a0break and\u2003wide spaces \x1c\x85 stay inside words",
    "\ufeffÉTÉ İstanbul ΟΔΟΣ e\u0301 😀 漢字 \x00",
    "x" * 70_000,
    "again and " * 3_000,
]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "number",
    "kept",
    "count",
    "group",
    "gaps",
    "_salt",
    "slot",
    "length",
    "a.b c",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_prose(seed, num_words, lang="north"):
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    text, is_sentence_start = "", True
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [86, 6, 6, 2])[0]
        text += (word.capitalize() if is_sentence_start else word) + separator
        is_sentence_start = "." in separator
    return text.strip()


def generate_low_quality_text(seed, kind):
    words = split_words(generate_prose(seed, 120))
    return {
        "symbols": "### ".join(words),
        "table": " | ".join(words),
        "shouting": "!! ".join(words).upper(),
        "stutter": " ".join(word for word in words[:20] for _ in range(6)),
        "stuffing": " ".join(word for word in words[:4] for _ in range(30)),
    }[kind]


def table(rows, clashing=False):
    """Build an Arrow documents table from (doc_id, text) rows with optional lang and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    ids, texts, langs, sources = zip(*padded_rows) if padded_rows else [()] * 4
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS * clashing, pa.array(["extra"] * len(ids), pa.string())
    )
    return pa.table(columns | extra_columns)


def create_documents_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(table(rows, clashing=True)).repartition(num_partitions)


def make_edge_case_rows(first_id=10_000):
    """Return rows covering edge-case texts, int64 boundary IDs, a null ID and a duplicate row."""
    rows = [(first_id + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = (first_id - 1, generate_prose("repeated", 70))
    boundary_rows = [
        (-(2**63), generate_prose("least", 60)),
        (2**63 - 1, generate_prose("greatest", 60)),
    ]
    return [
        *rows,
        *boundary_rows,
        duplicate,
        duplicate,
        (None, generate_prose("nameless", 60)),
    ]


def drop_null_ids(rows):
    return [row for row in rows if row[0] is not None]


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
