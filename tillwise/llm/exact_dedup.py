"""Find exact duplicates in stages: compare by length, then prefix hash, then full-text hash."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    octet_length,
    row_number,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tillwise.llm.documents import filter_documents, sieve, text_version, texts
from tillwise.llm.groups import checkpoint_and_free_shuffles, with_group_aggregates

PREFIX_CHARACTERS = 256


def find_exact_duplicates(
    documents: DataFrame, prefix: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Each group of identical texts keeps its largest id; null and empty texts form one group.
    Duplicate rows all count towards the group size, but at most one copy is kept. Different texts
    with the same id belong to separate groups.

    Only texts that share their length and first ``prefix`` characters with another are fully hashed
    for grouping. The rest are hashed only if ``text_sha256`` is selected. Text is never shuffled,
    and no group is gathered in a single task.
    """
    corpus = texts(documents)
    candidate_ids = _find_candidate_ids(corpus, prefix)
    is_first_copy = (
        row_number().over(Window.partitionBy("doc_id", "digest").orderBy("doc_id")) == 1
    )
    grouped_df = _group_by_digest(sieve(corpus, candidate_ids)).select(
        "doc_id",
        "keep_id",
        col("size").alias("group_size"),
        ((col("keep_id") == col("doc_id")) & is_first_copy).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
    unique_df = sieve(corpus, candidate_ids, "anti").select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).alias("group_size"),
        lit(True).alias("kept"),
        sha2("text", 256).alias("text_sha256"),
    )
    return grouped_df.unionByName(unique_df)


def drop_exact_duplicates(
    documents: DataFrame, prefix: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Deduplicate ``documents`` by text, keeping the row with the largest id."""
    corpus = texts(documents)
    grouped_df = _group_by_digest(
        sieve(corpus, _find_candidate_ids(corpus, prefix)), text_version()
    )
    keep_flags = grouped_df.selectExpr("doc_id", "version", "doc_id = keep_id AS kept")
    return filter_documents(documents, keep_flags, once=True)


def _find_candidate_ids(corpus: DataFrame, prefix: int) -> DataFrame:
    """Return the ids of texts that match another text on length and then on prefix hash."""
    length = octet_length("text").alias("length")
    prefix_hash = xxhash64(substring("text", 1, prefix)).alias("opening")
    fingerprints = checkpoint_and_free_shuffles(
        corpus.select("doc_id", length, prefix_hash)
    )
    return checkpoint_and_free_shuffles(
        _filter_duplicate_keys(
            _filter_duplicate_keys(fingerprints, "length"), "length", "opening"
        )
    )


def _group_by_digest(corpus: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``extra_cols`` with the group's ``keep_id`` and ``size``."""
    digests = corpus.select(
        "doc_id", unhex(sha2("text", 256)).alias("digest"), *extra_cols
    )
    return with_group_aggregates(
        checkpoint_and_free_shuffles(digests),
        ["digest"],
        "doc_id",
        keep_id=(F.max, "doc_id"),
        size=(F.sum, lit(1)),
    )


def _filter_duplicate_keys(fingerprints: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` values occur more than once."""
    counted_df = with_group_aggregates(
        fingerprints, keys, "doc_id", rows=(F.sum, lit(1))
    )
    return counted_df.filter(col("rows") > 1).drop("rows")
