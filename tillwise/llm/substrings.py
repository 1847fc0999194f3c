"""Remove passages that an earlier document already contains.

Each window of consecutive words gets two Rabin-Karp hashes: one selects its bucket and the other
identifies it within the bucket. The bucket count scales with the corpus while bucket size stays
constant, so the collision probability per window stays near 1 in 10^13 for any corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    when,
    zip_with,
)

from tillwise.llm.arrays import (
    SECONDARY_HASH_BASE,
    RollingHash,
    as_list_array,
    mix_bits,
    run_offsets,
)
from tillwise.llm.documents import SPACE, WORD, map_slices, sieve, text_bytes, texts
from tillwise.llm.groups import ensure_deterministic, checkpoint_and_free_shuffles
from tillwise.llm.parcels import PARCEL_SCHEMA, BucketPartitioner
from tillwise.llm.words import Words

WINDOW_WORDS = 50
BUCKET_BYTES = 6 * 1024 * 1024

_WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("repeat", "?")]
)
_REPEAT_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4")])
_PASSAGES_SCHEMA = "doc_id long, passages array<struct<start:int,end:int>>"


def find_repeated_passages(
    documents: DataFrame, width: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each affected ``doc_id`` and its ``passages``, the merged word intervals to remove.

    A word is removed if it lies in a window of ``width`` words that also occurs in a document with
    a smaller id. Intervals are zero-based, end-exclusive and sorted. Texts shorter than ``width``
    words have no windows. Repeats within one document, or across duplicate rows, remove nothing.
    ``bucket_bytes`` is the amount of text whose windows a task compares at once.
    """
    return _find_passages(ensure_deterministic(texts(documents)), width, bucket_bytes)


def remove_repeated_passages(
    documents: DataFrame, width: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``passages``.

    Words are removed together with their trailing whitespace; the rest of the text is unchanged.
    ``n_words`` counts the words before removal. Null texts become empty strings. Texts that the
    ``sieve`` prefilter identifies as unaffected are not shuffled.
    """
    corpus = ensure_deterministic(texts(documents))
    passages_by_doc = _find_passages(corpus, width, bucket_bytes)
    passages = col("passages")
    words = when(
        size(passages) > 0, regexp_extract_all("text", lit(f"{WORD}{SPACE}*"), 0)
    )
    retained_segments = zip_with(
        array_prepend(passages["end"], 0),
        array_append(passages["start"], size("words")),
        lambda start, end: F.slice("words", start + 1, greatest(end - start, lit(0))),
    )
    deduplicated_text = concat_ws(
        "", regexp_extract("text", f"^{SPACE}*", 0), flatten(retained_segments)
    )
    num_removed = aggregate(
        passages, lit(0), lambda total, span: total + span.end - span.start
    )
    return (
        sieve(corpus, passages_by_doc)
        .join(passages_by_doc, "doc_id", "left")
        .unionByName(sieve(corpus, passages_by_doc, "anti"), allowMissingColumns=True)
        .withColumn("passages", coalesce(passages, array()))
        .withColumn("words", words)
        .select(
            "doc_id",
            when(size(passages) > 0, deduplicated_text)
            .otherwise(col("text"))
            .alias("text"),
            regexp_count("text", lit(WORD)).cast("long").alias("n_words"),
            num_removed.cast("long").alias("n_removed"),
            "passages",
        )
    )


def _find_passages(corpus: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    if width < 1:
        raise ValueError("A window needs at least one word.")
    num_buckets = text_bytes(corpus) // bucket_bytes + 1
    hash_partitioner = BucketPartitioner(num_buckets, _WINDOW_DTYPE)
    doc_partitioner = BucketPartitioner(num_buckets, _REPEAT_DTYPE)
    bucketed_windows = map_slices(
        corpus,
        lambda batch: _partition_windows(
            *_hash_windows(batch, width), hash_partitioner
        ),
        PARCEL_SCHEMA,
    )
    duplicates = hash_partitioner.reduce(
        bucketed_windows,
        lambda _, batches: _emit_repeats(batches, doc_partitioner),
        PARCEL_SCHEMA,
    )
    return checkpoint_and_free_shuffles(
        doc_partitioner.reduce(
            duplicates, lambda _, batches: [_merge(batches, width)], _PASSAGES_SCHEMA
        )
    )


def _hash_windows(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's window records and the secondary hashes used as their partition keys."""
    words = Words(batch["text"])
    hashes = words.hashes()
    starts = words.window_starts(width)
    row_indices = words.owners()[starts]
    windows = np.empty(len(starts), _WINDOW_DTYPE)
    windows["hash"] = RollingHash(hashes).of(starts, width)
    windows["doc_id"] = batch["doc_id"].to_numpy()[row_indices]
    windows["start"] = starts - words.bounds[row_indices]
    windows["repeat"] = _in_later_document(windows)
    return windows, RollingHash(hashes, SECONDARY_HASH_BASE).of(starts, width)


def _partition_windows(
    windows: np.ndarray, partition_keys: np.ndarray, buckets: BucketPartitioner
) -> dict:
    """Partition windows by hash, or by ``doc_id`` if already flagged as duplicates in their batch.

    This limits skew: a very common passage reaches its hash bucket only once per batch. A retried
    task must therefore see the same batches, or a window could miss both destinations.
    """
    is_duplicate = windows["repeat"]
    partition_keys[is_duplicate] = windows["doc_id"][is_duplicate].view(np.uint64)
    windows["hash"][is_duplicate] = 0
    return _partition_records(windows, partition_keys, buckets)


def _emit_repeats(
    batches: Iterator[np.ndarray], buckets: BucketPartitioner
) -> Iterator[dict]:
    """Find the duplicate windows in a bucket and repartition them by ``doc_id``."""
    first_occurrences = np.empty(0, _WINDOW_DTYPE)
    for batch in batches:
        candidates = np.concatenate(
            [first_occurrences, batch.compress(~batch["repeat"])]
        )
        is_duplicate = _in_later_document(candidates)
        first_occurrences = candidates.compress(~is_duplicate)
        duplicates = np.concatenate(
            [batch.compress(batch["repeat"]), candidates.compress(is_duplicate)]
        )
        yield _partition_records(
            duplicates[list(_REPEAT_DTYPE.names)].astype(_REPEAT_DTYPE),
            duplicates["doc_id"],
            buckets,
        )


def _partition_records(
    records: np.ndarray, keys: np.ndarray, buckets: BucketPartitioner
) -> dict:
    bucket_ids = (mix_bits(keys) % buckets.count).astype(
        np.min_scalar_type(buckets.count)
    )
    order = np.argsort(bucket_ids, kind="stable")
    return buckets.pack(bucket_ids[order], records.take(order))


def _in_later_document(windows: np.ndarray) -> np.ndarray:
    order = np.argsort(windows["hash"].copy())
    doc_ids = windows["doc_id"][order]
    offsets = run_offsets(windows["hash"][order])
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets)
    )
    return is_duplicate


def _merge(batches: Iterator[np.ndarray], width: int) -> dict:
    """Merge a bucket's overlapping or adjacent duplicate windows into intervals per document."""
    duplicates = np.concatenate(list(batches))
    order = np.lexsort((duplicates["start"], duplicates["doc_id"]))
    doc_ids = duplicates["doc_id"][order]
    starts = duplicates["start"][order]
    is_boundary = (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) > width)
    is_span_start = np.append(True, is_boundary)
    is_span_end = np.append(is_boundary, True)
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], starts[is_span_end] + width], ["start", "end"]
    )
    offsets = run_offsets(doc_ids[is_span_start])
    return {
        "doc_id": doc_ids[is_span_start][offsets[:-1]],
        "passages": as_list_array(spans, offsets),
    }
