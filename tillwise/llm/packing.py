"""Pack tokenized documents into fixed-length training sequences by concatenating and chunking."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tillwise.llm.arrays import counts_to_offsets, segment_positions
from tillwise.llm.bpe import Tokenizer
from tillwise.llm.documents import map_slices, iter_slices, texts
from tillwise.llm.groups import map_batches, checkpoint_and_free_shuffles

SEQUENCE_LENGTH = 2048
END_ID = 1

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
ID_TYPE = np.dtype("<u4")

_ENCODED_SCHEMA = "doc_id long, doc_tokens long, ids binary"


def pack(
    documents: DataFrame,
    tokenizer: Tokenizer,
    length: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and
    is placed at ``offset`` in ``sequence_id``. Its ``ids`` are little-endian 32-bit integers. Every
    document ends with ``eos_id``; a null or empty document contains only that token. Rows are not
    deduplicated. Only the last sequence can be incomplete.

    Input order is preserved and documents are not shuffled; sort them first to make the layout
    independent of file splits. They are tokenized once and checkpointed, so both passes see the
    same partitions even if an executor is lost.
    """
    if length < 1:
        raise ValueError("A sequence needs room for at least one token.")
    # Python workers reuse a broadcast across tasks, which preserves the tokenizer's word cache.
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batch: pa.RecordBatch) -> dict:
        ids, bounds = tokenizer_bc.value.encode(batch["text"])
        serialized_ids = [ids[start:end].tobytes() for start, end in pairwise(bounds)]
        return {"doc_tokens": np.diff(bounds) + 1, "ids": serialized_ids}

    checkpointed_df = checkpoint_and_free_shuffles(
        map_slices(texts(documents), encode, _ENCODED_SCHEMA)
    )
    encoded_df = checkpointed_df.withColumn("part", spark_partition_id())
    token_counts = dict(encoded_df.groupBy("part").sum("doc_tokens").collect())
    partition_offsets = counts_to_offsets(
        [
            token_counts.get(partition_id, 0)
            for partition_id in range(max(token_counts, default=0))
        ]
    )
    id_type = tokenizer.id_type

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offsets = partition_offsets.copy()
        for batch in iter_slices(batches, "ids"):
            partition_ids = batch["part"].to_numpy()
            for partition_id in np.unique(partition_ids):
                rows = batch.filter(partition_ids == partition_id)
                yield _split_into_pieces(
                    rows, next_offsets[partition_id], id_type, length, eos_id
                )
                next_offsets[partition_id] += rows["doc_tokens"].to_numpy().sum()

    return map_batches(encoded_df, split_batches, PIECE_SCHEMA)


def with_checksum(pieces_df: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum column so that readers can verify each piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces_df: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into rows of ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    A short sequence is right-padded with ``pad_id``, unless its token count is a power of two.
    ``boundaries`` lists each piece's offset, length, document ID and start, for attention masks.
    """
    boundary = struct("offset", "length", "doc_id", "start").alias("place")
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(boundary, "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    padded = rpad(ids, length * ID_TYPE.itemsize, padding)
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        col("pieces.place").alias("boundaries"),
    )


def _split_into_pieces(
    batch: pa.RecordBatch,
    global_offset: int,
    id_type: np.dtype,
    length: int,
    eos_id: int,
) -> pa.RecordBatch:
    """Split consecutive documents at sequence boundaries, starting at token ``global_offset``."""
    doc_lengths = batch["doc_tokens"].to_numpy()
    token_ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type).astype(
        ID_TYPE
    )
    token_ids = np.insert(token_ids, np.cumsum(doc_lengths - 1), eos_id)
    doc_offsets = global_offset + counts_to_offsets(doc_lengths)
    first_sequence_ids = doc_offsets[:-1] // length
    piece_counts = (doc_offsets[1:] - 1) // length - first_sequence_ids + 1
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    sequence_ids = first_sequence_ids[doc_idx] + segment_positions(piece_counts)
    starts = np.maximum(doc_offsets[doc_idx], sequence_ids * length)
    ends = np.minimum(doc_offsets[doc_idx + 1], (sequence_ids + 1) * length)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": ends - starts,
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": sequence_ids,
            "offset": starts - sequence_ids * length,
            "ids": [
                token_ids[a:b].tobytes()
                for a, b in zip(starts - global_offset, ends - global_offset)
            ],
        }
    )
