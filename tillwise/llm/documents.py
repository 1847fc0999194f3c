"""Shared helpers for reading, transforming and filtering the documents table."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.arrays import counts_to_offsets, run_offsets
from tillwise.llm.groups import map_batches, checkpoint_and_free_shuffles

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time. Bounds memory use regardless of Spark's batch size.
SLICE_BYTES = 2 * 1024 * 1024

# Maximum number of 64-bit rows in the bitmap that ``sieve`` broadcasts.
SIEVE_ROWS = 1 << 21


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null valid UTF-8, and ``extra_cols``. Drop null ids."""
    return documents.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        _valid_text("text").alias("text"),
        *(col(name).cast("string").alias(name) for name in extra_cols),
    )


def text_version(text: str = "text") -> Column:
    """Hash ``text`` into a ``version`` column that distinguishes texts with the same id."""
    return xxhash64(_valid_text(text)).alias("version")


def text_bytes(corpus: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return corpus.agg(F.sum(octet_length("text"))).first()[0] or 0


def is_in_first_fold(folds: int) -> Column:
    """Return whether a document is in the first of ``folds`` folds, based only on its id."""
    return crc32(col("doc_id").cast("string")) % folds == 0


def id_hash() -> Column:
    """Hash ``doc_id`` to a uniform value between 0 and 1, for deterministic sampling."""
    return xxhash64("doc_id") / 2.0**64 + 0.5


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: StructType | str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``SLICE_BYTES`` of ``sized_by``.

    ``func`` returns arrays keyed by column name. Any ``schema`` column it omits is passed through
    from the input slice.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, sized_by):
            columns = dict(zip(batch.schema.names, batch.columns)) | func(batch)
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

    return map_batches(rows, process_batches, schema)


def iter_slices(
    batches: Iterable[pa.RecordBatch], sized_by: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, about every ``SLICE_BYTES`` of the ``sized_by`` column."""
    for batch in batches:
        column = batch[sized_by]
        if pa.types.is_list(column.type):
            sizes = pc.multiply(
                column.value_lengths(), column.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(column)
        offsets = counts_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(offsets // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def id_block() -> Column:
    """Return the index of the block of 64 consecutive ids that contains ``doc_id``."""
    return shiftright("doc_id", 6)


def id_bit() -> Column:
    """Return the bitmask for ``doc_id`` within its block."""
    return expr("shiftleft(1L, int(doc_id & 63))")


def sieve(rows: DataFrame, ids_df: DataFrame, how: str = "semi") -> DataFrame:
    """Prefilter ``rows`` to the ids in ``ids_df`` without shuffling them, allowing false positives.

    The ``doc_id`` values are packed into a bitmap of at most ``SIEVE_ROWS`` rows, which is safe to
    broadcast for any corpus. It is exact for up to 134 million consecutive ids; beyond that, false
    positives increase as it fills up. With ``how="anti"``, return the rejected rows instead.
    """
    slot = pmod(id_block(), lit(SIEVE_ROWS))
    bitmap = ids_df.groupBy(slot.alias("slot")).agg(bit_or(id_bit()).alias("bits"))
    join_condition = (slot == bitmap.slot) & (bitmap.bits.bitwiseAND(id_bit()) != 0)
    return rows.join(broadcast(bitmap), join_condition, how)


def apply_updates(
    documents: DataFrame,
    updates: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the documents that have a row in the materialized ``updates`` table.

    There is one update per ``doc_id``, or per id and ``version`` if the table has that column. Only
    rows that pass the bitmap prefilter are shuffled. ``transform`` receives each as a ``row`` struct
    alongside its update columns, which may be null, and returns the rows to keep.
    """
    rows = documents.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    candidates = sieve(rows, updates).select("*", text_version("row.text"))
    updated_df = transform(candidates.join(updates, _keys(updates), "left"))
    return (
        sieve(rows, updates, "anti").select("row.*").union(updated_df.select("row.*"))
    )


def filter_documents(
    documents: DataFrame, keep_flags: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents, unchanged, that are marked ``kept`` in ``keep_flags`` or absent from it.

    Rows are matched on the same join keys as in ``apply_updates``. With ``once``, keys repeated in
    ``keep_flags`` are deduplicated, keeping the row whose text sorts last.
    """
    join_keys = _keys(keep_flags)
    flags_by_key = keep_flags.groupBy(join_keys).agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    row_limit = (
        when(~col("kept"), 0).when(lit(once) & (col("rows") > 1), 1).alias("allowed")
    )
    row_number = F.row_number().over(
        Window.partitionBy(join_keys).orderBy(desc("row.text"))
    )
    return apply_updates(
        documents,
        checkpoint_and_free_shuffles(
            flags_by_key.select(*join_keys, row_limit).dropna()
        ),
        lambda rows: rows.withColumn("number", row_number).where(
            "coalesce(number <= allowed, true)"
        ),
    )


def _keys(updates: DataFrame) -> list[str]:
    return [name for name in ("doc_id", "version") if name in updates.columns]


def _valid_text(text: str) -> Column:
    return make_valid_utf8(coalesce(col(text).cast("string"), lit("")))
