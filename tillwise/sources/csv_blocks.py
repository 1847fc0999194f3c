"""Group the lines of large CSV files into chunks of complete records with minimal shuffling.

A newline can only be inside a quoted field if the last unpaired quote before it opens a field,
the next one closes a field, and the two are within the maximum quoted length. Any other newline is
a safe record boundary, which a task can detect from its own block of the file. The text between a
block's first and last safe boundary stays in that task. Only the few lines at either end are
shuffled, to be merged with those of the adjacent blocks.

``source`` is either the output of Spark's text reader or the result of ``assign_byte_ranges``.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lit,
    sequence,
    sort_array,
    split,
    struct,
)

from tillwise.sources.csv_text import BYTE_ORDER_MARK, MAX_QUOTED_LENGTH
from tillwise.sources.paths import normalize_file_uri

HEAD, INNER, TAIL = range(3)

PORTION_BYTES = 512 * 1024

_MAX_QUOTED_BYTES = 4 * MAX_QUOTED_LENGTH
_BLANK = f"\r\n{BYTE_ORDER_MARK}".encode()


def assign_byte_ranges(
    files: DataFrame, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Split files into byte ranges and distribute them across ``num_partitions`` partitions.

    ``files`` holds the ``file:`` path and ``length`` of each uncompressed file. A task reads each
    range in bulk, which is much cheaper than receiving one row per line.
    """
    start_offsets = sequence(lit(0), col("length") - 1, lit(block_bytes))
    blocks = files.select("source_file", explode(start_offsets).alias("block"))
    return blocks.withColumn("block_end", col("block") + block_bytes).repartition(
        num_partitions
    )


def read_interior_text(source: DataFrame) -> DataFrame:
    """Return ``source_file`` and ``text`` for the interior of each block, without a shuffle."""
    return _read_block_sections(source, {INNER}).select("source_file", "text")


def read_boundary_text(source: DataFrame) -> DataFrame:
    """Return ``source_file`` and the ``text`` merged across block boundaries.

    One row per file is flagged with ``has_header``.
    """
    file_window = Window.partitionBy("source_file").orderBy("block", "role")
    sorted_sections = sort_array(collect_list(struct("block", "text")))
    return (
        _read_block_sections(source, {HEAD, TAIL})
        .withColumn("seam", count_if(col("role") == TAIL).over(file_window))
        .groupBy("source_file", "seam")
        .agg(array_join(sorted_sections["text"], "").alias("text"))
        .select("source_file", "text", (col("seam") == 0).alias("has_header"))
    )


def split_block(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Split a block, given as chunks of complete lines, into head, inner and tail sections.

    The head includes the first non-empty line, so in a file's first block it contains the header.
    """
    buffer, in_head = b"", True
    for chunk in chunks:
        buffer += chunk
        boundaries = _find_safe_record_boundaries(buffer, may_start_inside=in_head)
        start = 0
        if in_head:
            boundaries = boundaries[
                boundaries > len(buffer) - len(buffer.lstrip(_BLANK))
            ]
        if len(boundaries):
            if in_head:
                start, in_head = boundaries[0], False
                yield HEAD, buffer[:start]
            yield INNER, buffer[start : boundaries[-1]]
            buffer = buffer[boundaries[-1] :]
    yield HEAD if in_head else TAIL, buffer


def _find_safe_record_boundaries(text: bytes, may_start_inside: bool) -> np.ndarray:
    """Return the offset after each newline in ``text`` that cannot be inside a quoted field."""
    data = np.frombuffer(text, np.uint8)
    quote_runs = np.flatnonzero(np.diff(data == ord('"'), prepend=False)).reshape(-1, 2)
    starts, ends = quote_runs[(quote_runs[:, 1] - quote_runs[:, 0]) % 2 == 1].T
    may_open = np.append(
        may_start_inside, np.isin(data[starts - 1], list(b"," + _BLANK))
    )
    may_close = np.append(np.isin(data[ends], list(b",\r\n")), True)
    within_limit = (
        np.append(starts, len(data)) - np.append(0, ends) <= _MAX_QUOTED_BYTES
    )
    newlines = np.flatnonzero(data == ord("\n"))
    return (
        newlines[
            ~(may_open & may_close & within_limit)[np.searchsorted(starts, newlines)]
        ]
        + 1
    )


def _read_block_sections(source: DataFrame, roles: set[int]) -> DataFrame:
    split_fn = (
        _split_byte_ranges if "block_end" in source.columns else _split_line_blocks
    )
    return split_fn(source, roles).withColumn("text", col("text").cast("string"))


def _read_range(path: str, start: int, end: int) -> Iterator[bytes]:
    """Yield chunks of the complete lines that begin in the byte range ``[start, end)``."""
    with open(path, "rb") as file:
        if start:
            file.seek(start - 1)
            file.readline()
        while file.tell() < end and (
            chunk := file.read(min(PORTION_BYTES, end - file.tell()))
        ):
            if not chunk.endswith(b"\n"):
                chunk += file.readline().removesuffix(b"\n") + b"\n"
            yield chunk


def _split_byte_ranges(ranges: DataFrame, roles: set[int]) -> DataFrame:
    def extract_sections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start, end in zip(*batch.to_pydict().values()):
                block_key = {"source_file": [uri], "block": [start]}
                for role, text in split_block(
                    _read_range(uri.removeprefix("file:"), start, end)
                ):
                    if role in roles:
                        yield pa.record_batch(
                            {**block_key, "role": [role], "text": [text]}
                        )

    return ranges.mapInArrow(
        extract_sections, "source_file string, block long, role long, text binary"
    )


def _split_line_blocks(text_lines: DataFrame, roles: set[int]) -> DataFrame:
    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            blocks = pc.run_end_encode(batch["place"])
            lines = pa.ListArray.from_arrays(
                [0, *blocks.run_ends.to_pylist()], batch["line"]
            )
            for block_key, text in zip(blocks.values, pc.binary_join(lines, b"\n")):
                yield block_key.as_py(), text.as_py() + b"\n"

    def extract_sections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_key, block_chunks in groupby(iter_chunks(batches), itemgetter(0)):
            for role, text in split_block(map(itemgetter(1), block_chunks)):
                if role in roles:
                    yield pa.record_batch(
                        {"place": [block_key], "role": [role], "text": [text]}
                    )

    lines = text_lines.select(
        concat_ws(" ", "_metadata.file_block_start", "_metadata.file_path").alias(
            "place"
        ),
        col("value").cast("binary").alias("line"),
    )
    block_start, path = (split("place", " ", 2)[i] for i in (0, 1))
    return lines.mapInArrow(
        extract_sections, "place string, role long, text binary"
    ).select(
        normalize_file_uri(path).alias("source_file"),
        block_start.cast("long").alias("block"),
        "role",
        "text",
    )
