"""Lookup tables from hashes to rows of counts, stored as sorted arrays that workers memory-map.

A table is a folder of shards. A hash's leading bits select its shard and a slot in the shard's
directory, so only its low 32 bits are stored. Rows of counts have low cardinality, so they are
dictionary-encoded. Each entry takes about six bytes.
"""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.llm.arrays import as_list_array, counts_to_offsets, mix_bits, run_offsets
from tillwise.sources.paths import get_local_path

# Operating systems limit the number of memory-mapped files per process.
MAX_MAPPED_SHARDS = 8_192


@dataclass(frozen=True)
class ShardLayout:
    """Defines how hashes are partitioned across ``2 ** shard_bits`` shards."""

    shard_bits: int

    @property
    def slot_bits(self) -> int:
        """The number of bits that select a slot in a shard's directory."""
        return min(16, 32 - self.shard_bits)

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Convert each hash to a table address made up of its shard, slot and stored key."""
        return (
            hashes >> (64 - self.shard_bits - self.slot_bits) << 32
            | hashes & 0xFFFFFFFF
        )

    def shards(self, addresses: np.ndarray) -> np.ndarray:
        """Return the shard id of each address."""
        return addresses >> (32 + self.slot_bits)

    def slots(self, addresses: np.ndarray) -> np.ndarray:
        """Return the directory slot of each address."""
        return (addresses >> 32 & (1 << self.slot_bits) - 1).view(np.int64)

    def serialize(self, addresses: np.ndarray, counts: np.ndarray) -> bytes:
        """Serialize a shard's sorted, distinct addresses; ``counts`` has one column per address."""
        multipliers = mix_bits(np.arange(len(counts))) | 1
        codes, uniques = pd.factorize(
            sum(row * m for row, m in zip(counts, multipliers))
        )
        unique_indices = np.empty(len(uniques), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        slot_sizes = np.bincount(self.slots(addresses), minlength=1 << self.slot_bits)
        arrays = {
            "directory": _downcast(counts_to_offsets(slot_sizes)),
            "keys": addresses.astype(np.uint32),
            "codes": _downcast(codes),
            "rows": _downcast(counts[:, unique_indices].T.ravel()),
        }
        batch = pa.record_batch(
            {name: as_list_array(a, [0, len(a)]) for name, a in arrays.items()}
        )
        with pa.ipc.new_stream(sink := pa.BufferOutputStream(), batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()


def write_shards(shards: DataFrame, folder: str) -> None:
    """Write each ``shard``'s ``content`` to a file, tolerating task failures and retries.

    Uses Spark's text writer because it adds nothing to the bytes except a trailing newline.
    """
    content = col("content").cast("string")
    shards.select("shard", content).write.partitionBy("shard").text(
        folder, compression="none"
    )


class HashTable:
    """An on-disk lookup table for use in tasks. Workers on the same host share its mapped pages.

    Files on a mounted file system are memory-mapped in place. For any other storage, Spark first
    downloads the folder to each executor, so the folder name must be unique.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: ShardLayout, width: int
    ):
        self._mounted = get_local_path(spark, folder)
        self._name = folder.rpartition("/")[2]
        if self._mounted is None:
            spark.sparkContext.addFile(folder, recursive=True)
        self._layout, self._width = layout, width
        self._mapped: dict[int, list[np.ndarray]] = {}

    def look_up(self, addresses: np.ndarray) -> np.ndarray:
        """Return a row of counts for each of the sorted ``addresses``, or zeros if not found."""
        counts = np.zeros((len(addresses), self._width))
        shards = self._layout.shards(addresses)
        slots = self._layout.slots(addresses)
        query_keys = addresses.astype(np.uint32)
        for start, end in pairwise(run_offsets(shards)):
            if arrays := self._shard(int(shards[start])):
                directory, keys, codes, rows = arrays
                low, high = (
                    directory[slots[start:end] + i].astype(np.int64) for i in (0, 1)
                )
                hits, positions = _binary_search(keys, low, high, query_keys[start:end])
                counts[start + hits] = rows.reshape(-1, self._width).take(
                    codes[positions], axis=0
                )
        return counts

    def _shard(self, shard_id: int) -> list[np.ndarray]:
        if shard_id not in self._mapped:
            if len(self._mapped) >= MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            self._mapped[shard_id] = []
            folder = Path(self._mounted or SparkFiles.get(self._name))
            if not folder.is_dir():
                raise FileNotFoundError(f"This executor cannot see {folder}.")
            for file in (folder / f"shard={shard_id}").glob("part-*"):
                with pa.memory_map(str(file)) as source:
                    batch = pa.ipc.open_stream(source).read_next_batch()
                self._mapped[shard_id] = [
                    column.values.to_numpy() for column in batch.columns
                ]
        return self._mapped[shard_id]


def _binary_search(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search over the sorted ranges ``[low, high)`` of ``keys``.

    Return the indices of the queries that matched and their positions in ``keys``.
    """
    positions, last = low, high - 1
    for power in reversed(range(int((high - low).max()).bit_length())):
        probes = np.minimum(positions + (1 << power), last)
        positions = positions + (probes - positions) * (keys[probes] <= query_keys)
    hits = np.flatnonzero(
        (low < high) & (keys.take(positions, mode="clip") == query_keys)
    )
    return hits, positions[hits]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))
