"""Group per-word records at corpus scale by shuffling them in compressed blocks, one per row."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.arrays import run_offsets
from tillwise.llm.groups import map_batches

PARCEL_SCHEMA = "bucket long, parcel binary"
BUCKETS_PER_TASK = 16
LOAD_RECORDS = 500_000

# A slice of text yields a few hundred thousand records, too few to fill more blocks than this.
MAX_FAN_OUT = 8_192

Reducer = Callable[[int, Iterator[np.ndarray]], Iterable[dict]]


class BucketPartitioner:
    """Partition records of a single dtype into ``count`` buckets.

    The bucket count grows with the corpus, which would shrink a slice's blocks to one record each.
    Above ``MAX_FAN_OUT``, the shuffle therefore runs in two stages: adjacent buckets share an
    intermediate bucket, where blocks from many slices are merged and repacked. The fan-out of each
    stage is then roughly the square root of the bucket count.
    """

    def __init__(self, count: int, record_dtype: np.dtype):
        self.count, self._record = count, record_dtype
        self._per_hub = isqrt(count) if count > MAX_FAN_OUT else 1
        offset_dtype = np.min_scalar_type(self._per_hub)
        self._labelled = np.dtype([("place", offset_dtype), ("record", record_dtype)])

    def pack(self, bucket_ids: np.ndarray, records: np.ndarray) -> dict:
        """Pack records map-side into ``PARCEL_SCHEMA`` rows. Input must be sorted by bucket ID."""
        if self._per_hub == 1:
            return _pack_records(bucket_ids, records)
        tagged_records = np.empty(len(records), self._labelled)
        tagged_records["place"], tagged_records["record"] = (
            bucket_ids % self._per_hub,
            records,
        )
        return _pack_records(bucket_ids // self._per_hub, tagged_records)

    def reduce(self, packed_df: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
        """Shuffle records by bucket and apply ``reducer`` to each bucket to produce columns.

        The reducer receives the bucket ID and its records in batches of about ``LOAD_RECORDS``. If
        it aggregates incrementally, a hot key emitted by every task needs no extra memory.
        """
        if self._per_hub > 1:
            # Salt intermediate buckets across tasks. The partition ID keeps retries deterministic.
            n_salts = self._per_hub // BUCKETS_PER_TASK + 1
            salted_key = col("bucket") * n_salts + spark_partition_id() % n_salts
            packed_df = self._gather(
                packed_df, salted_key, self._labelled, self._forward, PARCEL_SCHEMA
            )
        return self._gather(packed_df, col("bucket"), self._record, reducer, schema)

    def _forward(
        self, intermediate_id: int, batches: Iterator[np.ndarray]
    ) -> Iterator[dict]:
        for batch in batches:
            order = np.argsort(batch["place"], kind="stable")
            bucket_ids = intermediate_id * self._per_hub + batch["place"][order].astype(
                np.int64
            )
            yield _pack_records(bucket_ids, batch["record"].take(order))

    def _gather(
        self,
        packed_df: DataFrame,
        partition_key: Column,
        record_dtype: np.dtype,
        reducer: Reducer,
        schema: str,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def reduce_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(batch[0].to_pylist(), batch[1])
            )
            for bucket, group in groupby(rows, itemgetter(0)):
                for columns in reducer(
                    bucket,
                    _iter_record_batches(map(itemgetter(1), group), record_dtype),
                ):
                    yield pa.record_batch(columns, schema=arrow_schema)

        shuffle_partitions = int(
            packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = min(
            self.count, max(shuffle_partitions, self.count // BUCKETS_PER_TASK)
        )
        shuffled_df = packed_df.repartitionById(
            n_partitions, (partition_key % n_partitions).cast("int")
        )
        return map_batches(
            shuffled_df.sortWithinPartitions("bucket"), reduce_partition, schema
        )


def _pack_records(bucket_ids: np.ndarray, records: np.ndarray) -> dict:
    bounds = run_offsets(bucket_ids)
    record_bytes = records.view(np.uint8).reshape(len(records), records.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    # Transpose into byte planes for better compression, since most byte positions barely vary.
    blocks = [
        compress(record_bytes[start:end].T.tobytes()) for start, end in pairwise(bounds)
    ]
    return {"bucket": bucket_ids[bounds[:-1]].astype(np.int64), "parcel": blocks}


def _iter_record_batches(
    blocks: Iterable[pa.Scalar], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    buffer, n_buffered = [], 0
    for block in blocks:
        byte_planes = np.frombuffer(decompress(block.as_py()), np.uint8).reshape(
            record_dtype.itemsize, -1
        )
        buffer.append(byte_planes.T.tobytes())
        n_buffered += byte_planes.shape[1]
        if n_buffered >= LOAD_RECORDS:
            records = np.frombuffer(b"".join(buffer), record_dtype)
            buffer = []
            n_buffered = 0
            yield records
    if buffer:
        yield np.frombuffer(b"".join(buffer), record_dtype)
