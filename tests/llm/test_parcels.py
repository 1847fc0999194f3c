import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import rand

from tests.llm.corpora import make_edge_case_rows, table
from tillwise.llm import parcels
from tillwise.llm.documents import is_in_first_fold, read_documents, texts
from tillwise.llm.groups import ensure_deterministic
from tillwise.llm.parcels import PARCEL_SCHEMA, BucketPartitioner

RECORD = np.dtype([("value", "<i8")])


@pytest.mark.parametrize("fan_out", [10, parcels.MAX_FAN_OUT])
def test_each_record_is_shuffled_to_its_bucket_exactly_once(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    num_buckets = 301
    num_records = 5_000
    record_dtype = RECORD
    partitioner = BucketPartitioner(num_buckets, record_dtype)

    def partition_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            values = values[np.argsort(values % num_buckets)]
            yield pa.record_batch(
                partitioner.pack(values % num_buckets, values.view(record_dtype))
            )

    def collect_bucket(bucket, chunks):
        yield {
            "bucket": [bucket],
            "found": [np.sort(np.concatenate(list(chunks))["value"])],
        }

    packed_df = spark.range(num_records, numPartitions=3).mapInArrow(
        partition_batches, PARCEL_SCHEMA
    )
    result = partitioner.reduce(
        packed_df, collect_bucket, "bucket long, found array<long>"
    ).collect()
    assert sorted(map(tuple, result)) == [
        (i, list(range(i, num_records, num_buckets))) for i in range(num_buckets)
    ]


def test_records_stay_batched_when_buckets_outnumber_records():
    num_buckets, num_records = 16_000_000, 300_000
    bucket_ids = np.sort(
        np.random.default_rng(0).integers(num_buckets, size=num_records)
    )
    packed = BucketPartitioner(num_buckets, RECORD).pack(
        bucket_ids, np.arange(num_records).view(RECORD)
    )
    assert num_records / len(packed["parcel"]) > 70


def test_checkpoint_is_skipped_only_for_deterministic_scans(spark, tmp_path):
    pq.write_table(table(make_edge_case_rows()), tmp_path / "documents.parquet")
    scan_df = texts(read_documents(spark, str(tmp_path)).filter(~is_in_first_fold(10)))
    assert ensure_deterministic(scan_df) is scan_df
    for nondeterministic_df in (
        scan_df.repartition(3, "doc_id"),
        scan_df.withColumn("lot", rand()),
    ):
        checkpointed_df = ensure_deterministic(nondeterministic_df)
        assert (
            checkpointed_df.inputFiles() == []
            and checkpointed_df.count() == scan_df.count()
        )
