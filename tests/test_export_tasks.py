"""Test that records per task stay bounded across many export files with skewed sizes."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import write_inputs
from tests.test_exports import HEADER, SALE
from tillwise.plans import transactions
from tillwise.plans.common import restore_archive
from tillwise.sources import exports

# Synthetic CSV exports in which every second record has an extra field.
LARGE, SMALL = (
    "\n".join([HEADER, *[SALE, f"{SALE},"] * num_pairs]) for num_pairs in (25, 1)
)
RECORD_COUNT = 128 * (50 + 2)
MAX_RECORDS_PER_TASK = 40 * 50


@pytest.fixture
def archive(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(exports, "TASK_BYTES", 32 * len(LARGE), raising=False)
    file_contents = enumerate([LARGE, SMALL] * 128)
    files = [
        (i, f"{i}.csv", datetime(2024, 6, 1), content) for i, content in file_contents
    ]
    return write_inputs(spark, tmp_path / "in", invoice_files=files)


def count_rows_per_file(folder, pattern: str) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in folder.rglob(pattern)]


def test_large_exports_are_distributed_across_partitions(spark, archive):
    records_df = exports.read_exports(spark, restore_archive(spark, archive))
    rows_per_partition = dict(
        records_df.selectExpr("spark_partition_id() AS id")
        .groupBy("id")
        .count()
        .collect()
    )
    assert (
        sum(rows_per_partition.values()) == RECORD_COUNT
        and max(rows_per_partition.values()) <= MAX_RECORDS_PER_TASK
    )


def test_clean_lines_are_written_in_bounded_partitions(spark, archive, tmp_path):
    lines_df = transactions.load_and_clean_files(spark, archive, str(tmp_path / "out"))
    assert lines_df.count() == RECORD_COUNT / 2
    assert (
        max(count_rows_per_file(tmp_path, "part=clean-all/*.parquet"))
        <= MAX_RECORDS_PER_TASK / 2
    )


def test_rejected_records_are_written_in_bounded_partitions(spark, archive, tmp_path):
    rejected_df = transactions.set_aside_records(spark, archive, str(tmp_path / "out"))
    assert rejected_df.count() == RECORD_COUNT / 2
    assert (
        max(count_rows_per_file(tmp_path, "part=set_aside-all/*.parquet"))
        <= MAX_RECORDS_PER_TASK / 2
    )


def test_records_are_read_in_bounded_partitions(spark, archive, tmp_path):
    records_df = transactions.read_transaction_files(
        spark, archive, str(tmp_path / "out")
    )
    assert records_df.count() == RECORD_COUNT
    assert (
        max(count_rows_per_file(tmp_path / "out", "*.parquet")) <= MAX_RECORDS_PER_TASK
    )
