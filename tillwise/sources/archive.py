"""Restore archived exports, one per table row, to a landing directory for reprocessing."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract

from tillwise.sources.paths import get_local_path
from tillwise.sources.versions import VersionStore


def restore_exports(archive: DataFrame, path: str) -> str:
    """Write each ``body`` to a file under ``path`` from the executors; return the landing directory.

    This is idempotent: later calls reuse the same files, so a job that reads them can resume.
    """
    version_store = VersionStore(archive.sparkSession, path)
    if version_store.current() is None:
        version_dir = version_store.new_folder()
        file_contents = archive.select("file_id", "received_at", "body").fillna(
            {"body": ""}
        )
        _write_files(file_contents, version_store.locate(version_dir))
        version_store.publish({"folder": version_dir})
    return version_store.locate(version_store.require()["folder"])


def archived_file_id() -> Column:
    """Extract a restored export's ``file_id`` from its ``source_file`` path."""
    return (
        regexp_extract("source_file", r".*/file_id=(-?\d+)", 1)
        .cast("long")
        .alias("file_id")
    )


def _write_files(file_contents: DataFrame, output_dir: str) -> None:
    """Write one file per row, with a trailing newline because Spark does not list empty files."""
    local_dir = get_local_path(file_contents.sparkSession, output_dir)
    if local_dir is None:
        file_contents.drop("received_at").write.partitionBy("file_id").text(output_dir)
        return

    # Hadoop spawns several processes per file on a locally mounted file system, so write directly.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, received_at, body in zip(*batch.columns):
                temp_path = Path(local_dir, f".{uuid.uuid4().hex}")
                temp_path.write_bytes(f"{body}\n".encode())
                # A streaming file source processes files in order of modification time.
                os.utime(temp_path, ns=(received_at.value * 1000,) * 2)
                temp_path.replace(Path(local_dir, f"file_id={file_id}.csv"))
            yield batch.select(["file_id"])

    Path(local_dir).mkdir(parents=True)
    file_contents.mapInArrow(write_partition, "file_id long").write.format("noop").mode(
        "append"
    ).save()
