"""Atomic publishing to a directory on any file system that Spark can write to.

Data is written to a new subdirectory, then committed by a small versioned manifest that references
it. Readers use the latest manifest, so an interrupted job never exposes a partial write, and a
rerun never has to delete or overwrite anything. Each directory supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from tillwise.sources.paths import file_system, hadoop_path, qualify_path


class VersionStore:
    """Manages the manifests and data directories under a root path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = file_system(spark, path)
        self.path = qualify_path(spark, path)

    def new_folder(self) -> str:
        """Return a unique path for a new data directory, relative to the root."""
        return f"data/{uuid.uuid4().hex}"

    def locate(self, relative_path: str) -> str:
        """Return the full path for ``relative_path``."""
        return f"{self.path}/{relative_path}"

    def children(self, folder: str) -> list[str]:
        """List the entries in ``folder`` as paths relative to the root."""
        path = self._at(folder)
        statuses = self._files.listStatus(path) if self._files.exists(path) else []
        return [f"{folder}/{status.getPath().getName()}" for status in statuses]

    def current(self) -> dict | None:
        """Return the newest manifest, or None if nothing has been published."""
        latest_version = self._newest_number()
        if not latest_version:
            return None
        stream = self._files.open(self._manifest(latest_version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def require(self) -> dict:
        """Return the latest manifest, or raise ``FileNotFoundError`` if there is none."""
        manifest = self.current()
        if manifest is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}.")
        return manifest

    def publish(self, manifest: dict) -> None:
        """Commit ``manifest`` as the next version with a single rename."""
        staging_path = self._at(f"drafts/{uuid.uuid4().hex}.json")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        target_path = self._manifest(self._newest_number() + 1)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            staging_path, target_path
        ):
            raise FileExistsError(f"Another job is publishing to {self.path}.")

    def _newest_number(self) -> int:
        """Find the latest version by exponential search; manifests are numbered without gaps."""
        upper_bound = 1
        while self._files.exists(self._manifest(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self._files.exists(self._manifest(version)),
        )

    def _manifest(self, version: int):
        return self._at(f"manifests/{version:010d}.json")

    def _at(self, relative_path: str):
        return hadoop_path(self._spark, self.locate(relative_path))
