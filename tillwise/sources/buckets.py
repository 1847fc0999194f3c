"""A published table that is hash-bucketed, so joins on the bucket key do not shuffle it.

Spark only supports bucketed reads and writes through its catalog, so the data directories are
registered as an external table while in use. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.tables import Table


class BucketedTable(Table):
    """A ``Table`` bucketed by ``key``. The bucket count is fixed on the first write.

    It is taken from ``spark.sql.shuffle.partitions``, as it sets the parallelism of later joins.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self._key = list(key)
        self._count = self.progress().get("buckets") or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    @contextmanager
    def bucketed(self, parts: Sequence[str]) -> Iterator[DataFrame]:
        """Yield one or more partitions as a bucketed table, registered until the context exits."""
        locations = [_quote_sql_string(directory) for directory in self.folders(parts)]
        partition_specs = (
            f"PARTITION (part = {i}) LOCATION {path}"
            for i, path in enumerate(locations)
        )
        with self._catalog_name() as table_name:
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({self.schema().toDDL()}, part INT) USING parquet
                PARTITIONED BY (part)
                CLUSTERED BY ({", ".join(self._key)}) INTO {self._count} BUCKETS
                LOCATION {_quote_sql_string(self._versions.path)}"""
            )
            self._spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
            yield self._spark.table(table_name).drop("part")

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        version_dir = self._versions.new_folder()
        writer = df.repartition(self._count, *self._key).write.bucketBy(
            self._count, *self._key
        )
        with self._catalog_name() as table_name:
            writer.sortBy(*self._key).option(
                "path", self._versions.locate(version_dir)
            ).saveAsTable(
                table_name, format="parquet", partitionBy=list(partition_by) or None
            )
        return version_dir

    def _publish(self, df: DataFrame, parts: dict, progress: dict | None) -> None:
        super()._publish(df, parts, {**(progress or {}), "buckets": self._count})

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table_name = f"tillwise_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
