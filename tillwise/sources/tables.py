"""Versioned Parquet tables supporting full overwrites, per-part overwrites and upserts by key."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number
from pyspark.sql.types import StructType

from tillwise.execution import broadcast_if_small, create_local_df, materialize
from tillwise.session import session_defaults
from tillwise.sources.paths import escape_glob
from tillwise.sources.versions import VersionStore

COMPACTION_THRESHOLD = 8

# Maximum number of keys in a pushed-down IN filter; larger sets use a range filter.
MAX_IN_FILTER_KEYS = 100


class Table:
    """A table made of named parts. Every write is atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionStore(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._versions.current() is not None

    def parts(self) -> list[str]:
        """Return the names of the table's parts."""
        return list(self._manifest()["parts"])

    def progress(self) -> dict:
        """Return the progress metadata from the last write, which the writer uses to resume."""
        return self._manifest()["progress"]

    def schema(self) -> StructType:
        """Return the schema of the last write."""
        return StructType.fromJson(self._versions.require()["schema"]).toNullable()

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return the current version's Parquet directories, which other tools can read directly."""
        part_folders = self._manifest()["parts"]
        names = part_folders if parts is None else parts
        return [
            self._versions.locate(part_folders[name])
            for name in names
            if part_folders[name]
        ]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted directories, safe to delete while no job is running."""
        in_use = {
            "/".join(f.split("/")[:2]) for f in self._manifest()["parts"].values() if f
        }
        unused = set(self._versions.children("data")) - in_use
        return [self._versions.locate(folder) for folder in sorted(unused)]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the named parts."""
        schema = self.schema()
        folders = self.folders(parts)
        if not folders:
            return create_local_df(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .parquet(*map(escape_glob, folders))
            .to(schema)
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        progress: dict | None = None,
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(df, {"all": self._write(df, partition_by)}, progress)

    def put(
        self,
        df: DataFrame,
        part: str,
        progress: dict | None = None,
        replacing: Sequence[str] = (),
    ) -> None:
        """Create or overwrite ``part`` with ``df``, and drop the parts listed in ``replacing``."""
        retained = {
            name: f
            for name, f in self._manifest()["parts"].items()
            if name not in replacing
        }
        self._publish(df, {**retained, part: self._write(df)}, progress)

    def put_many(self, df: DataFrame, part_col: Column, parts: Sequence[str]) -> None:
        """Overwrite several parts in one pass over ``df``; a part that gets no rows becomes empty.

        Part names become directory names, so they may contain only letters, digits, ``-`` and
        ``_``.
        """
        # Allow more concurrent file writers than parts, or each task sorts all its rows by part.
        writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(parts) + 1)}
        with session_defaults(df.sparkSession, writer_conf):
            folder = self._write(df.withColumn("part", part_col), ["part"])
        written = set(self._versions.children(folder))
        expected = {part: f"{folder}/part={part}" for part in parts}
        part_folders = {
            part: name if name in written else None for part, name in expected.items()
        }
        self._publish(df, {**self._manifest()["parts"], **part_folders}, None)

    def merge_parts(
        self,
        prefix: str,
        last_number: int,
        merge_factor: int = COMPACTION_THRESHOLD,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the parts named ``<prefix><number>`` if ``last_number`` completes a tier.

        Every ``merge_factor`` parts are merged into one, and merged parts are compacted the same
        way. Part count and write amplification grow only logarithmically with the number of writes.
        """
        span = 1
        while last_number > 0 and last_number % (span * merge_factor) == 0:
            span *= merge_factor
        tier = {
            f"{prefix}{number}"
            for number in range(last_number - span + 1, last_number + 1)
        }
        if (
            span > 1
            and len(parts := [part for part in self.parts() if part in tier]) > 1
        ):
            self.put(
                combine(self.read(parts)),
                f"{prefix}{last_number}",
                self.progress(),
                parts,
            )

    def _manifest(self) -> dict:
        return self._versions.current() or {"parts": {}, "progress": {}}

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = self._versions.new_folder()
        df.write.parquet(
            self._versions.locate(folder), partitionBy=list(partition_by) or None
        )
        return folder

    def _publish(self, df: DataFrame, parts: dict, progress: dict | None) -> None:
        self._versions.publish(
            {
                "schema": df.schema.jsonValue(),
                "parts": parts,
                "progress": progress or {},
            }
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest row per key. Every ``merge_after`` upserts are compacted into one part.
    Files are sorted by key, so a lookup of a few keys can skip most of each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_after: int = COMPACTION_THRESHOLD,
    ):
        self._table = Table(spark, path)
        self._keys = list(keys)
        self._merge_after = max(merge_after, 2)

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._table.exists()

    def progress(self) -> dict:
        """Return the writer's progress metadata from the last upsert."""
        return self._table.progress().get("writer", {})

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._newest(self._table.read()).drop("_revision")

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read the latest row for each non-null key in ``lookup_df``."""
        keys_df = broadcast_if_small(
            materialize(lookup_df.select(*self._keys).distinct())
        )
        stored_df = self._table.read().filter(
            build_pushdown_filter(keys_df, self._keys[0])
        )
        return self._newest(stored_df.join(keys_df, self._keys, "semi")).drop(
            "_revision"
        )

    def keys_ever_matching(self, condition: Column) -> DataFrame:
        """Return the keys of all stored rows matching ``condition``, including superseded rows.

        Compaction may already have removed superseded rows. Unlike filtering ``read()``, this needs
        no shuffle.
        """
        return self._table.read().filter(condition).select(*self._keys)

    def upsert(self, df: DataFrame, progress: dict | None = None) -> None:
        """Upsert ``df``, which must have one row per key, and commit ``progress`` with it."""
        revision = self._table.progress().get("revision", 0) + 1
        metadata = {"revision": revision, "writer": progress or {}}
        versioned_df = df.withColumn("_revision", lit(revision)).sortWithinPartitions(
            *self._keys
        )
        self._table.put(versioned_df, str(revision), metadata)
        self._table.merge_parts("", revision, self._merge_after, self._newest)

    def _newest(self, df: DataFrame) -> DataFrame:
        if len(self._table.parts()) == 1:
            return df
        revision_window = Window.partitionBy(*self._keys).orderBy(desc("_revision"))
        ranked_df = df.withColumn("_age", row_number().over(revision_window))
        return ranked_df.filter(col("_age") == 1).drop("_age")


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate matching at least the ``key`` values in ``keys_df``."""
    num_keys, min_key, max_key = keys_df.agg(count(key), F.min(key), F.max(key)).first()
    if num_keys <= MAX_IN_FILTER_KEYS:
        return col(key).isin(
            [value for (value,) in keys_df.select(key).dropna().collect()]
        )
    return col(key).between(min_key, max_key)
