"""Path and file system helpers that use the Spark session's Hadoop configuration."""

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` object for ``path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` for ``path``."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path(spark, path).getFileSystem(hadoop_conf)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return file_system(spark, path).exists(hadoop_path(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    return file_system(spark, path).makeQualified(hadoop_path(spark, path)).toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as an OS path, or None if it is not on the local file system."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def normalize_file_uri(uri: Column) -> Column:
    """Normalize a file URI to Hadoop's format: percent-decoded and without an empty authority."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"\A(\w+):///", "$1:/")
