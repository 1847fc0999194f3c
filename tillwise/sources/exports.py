"""Read CSV invoice exports, handling header variants, any column order and malformed records.

The readers return *entries*: one row per data record, plus at most one placeholder row per file so
that every file is represented. In addition to the file identifier columns, each entry has

- ``status``: the file status, one of ``ok``, ``empty`` and ``missing_columns``;
- ``missing_columns``: a comma-separated list of required columns missing from the file;
- ``record``: the raw record text, null in a placeholder;
- ``defect``: the reason the record is malformed, null if it is valid;
- the eight typed invoice line columns, all null in a malformed record.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    floor,
    get,
    lit,
    log2,
    nullif,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillwise.execution import join_lookup, create_local_df, materialize
from tillwise.functions import parsing
from tillwise.sources import csv_blocks, csv_text
from tillwise.sources.inputs import LINE_COLUMNS, LINE_TYPES
from tillwise.sources.paths import escape_glob, normalize_file_uri

# Accepted header names for each column.
HEADERS = {
    "invoice_no": ("Invoice", "InvoiceNo"),
    "stock_code": ("StockCode",),
    "description": ("Description",),
    "quantity": ("Quantity",),
    "invoice_ts": ("InvoiceDate",),
    "unit_price": ("Price", "UnitPrice"),
    "customer_id": ("Customer ID", "CustomerID"),
    "country": ("Country",),
}
REQUIRED_COLUMNS = ("invoice_no", "quantity", "invoice_ts", "unit_price", "customer_id")
OK = "ok"

# A file up to this size is parsed by one task without a shuffle. Larger and compressed files
# are scanned in chunks, so they do not have to fit in memory.
WHOLE_FILE_BYTES = 64 * 1024 * 1024

# Approximate maximum input size per task when grouping small files; a write may sort a task's rows.
TASK_BYTES = 32 * 1024 * 1024

_COMPRESSED = r"\.(gz|bz2|deflate)\z"
_ANY_CODEC = r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)\z"
_MOUNTED = r"\Afile:/(?!/)"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_exports(
    spark: SparkSession,
    path: str,
    time_format: str | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a CSV file or directory tree into entries, tagged with their ``source_file``.

    File size and compression determine the read strategy but do not affect the records returned.
    """

    def read_large_files() -> DataFrame:
        lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        metadata = col("_metadata")
        return lines_df.filter(
            ~_can_read_whole_file(
                metadata.file_path, metadata.file_size, whole_file_bytes
            )
        )

    files_df = list_files(spark.read, path, whole_file_bytes)
    return _parse_files(files_df, read_large_files, time_format)


def list_files(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return each file's ``source_file``, ``length`` and ``body`` (null if ``by_lines`` is set)."""
    files_df = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(path, recursiveFileLookup=True)
    )
    can_read_whole = _can_read_whole_file(col("path"), col("length"), whole_file_bytes)
    metadata_cols = [col("path").alias("source_file"), "length"]
    body = col("content").cast("string").alias("body")
    whole_df = files_df.filter(can_read_whole).select(
        *metadata_cols, lit(False).alias("by_lines"), body
    )
    by_lines_df = files_df.filter(~can_read_whole).select(
        *metadata_cols, lit(True).alias("by_lines")
    )
    return whole_df.unionByName(by_lines_df, allowMissingColumns=True)


def parse_batch(files_df: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse one micro-batch of a ``list_files`` stream into entries.

    The streaming source skips zero-byte files, so they get no placeholder row here.
    """

    def read_large_files() -> DataFrame:
        paths = files_df.filter("by_lines").select("source_file").collect()
        return files_df.sparkSession.read.text(
            [escape_glob(path) for (path,) in paths], lineSep="\n"
        )

    return _parse_files(files_df, read_large_files, time_format)


def parse_bodies(files_df: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse the full file contents in ``body`` into entries; other columns identify the file."""
    id_cols = [name for name in files_df.columns if name != "body"]
    text = csv_text.strip_byte_order_mark(coalesce("body", lit("")))
    records_df = files_df.select(
        *id_cols, csv_text.split_records(text).alias("records")
    ).select(
        *id_cols,
        get("records", 0).alias("header"),
        F.slice("records", 2, F.size("records")).alias("records"),
    )
    return _parse_records(_with_header_layout(records_df), id_cols, time_format)


def normalize_columns(table: DataFrame) -> DataFrame:
    """Rename and cast the export columns of an already typed table to the invoice line schema.

    Use this for exports from Parquet or a database. Other columns pass through unchanged.
    """
    column_mapping = {
        header: name for name, headers in HEADERS.items() for header in headers
    }
    renamed_df = table.withColumnsRenamed(column_mapping)
    present_cols = [name for name in LINE_COLUMNS if name in renamed_df.columns]
    return renamed_df.withColumns(
        {name: col(name).try_cast(LINE_TYPES[name]) for name in present_cols}
    )


def is_record() -> Column:
    """Return whether an entry is a data record (valid or malformed) rather than a placeholder."""
    return col("record").isNotNull()


def is_malformed() -> Column:
    """Return whether an entry has too many fields or an unparseable number or timestamp."""
    return col("defect").isNotNull()


def _can_read_whole_file(path: Column, size: Column, whole_file_bytes: int) -> Column:
    return (size <= whole_file_bytes) & ~path.rlike(_COMPRESSED)


def _parse_files(
    files_df: DataFrame,
    read_large_files: Callable[[], DataFrame],
    time_format: str | None,
) -> DataFrame:
    spark = files_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    by_lines = col("by_lines")
    path = col("source_file")
    seekable = by_lines & path.rlike(_MOUNTED) & ~path.rlike(_ANY_CODEC)
    size_buckets = (
        files_df.coalesce(parallelism)
        .groupBy(by_lines, seekable.alias("seekable"), floor(log2(col("length") + 1)))
        .agg(count("*").alias("files"), avg("length").alias("length"))
        .collect()
    )
    num_scanned_files = sum(bucket.files for bucket in size_buckets)
    large_buckets = [bucket for bucket in size_buckets if bucket.by_lines]
    # Coalesce, or Spark would create a task and an output file for every few dozen small exports.
    num_tasks = max(
        parallelism, _estimate_task_count([b for b in size_buckets if not b.by_lines])
    )
    bodies_df = (
        files_df.filter(~by_lines).select("source_file", "body").coalesce(num_tasks)
    )

    def add_empty_files(
        df: DataFrame, listed_df: DataFrame, scanned_df: DataFrame
    ) -> DataFrame:
        unscanned_df = listed_df.select("source_file").join(
            scanned_df, "source_file", "anti"
        )
        return df.unionByName(unscanned_df, allowMissingColumns=True)

    # Spark lists zero-byte files but never scans them.
    if len(files_df._jdf.inputFiles()) > num_scanned_files:
        uris_df = create_local_df(spark, zip(files_df.inputFiles()), "uri string")
        bodies_df = add_empty_files(
            bodies_df,
            uris_df.select(normalize_file_uri(uris_df.uri).alias("source_file")),
            files_df,
        )
    if not large_buckets:
        return parse_bodies(bodies_df, time_format)
    if all(bucket.seekable for bucket in large_buckets):
        num_readers = math.ceil(
            sum(b.files * b.length for b in large_buckets) / TASK_BYTES
        )
        source_df = csv_blocks.assign_byte_ranges(
            files_df.filter(by_lines), TASK_BYTES, num_readers
        )
    else:
        source_df = read_large_files()
    boundary_df = materialize(csv_blocks.read_boundary_text(source_df))
    entries_df = parse_bodies(
        add_empty_files(bodies_df, files_df.filter(by_lines), boundary_df), time_format
    )
    return entries_df.unionByName(
        _parse_blocks(
            csv_blocks.read_interior_text(source_df), boundary_df, time_format
        )
    )


def _estimate_task_count(size_buckets: Sequence[Row]) -> int:
    """Estimate the number of tasks needed to keep the largest task near ``TASK_BYTES``.

    Each bucket has a file count (``files``) and a mean ``length``. Spark sorts files by size and
    ``coalesce`` merges adjacent partitions, so the largest files end up in the same task.
    """
    remaining_bytes, files_per_task = TASK_BYTES, 0
    for bucket in sorted(size_buckets, key=lambda bucket: -bucket.length):
        num_files = min(bucket.files, remaining_bytes / max(bucket.length, 1))
        files_per_task += num_files
        remaining_bytes -= num_files * bucket.length
    return math.ceil(
        sum(bucket.files for bucket in size_buckets) / max(files_per_task, 1)
    )


def _parse_blocks(
    interior_df: DataFrame, boundary_df: DataFrame, time_format: str | None
) -> DataFrame:
    first_blocks_df = boundary_df.filter("has_header").select(
        "source_file", col("text").alias("body")
    )
    header = get(csv_text.split_records(csv_text.strip_byte_order_mark(col("body"))), 0)
    layouts_df = _with_header_layout(
        first_blocks_df.select("source_file", header.alias("header"))
    )
    remaining_df = interior_df.unionByName(
        boundary_df.filter("NOT has_header").drop("has_header")
    )
    valid_df = join_lookup(
        remaining_df, layouts_df.filter(col("status") == OK), ["source_file"]
    )
    records_df = valid_df.withColumn(
        "records", csv_text.split_records(col("text"))
    ).drop("text")
    entries_df = _parse_records(records_df, ["source_file"], time_format).filter(
        is_record()
    )
    return parse_bodies(first_blocks_df, time_format).unionByName(entries_df)


def _with_header_layout(files_df: DataFrame) -> DataFrame:
    """Replace ``header`` with the file status, ``width`` and 1-based column ``positions``."""

    def find_position(column: str) -> Column:
        matches = [array_position("names", name) for name in HEADERS[column]]
        return array_min(array_remove(array(*matches), 0)).cast("int")

    positions = {name: col("positions")[i] for i, name in enumerate(LINE_COLUMNS)}
    missing_names = [when(positions[name].isNull(), name) for name in REQUIRED_COLUMNS]
    is_empty = col("header").isNull()
    missing_cols = when(~is_empty, nullif(concat_ws(",", *missing_names), lit("")))
    status = (
        when(is_empty, "empty")
        .when(missing_cols.isNull(), OK)
        .otherwise("missing_columns")
    )
    return (
        files_df.withColumn("names", csv_text.split_fields(col("header")))
        .withColumn("positions", array(*map(find_position, LINE_COLUMNS)))
        .withColumns(
            {
                "width": F.size("names"),
                "status": status,
                "missing_columns": missing_cols,
            }
        )
        .drop("header", "names")
    )


def _parse_records(
    files_df: DataFrame, id_cols: Sequence[str], time_format: str | None
) -> DataFrame:
    """Explode each file's ``records`` into rows and parse their fields into typed columns."""
    parsed_cols = {
        "quantity": parsing.parse_whole_number(col("quantity")),
        "invoice_ts": parsing.parse_time(col("invoice_ts"), time_format),
        "unit_price": parsing.parse_price(col("unit_price")),
        "customer_id": parsing.parse_identifier(col("customer_id")),
    }
    defect = coalesce(
        when(col("field_count") > col("width"), "too_many_fields"),
        *(
            when(
                col(name).isNotNull() & col(f"{name}_value").isNull(),
                f"unreadable_{name}",
            )
            for name in parsed_cols
        ),
    )

    def null_if_malformed(name: str) -> Column:
        value = col(f"{name}_value" if name in parsed_cols else name)
        return when(~is_malformed(), value).alias(name)

    # The lambda also splits the generated code, which is too large to compile as a single method.
    raw_values = transform(
        "positions", lambda position: try_element_at("fields", position)
    )
    raw_cols = {
        n: parsing.missing_as_null(get("texts", i)) for i, n in enumerate(LINE_COLUMNS)
    }
    usable_records = when(col("status") == OK, col("records"))
    return (
        files_df.withColumn("record", explode_outer(usable_records))
        .withColumn("fields", csv_text.split_fields(col("record")))
        .withColumns({"texts": raw_values, "field_count": F.size("fields")})
        .withColumns(raw_cols)
        .withColumns({f"{name}_value": value for name, value in parsed_cols.items()})
        .withColumn("defect", defect)
        .select(
            *id_cols,
            "status",
            "missing_columns",
            "record",
            "defect",
            *map(null_if_malformed, LINE_COLUMNS),
        )
    )
