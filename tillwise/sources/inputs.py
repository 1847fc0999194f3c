"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, FractionalType, StructType

from tillwise.sources.paths import exists
from tillwise.sources.tables import Table

LINE_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_ts": "timestamp_ntz",
    "unit_price": "decimal(18,4)",
    "customer_id": "bigint",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)
LINE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LINE_TYPES.items())

SCHEMAS = {
    "invoice_lines": LINE_SCHEMA,
    "invoice_feed": f"message_id bigint, sent_at timestamp_ntz, {LINE_SCHEMA}",
    "invoice_files": "file_id bigint, file_name string, received_at timestamp_ntz, body string",
    "customer_profiles": (
        "customer_id bigint, recency bigint, frequency bigint, monetary decimal(18,2), "
        "segment_label string, churn_probability double, country string, "
        "avg_order_value decimal(18,2)"
    ),
    "model_scores": "model string, customer_id bigint, label int, probability double",
    "saved_filters": (
        "filter_id bigint, filter_name string, segments array<string>, countries array<string>, "
        "min_revenue decimal(18,2), max_revenue decimal(18,2), churn_threshold double"
    ),
    "segment_centres": (
        "model string, cluster_no bigint, recency double, frequency double, monetary double, "
        "recency_scale double, frequency_scale double, monetary_scale double"
    ),
    "churn_weights": (
        "model string, feature string, feature_mean double, feature_scale double, weight double"
    ),
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``, either a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``name`` exists in ``data_dir`` as plain Parquet or a published table."""
    return (
        exists(spark, input_path(data_dir, name))
        or Table(spark, f"{data_dir}/{name}").exists()
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``<name>.parquet``, falling back to the published table ``<name>``.

    Monetary columns keep their stored type to avoid precision loss. A directory with no readable
    Parquet, or with none of the expected columns, raises instead of returning an empty table.
    """
    path = input_path(data_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    published_table = Table(
        spark, path if exists(spark, path) else f"{data_dir}/{name}"
    )
    if published_table.exists():
        return published_table.read().select(*schema.names)
    stored_types = {
        field.name.lower(): field.dataType for field in spark.read.parquet(path).schema
    }
    if not stored_types.keys() & schema.names:
        raise ValueError(f"{path} has none of the columns of {name}.")
    for field in schema:
        stored_type = stored_types.get(field.name)
        if isinstance(field.dataType, DecimalType) and isinstance(
            stored_type, FractionalType
        ):
            field.dataType = stored_type
    return spark.read.schema(schema).parquet(path)
