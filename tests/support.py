"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillwise.execution import create_local_df
from tillwise.sources.inputs import SCHEMAS


def make_line(
    customer=1,
    time="2024-06-01 12:00",
    invoice="1",
    quantity=1,
    price="1",
    code="A",
    country="UK",
) -> tuple:
    """Build an invoice line row whose defaults pass the cleaning rules."""
    timestamp = datetime.fromisoformat(time) if isinstance(time, str) else time
    unit_price = None if price is None else Decimal(price)
    return (invoice, code, "Mug", quantity, timestamp, unit_price, customer, country)


def make_message(message_id: int, sent_at: str, **line_values) -> tuple:
    """Build an invoice feed row for one message delivery."""
    return (message_id, datetime.fromisoformat(sent_at), *make_line(**line_values))


def make_profile(
    customer,
    monetary="10",
    label="Loyal",
    probability=0.9,
    country="UK",
    recency=1,
    frequency=1,
) -> tuple:
    """Build a customer profile row."""
    spend = Decimal(monetary)
    return (customer, recency, frequency, spend, label, probability, country, spend)


def table(spark, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the named input table."""
    return create_local_df(spark, rows, SCHEMAS[name])


def write_inputs(spark, folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(spark, name, rows.get(name, [])).toArrow(), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(sql)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
):
    """Assert that rows match in any order, including duplicates, with floats within ``tolerance``."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _is_close(a, b, tolerance: float) -> bool:
    if None not in (a, b) and (isinstance(a, float) or isinstance(b, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> str:
        return (
            f"{float(value):.5f}"
            if isinstance(value, int | float | Decimal)
            else repr(value)
        )

    return sorted(map(tuple, rows), key=lambda row: list(map(sort_key, row)))
