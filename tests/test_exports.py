import csv
import gzip
import io
import math
import random
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import parse_export
from tests.support import assert_rows_equal, run_duckdb_query
from tillwise.execution import create_local_df
from tillwise.operators.intake import IngestionStore, build_file_report
from tillwise.plans import live, transactions
from tillwise.sources import csv_blocks, csv_text, exports
from tillwise.sources.inputs import LINE_COLUMNS

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
SALE = "1,A,Mug,2,2024-06-01 10:00:00,1.5,7.0,UK"

# Synthetic malformed file contents, each mapped to its expected file report.
DEFECTIVE_FILES = {
    None: ("empty", None, 0, 0, 0),
    "\ufeff\r\n\n": ("empty", None, 0, 0, 0),
    HEADER: ("ok", None, 0, 0, 0),
    f"\ufeff\n{HEADER}\r\n\r\n{SALE}": ("ok", None, 1, 0, 1),
    f"{HEADER}\n{SALE}\n{HEADER}\n{SALE}\n": ("ok", None, 3, 1, 2),
    f'{HEADER}\n{SALE},\n1,A\n""\n \n': ("ok", None, 4, 1, 0),
    f'"Price",{HEADER}\n0,{SALE}': ("ok", None, 1, 0, 0),
    f"{HEADER.replace('Price', 'price')}\n{SALE}": (
        "missing_columns",
        "unit_price",
        0,
        0,
        0,
    ),
    HEADER.replace(",", ";"): (
        "missing_columns",
        ",".join(exports.REQUIRED_COLUMNS),
        0,
        0,
        0,
    ),
}


def generate_edge_case_export(seed: int, line_terminator: str) -> str:
    """Generate a CSV export with quotes, commas and line breaks in its text fields."""
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(["Description", *HEADER.replace("Description", "Till").split(",")])
    special_tokens = ['"', ",", "\n", "\r\n", "\\", " ", "木", "NA"]
    buffer.write(f'9" wide and unquoted,{SALE}{line_terminator}')
    for _ in range(300):
        tokens = rng.choices(special_tokens, k=rng.randrange(6))
        record = ["".join(tokens), *SALE.split(",")[:-1], "".join(reversed(tokens)), ""]
        writer.writerow(record[: rng.choice([9, 9, 9, 10, 4, 0])])
    writer.writerow(['a"\n' * 20_000, *SALE.split(",")])
    return "\ufeff" + buffer.getvalue()


def select_records(entries_df):
    return entries_df.filter(exports.is_record()).select(
        *LINE_COLUMNS, exports.is_malformed()
    )


def is_kept(row: tuple) -> bool:
    _, invoice_no, _, _, quantity, _, price, customer_id, *_ = row
    is_positive = (quantity or 0) > 0 and (price or 0) > 0
    return (
        customer_id is not None
        and is_positive
        and not (invoice_no or "").startswith("C")
    )


@pytest.fixture(scope="module")
def archived_records(medium_data) -> list[tuple]:
    files = run_duckdb_query(
        medium_data, "SELECT file_id, body FROM invoice_files"
    ).fetchall()
    return [
        (file_id, *record) for file_id, body in files for record in parse_export(body)
    ]


def test_defective_files_are_reported(spark):
    files_df = create_local_df(
        spark, enumerate(DEFECTIVE_FILES), "file_id long, body string"
    )
    expected = [
        (file_id, *report) for file_id, report in enumerate(DEFECTIVE_FILES.values())
    ]
    assert_rows_equal(
        build_file_report(exports.parse_bodies(files_df), "file_id"), expected
    )


@pytest.mark.parametrize("whole_file_bytes", [exports.WHOLE_FILE_BYTES, 0])
def test_whole_file_and_split_reads_return_same_records(
    spark, tmp_path, whole_file_bytes
):
    bodies = [generate_edge_case_export(1, "\n"), generate_edge_case_export(2, "\r\n")]
    (tmp_path / "first [50%].csv").write_bytes(bodies[0].encode())
    (tmp_path / "second.csv").write_bytes(bodies[1].encode())
    (tmp_path / "again.csv.gz").write_bytes(gzip.compress(bodies[1].encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")

    entries_df = exports.read_exports(
        session, str(tmp_path), whole_file_bytes=whole_file_bytes
    )

    assert_rows_equal(
        select_records(entries_df),
        parse_export(bodies[0]) + 2 * parse_export(bodies[1]),
    )


@pytest.mark.parametrize("stray", ['FRAME 7"', '"7 FRAME', '"FRAME" 7'])
def test_stray_quote_drops_no_records_in_whole_split_or_gzip_reads(
    spark, tmp_path, stray
):
    single_line = [SALE] * 150
    multiline = [SALE.replace("Mug", '"two\nlines"')] * 10
    body = "\n".join(
        [HEADER, SALE.replace("Mug", stray), *(single_line + multiline) * 4]
    ).encode()
    (tmp_path / "a b+.csv").write_bytes(body)
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(body))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    counts = [(stray, 1), ("Mug", 600), ("two\nlines", 40)]
    expected = [
        (f"file:{file}", *count) for file in tmp_path.iterdir() for count in counts
    ]

    for whole_file_bytes in (exports.WHOLE_FILE_BYTES, 0):
        entries_df = exports.read_exports(
            session, str(tmp_path), whole_file_bytes=whole_file_bytes
        )
        actual_df = (
            entries_df.filter(exports.is_record())
            .groupBy("source_file", "description")
            .count()
        )
        assert_rows_equal(actual_df, expected)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a,""\r', max_size=6), min_size=1, max_size=5), max_size=5
    )
)
def test_blocks_split_on_record_boundaries_despite_malformed_quoting(blocks):
    chunks = [b""]
    for block in blocks:
        for role, text in csv_blocks.split_block(
            f"{line}\n".encode() for line in block
        ):
            chunks.append(chunks.pop() + text if role == csv_blocks.HEAD else text)

    full_text = "".join(f"{line}\n" for block in blocks for line in block)
    actual = [
        record
        for text in chunks
        for record in re.findall(csv_text._RECORD, text.decode())
    ]
    assert actual == re.findall(csv_text._RECORD, full_text)


@pytest.mark.parametrize("stray", ['FRAME 7"', '"7 FRAME'])
def test_large_file_read_shuffles_only_block_boundaries(spark, tmp_path, stray):
    lines = [HEADER, SALE.replace("Mug", stray), *[SALE] * 150_000]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    lines_df = session.read.text(str(tmp_path), lineSep="\n")

    boundary_line_counts = [
        row.text.count("\n")
        for row in csv_blocks.read_boundary_text(lines_df).collect()
    ]
    assert len(boundary_line_counts) >= 3 and max(boundary_line_counts) <= 2
    assert (
        "Exchange"
        not in csv_blocks.read_interior_text(lines_df)._jdf.queryExecution().toString()
    )


def test_large_mounted_file_is_read_in_parallel_byte_ranges(
    spark, tmp_path, monkeypatch
):
    body = generate_edge_case_export(3, "\r\n").rstrip()
    (tmp_path / "all [50%] 木.csv").write_bytes(body.encode())
    monkeypatch.setattr(exports, "TASK_BYTES", 6000)

    entries_df = exports.read_exports(spark, str(tmp_path), whole_file_bytes=0)

    assert "FileScan text" not in entries_df._jdf.queryExecution().toString()
    assert_rows_equal(select_records(entries_df), parse_export(body))


@pytest.mark.parametrize("ending", [b"", b"\n"])
def test_byte_ranges_of_any_size_read_each_line_once(tmp_path, monkeypatch, ending):
    text = "a\n\n木木木\r\nlong line\nb\nlast".encode()
    file = tmp_path / "a.csv"
    file.write_bytes(text + ending)
    monkeypatch.setattr(csv_blocks, "PORTION_BYTES", 4)

    for size in range(1, len(text) + 2):
        offsets = range(0, len(text + ending), size)
        chunks = [
            c
            for offset in offsets
            for c in csv_blocks._read_range(str(file), offset, offset + size)
        ]
        assert b"".join(chunks) == text + b"\n"
        assert all(chunk.endswith(b"\n") for chunk in chunks)


def test_files_without_content_are_reported_as_empty(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(f"{HEADER}\n{SALE}")
    (tmp_path / "zero [0%].csv").touch()
    (tmp_path / "zero.csv.gz").write_bytes(gzip.compress(b""))

    report_df = build_file_report(exports.read_exports(spark, str(tmp_path))).select(
        "source_file", "status"
    )

    expected = [
        (f"file:{f}", "ok" if f.stem == "sales" else "empty")
        for f in tmp_path.iterdir()
    ]
    assert_rows_equal(report_df, expected)


def test_defective_files_are_reported_in_split_reads(spark, tmp_path):
    reports_by_body = {body: report for body, report in DEFECTIVE_FILES.items() if body}
    for file_id, body in enumerate(reports_by_body):
        (tmp_path / f"{file_id}.csv").write_bytes(body.encode())

    entries_df = exports.read_exports(spark, str(tmp_path), whole_file_bytes=0)

    assert_rows_equal(
        build_file_report(entries_df).drop("source_file"), reports_by_body.values()
    )


def test_normalize_columns_standardizes_typed_input_and_keeps_extra_columns(spark):
    rows = [(17, 2.55, 13085.0, "T1"), (18, math.nan, math.nan, "T2")]
    schema = "Invoice int, UnitPrice double, `Customer ID` double, Till string"

    lines_df = exports.normalize_columns(create_local_df(spark, rows, schema))

    assert lines_df.columns == ["invoice_no", "unit_price", "customer_id", "Till"]
    assert_rows_equal(
        lines_df, [("17", Decimal("2.55"), 13085, "T1"), ("18", None, None, "T2")]
    )


def test_ingestion_stores_reasons_for_dropped_and_quarantined_data(spark, tmp_path):
    malformed_line = SALE.replace(",2,", ",two,")
    bodies = [f"{HEADER}\n{SALE}\nC{SALE}\n{malformed_line}", "", HEADER, HEADER[1:]]
    files_df = create_local_df(
        spark, zip("abcd", bodies), "source_file string, body string"
    )
    entries_df = exports.parse_bodies(files_df)
    ingestion = IngestionStore(spark, str(tmp_path))

    ingestion.store(entries_df)
    ingestion.store(entries_df)

    assert_rows_equal(
        ingestion.clean_lines().select("source_file", "revenue"), [("a", 3.0)]
    )
    assert_rows_equal(
        ingestion.dropped_lines().select("invoice_no", "reason"), [("C1", "cancelled")]
    )
    expected_quarantined = [
        ("a", "unreadable_quantity", malformed_line),
        ("b", "empty", None),
        ("d", "missing_columns: invoice_no", None),
    ]
    assert_rows_equal(ingestion.set_aside(), expected_quarantined)


def test_archive_read_matches_python_csv_reader(spark, medium_data, archived_records):
    assert_rows_equal(
        transactions.read_transaction_files(spark, medium_data), archived_records
    )


def test_archive_load_returns_only_clean_records(spark, medium_data, archived_records):
    expected = [
        (*row[:-1], row[4] * row[6]) for row in archived_records if is_kept(row)
    ]
    assert_rows_equal(transactions.load_and_clean_files(spark, medium_data), expected)


def test_validation_report_and_quarantine_match_parsed_records(
    spark, medium_data, archived_records
):
    reports = transactions.validate_transaction_files(spark, medium_data).collect()

    assert (
        len(reports)
        == run_duckdb_query(
            medium_data, "SELECT count(*) FROM invoice_files"
        ).fetchone()[0]
    )
    for report in reports:
        rows = [row for row in archived_records if row[0] == report.file_id]
        assert report[3:] == (
            len(rows),
            sum(row[-1] for row in rows),
            sum(map(is_kept, rows)),
        )
    rejected = [report[:1] for report in reports if report.status != "ok"]
    malformed = [row[:1] for row in archived_records if row[-1]]
    quarantined_df = transactions.set_aside_records(spark, medium_data)
    assert_rows_equal(quarantined_df.select("file_id"), rejected + malformed)


def test_streaming_ingest_aggregates_clean_records_per_file(
    spark, medium_data, archived_records
):
    expected = []
    for file_id in {row[0] for row in archived_records if is_kept(row)}:
        rows = [row for row in archived_records if row[0] == file_id and is_kept(row)]
        timestamps = [row[5] for row in rows if row[5]]
        totals = (
            len(rows),
            len({row[7] for row in rows}),
            sum(row[4] * row[6] for row in rows),
        )
        expected.append(
            (
                file_id,
                *totals,
                min(timestamps, default=None),
                max(timestamps, default=None),
            )
        )

    assert_rows_equal(live.stream_file_ingest(spark, medium_data), expected)
