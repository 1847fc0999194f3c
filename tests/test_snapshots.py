from datetime import date, datetime

from tests.support import assert_rows_equal, make_line, table
from tillwise.operators import history, rfm
from tillwise.operators.cleaning import clean_lines


def test_snapshots_match_per_date_rfm_and_size_partitions_by_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(history, "SNAPSHOT_ROWS_PER_TASK", 5, raising=False)
    rows = [
        make_line(
            customer,
            f"2024-0{month}-01",
            [None, "1", "1", "2"][(customer + month) % 4],
            month,
        )
        for customer in range(32)
        for month in range(1, 6)
        if customer >> (month - 1) & 1
    ]
    lines = clean_lines(table(spark, "invoice_lines", rows * 2))
    months = (2, 3, 5)

    snapshots = history.build_rfm_snapshots(
        lines, [date(2024, month, 1) for month in months]
    )

    expected = []
    for as_of in (datetime(2024, month, 1) for month in months):
        scores = rfm.rfm_table(lines.filter(f"invoice_ts < '{as_of}'"), as_of)
        expected += [
            (as_of.date(), *row) for row in rfm.with_churn_label(scores).collect()
        ]
    assert_rows_equal(snapshots, expected)
    assert snapshots.rdd.getNumPartitions() == len(expected) / 5 == 14
