from datetime import datetime
from unittest.mock import Mock

import pytest

from tests.support import assert_rows_equal, make_line, make_message, table
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.totals import CustomerTotals
from tillwise.sources.tables import KeyedTable, Table

JANUARY = datetime(2024, 1, 1)
JUNE = datetime(2024, 6, 1, 12)
FEED = [
    make_message(1, "2024-07-01 00:00", customer=1, time=JANUARY),
    make_message(1, "2024-07-01 00:00", customer=1, time=JANUARY),
    make_message(2, "2024-07-02 23:59", customer=3, invoice="7", time=None),
    make_message(3, "2024-07-03 00:00", customer=3, invoice="7", time=None),
]
EXPECTED_TOTALS = [
    (1, 1, 2.0, 2, 1, JANUARY, JUNE, "updated"),
    (2, 1, 1.0, 1, 1, JUNE, JUNE, "unchanged"),
    (3, 1, 2.0, 2, 1, None, None, "inserted"),
]


@pytest.fixture
def totals(spark, tmp_path) -> CustomerTotals:
    totals = CustomerTotals(spark, str(tmp_path))
    totals.initialize(
        clean_lines(table(spark, "invoice_lines", [make_line(1), make_line(2)]))
    )
    return totals


def test_merge_is_idempotent(spark, totals):
    feed = table(spark, "invoice_feed", FEED)

    totals.merge(feed, days_per_batch=2)
    totals.merge(feed)

    applied_days = [list(batch) for batch in totals.applied_batches().values()]
    assert applied_days == [[], ["2024-07-01", "2024-07-02"], ["2024-07-03"]]
    assert_rows_equal(totals.read(), EXPECTED_TOTALS)


def test_late_messages_for_already_merged_day_are_counted_once(spark, totals):
    first, second = (
        make_message(message_id, "2024-07-01 10:00") for message_id in (1, 2)
    )

    for messages in ([first], [second], [first, second, second]):
        totals.merge(table(spark, "invoice_feed", messages))

    assert_rows_equal(
        totals.read().select("customer_id", "total_items"), [(1, 3), (2, 1)]
    )


def test_merge_recovers_from_failure_between_writes_without_data_loss(
    spark, totals, monkeypatch
):
    feed = table(spark, "invoice_feed", FEED)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", Mock(side_effect=InterruptedError))
        totals.merge(feed, days_per_batch=2)

    totals.merge(feed, days_per_batch=3)

    assert_rows_equal(totals.read(), EXPECTED_TOTALS)


def test_compaction_bounds_part_count_and_preserves_deduplication(spark, tmp_path):
    totals = CustomerTotals(spark, str(tmp_path), merge_after=2)
    totals.initialize(clean_lines(table(spark, "invoice_lines", [make_line(1)])))
    feed = [
        make_message(day, f"2024-07-0{day}", invoice=str(day % 3))
        for day in range(1, 9)
    ]

    totals.merge(table(spark, "invoice_feed", feed), days_per_batch=1)
    totals.merge(table(spark, "invoice_feed", [*feed, make_message(99, "2024-07-01")]))

    assert_rows_equal(totals.read().select("total_orders", "total_items"), [(3, 10)])
    for name in ("totals", "seen_values", "messages"):
        assert len(Table(spark, str(tmp_path / name)).parts()) <= 3
