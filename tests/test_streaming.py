"""Tests for streaming jobs with restarts, replayed batches and late-arriving data."""

import math
import os
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from tests.support import assert_rows_equal, make_line, make_message, table
from tillwise.operators.cleaning import clean_lines
from tillwise.sources.inputs import SCHEMAS
from tillwise.streaming.alerts import ChurnAlerts
from tillwise.streaming.customers import CustomerRfm, Winbacks
from tillwise.streaming.feed import CleanFeed, DailyIngestionStats
from tillwise.streaming.files import FileIngest
from tillwise.streaming.profiles import CustomerProfiles
from tillwise.streaming.replay import replay_as_stream

SENT_AT = "2024-06-02 12:00"


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(offset)


def delete_last_commit(job_dir):
    """Delete the last checkpoint commit to simulate a crash right after the batch was written."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that runs a new job instance on rows and forces a batch replay on restart."""

    def run(job_class, source: str, *rows):
        input_dir = str(tmp_path / "inbox")
        table(spark, source, rows).write.mode("append").parquet(input_dir)
        job = job_class(spark, str(tmp_path / "job"))
        job.start(
            spark.readStream.schema(SCHEMAS[source]).parquet(input_dir)
        ).awaitTermination()
        delete_last_commit(tmp_path / "job")
        return job

    return run


def test_redelivered_messages_are_deduplicated_regardless_of_delay(deliver):
    first = make_message(1, SENT_AT)
    anonymous = make_message(2, SENT_AT, customer=None)
    deliver(
        CleanFeed,
        "invoice_feed",
        first,
        first,
        anonymous,
        make_message(3, "2030-01-01"),
    )
    job = deliver(CleanFeed, "invoice_feed", first, anonymous, make_message(4, SENT_AT))

    assert_rows_equal(
        job.read().select("message_id", "revenue"), [(1, 1.0), (3, 1.0), (4, 1.0)]
    )
    assert_rows_equal(
        job.read_dropped().select("message_id", "outcome"), [(2, "missing_customer")]
    )


def test_late_messages_update_daily_stats(deliver):
    deliver(
        DailyIngestionStats,
        "invoice_feed",
        make_message(1, SENT_AT),
        make_message(2, SENT_AT, time=None),
    )
    late = make_message(3, "2025-01-01")
    cancelled = make_message(4, SENT_AT, invoice="C1")
    job = deliver(
        DailyIngestionStats, "invoice_feed", make_message(1, SENT_AT), late, cancelled
    )

    expected = [
        (date(2024, 6, 1), 3, 0, 1, 1, 2, 1, 2.0),
        (None, 1, 0, 0, 0, 1, 1, 1.0),
    ]
    assert_rows_equal(job.read(), expected)


def test_invoice_spanning_batches_is_counted_once(deliver):
    job = deliver(
        CustomerRfm,
        "invoice_lines",
        make_line(1, day(5)),
        make_line(2, None),
        make_line(3, day(0)),
    )
    assert_rows_equal(job.read(), [(1, day(5), 1, 1, 1.0), (3, day(0), 6, 1, 1.0)])

    job = deliver(
        CustomerRfm,
        "invoice_lines",
        make_line(1, day(1)),
        make_line(2, day(9), invoice="2"),
    )
    expected = [(1, day(5), 5, 1, 2.0), (2, day(9), 1, 2, 2.0), (3, day(0), 10, 1, 1.0)]
    assert_rows_equal(job.read(), expected)


def test_alerts_open_on_inactivity_close_on_purchase_and_retract_on_late_data(deliver):
    def ingest_and_read_alerts(*rows):
        return (
            deliver(ChurnAlerts, "invoice_lines", *rows)
            .read()
            .filter("customer_id = 1")
        )

    assert_rows_equal(
        ingest_and_read_alerts(make_line(1, day(0)), make_line(2, day(89))), []
    )
    assert_rows_equal(
        ingest_and_read_alerts(make_line(2, day(90))), [(1, day(0), day(91), None, 91)]
    )
    assert_rows_equal(
        ingest_and_read_alerts(make_line(1, day(150))),
        [(1, day(0), day(91), day(150), 150)],
    )
    assert_rows_equal(
        ingest_and_read_alerts(make_line(1, day(59))),
        [(1, day(59), day(150), day(150), 91)],
    )
    assert_rows_equal(ingest_and_read_alerts(make_line(1, day(60))), [])


def test_job_with_trigger_interval_is_readable_while_running(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = ChurnAlerts(spark, str(tmp_path / "job"))
    stream = spark.readStream.schema(SCHEMAS["invoice_lines"]).parquet(str(input_dir))
    query = job.start(stream, interval="100 milliseconds")
    alert_counts = []
    try:
        for sale in (make_line(1, day(0)), make_line(2, day(100))):
            table(spark, "invoice_lines", [sale]).write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
            alert_counts.append(job.read().count())
    finally:
        query.stop()

    assert alert_counts == [0, 1]


def test_only_new_sales_to_churned_customers_are_winbacks(spark, tmp_path, deliver):
    history = table(
        spark,
        "invoice_lines",
        [make_line(1, day(0), price="50"), make_line(2, day(100))],
    )
    Winbacks(spark, str(tmp_path / "job")).watch(clean_lines(history))
    winback_sale = make_message(1, SENT_AT, time=day(120))

    deliver(
        Winbacks,
        "invoice_feed",
        winback_sale,
        make_message(2, SENT_AT, customer=2, time=day(120)),
    )
    before_cutoff = make_message(3, SENT_AT, time=day(100))
    first_eligible = make_message(4, SENT_AT, time=day(101))
    job = deliver(Winbacks, "invoice_feed", winback_sale, before_cutoff, first_eligible)

    assert_rows_equal(job.read(), [(1, day(0), 50.0, day(101), 101, 1, 2.0)])


def test_profiles_update_inactive_customers_and_deduplicate_messages(
    spark, tmp_path, deliver
):
    centre_rows = [
        ("m", cluster_no, 200.0 * cluster_no, 1.0, 1.0, 1.0, 9.0, 9.0)
        for cluster_no in (0, 1)
    ]
    centres = table(spark, "segment_centres", centre_rows)
    terms = table(spark, "churn_weights", [("m", "recent_revenue", 0.0, 1.0, -1.0)])
    create_job = partial(CustomerProfiles, centres=centres, terms=terms)
    history = table(
        spark, "invoice_lines", [make_line(1, day(0), price="2"), make_line(2, day(0))]
    )
    initial_job = create_job(spark, str(tmp_path / "job"))
    initial_job.initialize(clean_lines(history))
    assert initial_job.read().filter("customer_id = 1").first().churn_probability < 0.2

    sale = make_message(
        1, SENT_AT, customer=2, time=day(200), invoice="2", price="3", country="FR"
    )
    deliver(create_job, "invoice_feed", sale, sale)
    job = deliver(
        create_job,
        "invoice_feed",
        sale,
        make_message(2, SENT_AT, customer=2, time=day(5)),
    )

    reactivated_profile = (2, 1, 2, 5.0, "Champions", 1 / (1 + math.exp(3)), "FR", 2.5)
    assert_rows_equal(
        job.read(), [(1, 201, 1, 2.0, "Loyal", 0.5, "UK", 2.0), reactivated_profile]
    )


def test_each_file_is_ingested_once_despite_duplicate_content_or_old_mtime(
    spark, tmp_path
):
    # Synthetic data with one deliberately malformed record.
    body = "Invoice,Quantity,InvoiceDate,Price,Customer ID\n1,2,,3,4\n1,two,,3,4\n"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    for name, modified_at in {
        "new.csv": day(900),
        "old.csv": day(0),
        "later.csv": day(5),
    }.items():
        (landing_dir / name).write_text(body)
        os.utime(landing_dir / name, (modified_at.timestamp(), modified_at.timestamp()))
        job = FileIngest(spark, str(tmp_path / "job"))
        job.start(str(landing_dir)).awaitTermination()
        delete_last_commit(tmp_path / "job")

    assert_rows_equal(job.intake.clean_lines().select("revenue"), [(6.0,)] * 3)
    assert_rows_equal(job.intake.set_aside().select("record"), [("1,two,,3,4",)] * 3)


@pytest.mark.parametrize(
    ("files", "batch_sizes"), [(1, [32, 34, 34]), (4, [25, 25, 25, 25])]
)
def test_replay_emits_multiple_batches_and_copies_data_only_when_needed(
    spark, tmp_path, files, batch_sizes
):
    spark.range(0, 100, numPartitions=files).write.parquet(str(tmp_path / "table"))
    stream = replay_as_stream(
        spark, str(tmp_path / "table"), "id long", str(tmp_path / "replay")
    )

    writer = stream.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()

    assert sorted(batch.numInputRows for batch in query.recentProgress) == batch_sizes
    assert (tmp_path / "replay" / "data").exists() == (files == 1)
