"""A persisted table of customer totals, updated incrementally from daily messages."""

from collections.abc import Collection
from datetime import date, datetime, time
from itertools import batched, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tillwise.execution import broadcast_if_small, iter_model_batches, materialize
from tillwise.functions.dates import timestamp
from tillwise.functions.numbers import sum_or_zero
from tillwise.operators.cleaning import clean_messages
from tillwise.operators.features import count_distinct_values, extract_distinct_values
from tillwise.sources.buckets import BucketedTable
from tillwise.sources.tables import (
    COMPACTION_THRESHOLD,
    KeyedTable,
    Table,
    build_pushdown_filter,
)

DAYS_PER_BATCH = 28
HISTORY_PART = "history"

_BATCH_PREFIX = "batch-"
_VALUE_KEY = ["customer_id", "kind", "value"]


class CustomerTotals:
    """Exact totals per customer, updated incrementally without rescanning the history.

    Distinct counts are not additive, so a state table tracks every invoice number and product
    seen for each customer. A batch first writes its messages and new values, then atomically
    commits the totals and its progress. Partial writes from uncommitted batches are ignored.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_after: int = COMPACTION_THRESHOLD
    ):
        self._merge_after = max(merge_after, 2)
        self._totals = KeyedTable(spark, f"{path}/totals", ["customer_id"], merge_after)
        self._seen = BucketedTable(spark, f"{path}/seen_values", _VALUE_KEY)
        self._messages = Table(spark, f"{path}/messages")

    def applied_batches(self) -> dict[str, dict[str, str]]:
        """Return the committed batches, each mapped to its per-day message checksums."""
        return self._totals.progress()

    def initialize(self, history_df: DataFrame) -> None:
        """Build the table from clean historical lines if it does not exist."""
        if not self._totals.exists():
            self._apply(history_df, HISTORY_PART, {})

    def merge(self, feed_df: DataFrame, days_per_batch: int = DAYS_PER_BATCH) -> None:
        """Merge ``feed_df`` in batches of whole days by ``sent_at``, oldest first.

        Previously applied days are skipped unless their checksum has changed, in which case only
        the new messages are applied.
        """
        if not self._totals.exists():
            raise ValueError(
                "Initialize the totals from the history before merging a feed."
            )
        sent_date = col("sent_at").cast("date")
        checksum = F.sum(xxhash64("message_id").cast("decimal(38,0)"))
        incoming = chain.from_iterable(
            iter_model_batches(feed_df.groupBy(sent_date).agg(checksum))
        )
        applied = {
            item
            for checksums in self.applied_batches().values()
            for item in checksums.items()
        }
        pending = sorted({tuple(map(str, row)) for row in incoming} - applied)
        for day_checksums in map(dict, batched(pending, days_per_batch)):
            batch_id = len(self.applied_batches())
            batch_name = f"{_BATCH_PREFIX}{batch_id}"
            self._messages.merge_parts(_BATCH_PREFIX, batch_id - 1, self._merge_after)
            messages_df = clean_messages(
                feed_df.filter(is_sent_on_days(day_checksums)), "sent_at"
            )
            self._messages.put(
                self._not_yet_counted(messages_df, day_checksums), batch_name
            )
            self.add(self._messages.read([batch_name]), batch_id, day_checksums)

    def add(
        self,
        lines_df: DataFrame,
        batch_id: int,
        day_checksums: dict[str, str] | None = None,
    ) -> None:
        """Apply clean lines as batch ``batch_id`` (1-based), unless it is already committed."""
        if batch_id >= len(self.applied_batches()):
            self._seen.merge_parts(_BATCH_PREFIX, batch_id - 1, self._merge_after)
            self._apply(lines_df, f"{_BATCH_PREFIX}{batch_id}", day_checksums or {})

    def read(self) -> DataFrame:
        """Return the current totals; ``status`` marks customers the feed inserted or updated."""
        status = (
            when(~col("in_history"), "inserted")
            .when(col("in_feed"), "updated")
            .otherwise("unchanged")
        )
        return (
            self._totals.read()
            .withColumn("status", status)
            .drop("in_history", "in_feed")
        )

    def _not_yet_counted(
        self, messages_df: DataFrame, day_checksums: dict[str, str]
    ) -> DataFrame:
        """Drop processed messages. Redeliveries keep ``sent_at``, so only these days are checked."""
        applied = self.applied_batches()
        if not any(checksums.keys() & day_checksums for checksums in applied.values()):
            return messages_df
        processed_df = self._messages.read(
            [part for part in self._messages.parts() if part in applied]
        )
        return messages_df.join(
            processed_df.filter(is_sent_on_days(day_checksums)), "message_id", "anti"
        )

    def _apply(
        self, lines_df: DataFrame, batch_name: str, day_checksums: dict[str, str]
    ) -> None:
        applied = self.applied_batches()
        self._store_new_values(lines_df, batch_name, list(applied))
        new_counts_df = count_distinct_values(
            self._seen.read([batch_name]), ["customer_id"]
        )
        partial_totals_df = lines_df.select(
            "customer_id",
            col("revenue").alias("total_revenue"),
            col("quantity").alias("total_items"),
            col("invoice_ts").alias("first_purchase"),
            col("invoice_ts").alias("last_purchase"),
            lit(batch_name == HISTORY_PART).alias("in_history"),
            lit(batch_name != HISTORY_PART).alias("in_feed"),
        ).unionByName(new_counts_df, allowMissingColumns=True)
        if applied:
            partial_totals_df = partial_totals_df.unionByName(
                self._totals.read_keys(lines_df)
            )
        updated_df = partial_totals_df.groupBy("customer_id").agg(
            sum_or_zero("total_orders").alias("total_orders"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_items").alias("total_items"),
            sum_or_zero("unique_products").alias("unique_products"),
            F.min("first_purchase").alias("first_purchase"),
            *(
                F.max(name).alias(name)
                for name in ("last_purchase", "in_history", "in_feed")
            ),
        )
        self._totals.upsert(updated_df, {**applied, batch_name: day_checksums})

    def _store_new_values(
        self, lines_df: DataFrame, batch_name: str, applied: list[str]
    ) -> None:
        """Write unseen values. Only the batch is broadcast (if small) or shuffled into buckets."""
        values_df = extract_distinct_values(lines_df, ["customer_id"])
        if not applied:
            self._seen.put(values_df, batch_name)
            return
        values_df = materialize(values_df)
        with self._seen.bucketed(
            [part for part in self._seen.parts() if part in applied]
        ) as seen_df:
            pruned_df = seen_df.filter(build_pushdown_filter(values_df, "customer_id"))
            existing_df = pruned_df.join(
                broadcast_if_small(values_df), _VALUE_KEY, "semi"
            )
            self._seen.put(values_df.join(existing_df, _VALUE_KEY, "anti"), batch_name)


def is_sent_on_days(days: Collection[str]) -> Column:
    """Match messages sent on the ISO dates in ``days``, with a range for predicate pushdown."""
    dates = sorted(map(date.fromisoformat, days))
    start = datetime.combine(dates[0], time.min)
    end = datetime.combine(dates[-1], time.max)
    sent_at = col("sent_at")
    return sent_at.between(timestamp(start), timestamp(end)) & sent_at.cast(
        "date"
    ).isin(dates)
