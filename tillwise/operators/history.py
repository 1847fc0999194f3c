"""Customer history: RFM snapshots, monthly churn, score changes and backtest examples."""

import math
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    make_ym_interval,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillwise.execution import materialize, pin
from tillwise.functions.dates import days, elapsed_days, month_start, timestamp
from tillwise.functions.numbers import percent, sum_or_zero, sum_if
from tillwise.operators.cleaning import SALE_COLUMNS, reference_time
from tillwise.operators.features import (
    FEATURES,
    build_behaviour_features,
    with_rfm_scores,
)
from tillwise.operators.rfm import (
    CHURN_DAYS,
    MEASURE_SCORES,
    MEASURES,
    compute_rfm_scores,
    with_churn_label,
    with_recency,
)

FLOWS = ("new_customers", "retained", "newly_churned", "reactivated", "still_churned")

SNAPSHOT_ROWS_PER_TASK = 250_000


def get_month_starts(end_date: date, count: int) -> list[date]:
    """Return the start dates of ``count`` consecutive months, through the month of ``end_date``."""
    end = end_date.year * 12 + end_date.month
    return [date(month // 12, month % 12 + 1, 1) for month in range(end - count, end)]


def build_rfm_snapshots(
    lines: DataFrame, dates: Sequence[date], churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute RFM scores and churn status as of 00:00 on each date, using only earlier lines.

    Lines are pre-aggregated by customer and period between snapshot dates. The resulting running
    totals apply to every snapshot until the customer's next purchase. Exploding by snapshot
    multiplies the rows, so the exploded row count determines the parallelism of the ranking.
    """
    snapshot_dates = lit(sorted(set(dates))).cast("array<date>")
    sale_date = col("invoice_ts").cast("date")
    period_index = sum(((sale_date >= day).cast("int") for day in set(dates)), lit(1))
    end_ts = datetime.combine(max(dates), time()) if dates else None
    prior_lines = lines.filter(col("invoice_ts") < timestamp(end_ts)).withColumn(
        "period", period_index
    )

    sales = prior_lines.groupBy("customer_id", "period").agg(
        F.max("invoice_ts").alias("last_purchase"), F.sum("revenue").alias("revenue")
    )
    orders = (
        prior_lines.groupBy("customer_id", "invoice_no")
        .agg(F.min("period").alias("period"))
        .groupBy("customer_id", "period")
        .agg(F.count("invoice_no").alias("new_orders"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    next_period = lead("period", default=len(set(dates)) + 1).over(customer_window)
    running_totals = materialize(
        sales.unionByName(orders, allowMissingColumns=True)
        .select(
            "customer_id",
            "period",
            (next_period - col("period")).alias("span"),
            F.max("last_purchase").over(customer_window).alias("last_purchase"),
            F.sum(zeroifnull("new_orders")).over(customer_window).alias("frequency"),
            F.sum("revenue").over(customer_window).alias("monetary"),
        )
        .filter(col("span") > 0)
    )
    row_count = running_totals.agg(sum_or_zero("span")).first()[0]
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(row_count / SNAPSHOT_ROWS_PER_TASK))
    snapshot_ts = col("snapshot_date").cast("timestamp_ntz")
    measures = (
        running_totals.withColumn(
            "snapshot_date", explode(F.slice(snapshot_dates, "period", "span"))
        )
        .withColumn("recency", elapsed_days(col("last_purchase"), snapshot_ts))
        .select("snapshot_date", "customer_id", *MEASURES)
    )
    return with_churn_label(
        compute_rfm_scores(measures, ["snapshot_date"], num_partitions), churn_days
    )


def monthly_churn_flow(lines: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Count customers by their churn status at the start and end of each calendar month."""
    if churn_days < 31:
        raise ValueError("Monthly flows need a churn threshold of at least 31 days.")
    monthly_activity = (
        lines.filter(col("invoice_ts").isNotNull())
        .groupBy("customer_id", month_start(col("invoice_ts")).alias("month"))
        .agg(F.max("invoice_ts").alias("last_purchase"))
    )
    # Find the first month that ends with the customer churned, assuming no further purchases.
    last_active = col("last_purchase") + lit(timedelta(churn_days + 1, microseconds=-1))
    churn_month = month_start(last_active)
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    prev_churn_month = lag(churn_month).over(customer_window)
    entry_status = (
        when(prev_churn_month.isNull(), "new_customers")
        .when(prev_churn_month < col("month"), "reactivated")
        .otherwise("retained")
    )
    # Each interval runs from one purchase month up to the next. Aggregating identical intervals
    # bounds the table size by the date range, regardless of the number of customers.
    intervals = pin(
        monthly_activity.select(
            "month",
            entry_status.alias("arrival"),
            churn_month.alias("lapse"),
            add_months(lead("month").over(customer_window), -1).alias("until"),
        )
        .groupBy("month", "arrival", "lapse", "until")
        .agg(F.count("*").alias("customers"))
    )
    end_month = coalesce("until", intervals.agg(F.max("month")).scalar())
    months = sequence("month", "until", make_ym_interval(months=lit(1)))
    flow = (
        when(col("month_start") == col("month"), col("arrival"))
        .when(col("month_start") < col("lapse"), "retained")
        .when(col("month_start") == col("lapse"), "newly_churned")
        .otherwise("still_churned")
    )
    active_at_start = col("retained") + col("newly_churned")
    return (
        intervals.withColumn("until", end_month)
        .withColumn("month_start", explode(months))
        .groupBy("month_start")
        .agg(*(sum_if(flow == name, "customers").alias(name) for name in FLOWS))
        .withColumn("churn_pct", percent("newly_churned", active_at_start))
    )


def get_backtest_cutoffs(
    lines: DataFrame, horizon_days: int = CHURN_DAYS
) -> list[datetime]:
    """Return cutoffs two and one horizons before the reference time, or [] if no line is dated."""
    as_of = reference_time(lines)
    return (
        [as_of - timedelta(horizon_days * horizons) for horizons in (2, 1)]
        if as_of
        else []
    )


def build_backtest_examples(
    lines: DataFrame, cutoffs: Sequence[datetime], horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Build point-in-time features and a churn label for each customer at each cutoff.

    ``will_churn`` is 1 if the customer made no purchase in the ``horizon_days`` starting at the
    cutoff. Features use only lines strictly before the cutoff, which prevents label leakage.
    """
    invoice_ts = col("invoice_ts")
    cutoff = col("cutoff")
    cutoff_array = array(*map(timestamp, sorted(set(cutoffs)))).cast(
        "array<timestamp_ntz>"
    )
    prior_lines = (
        lines.filter(invoice_ts < array_max(cutoff_array))
        .withColumn("cutoff", explode(cutoff_array))
        .filter(invoice_ts < cutoff)
    )
    horizon_activity = (
        lines.filter(invoice_ts >= array_min(cutoff_array))
        .withColumn("cutoff", explode(cutoff_array))
        .filter((invoice_ts >= cutoff) & (invoice_ts < cutoff + days(horizon_days)))
        .groupBy("cutoff", "customer_id")
        .agg(F.count("*").alias("later_lines"))
    )
    will_churn = col("later_lines").isNull().cast("int")
    return (
        with_rfm_scores(
            build_behaviour_features(prior_lines, cutoff, ["cutoff"]), by=["cutoff"]
        )
        .join(horizon_activity, ["cutoff", "customer_id"], "left")
        .select("cutoff", "customer_id", *FEATURES, will_churn.alias("will_churn"))
    )


def compute_prior_and_current_measures(
    lines: DataFrame, is_prior: Column, prior_as_of: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Compute RFM measures for the lines matching ``is_prior`` and for all lines, in one scan.

    ``prior_as_of`` is the prior reference time, by default 24 hours after the latest prior line.
    """
    invoices = lines.groupBy("customer_id", "invoice_no").agg(
        bool_or(is_prior).alias("known_then"),
        F.max(when(is_prior, col("invoice_ts"))).alias("time_then"),
        F.sum(when(is_prior, col("revenue"))).alias("revenue_then"),
        F.max("invoice_ts").alias("time_now"),
        F.sum("revenue").alias("revenue_now"),
    )

    def aggregate_totals(snapshot: str, invoice_no: Column) -> Column:
        return struct(
            F.max(f"time_{snapshot}").alias("last_purchase"),
            F.count(invoice_no).alias("frequency"),
            F.sum(f"revenue_{snapshot}").alias("monetary"),
        ).alias(snapshot)

    invoice_no = col("invoice_no")
    customers = materialize(
        invoices.groupBy("customer_id").agg(
            aggregate_totals("then", when(col("known_then"), invoice_no)),
            aggregate_totals("now", invoice_no),
        )
    )

    def select_measures(snapshot: str, as_of: datetime | None) -> DataFrame:
        measures = with_recency(customers.select("customer_id", f"{snapshot}.*"), as_of)
        return measures.select("customer_id", *MEASURES)

    return select_measures("then", prior_as_of), select_measures("now", None)


def detect_score_changes(
    history: DataFrame, new_lines: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return customers whose scores or churn status change after appending clean ``new_lines``.

    ``change`` is ``new`` or ``changed``, relative to ``history``. A customer can change without
    a new purchase, as the reference time advances and other customers' ranks shift.
    """
    status_columns = (*MEASURE_SCORES, "is_churned")
    lines = _union_old_and_new(
        history.select(*SALE_COLUMNS), new_lines.select(*SALE_COLUMNS)
    )
    measures = _union_old_and_new(
        *compute_prior_and_current_measures(lines, col("side") == "old")
    )
    scored = with_churn_label(compute_rfm_scores(measures, ["side"]), churn_days)
    pivot_columns = {
        f"{side}_{name}": F.max(when(col("side") == side, col(name)))
        for side in ("old", "new")
        for name in status_columns
    }
    old, new = (
        array(*(f"{side}_{name}" for name in status_columns)) for side in ("old", "new")
    )
    change_type = when(col("old_is_churned").isNull(), "new").otherwise("changed")
    return (
        scored.groupBy("customer_id")
        .agg(*(value.alias(name) for name, value in pivot_columns.items()))
        .filter(~old.eqNullSafe(new))
        .select("customer_id", change_type.alias("change"), *pivot_columns)
    )


def _union_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("side", lit("old")).unionByName(
        new.withColumn("side", lit("new"))
    )
