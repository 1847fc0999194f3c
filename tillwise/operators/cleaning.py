"""Separate valid sales from anonymous, cancelled and non-positive invoice lines."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillwise.functions.dates import days
from tillwise.functions.numbers import MONEY, sum_or_zero, sum_if

CANCELLATION_PREFIX = "C"
KEPT = "kept"

# The columns of a clean line required for customer metrics and features.
SALE_COLUMNS = (
    "customer_id",
    "invoice_no",
    "stock_code",
    "invoice_ts",
    "quantity",
    "unit_price",
    "revenue",
)


def is_cancellation() -> Column:
    """Check whether a line's invoice number starts with an uppercase C; false if it is null."""
    invoice_no = col("invoice_no")
    return invoice_no.isNotNull() & invoice_no.startswith(CANCELLATION_PREFIX)


def cleaning_rules() -> dict[str, Column]:
    """Return the validation predicates in order, keyed by rejection reason."""
    return {
        "missing_customer": col("customer_id").isNotNull(),
        "cancelled": ~is_cancellation(),
        "bad_quantity": _is_positive("quantity"),
        "bad_price": _is_positive("unit_price"),
    }


def is_clean() -> Column:
    """Check whether a line passes every rule. Never null; supports Parquet predicate pushdown."""
    return reduce(and_, cleaning_rules().values())


def outcome() -> Column:
    """Return the name of the first rule that a line fails, or ``kept`` if it passes all."""
    rejection_reasons = [when(~rule, name) for name, rule in cleaning_rules().items()]
    return coalesce(*rejection_reasons, lit(KEPT))


def line_revenue() -> Column:
    """Compute quantity times unit price as an exact decimal."""
    return (col("quantity") * col("unit_price")).cast(MONEY)


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Filter to valid sales lines and add ``revenue``. Also supports streaming DataFrames.

    Duplicates and lines with a null timestamp are retained, and a cancellation does not remove
    the original sale.
    """
    return raw_lines.filter(is_clean()).withColumn("revenue", line_revenue())


def dropped_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the rejected lines, with the rejection reason in ``outcome``."""
    return raw_lines.filter(~is_clean()).withColumn("outcome", outcome())


def clean_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``message_id``, ``SALE_COLUMNS`` and ``extra_columns`` of clean lines; deduplicate."""
    return (
        clean_lines(messages)
        .select("message_id", *SALE_COLUMNS, *extra_columns)
        .distinct()
    )


def reference_time(df: DataFrame, timestamp_col: str = "invoice_ts") -> datetime | None:
    """Return the reference time for recency: 24 hours after the latest ``timestamp_col`` value."""
    return df.agg(F.max(timestamp_col) + days(1)).first()[0]


def transaction_profile(raw_lines: DataFrame) -> DataFrame:
    """Compute a one-row summary of the lines before and after cleaning, in a single scan."""
    is_valid = col("clean")
    purchase_ts = when(is_valid, col("invoice_ts"))
    customer_stats = (
        raw_lines.withColumn("clean", is_clean())
        .groupBy("customer_id")
        .agg(
            count("*").alias("lines"),
            count_if(is_valid).alias("clean_lines"),
            F.sum(when(is_valid, line_revenue())).alias("revenue"),
            F.min(purchase_ts).alias("first_purchase"),
            F.max(purchase_ts).alias("last_purchase"),
        )
    )
    return customer_stats.agg(
        sum_or_zero("lines").alias("raw_rows"),
        sum_if(col("customer_id").isNull(), "lines").alias("missing_customer_rows"),
        sum_or_zero("clean_lines").alias("clean_rows"),
        count_if(col("clean_lines") > 0).alias("customers"),
        sum_or_zero("revenue").alias("revenue"),
        F.min("first_purchase").cast("date").alias("first_date"),
        F.max("last_purchase").cast("date").alias("last_date"),
        (F.max("last_purchase") + days(1)).alias("reference_time"),
    )


def cleaning_funnel(raw_lines: DataFrame) -> DataFrame:
    """Compute the line count and signed amount per outcome, and the lines left after each rule.

    Outcomes with no lines are included with zero totals.
    """
    outcomes = [*cleaning_rules(), KEPT]
    outcome_totals = raw_lines.groupBy(outcome().alias("outcome")).agg(
        count("*").alias("lines"), F.sum(line_revenue()).alias("amount")
    )

    def build_step(rule_no: int, name: str) -> Column:
        matches_outcome = col("outcome") == name
        is_remaining = col("outcome").isin([*outcomes[rule_no:], KEPT])
        return struct(
            lit(name).alias("outcome"),
            lit(rule_no).alias("rule_no"),
            sum_if(matches_outcome, "lines").alias("line_count"),
            sum_if(matches_outcome, "amount").alias("amount"),
            sum_if(is_remaining, "lines").alias("lines_left"),
        )

    steps = array(
        *(build_step(rule_no, name) for rule_no, name in enumerate(outcomes, start=1))
    )
    return outcome_totals.agg(steps.alias("steps")).select(inline("steps"))


def _is_positive(column: str) -> Column:
    return col(column).isNotNull() & (col(column) > 0)
