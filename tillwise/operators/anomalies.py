"""Per-customer anomaly metrics: return rates and quantity outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    when,
)

from tillwise.execution import join_lookup
from tillwise.functions.numbers import ratio, sum_if
from tillwise.operators.cleaning import is_cancellation, is_clean
from tillwise.operators.quantiles import compute_quartiles, with_outlier_fences


def return_rates(raw_lines: DataFrame) -> DataFrame:
    """Compute items returned per item bought for each customer with at least one clean line.

    Cancellation lines count as returns regardless of the sign of their quantity. They are not
    matched to sales, so the rate can exceed 1.
    """
    is_return = is_cancellation()
    return (
        raw_lines.filter(col("customer_id").isNotNull() & (is_return | is_clean()))
        .withColumn("items", F.abs("quantity"))
        .groupBy("customer_id")
        .agg(
            sum_if(~is_return, "items").alias("bought_items"),
            sum_if(is_return, "items").alias("returned_items"),
            count_distinct(when(is_return, col("invoice_no"))).alias(
                "cancelled_invoices"
            ),
        )
        .filter(col("bought_items") > 0)
        .withColumn("return_rate", ratio("returned_items", "bought_items"))
    )


def with_outlier_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_outlier``: whether a clean line's quantity is outside its product's fences."""
    product_lines = lines.filter(col("stock_code").isNotNull())
    # Quantities are integers, so integer bounds give the same result without decimal arithmetic.
    bounds = with_outlier_fences(
        compute_quartiles(product_lines, ["stock_code"], "quantity")
    ).select(
        "stock_code",
        ceil("lower_fence").try_cast("long").alias("_least"),
        floor("upper_fence").try_cast("long").alias("_most"),
    )
    out_of_bounds = (col("quantity") < col("_least")) | (col("quantity") > col("_most"))
    return join_lookup(lines, bounds, ["stock_code"], "left").select(
        *lines.columns, coalesce(out_of_bounds, lit(False)).alias("is_outlier")
    )


def spend_without_outliers(lines: DataFrame) -> DataFrame:
    """Aggregate each customer's line counts and spend, with and without quantity outliers."""
    return (
        with_outlier_flag(lines)
        .groupBy("customer_id")
        .agg(
            count("*").alias("clean_lines"),
            count_if("is_outlier").alias("outlier_lines"),
            F.sum("revenue").alias("monetary"),
            sum_if(~col("is_outlier"), "revenue").alias("trimmed_monetary"),
        )
    )
