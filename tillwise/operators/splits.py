"""Stratified hold-out sets and cross-validation folds of exact size.

Customers are ordered within their class by a seeded hash of their id. Unlike ``randomSplit``,
this gives exact counts and the same assignments regardless of input partitioning or row order.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from tillwise.execution import create_local_df
from tillwise.functions.numbers import percent, ratio, shuffle_key
from tillwise.operators.ordering import with_rank

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.25
FOLDS = 5
SEED = 42


@dataclass(frozen=True)
class ClassCounts:
    """Counts of active and churned customers."""

    active: int
    churned: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str) -> "ClassCounts":
        """Count the rows of ``df`` by ``label_col``, which must be 0 or 1 in every row."""
        return cls.by_group(df, label_col, lit("all")).get("all", cls(0, 0))

    @classmethod
    def by_group(
        cls, df: DataFrame, label_col: str, group_col: Column | str
    ) -> dict[Any, "ClassCounts"]:
        """Compute class counts for each value of a low-cardinality ``group_col`` in one pass."""
        counts_df = df.groupBy(group_col).agg(
            count("*"), count_if(col(label_col) == 0), count_if(col(label_col) == 1)
        )
        counts = {}
        for group_key, row_count, *class_counts in counts_df.collect():
            if sum(class_counts) != row_count:
                raise ValueError(f"{label_col} must be 0 or 1 in every row.")
            counts[group_key] = cls(*class_counts)
        return counts

    @property
    def customers(self) -> int:
        """Total number of customers across both classes."""
        return self.active + self.churned

    def divide(self, test_share: float) -> tuple["ClassCounts", "ClassCounts"]:
        """Return train and test counts. The test size rounds up; its churned count rounds half up."""
        if not 0 < test_share < 1:
            raise ValueError("The test share must lie strictly between 0 and 1.")
        test_size = math.ceil(self.customers * Fraction(str(test_share)))
        test_churned = math.floor(
            Fraction(test_size * self.churned, self.customers or 1) + Fraction(1, 2)
        )
        test = ClassCounts(test_size - test_churned, test_churned)
        return ClassCounts(self.active - test.active, self.churned - test.churned), test

    def balanced_weight(self, label_col: str) -> Column:
        """Return sample weights that sum to the row count and weight both classes equally."""
        class_size = when(col(label_col) == 1, self.churned).otherwise(self.active)
        return ratio(lit(self.customers / 2), class_size)

    def boosting_weight(self, label_col: str) -> Column:
        """Return sample weights of 1 for active rows and ``active / churned`` for churned rows."""
        churned_weight = ratio(lit(self.active), lit(self.churned))
        return when(col(label_col) == 1, churned_weight).otherwise(1.0)


def stratified_split(
    df: DataFrame,
    label_col: str = "is_churned",
    test_share: float = TEST_SHARE,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` and, for training rows, ``fold`` to a DataFrame with one row per customer.

    Training rows are assigned to folds round-robin, one class after the other, so fold sizes and
    per-class counts differ by at most one. The result is cheap to read repeatedly.
    """
    hashed_df = df.withColumn("_shuffle", shuffle_key(col("customer_id"), seed))
    ranked_df = with_rank(hashed_df, [label_col], ["_shuffle", "customer_id"])
    train, test = ClassCounts.of(ranked_df, label_col).divide(test_share)

    is_churned = col(label_col) == 1
    training_rank = col("rank") - when(is_churned, test.churned).otherwise(test.active)
    training_idx = training_rank - 1 + when(is_churned, train.active).otherwise(0)
    return ranked_df.select(
        *df.columns,
        when(training_rank > 0, TRAIN).otherwise(TEST).alias("split"),
        when(training_rank > 0, training_idx % folds).cast("int").alias("fold"),
    )


def stratified_sample(
    df: DataFrame, label_col: str, size: int, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows that preserves class proportions."""
    hashed_df = df.withColumn("_shuffle", xxhash64("customer_id", lit(seed)))
    ranked_df = with_rank(hashed_df, [label_col], ["_shuffle", "customer_id"])
    counts = ClassCounts.of(ranked_df, label_col)
    churned_limit = min(
        math.ceil(size * counts.churned / (counts.customers or 1)), size - 1
    )
    class_limit = when(col(label_col) == 1, churned_limit).otherwise(
        size - churned_limit
    )
    return ranked_df.filter(col("rank") <= class_limit).select(*df.columns)


def filter_training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows assigned to the training set."""
    return split_df.filter(col("split") == TRAIN)


def split_summary(
    df: DataFrame, label_col: str = "is_churned", test_share: float = TEST_SHARE
) -> DataFrame:
    """Return the size and churn rate of each split, and the training set's class weights.

    These are derived from the class counts, so no ranking is needed.
    """
    split_counts = zip((TRAIN, TEST), ClassCounts.of(df, label_col).divide(test_share))
    counts_df = create_local_df(
        df.sparkSession,
        [
            (split, counts.customers, counts.churned, counts.active)
            for split, counts in split_counts
        ],
        "split string, customers bigint, churned bigint, active bigint",
    )
    is_train = col("split") == TRAIN
    return counts_df.select(
        "split",
        "customers",
        "churned",
        percent("churned", "customers").alias("churn_pct"),
        when(is_train, ratio("customers", "active") / 2).alias("active_weight"),
        when(is_train, ratio("customers", "churned") / 2).alias("churned_weight"),
        when(is_train, ratio("active", "churned")).alias("boost_weight"),
    )
