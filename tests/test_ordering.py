import random
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import assert_rows_equal
from tillwise.execution import create_local_df
from tillwise.operators.ordering import with_rank, with_running_totals
from tillwise.operators.quantiles import compute_quartiles

SCHEMA = "shop string, value long, id long"


@pytest.fixture(scope="module")
def groups() -> dict:
    """Generate skewed groups of rows with many ties, sorted by value descending, then id."""
    rng = random.Random(1)
    group_sizes = {"hot": 3000, None: 200, "pair": 2, "lone": 1}
    return {
        shop: sorted(
            ((shop, rng.choice([1, 1, rng.randrange(50)]), i) for i in range(size)),
            key=lambda row: (-row[1], row[2]),
        )
        for shop, size in group_sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    return create_local_df(spark, sum(groups.values(), []), SCHEMA).repartition(5)


def test_ranks_are_exact_and_skewed_group_spans_partitions(rows, groups):
    ranked_df = with_rank(rows, ["shop"], [desc("value"), "id"])

    expected = [
        (*row, rank, len(group))
        for group in groups.values()
        for rank, row in enumerate(group, 1)
    ]
    assert_rows_equal(ranked_df, expected)
    partition_counts = ranked_df.groupBy(spark_partition_id()).count().collect()
    assert (
        max(partition["count"] for partition in partition_counts)
        < len(groups["hot"]) / 2
    )


def test_running_totals_and_lead_values_cross_partition_boundaries(rows, groups):
    expected = []
    for group in groups.values():
        ids = [row[2] for row in group]
        window_rows = zip(group, accumulate(ids), [*ids[1:], None])
        expected += [
            (*row, running_total, next_id, sum(ids))
            for row, running_total, next_id in window_rows
        ]

    assert_rows_equal(
        with_running_totals(rows, ["shop"], [desc("value"), "id"], ["id"]), expected
    )


def test_quartiles_match_numpy(rows, groups):
    expected = [
        (shop, *np.quantile([row[1] for row in group], [0.25, 0.5, 0.75]))
        for shop, group in groups.items()
    ]
    assert_rows_equal(compute_quartiles(rows, ["shop"], "value"), expected)


def test_quartiles_interpolate_exactly_and_skip_nulls(spark):
    df = create_local_df(
        spark, [("a", value, 0) for value in (1, 2, 3, 10, None)], SCHEMA
    )
    result = compute_quartiles(df, ["shop"], "value").first()
    assert tuple(result) == ("a", Decimal("1.75"), Decimal("2.5"), Decimal("4.75"))
