from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count

from tests.support import assert_rows_equal
from tillwise import execution
from tillwise.execution import (
    cross_join_models,
    join_lookup,
    create_local_df,
    pin,
    get_checkpoint_dir,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///checkpoints")
    assert get_checkpoint_dir(session) == "hdfs:///checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", None))


def test_pin_creates_local_relation_only_within_row_limit(spark):
    assert pin(spark.range(execution.MAX_PINNED_ROWS)).isLocal()
    large_df = pin(spark.range(execution.MAX_PINNED_ROWS + 1))
    assert not large_df.isLocal()
    assert large_df.count() == execution.MAX_PINNED_ROWS + 1


@pytest.mark.parametrize(("pinned", "broadcast"), [(10, 10), (1, 10), (1, 1)])
def test_lookup_is_broadcast_only_if_small_and_matches_null_keys(
    spark, monkeypatch, pinned, broadcast
):
    monkeypatch.setattr(execution, "MAX_PINNED_ROWS", pinned)
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", broadcast)
    df = create_local_df(spark, zip(["a", "a", "b", None]), "key string")

    joined_df = join_lookup(df, df.groupBy("key").agg(count("*")), ["key"])

    assert_rows_equal(joined_df, [("a", 2), ("a", 2), ("b", 1), (None, 1)])
    assert ("broadcast" in joined_df._jdf.queryExecution().analyzed().toString()) == (
        broadcast >= 3
    )


@pytest.mark.parametrize(
    "value", ["repeat('x', 800)", "array(struct(array_repeat(0.5D, 100)))"]
)
@pytest.mark.parametrize(("rows", "broadcast"), [(5, True), (20, False)])
def test_broadcast_respects_byte_limit_for_wide_rows(
    spark, monkeypatch, value, rows, broadcast
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 10_000)
    result_df = execution.broadcast_if_small(
        spark.range(rows).selectExpr("id", f"{value} AS wide")
    )
    assert (
        "broadcast" in result_df._jdf.queryExecution().analyzed().toString()
    ) == broadcast


def test_cross_join_models_returns_all_pairs_across_batches(spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_PINNED_ROWS", 3)
    joined_df = cross_join_models(spark.range(2), spark.range(8).toDF("model"))
    assert_rows_equal(
        joined_df, [(row, model) for row in range(2) for model in range(8)]
    )
