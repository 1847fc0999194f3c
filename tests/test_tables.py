import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal
from tillwise.execution import create_local_df
from tillwise.sources.tables import KeyedTable, Table


def create_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key string, value long")


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        Table(spark, str(tmp_path)).read()


def test_replace_overwrites_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("Not the table's.")
    table = Table(spark, str(tmp_path))
    table.replace(create_key_value_df(spark, ("a", 1)))
    previous_folders = table.folders()

    table.replace(create_key_value_df(spark, ("b", 2)))

    assert_rows_equal(table.read(), [("b", 2)])
    assert table.unused_folders() == previous_folders
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(100).selectExpr("100 div (id - 99) AS id"))

    assert_rows_equal(table.read(), [(0,), (1,)])


def test_put_many_overwrites_only_specified_parts(spark, tmp_path):
    table = Table(spark, str(tmp_path / "sales [50%]"))
    table.put_many(
        create_key_value_df(spark, ("a", 1), ("b", 2), ("c", 3)),
        col("key"),
        ["a", "b", "c"],
    )

    table.put_many(create_key_value_df(spark, ("b", 20)), col("key"), ["b", "c"])

    assert_rows_equal(table.read(), [("a", 1), ("b", 20)])
    assert_rows_equal(table.read(["c"]), [])


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], merge_after=2)
    updates = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2)],
        [(None, 3)],
        [("c", 4)],
        [],
        [("a", 6)],
    ]
    part_counts = []
    for step, rows in enumerate(updates):
        table.upsert(create_key_value_df(spark, *rows), {"step": step})
        part_counts.append(len(Table(spark, str(tmp_path)).parts()))

    assert_rows_equal(table.read(), [("a", 6), ("b", 1), ("c", 4), (None, 3)])
    assert_rows_equal(
        table.read_keys(create_key_value_df(spark, ("a", 0), ("a", 0), ("z", 0))),
        [("a", 6)],
    )
    assert table.progress() == {"step": 5}
    assert part_counts == [1, 1, 2, 1, 2, 2]
