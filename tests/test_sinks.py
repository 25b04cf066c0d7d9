"""Tests for table write modes and table state after a failed write."""

import os

import pytest

from countylens import files
from countylens.sinks.table import StoredTable
from countylens.sinks.warehouse import SILVER, Warehouse
from tests.support import assert_same_rows, to_tuples

SCHEMA = "key INT, part INT, version INT, note STRING"


@pytest.fixture
def table(warehouse):
    return warehouse.table(SILVER, "things")


@pytest.fixture
def rows(spark):
    return lambda *records, schema=SCHEMA: spark.createDataFrame(
        records, schema
    ).coalesce(1)


def read_stored_rows(table):
    return table.read().select("key", "part", "version", "note")


def test_database_name_is_the_trimmed_layer_or_default(spark):
    assert Warehouse(spark).name(" silver ", "things") == "silver.things"
    assert Warehouse(spark, "dev_").name(None, "things") == "default.things"
    with pytest.raises(ValueError, match="not a valid database name"):
        Warehouse(spark, "a-").database(SILVER)


def test_replace_overwrites_all_rows_and_allows_schema_changes(table, rows):
    table.replace(rows((1, 1, 1, "a")))
    table.replace(table.read().selectExpr("key + 1 AS key", "part", "version", "note"))
    assert to_tuples(table.read()) == [(2, 1, 1, "a")]
    table.replace(rows(("x",), schema="other STRING"))
    assert to_tuples(table.read()) == [("x",)]


def test_managed_table_is_never_dropped(table, rows):
    rows((1, 1, 1, "a")).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="would delete its data"):
        table.replace(rows(("x",), schema="other STRING"))
    assert to_tuples(table.read()) == [(1, 1, 1, "a")]


def test_failed_replace_preserves_existing_data(table, rows):
    table.replace(rows((1, 1, 1, "a")))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(table.read().filter("raise_error('made to fail') IS NULL"))
    assert to_tuples(table.read()) == [(1, 1, 1, "a")]


def test_replace_interrupted_between_catalog_updates_leaves_table_readable(
    warehouse, table, rows, monkeypatch
):
    table.replace(rows((1, 1, 1, "a")))

    def interrupt(_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(StoredTable, "_succeed", interrupt)
        table.replace(rows(("x", 1), schema="other STRING, part INT"), "part")
    assert to_tuples(warehouse.read(SILVER, "things")) == [("x", 1)]


def test_append_matches_columns_by_name_and_keeps_duplicates(table, rows):
    for _ in range(2):
        table.append(rows((1, "a"), schema="key INT, note STRING"))
    table.append(rows(("new", 2), schema="extra STRING, key INT"))
    assert_same_rows(table.read(), [(1, "a", None), (1, "a", None), (2, None, "new")])


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_merge_upserts_whole_rows_and_is_idempotent(table, rows, partition_by):
    table.merge(
        rows((1, 1, 9, "a"), (2, 2, 1, "b"), (None, 1, 1, "c")),
        ["key", "part"],
        ["version"],
        partition_by,
    )
    unaffected_files = [path for path in table.read().inputFiles() if "part=2" in path]
    batch_df = rows((1, 1, 2, None), (1, 1, 1, "z"), (None, 1, 2, "d"), (3, -3, 1, "e"))
    for _ in range(2):
        table.merge(batch_df, ["key", "part"], ["version"])
        assert_same_rows(
            read_stored_rows(table),
            [(1, 1, 2, None), (2, 2, 1, "b"), (None, 1, 2, "d"), (3, -3, 1, "e")],
        )
    assert set(unaffected_files) <= set(table.read().inputFiles())


def test_merge_requires_the_partition_column(table, rows):
    table.merge(rows((1, 1, 1, "a")), ["key"], partition_by="part")
    with pytest.raises(ValueError, match="partitioned by 'part'"):
        table.merge(rows((1, 1, 2, "b")).drop("part"), ["key"])


def test_merge_interrupted_between_partitions_loses_no_data(table, rows, monkeypatch):
    table.merge(
        rows((1, 1, 1, "old"), (2, 2, 1, "old"), (3, 2, 1, "old")),
        ["key"],
        partition_by="part",
    )
    batch_df = rows((1, 1, 2, "new"), (2, 2, 2, "new"))
    original_point = StoredTable._point

    def fail_on_second_partition(self, change, folder):
        if "part=2" in change:
            raise InterruptedError
        original_point(self, change, folder)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(StoredTable, "_point", fail_on_second_partition)
        table.merge(batch_df, ["key"])
    assert_same_rows(
        read_stored_rows(table), [(1, 1, 2, "new"), (2, 2, 1, "old"), (3, 2, 1, "old")]
    )
    StoredTable(table.spark, table.name).merge(batch_df, ["key"])
    assert_same_rows(
        read_stored_rows(table), [(1, 1, 2, "new"), (2, 2, 2, "new"), (3, 2, 1, "old")]
    )


def test_writer_cleans_up_only_its_own_superseded_directories(warehouse, table, rows):
    table.replace(rows((0, 0, 0, "from an earlier writer")))
    _, database_dir = files.resolve_filesystem(
        f"{warehouse.root}/{warehouse.database(SILVER)}"
    )
    existing_dirs = set(os.listdir(database_dir))
    writer = warehouse.table(SILVER, "things")
    for version in range(4):
        writer.replace(rows((1, 1, version, "a")))
    assert len(set(os.listdir(database_dir)) - existing_dirs) == 2
    assert existing_dirs <= set(os.listdir(database_dir))
    assert to_tuples(writer.read()) == [(1, 1, 3, "a")]
