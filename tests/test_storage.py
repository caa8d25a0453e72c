"""Tests for warehouse tables, merges, CSV I/O and checkpoint storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import read_csv_rows, collect_rows
from tillroll.storage import keyed_table, scratch
from tillroll.storage.csv_files import read_csv, write_csv
from tillroll.storage.warehouse import Warehouse

CHANGES_SCHEMA = f"key string, value int, {keyed_table.TOMBSTONE_COLUMN} boolean"


def with_failing_column(df):
    return df.withColumn("value", F.raise_error(F.lit("executor lost")).cast("int"))


def test_replace_removes_old_partitions(spark, target):
    warehouse = Warehouse(spark, target)
    schema = "month string, value int"
    warehouse.replace("t", spark.createDataFrame([("2025-01", 1)], schema), "month")
    stored_df = warehouse.replace(
        "t", spark.createDataFrame([("2025-02", 2), (None, 3)], schema), "month"
    )
    assert collect_rows(stored_df) == [("2025-02", 2), (None, 3)]


def test_read_raises_after_failed_initial_write(spark, target):
    warehouse = Warehouse(spark, target)
    with pytest.raises(PySparkException):
        warehouse.replace("t", with_failing_column(spark.range(3)))
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")


def test_failed_replace_preserves_existing_table(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace("t", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace("t", with_failing_column(spark.range(3)))
    assert collect_rows(warehouse.read("t")) == [(0,), (1,)]
    assert collect_rows(
        warehouse.replace("t", warehouse.read("t").filter("id = 1"))
    ) == [(1,)]


def test_lookup_and_compaction_skip_unaffected_partitions(spark, target, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 1)
    table = Warehouse(spark, target).keyed("t", ["key"], F.substring("key", 1, 1))
    table.merge(
        spark.createDataFrame(
            [(key, 1, False) for key in ("a1", "a2", "b1")], CHANGES_SCHEMA
        )
    )
    deletes_df = spark.createDataFrame([("a1", None, True)], CHANGES_SCHEMA)
    scanned_partitions = {
        Path(file).parent.name for file in table.lookup(deletes_df).inputFiles()
    }
    assert scanned_partitions == {"partition=a"}
    table.merge(deletes_df)
    (compacted_dir,) = Path(target).glob("t/*-full/partition=*")
    assert collect_rows(spark.read.parquet(str(compacted_dir)), "key") == [("a2",)]
    assert collect_rows(table.read()) == [("a2", 1), ("b1", 1)]


@pytest.mark.parametrize("change_folders", [16, 1])
def test_merges_insert_update_and_delete_across_compactions(
    spark, target, monkeypatch, change_folders
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", change_folders)
    table = Warehouse(spark, target).keyed("t", ["key"])
    batches = [
        [("a", 1, False), ("b", 1, False), (None, 1, False), ("kept", 1, False)],
        [("a", 2, False), ("b", None, True), ("c", 2, False)],
        [(None, 3, False), ("a", 3, False), ("never stored", None, True)],
        [("c", None, True), ("b", 4, False)],
    ]
    for version, batch in enumerate(batches, start=1):
        table.merge(spark.createDataFrame(batch, CHANGES_SCHEMA), version)
    table.merge(spark.createDataFrame(batches[1], CHANGES_SCHEMA), batch_no=2)
    assert collect_rows(table.read()) == [("a", 3), ("b", 4), ("kept", 1), (None, 3)]
    assert table.last_batch() == 4


def test_failed_merge_preserves_table_and_can_be_retried(spark, target):
    table = Warehouse(spark, target).keyed("t", ["key"])
    table.merge(spark.createDataFrame([("a", 1, False)], CHANGES_SCHEMA))
    updates_df = spark.createDataFrame([("a", 2, False)], CHANGES_SCHEMA)
    with pytest.raises(PySparkException):
        table.merge(with_failing_column(updates_df))
    assert collect_rows(table.read()) == [("a", 1)]
    table.merge(updates_df)
    assert collect_rows(table.read()) == [("a", 2)]


def test_csv_round_trip_preserves_values(spark, target):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        '""',
        "x\ny",
        "x\r\ny",
        "x\ry",
        " padded\t",
        " ",
        "",
        None,
    ]
    texts += [
        "back\\slash\\",
        '\\"',
        "#hash",
        "é 😀",
        "null",
        "nul\0l",
        "long " * 5000,
    ]
    data = [(text, index / 7, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(data, "first string, number double, last string")
    write_csv(df, target)
    assert collect_rows(read_csv(spark, target, df.schema)) == collect_rows(df)
    assert [row["last"] for row in read_csv_rows(target)] == [
        text or "" for text in texts
    ]


def test_checkpoint_uses_configured_directory(spark):
    scratch.checkpoint(spark.range(3))
    assert list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
