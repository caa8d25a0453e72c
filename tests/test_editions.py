"""Tests for edition publishing, named text file output, and crash-safe table replacement."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.compare import collect_rows, settings
from tillroll.storage import files
from tillroll.storage.editions import Editions, compute_fingerprints
from tillroll.storage.text_files import write_text_files
from tillroll.storage.warehouse import Warehouse


def create_draft(editions: Editions, **contents: str):
    draft = editions.draft()
    for name, text in contents.items():
        files.write_text(editions.spark, draft.outputs.path(f"my files/{name}"), text)
    return draft


def test_only_one_concurrent_draft_can_be_published(spark, target):
    editions = Editions(spark, target)
    first = create_draft(editions, a="1")
    second = create_draft(editions, a="2")
    assert editions.current() is None
    editions.publish(first, {"a": 1})
    with pytest.raises(FileExistsError):
        editions.publish(second, {"a": 2})
    assert [edition.facts for edition in editions.newest_first()] == [{"a": 1}]


def test_corruption_is_detected_blocks_rollback_and_is_repaired_by_rerun(spark, target):
    editions = Editions(spark, target)
    contents = {"a": "1", "b": "2", "c": "3"}
    first = editions.publish(create_draft(editions, **contents), contents)
    folder = Path(first.outputs.path("my files"))
    (folder / "a").rename(folder / "d")
    (folder / "b").write_text("22")
    assert collect_rows(first.damage()) == [
        ("my files/a", "missing"),
        ("my files/b", "resized"),
        ("my files/d", "unlisted"),
    ]
    repaired = editions.publish(create_draft(editions, **contents), contents)
    editions.publish(create_draft(editions, a="9"), {"a": "9"})
    with pytest.raises(OSError, match="changed"):
        editions.reissue(first)
    assert editions.reissue(repaired).number == 4
    assert editions.current().outputs.folder == repaired.outputs.folder


def test_fingerprints_ignore_row_order_but_not_duplicates_or_null_position(spark):
    datasets = {
        "plain": [("a", None), ("b", "c")],
        "reversed": [("b", "c"), ("a", None)],
        "shifted": [(None, "a"), ("b", "c")],
        "repeated": [("a", None), *[("b", "c")] * 3],
        "empty": [],
    }
    fingerprints = compute_fingerprints(
        {
            name: spark.createDataFrame(datasets[name], "x string, y string")
            for name in datasets
        }
    )
    assert fingerprints["plain"] == fingerprints["reversed"]
    assert len({entry["digest"] for entry in fingerprints.values()}) == 4
    assert [fingerprints[name]["rows"] for name in datasets] == [2, 2, 2, 4, 0]


def test_text_file_writes_are_idempotent_on_task_retry(spark, tmp_path):
    contents = {f"é {n % 2}/{n}.gz": f"line\r\n\x00\t{n} 😀" for n in range(40)}

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    files_df = spark.createDataFrame(
        list(contents.items()), "name string, text string"
    ).coalesce(2)
    folder = tmp_path / "100% mine"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write_text_files(
            files_df.mapInArrow(fail_first_attempt, files_df.schema),
            "name",
            "text",
            str(folder),
        )
    paths = [path for path in folder.glob("é*/*") if path.is_file()]
    assert {
        str(path.relative_to(folder)): path.read_bytes().decode() for path in paths
    } == contents


def test_write_text_files_rejects_path_traversal(spark, target):
    files_df = spark.createDataFrame([("../outside", "x")], "name string, text string")
    with pytest.raises(PySparkException, match="no plain relative path"):
        write_text_files(files_df.coalesce(1), "name", "text", target)


def test_table_replacement_recovers_from_crash_between_renames(
    spark, target, monkeypatch
):
    warehouse = Warehouse(spark, target)
    original_move = files._move
    warehouse.replace("t", spark.range(1))

    def move_then_fail(*args):
        original_move(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(files, "_move", move_then_fail)
        warehouse.replace("t", spark.range(1, 2))
    assert not Path(target, "t").exists()
    assert warehouse.has("t") and collect_rows(warehouse.read("t")) == [(1,)]
    warehouse.append("t", spark.range(2, 3))
    assert collect_rows(spark.read.parquet(warehouse.path("t"))) == [(1,), (2,)]
