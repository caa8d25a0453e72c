"""Tests for removing common lines and for inserting into and deleting from the line index."""

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents,
    with_colliding_columns,
)
from tillroll.llm import line_dedup
from tillroll.llm.cuckoo import CuckooFilter, FilterFullError
from tillroll.llm.line_dedup import LineIndex, drop_common_lines


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletes():
    keys = np.random.default_rng(0).integers(2**64, size=(60_000, 2), dtype=np.uint64)
    cuckoo = CuckooFilter.of(keys[:1000])
    cuckoo.insert(keys[1000:1900])
    cuckoo = CuckooFilter(cuckoo.pack())
    assert cuckoo.may_contain(keys[:1900]).all()
    assert cuckoo.may_contain(keys[1900:]).sum() < 20
    cuckoo.delete(keys[:1000])
    assert cuckoo.may_contain(keys[1000:1900]).all()
    assert cuckoo.may_contain(keys[:1000]).sum() < 3
    with pytest.raises(FilterFullError):
        cuckoo.insert(keys[1900:])


def reference_line_dedup(rows: list[tuple], indexed_rows: list[tuple]) -> dict:
    doc_frequency = Counter(
        line for _, text in indexed_rows for line in set(text.split("\n"))
    )
    return {
        doc_id: "\n".join(line for line in text.split("\n") if doc_frequency[line] < 2)
        for doc_id, text in rows
    }


def test_delete_reverts_insert(spark, target):
    long_text = "\n".join(f"line {i}" for i in range(400))
    first_batch = [
        (1, "a\nb\nc\nd\ne\nmenu\nonly once"),
        (2, "a\nb\nc\nd\ne\nshared later"),
    ]
    # This batch adds enough common lines to exceed the capacity of the cuckoo filters.
    second_batch = [(3, f"{long_text}\nshared later"), (4, f"menu\n{long_text}")]
    df = make_documents(spark, first_batch + second_batch)

    def assert_index_matches(indexed_rows: list[tuple]) -> None:
        reopened_index = LineIndex(spark, target, min_documents=2, shards=2)
        actual = collect_by_key(reopened_index.clean(df), "doc_id", "text")
        assert actual == reference_line_dedup(first_batch + second_batch, indexed_rows)

    index = LineIndex(spark, target, min_documents=2, shards=2)
    index.insert(make_documents(spark, first_batch))
    assert_index_matches(first_batch)
    index.insert(df)
    assert_index_matches(first_batch + second_batch)
    for _ in range(2):
        index.delete(make_documents(spark, [(3, None), (99, None)]))
    assert_index_matches([*first_batch, second_batch[1]])


def test_compacted_index_is_self_contained_and_supports_updates(
    spark, tmp_path, monkeypatch
):
    rows = [(1, "menu\nhelp"), (2, "menu\nown"), (3, "help\nwithdrawn")]
    df = make_documents(spark, rows)
    index = LineIndex(spark, str(tmp_path / "old"), min_documents=2, shards=2)
    with monkeypatch.context() as patch:
        patch.setattr(line_dedup, "MAX_UPDATES", 1)
        index.insert(df)
        index.delete(make_documents(spark, [(3, None)]))
    (snapshot_dir,) = Path(index.folder).glob("*-full")
    assert spark.read.parquet(f"{snapshot_dir}/documents").count() == 2
    assert collect_rows(spark.read.parquet(f"{snapshot_dir}/counts"), "change") == [
        (1,),
        (1,),
        (2,),
    ]

    restored = LineIndex(spark, str(tmp_path / "new"), min_documents=2, shards=2)
    shutil.copytree(snapshot_dir, Path(restored.folder, snapshot_dir.name))
    assert collect_by_key(restored.clean(df), "doc_id", "text") == reference_line_dedup(
        rows, rows[:2]
    )
    restored.insert(df)
    restored.delete(make_documents(spark, [(2, None)]))
    assert collect_by_key(restored.clean(df), "doc_id", "text") == reference_line_dedup(
        rows, rows[::2]
    )


def test_failed_update_leaves_index_unchanged(spark, target, monkeypatch):
    index = LineIndex(spark, target, min_documents=2)
    df = make_documents(spark, ["menu"] * 2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LineIndex, "_updated_filters", lambda *_: 1 / 0)
        index.insert(df)
    assert collect_rows(index.clean(df), "text") == [("menu",)] * 2
    index.insert(df)
    assert collect_rows(index.clean(df), "text") == [("",)] * 2


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " MENU\r\n\nÉté\nmenu"),
        (4, "Menu\n\nété"),
        *[(5, "twice\n\nété\ntwice")] * 2,
        (6, "menu\nown\n" * 100_000),
        (None, "twice\n\n"),
    ]
    df = with_colliding_columns(make_documents(spark, rows), "n_lines", "n_dropped")
    result = drop_common_lines(df, min_documents=3)
    assert collect_rows(result, "doc_id", "text", "n_lines", "n_dropped") == [
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, "\nÉté", 4, 2),
        (4, "\nété", 3, 1),
        *[(5, "twice\n\nété\ntwice", 4, 0)] * 2,
        (6, "own\n" * 100_000, 200_001, 100_000),
        (None, "twice\n\n", 3, 0),
    ]
    assert_columns_preserved(result)
    assert drop_common_lines(df.limit(0)).isEmpty()
