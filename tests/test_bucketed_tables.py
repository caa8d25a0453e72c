"""A small batch opens only its own buckets of a large history."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_rows
from tests.inputs import make_line, make_receipt, write_table
from tillroll.models.incremental import TRACKED_WAITING, IncrementalFact
from tillroll.models.staging import completed_receipt_ids
from tillroll.sources.tables import Sources
from tillroll.sql_definitions import get_job_sql
from tillroll.storage import bucketed_table
from tillroll.storage.bucketed_table import BucketedTable, sync_from_files
from tillroll.storage.keyed_table import TOMBSTONE_COLUMN
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming import jobs


def scanned_buckets(frame) -> set[str]:
    folders = {Path(file).parent.name for file in frame.inputFiles()}
    return {name for name in folders if name.startswith("partition=")}


def test_buckets_multiply_as_the_table_grows_and_earlier_states_stay_readable(
    spark, target, monkeypatch
):
    monkeypatch.setattr(bucketed_table, "BUCKET_BYTES", 20_000)
    table = Warehouse(spark, target).bucketed("t", ["id"])
    buckets = []
    for batch_no, ids in enumerate([(0, 100), (50, 1_000), (1_000, 3_500)], start=1):
        text = F.md5(F.col("id").cast("string")).alias("text")
        batch = spark.range(*ids).select("id", F.lit(batch_no).alias("batch_no"), text)
        table.merge(
            batch.withColumn(TOMBSTONE_COLUMN, F.expr("id = 60 AND batch_no = 2")),
            batch_no,
        )
        buckets.append(table.buckets())
    assert buckets[0] == 1 and buckets[1] >= 4 and buckets[2] >= 4 * buckets[1]
    assert table.read().count() == 3_499 and table.last_batch() == 3

    wanted = spark.createDataFrame([(7,), (60,), (70,), (3_000,)], "id long")
    assert len(scanned_buckets(table.lookup(wanted))) <= 4
    assert collect_rows(table.lookup(wanted), "id", "batch_no") == [
        (7, 1),
        (70, 2),
        (3_000, 3),
    ]
    assert collect_rows(table.before(3).lookup(wanted), "id", "batch_no") == [
        (7, 1),
        (70, 2),
    ]
    assert collect_rows(table.before(2).lookup(wanted), "id", "batch_no") == [
        (7, 1),
        (60, 1),
        (70, 1),
    ]


def test_corrected_and_waiting_lines_are_found_after_the_fact_has_split(
    spark, inputs, target, monkeypatch
):
    def fact_with(lines: list[dict], *receipts: str):
        completed = [make_receipt(id=name) for name in receipts]
        sources = Sources(spark, inputs(raw_transactions=lines, raw_receipts=completed))
        return (
            IncrementalFact(Warehouse(spark, target), sources),
            sources["raw_transactions"],
        )

    waiting = [make_line(id=f"w{at}", receipt_id="late") for at in range(8)]
    fact, batch = fact_with(
        [make_line(id="a"), make_line(id="b", created_at=None), *waiting], "r1"
    )
    fact.apply(batch, 1)
    monkeypatch.setattr(bucketed_table, "BUCKET_BYTES", 1)
    monkeypatch.setattr(bucketed_table, "MAX_BUCKETS", 4)
    fact.apply(batch.filter("id = 'a'"), 2)
    assert len(scanned_buckets(fact.table.read_within(TRACKED_WAITING))) > 1

    fact, batch = fact_with(
        [make_line(id="b", created_at=None, item_price=5.0)], "r1", "late"
    )
    fact.apply(batch, 3)
    fact.admit_waiting()
    assert collect_rows(
        fact.read(), "transaction_id", "item_price", "first_batch", "last_batch"
    ) == [
        ("a", 2.0, 1, 2),
        ("b", 5.0, 1, 3),
        *[(f"w{at}", 2.0, 1, 1) for at in range(8)],
    ]
    assert fact.table.read_within(TRACKED_WAITING).isEmpty()


def test_a_mirror_reads_no_file_twice_unless_old_ones_change(spark, tmp_path):
    sources, read = Sources(spark, str(tmp_path)), []
    table = Warehouse(spark).bucketed("t", ["receipt_id"])
    folder = sources.path("raw_receipts")
    os.mkdir(folder)

    def land(name: str, second: int, *receipts: dict) -> None:
        write_table(f"{folder}/{name}.parquet", "raw_receipts", list(receipts))
        os.utime(f"{folder}/{name}.parquet", (0, 10**9 + second))

    def completed(chosen):
        read.extend(
            key for (key,) in collect_rows(sources["raw_receipts"].filter(chosen), "id")
        )
        return completed_receipt_ids(sources["raw_receipts"].filter(chosen))

    def read_and_held() -> tuple[str, str]:
        read.clear()
        sync_from_files(table, folder, completed)
        return "".join(read), "".join(key for (key,) in collect_rows(table.read()))

    land("first", 10, make_receipt(id="a"), make_receipt(id="b", status="PENDING"))
    assert read_and_held() == ("ab", "a")
    assert read_and_held() == ("", "a")
    land("second", 20, make_receipt(id="c"))
    assert read_and_held() == ("c", "ac")
    land("backdated", 0, make_receipt(id="d"))
    assert read_and_held() == ("abcd", "acd")
    land("first", 30, make_receipt(id="b"))
    assert read_and_held() == ("bcd", "bcd")


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.stream_panelist_activity, 4),
        (jobs.stream_daily_category_store, 4),
        (jobs.stream_fact_upsert, 3),
    ],
)
def test_a_batch_of_one_receipt_opens_only_its_own_buckets(
    spark, inputs, target, monkeypatch, job, tables
):
    monkeypatch.setattr(bucketed_table, "BUCKET_BYTES", 1)
    monkeypatch.setattr(bucketed_table, "MAX_BUCKETS", 12)
    history = [
        make_line(user_id=f"user-{n % 100}", receipt_id=f"receipt-{n}")
        for n in range(300)
    ]
    source = inputs(raw_transactions=history)
    job(spark, source, target)

    late = [
        make_line(user_id="user-7", receipt_id="receipt-7", category=name)
        for name in "AB"
    ]
    (inbox,) = Path(target).glob("*inbox/raw_transactions")
    write_table(inbox / "late.parquet", "raw_transactions", late)
    opened, lookup = {}, BucketedTable.lookup

    def watched_lookup(table, keys):
        found = lookup(table, keys)
        opened[table.folder] = len(scanned_buckets(found)), table.buckets()
        return found

    monkeypatch.setattr(BucketedTable, "lookup", watched_lookup)
    monkeypatch.setattr(
        Sources, "__getitem__", lambda _, table: pytest.fail(f"{table} is scanned")
    )
    result = job(spark, source, target)
    assert len(opened) == tables
    assert all(count <= 2 and buckets == 12 for count, buckets in opened.values())
    assert_matches_sql(
        result, inputs(raw_transactions=history + late), get_job_sql(job.__name__)
    )
