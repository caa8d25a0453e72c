"""Streams give the same table however rows arrive, and after a stop at the worst moment."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import LARGE_DATA_CONF, assert_matches_sql, collect_rows, settings
from tests.inputs import (
    UPLOADED_AT,
    make_brand,
    make_line,
    make_receipt,
    make_text_embedding,
    user,
    write_table,
)
from tillroll.models.incremental import IncrementalFact
from tillroll.sources.schemas import TABLES
from tillroll.sources.tables import Sources
from tillroll.sql_definitions import get_job_sql
from tillroll.storage.keyed_table import KeyedTable
from tillroll.storage.scratch import checkpoint
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming import jobs
from tillroll.streaming.distinct import RunningFigures


def write_to_inbox(target, table, new_rows, name="inbox"):
    inbox = Path(target, name, table)
    write_table(inbox / f"new-{len(list(inbox.iterdir()))}.parquet", table, new_rows)


@pytest.fixture(scope="module")
def in_three_files(data_dir, tmp_path_factory):
    """The smallest sample, with its lines scattered over the files and its receipts reversed."""
    source = tmp_path_factory.mktemp("parts")
    orders = {
        "raw_transactions": ("id", "ascending"),
        "raw_receipts": ("created_at", "descending"),
    }
    for table in TABLES:
        stored = data_dir / "sf0.001" / f"{table}.parquet"
        folder = source / f"{table}.parquet"
        if table not in orders:
            folder.symlink_to(stored)
            continue
        folder.mkdir()
        whole = pq.read_table(stored).sort_by([orders[table]])
        size = len(whole) // 3 + 1
        for part in range(3):
            pq.write_table(whole.slice(part * size, size), folder / f"{part}.parquet")
            # Written years apart, as a long history is.
            os.utime(folder / f"{part}.parquet", (0, 10**9 + part * 10**8))
    return str(source)


@pytest.mark.parametrize(
    ("job", "merges_before_stop"),
    [
        (jobs.stream_staged_lines, 1),
        (jobs.stream_staged_lines, 2),
        (jobs.stream_fact_upsert, 1),
        (jobs.stream_daily_category_store, 1),
        (jobs.stream_panelist_activity, 0),
        (jobs.stream_panelist_activity, 2),
        (jobs.stream_brand_review_queue, 0),
        (jobs.stream_upload_freshness, 1),
    ],
)
def test_a_stop_during_a_batch_loses_and_doubles_nothing(
    spark, data_dir, in_three_files, target, monkeypatch, job, merges_before_stop
):
    merge, merged = KeyedTable.merge, []

    def stopping_merge(table, changes, batch_no=None):
        if batch_no != 2 or merges_before_stop:
            merge(table, changes, batch_no)
            merged.append(batch_no)
        if batch_no == 2 and merged.count(2) == merges_before_stop:
            raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "merge", stopping_merge)
        job(spark, in_three_files, target, batch_bytes=1)

    resumed = job(spark, in_three_files, target, batch_bytes=1)
    assert_matches_sql(resumed, str(data_dir / "sf0.001"), get_job_sql(job.__name__))
    assert len(list(Path(target).glob("stream_progress/*/commits/[0-9]*"))) == 3


def test_a_file_that_lands_with_an_old_date_is_still_read(spark, inputs, target):
    source = inputs()
    jobs.stream_upload_freshness(spark, source, target)
    for uploads in (1, 2):
        write_to_inbox(target, "raw_receipts", [make_receipt()])
        if uploads == 2:
            os.utime(Path(target, "inbox", "raw_receipts", "new-1.parquet"), (0, 10**9))
        assert collect_rows(
            jobs.stream_upload_freshness(spark, source, target), "uploads"
        ) == [(uploads,)]


@pytest.mark.parametrize(
    "job", [jobs.stream_daily_category_store, jobs.stream_staged_lines]
)
def test_a_hot_receipt_of_a_hot_account_is_counted_once(spark, inputs, job):
    lines = [make_line() for _ in range(5001)] + [
        make_line(receipt_id="r2", user_id="bob")
    ]
    source = inputs(raw_transactions=lines)
    assert_matches_sql(job(spark, source), source, get_job_sql(job.__name__))


def test_an_account_that_turns_hot_later_is_spread_over_tasks(
    spark, inputs, target, monkeypatch
):
    ids = [f"{number:04d}" for number in range(5000)]
    source = inputs(
        raw_transactions=[make_line(user_id=ids[1], receipt_id=ids[1])],
        raw_receipts=[make_receipt(id=key) for key in ids],
        raw_users=list(map(user, ids)),
    )
    jobs.stream_panelist_activity(spark, source, target)
    later = [
        make_line(
            user_id=ids[n % 5000 if n % 3 else 0],
            receipt_id=ids[n % 5000],
            item_price=n / 100,
        )
        for n in range(60_000)
    ]
    write_to_inbox(target, "raw_transactions", later)
    sizes = []

    def measure(_figures, batch, _batch_no):
        sizes.extend(
            size for _, size in batch.groupBy(F.spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(RunningFigures, "add", measure)
    with settings(spark, LARGE_DATA_CONF):
        jobs.stream_panelist_activity(spark, source, target)
    assert sum(sizes) == len(later) > 6 * max(sizes)


def test_a_hot_account_in_a_batch_of_the_fact_is_spread(
    spark, inputs, target, monkeypatch
):
    lines = [
        make_line(
            user_id=str(n % 5000 if n % 3 else 0),
            receipt_id=str(n % 5000),
            item_price=n / 100,
        )
        for n in range(60_000)
    ]
    sources = Sources(spark, inputs(raw_transactions=lines))
    sizes = []

    def measure(_fact, judged, _batch_no):
        tasks = checkpoint(judged).groupBy(F.spark_partition_id()).count()
        sizes.extend(size for _, size in tasks.collect())

    monkeypatch.setattr(IncrementalFact, "_store", measure)
    fact = IncrementalFact(Warehouse(spark, target), sources)
    with settings(spark, LARGE_DATA_CONF):
        fact.apply(sources["raw_transactions"], 1)
    assert sum(sizes) == len(lines) > 6 * max(sizes)


def test_a_late_line_corrects_its_day_without_counting_its_buyer_again(
    spark, inputs, target
):
    source = inputs(
        raw_transactions=[make_line(store_name=None), make_line(date=date(2053, 1, 1))]
    )
    jobs.stream_daily_category_store(spark, source, target)
    write_to_inbox(
        target,
        "raw_transactions",
        [make_line(store_name=None, item_price=0.1, created_at=None)],
    )
    assert collect_rows(jobs.stream_daily_category_store(spark, source, target)) == [
        (date(2026, 3, 10), "Dairy", None, 1, 1, 2, 2, 2.1),
        (date(2053, 1, 1), "Dairy", "Corner", 1, 1, 1, 1, 2.0),
    ]


def test_corrections_reach_the_streamed_fact_and_older_versions_do_not(
    spark, inputs, target
):
    history = [make_line(id="repriced"), make_line(id="deposit")]
    history += [make_line(id="untouched", created_at=datetime(2025, 1, 1))]
    history += [make_line(id="newest", item_price=7.0, updated_at=UPLOADED_AT)]
    source = inputs(raw_transactions=history)
    jobs.stream_fact_upsert(spark, source, target)
    corrections = [
        make_line(id="repriced", item_price=9.0),
        make_line(id="deposit", is_deposit=True),
    ]
    corrections += [
        make_line(id="newest", item_price=1.0, updated_at=UPLOADED_AT - timedelta(1))
    ]
    write_to_inbox(target, "raw_transactions", corrections, "changes_inbox")
    fact = jobs.stream_fact_upsert(spark, source, target)
    assert collect_rows(fact, "transaction_id", "item_price") == [
        ("newest", 7.0),
        ("repriced", 9.0),
        ("untouched", 2.0),
    ]
    written = Path(target).glob("fact_transactions_current/*-batch-2/partition=*")
    assert [folder.name for folder in written] == ["partition=2026-03"]


def test_a_line_enters_the_streamed_fact_once_its_receipt_is_completed(
    spark, inputs, target
):
    source = inputs(
        raw_transactions=[make_line(id="product"), make_line(id="deposit after all")],
        raw_receipts=[make_receipt(id="r1", status="PROCESSING")],
    )
    assert jobs.stream_fact_upsert(spark, source, target).isEmpty()
    correction = make_line(id="deposit after all", is_deposit=True)
    write_to_inbox(target, "raw_transactions", [correction], "changes_inbox")
    assert jobs.stream_fact_upsert(spark, source, target).isEmpty()
    write_table(
        f"{source}/raw_receipts.parquet", "raw_receipts", [make_receipt(id="r1")]
    )
    for _ in range(2):
        fact = jobs.stream_fact_upsert(spark, source, target)
        assert collect_rows(fact, "transaction_id") == [("product",)]


def test_a_recheck_withdraws_lapsed_lines_until_they_qualify_again(
    spark, inputs, target
):
    lines = [
        make_line(id="stays"),
        make_line(id="reopened", receipt_id="r2"),
        make_line(id="left", user_id="bob"),
    ]
    source = inputs(raw_transactions=lines)
    assert jobs.stream_fact_upsert(spark, source, target, recheck=True).count() == 3
    write_table(f"{source}/raw_users.parquet", "raw_users", [user("ann")])
    for status, expected in ("PROCESSING", ["stays"]), (
        "COMPLETED",
        ["reopened", "stays"],
    ):
        receipts = [make_receipt(id="r1"), make_receipt(id="r2", status=status)]
        write_table(f"{source}/raw_receipts.parquet", "raw_receipts", receipts)
        fact = jobs.stream_fact_upsert(spark, source, target, recheck=True)
        assert collect_rows(fact, "transaction_id") == [(key,) for key in expected]


def test_either_side_of_a_pair_may_come_at_any_time(spark, inputs, target):
    week = timedelta(days=7)
    tick = timedelta(microseconds=1)
    # During this week the month ends, and clocks in the session's time zone go back.
    sent = datetime(2025, 10, 30, 12)
    delays = {
        "at once": 0 * week,
        "last moment": week,
        "too late": week + tick,
        "too early": -tick,
    }
    source = inputs(
        raw_transactions=[
            make_line(id=key, created_at=sent + delay) for key, delay in delays.items()
        ],
        raw_receipts=[
            make_receipt(id="r2", created_at=sent),
            make_receipt(id="newest"),
        ],
    )
    assert jobs.stream_staged_lines(spark, source, target).isEmpty()

    long_ago = sent - 50 * week
    late_receipts = [
        make_receipt(id="r1", created_at=sent),
        make_receipt(id="r3", created_at=long_ago),
    ]
    late_lines = [
        make_line(id="after", receipt_id="r2", created_at=sent + week),
        make_line(id="both old", receipt_id="r3", created_at=long_ago),
    ]
    write_to_inbox(target, "raw_receipts", late_receipts)
    write_to_inbox(target, "raw_transactions", late_lines)
    paired = collect_rows(
        jobs.stream_staged_lines(spark, source, target), "transaction_id"
    )
    assert paired == [("after",), ("at once",), ("both old",), ("last moment",)]


def test_a_brand_text_is_queued_once_across_restarts(spark, inputs, target):
    source = inputs(
        raw_transactions=[
            make_line(normalized_brand=text) for text in ("Odd", "Odd", "Moo", "Mooo")
        ],
        brand_master=[make_brand("Moo", 1.0)],
        brand_vectors=[
            make_text_embedding("Mooo", 1.0),
            make_text_embedding("Odd", 3.0, 4.0),
        ],
    )
    jobs.stream_brand_review_queue(spark, source, target)
    write_to_inbox(
        target,
        "raw_transactions",
        [make_line(normalized_brand=text) for text in ("Odd", "ODD")],
    )
    queue = jobs.stream_brand_review_queue(spark, source, target)
    assert collect_rows(queue) == [("ODD", "", 0.0), ("Odd", "Moo", 0.6)]
