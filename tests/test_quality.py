"""Tests for data quality checks and audits, using rows with known defects."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.compare import collect_by_key, run_sql_definition, collect_rows
from tests.inputs import (
    make_category,
    make_line,
    make_receipt,
    make_response,
    make_osm_shop,
    user,
)
from tillroll.quality import data_tests, jobs
from tillroll.storage.warehouse import Warehouse


def test_each_data_test_type_counts_and_lists_failures(spark):
    tables = {
        "child": spark.createDataFrame(
            [(n,) for n in (1, 1, 1, 2, 9, 9, None, None)], "key int"
        ),
        "parent": spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "id int"),
    }
    tests = [
        data_tests.not_null("child", "key"),
        data_tests.unique("child", "key"),
        data_tests.relationships("child", "key", ("parent", "id")),
        data_tests.relationship_check("child", "key", "known", ("parent", "id")),
        data_tests.row_check("child", "key", "positive", F.col("key") <= 0),
    ]
    results = collect_by_key(data_tests.run(tests, tables.get), "test_name", "failures")
    assert results == {
        "not_null": 2,
        "unique": 2,
        "relationships": 2,
        "known": 1,
        "positive": 0,
    }
    assert [
        data_tests.get_failing_rows(test, tables.get).count() for test in tests
    ] == [2, 5, 2, 2, 0]


def test_hash_collisions_are_not_reported_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        data_tests, "_digest", lambda value: F.pmod(F.xxhash64(value), F.lit(2))
    )
    tables = {"sound": spark.range(50), "faulty": spark.range(50).union(spark.range(3))}
    results = data_tests.run(
        [data_tests.unique(name, "id") for name in tables], tables.get
    )
    assert collect_by_key(results, "model_name", "failures") == {
        "sound": 0,
        "faulty": 3,
    }


def test_only_tables_with_duplicate_keys_are_reread(spark):
    tables = {"sound": spark.range(50), "faulty": spark.range(5).union(spark.range(1))}
    reads = []
    test_factories = data_tests.unique, data_tests.not_null
    tests = [make_test(name, "id") for name in tables for make_test in test_factories]
    data_tests.run(tests, lambda name: reads.append(name) or tables[name])
    assert sorted(reads) == ["faulty", "faulty", "sound"]


def test_all_data_tests_run_despite_failures(spark, inputs, caplog):
    source = inputs(
        raw_transactions=[
            make_line(date=date(2053, 1, 1), granular_category="Unlisted")
            for _ in range(2)
        ],
        raw_users=[user("ann"), user("bob", firebase_uid="login-ann")],
        map_responses=[
            make_response([make_osm_shop(1, "Corner"), make_osm_shop(1, "Other")])
        ],
        category_hierarchy=[make_category("Milk")],
    )
    results = jobs.run_data_tests(spark, source)
    assert results.count() == 63
    assert collect_rows(results.filter("NOT passed").drop("passed")) == [
        ("fact_transactions", "date_key", "no_future_dates", 2),
        ("fact_transactions", "date_key", "relationships", 2),
        ("fact_transactions", "granular_category", "category_hierarchy", 1),
        ("mart_category_performance", "year_month", "not_null", 1),
        ("mart_panel_summary", "year_month", "not_null", 1),
        ("raw_users", "firebase_uid", "unique", 1),
        ("stg_store_locations", "osm_id", "unique", 1),
    ]
    assert "FAILED: 7 of 63" in caplog.text


def test_purchase_date_validation_boundaries(spark, inputs):
    expected_problems = {
        date(2023, 12, 31): "before_calendar",
        date(2026, 4, 1): "future",
        date(2030, 12, 31): "future",
        date(2031, 1, 1): "after_calendar",
        None: "missing",
    }
    days = [*expected_problems, date(2024, 1, 1), date(2026, 3, 31)]
    invalid_df = jobs.invalid_purchase_dates(
        spark, inputs(raw_transactions=[make_line(date=day) for day in days])
    )
    assert collect_by_key(invalid_df, "date_key", "problem") == expected_problems


def test_every_raw_line_is_either_in_fact_table_or_quarantined(spark, sample, target):
    jobs.line_exclusion_audit(spark, sample, target)
    quarantined_ids = collect_rows(
        Warehouse(spark, target).read("quarantined_lines"), "transaction_id"
    )
    fact_ids = [
        (row["transaction_id"],)
        for row in run_sql_definition(sample, "fact_transactions")
    ]
    assert sorted(quarantined_ids + fact_ids) == collect_rows(
        spark.read.parquet(f"{sample}/raw_transactions.parquet"), "id"
    )


def test_receipt_reconciliation_has_one_cent_tolerance(spark, inputs):
    totals = {
        "cent over": 0.31,
        "cent under": 0.29,
        "two cents": 0.32,
        "untotalled": None,
    }
    source = inputs(
        raw_receipts=[
            make_receipt(id=key, total_amount=totals.get(key))
            for key in [*totals, "empty"]
        ],
        raw_transactions=[
            make_line(receipt_id=key, item_price=price, is_deposit=True)
            for key in totals
            for price in (0.1, 0.2, None)
        ],
    )
    assert collect_by_key(
        jobs.receipt_total_reconciliation(spark, source), "receipt_id", "outcome"
    ) == {
        "cent over": "balanced",
        "cent under": "balanced",
        "two cents": "mismatch",
        "untotalled": "no_total",
        "empty": "no_lines",
    }


def test_duplicate_receipts_treats_earliest_upload_as_original(spark, inputs):
    def make_upload(receipt_id, time, **overrides):
        return make_receipt(
            id=receipt_id,
            receipt_time=time,
            receipt_date=date(2026, 3, 1),
            total_amount=9.5,
            **overrides,
        )

    uploads = [
        make_upload("a", "14:05:00", created_at=None),
        make_upload("b", "14h05", store_name=" CORNER"),
        make_upload("c", "14:05:59", user_id="bob"),
        make_upload("d", "14:06"),
        make_upload("e", "9:05"),
        make_upload("f", "9:05"),
    ]
    duplicates = jobs.duplicate_receipts(spark, inputs(raw_receipts=uploads))
    assert collect_rows(duplicates) == [
        ("a", "b", True, 3, 9.5),
        ("c", "b", False, 3, 9.5),
    ]


def test_lines_created_at_or_after_publication_are_late(spark, inputs):
    timestamps = [
        datetime(2026, 4, 1, 3, 59, 59, 999_999),
        datetime(2026, 4, 1, 4),
        None,
    ]
    lines = [make_line(created_at=ts, user_id=str(ts)) for ts in timestamps]
    restated_df = jobs.late_receipt_restatement(spark, inputs(raw_transactions=lines))
    assert collect_rows(restated_df) == [("2026-03", "Dairy", 1, 2, 3, 4.0, 6.0, 50.0)]
