"""Tests for ingesting the app database, the product and store map feeds, and the lookup files."""

import json
import uuid
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import collect_by_key, collect_rows
from tests.inputs import (
    make_line,
    lookup,
    page,
    make_receipt,
    make_response,
    make_osm_shop,
    user,
)
from tillroll.sources import app_database, jobs
from tillroll.sources.schemas import MissingColumnsError
from tillroll.sources.tables import Sources
from tillroll.storage.warehouse import Warehouse


def test_extract_overwrites_appends_and_keeps_table_when_source_is_empty(
    spark, inputs, target
):
    updated_at = datetime(2026, 3, 8, 2, 30, 0, 7)
    source = inputs(
        raw_users=[user("ann", updated_at=updated_at), user("bob")],
        raw_receipts=[
            make_receipt(status=status) for status in ("COMPLETED", "completed", None)
        ],
    )
    load_metrics = jobs.ingest_app_database(spark, source, target)
    assert collect_rows(load_metrics) == [
        ("RECEIPTS", 1, 14, 9, None),
        ("TRANSACTIONS", 0, 22, 0, None),
        ("USERS", 2, 5, 5, updated_at),
        ("USER_PROFILES", 0, 7, 0, None),
    ]

    warehouse = Warehouse(spark, target)
    jobs.ingest_app_database(spark, inputs(raw_users=[user("cy")]), target)
    jobs.ingest_app_database(spark, inputs(raw_users=[user("di")]), target, append=True)
    assert warehouse.read("USERS").columns[:2] == ["ID", "FIREBASE_UID"]
    assert collect_rows(warehouse.read("USERS"), "ID") == [("cy",), ("di",)]
    assert warehouse.read("RECEIPTS").count() == 1


def test_task_retry_does_not_lose_or_duplicate_rows(spark, sample, target):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")

    lines = Sources(spark, sample)["raw_transactions"]
    warehouse = Warehouse(spark, target)
    load_metrics = app_database.load_table(
        warehouse, "LINES", lines.mapInArrow(fail_first_attempt, lines.schema)
    )
    assert load_metrics.first().rows_loaded == lines.count()
    assert collect_rows(warehouse.read("LINES"), "ID") == collect_rows(lines, "id")


@pytest.mark.parametrize("append", [False, True])
def test_load_writes_and_collects_metrics_in_one_spark_job(
    spark, inputs, target, append
):
    users = Sources(spark, inputs(raw_users=[user("ann")]))["raw_users"]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", target)
    try:
        load_metrics = app_database.load_table(
            Warehouse(spark, target), "USERS", users, append
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_rows(load_metrics) == [("USERS", 1, 5, 3, None)]
    assert len(sc.statusTracker().getJobIdsForGroup(target)) == 1
    assert load_metrics.inputFiles() == []


def test_missing_column_fails_extract_before_writing(spark, inputs, target):
    source = inputs(raw_transactions=[make_line()])
    users_path = f"{source}/raw_users.parquet"
    pq.write_table(pq.read_table(users_path).drop_columns("email"), users_path)
    with pytest.raises(MissingColumnsError, match="raw_users lacks email"):
        jobs.ingest_app_database(spark, source, target)
    assert not Path(target).exists()


@pytest.mark.parametrize("count", [1, 2, 7])
def test_partition_predicates_match_each_row_exactly_once(spark, count):
    ids = [str(uuid.uuid5(uuid.NAMESPACE_OID, str(n))) for n in range(700)] + [
        "",
        "zz",
        None,
    ]
    df = spark.createDataFrame([(key,) for key in ids], "id string")
    predicates = [
        F.expr(condition)
        for condition in app_database.build_partition_predicates(count)
    ]
    match_count = sum(F.when(condition, 1).otherwise(0) for condition in predicates)
    assert collect_rows(df.select(match_count).distinct()) == [(1,)]
    assert min(df.agg(*map(F.count_if, predicates)).first()) > 0.7 * 700 / count


def test_jdbc_read_uses_source_table_name_and_partition_predicates(spark, inputs):
    users = Sources(spark, inputs(raw_users=[user("ann")]))["raw_users"]
    jdbc_calls = []

    def fake_jdbc(url, table, predicates, properties):
        jdbc_calls.append((table, len(predicates)))
        return users.withColumn("undeclared", F.lit(1))

    fake_spark = SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc))
    result_df = app_database.JdbcDatabase(fake_spark, "jdbc:none", connections=4).read(
        "raw_users"
    )
    assert jdbc_calls == [("users", 4)]
    assert result_df.dtypes == users.dtypes


def test_crawl_ends_at_first_parseable_empty_page(spark, inputs, target):
    def make_products(*codes):
        return [{"code": code} for code in codes]

    # These synthetic malformed bodies mimic responses from an overloaded server.
    truncated_json = json.dumps({"products": make_products("cut", "off")})[:-2]
    pages = [
        page(1, make_products("001", "001")),
        page(1, make_products("001", "001")),
        page(2, truncated_json),
    ]
    pages += [
        page(2, "<html>busy</html>"),
        page(2, make_products("retry")),
        page(3, None),
    ]
    pages += [
        page(4, "{}"),
        page(4, make_products("same page")),
        page(5, make_products("late")),
    ]
    pages += [page(9, make_products("other crawl"), crawl_id=2)]
    products = jobs.ingest_product_feed(spark, inputs(product_pages=pages), target)
    assert collect_rows(products, "barcode") == [
        ("001",),
        ("001",),
        ("other crawl",),
        ("retry",),
    ]

    warehouse = Warehouse(spark, target)
    assert collect_rows(warehouse.read("unreadable_product_pages")) == [
        (1, 2),
        (1, 2),
        (1, 3),
    ]
    assert jobs.ingest_product_feed(
        spark, inputs(product_pages=[page(1, [])]), target
    ).isEmpty()
    assert warehouse.read(jobs.FEED_PRODUCTS_TABLE).count() == 4


def test_malformed_field_does_not_drop_products(spark, inputs):
    raw_products = [
        {
            "nova_group": {"a": [1]},
            "categories_tags": {"b": []},
            "code": "1",
            "brands": " A\t,B",
        },
        {"categories_tags": "en:text", "code": "2", "nova_group": "3", "brands": ",B"},
        {
            "code": "3",
            "nova_group": 4,
            "categories_tags": ["en:frozen:en:peas", "en:other"],
        },
        {"code": "4", "nova_group": "n/a", "categories_tags": []},
    ]
    products = jobs.ingest_product_feed(
        spark, inputs(product_pages=[page(1, raw_products)])
    )
    assert collect_rows(
        products, "barcode", "primary_brand", "off_category", "nova_group"
    ) == [
        ("1", "A", "", None),
        ("2", "", "", 3),
        ("3", "", "frozpeas", 4),
        ("4", "", "", None),
    ]


def test_non_object_entry_does_not_end_crawl(spark, inputs):
    pages = [
        page(1, [{"code": "1", "nova_group": 2}, 5, {"code": "2"}]),
        page(2, [{"code": "3"}]),
    ]
    products = jobs.ingest_product_feed(spark, inputs(product_pages=pages))
    assert collect_rows(products, "barcode", "nova_group") == [
        ("1", 2),
        ("2", None),
        ("3", None),
        (None, None),
    ]


def test_store_map_selects_coordinates_by_osm_type_and_deduplicates(
    spark, inputs, target
):
    centre = {"lat": 1.5, "lon": 2}
    elements = [
        make_osm_shop(2**40, " Corner ", city="Town") | {"center": centre},
        {"type": "way", "id": 2**40, "lat": 9.0, "lon": 9.0, "center": centre},
        {"type": "node", "id": 3, "center": centre, "tags": {"name": None}},
    ]
    responses = [
        make_response(elements),
        make_response(elements[:1]),
        make_response([]),
    ]
    responses += [
        make_response(
            json.dumps({"elements": [make_osm_shop(4)]})[:-1], response_id=-1
        ),
        make_response("{}", response_id=-2),
    ]
    shops = jobs.ingest_store_map(spark, inputs(map_responses=responses), target)
    assert collect_rows(
        shops, "osm_id", "osm_type", "store_name", "lat", "lng", "city"
    ) == [
        (3, "node", "", None, None, ""),
        (2**40, "node", " Corner ", 50.0, 4.0, "Town"),
        (2**40, "way", "", 1.5, 2.0, ""),
    ]

    warehouse = Warehouse(spark, target)
    assert collect_rows(warehouse.read("unreadable_map_replies")) == [
        (-2, "no_elements"),
        (-1, "not_json"),
    ]
    jobs.ingest_store_map(spark, inputs(), target)
    assert warehouse.read(jobs.MAP_LOCATIONS_TABLE).count() == 3


def test_lookup_lines_are_validated_individually(spark, inputs, target):
    holidays = {
        '2025-01-01,"New, ""Year""", x ,""': "loaded",
        ",No date,,": "loaded",
        "2025-02-30,Leap,,": "bad_value",
        "2025-1-1,Short,,": "bad_value",
        " 2025-01-01,Padded,,": "bad_value",
        "2025-02-30,Too few": "bad_field_count",
        "2025-01-01,a,b,c,": "bad_field_count",
        " ": "bad_field_count",
    }
    lines = lookup("holidays", *holidays, "") + lookup(
        "census", "F,18-24,01,5", "F,18-24,1,-5"
    )
    report = jobs.load_lookup_files(spark, inputs(lookup_lines=lines), target)
    outcomes = collect_by_key(
        report.filter("file_name = 'holidays.csv'"), "line_no", "outcome"
    )
    assert outcomes == dict(enumerate(holidays.values(), start=2))

    warehouse = Warehouse(spark, target)
    assert collect_rows(warehouse.read("lookup_holidays")) == [
        (2, date(2025, 1, 1), 'New, "Year"', " x ", None),
        (3, None, "No date", None, None),
    ]
    assert collect_rows(warehouse.read("lookup_census")) == [(2, "F", "18-24", 1, 5)]
    assert warehouse.read("rejected_lookup_lines").count() == 7


def test_invalid_header_fails_lookup_load(spark, inputs, target):
    source = inputs(lookup_lines=lookup("brand_ignore", "misc", header="brand"))
    with pytest.raises(
        MissingColumnsError, match="brand_ignore.csv lacks ignored_brand"
    ):
        jobs.load_lookup_files(spark, source, target)
    assert not Path(target).exists()


def test_lookup_read_fails_on_missing_header_column(spark, inputs):
    source = inputs(lookup_lines=lookup("brand_ignore", "misc", header="brand"))
    with pytest.raises(PySparkException, match="brand_ignore.csv lacks ignored_brand"):
        Sources(spark, source).lookup("brand_ignore").collect()


def test_reads_manually_maintained_inputs_from_csv(spark, tmp_path):
    (tmp_path / "lookups").mkdir()
    (tmp_path / "lookups" / "brand_ignore.csv").write_bytes(
        '\ufeffignored_brand\r\nmisc\r\n\r\n"vrac, pesé"\r\n'.encode()
    )
    (tmp_path / "brand_aliases.csv").write_text(
        'master_brand,alias_string\nMoo,"m, ""u"""\n'
    )
    (tmp_path / "store_lookup.csv").write_text(
        "name,group,type,cheap\nCorner,G,Small,true\n"
    )
    sources = Sources(spark, str(tmp_path))
    assert collect_rows(sources.lookup("brand_ignore")) == [
        (2, "misc"),
        (4, "vrac, pesé"),
    ]
    assert collect_rows(sources.checked("brand_aliases")) == [("Moo", 'm, "u"', None)]
    with pytest.raises(Exception, match="header does not conform"):
        sources["store_lookup"].collect()


def test_numeric_overflow_is_reported(spark, inputs, target):
    source = inputs(
        lookup_lines=lookup("census", "MALE,65+,99999999999,5", "MALE,65+,,5")
    )
    assert (
        collect_rows(jobs.load_lookup_files(spark, source, target), "outcome")
        == [("loaded",)] * 2
    )
    out_of_range_df = Warehouse(spark, target).read(jobs.OUT_OF_RANGE_TABLE)
    assert collect_rows(out_of_range_df) == [
        ("census.csv", 2, "household_size", "99999999999")
    ]
