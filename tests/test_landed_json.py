"""Tests that API responses yield the same rows whether read from landed JSON files or a table."""

import gzip
import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.compare import assert_matches_sql, collect_rows
from tests.inputs import make_osm_shop
from tillroll.sources import jobs
from tillroll.sources.landed_json import FILE_COLUMNS
from tillroll.sources.tables import Sources
from tillroll.sql_definitions import get_job_sql
from tillroll.storage.warehouse import Warehouse


def write_landing_files(folder: Path, contents: dict[str, bytes]) -> None:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def test_ingesting_json_files_matches_table_input(spark, sample, tmp_path):
    path_templates = {
        "product_pages": "{crawl_id}/page-{page_no}.attempt-{row}.json",
        "map_responses": "tiles/{response_id}.json.gz",
    }
    for table, template in path_templates.items():
        encode = gzip.compress if template.endswith(".gz") else bytes
        for i, response in enumerate(
            pq.read_table(f"{sample}/{table}.parquet").to_pylist()
        ):
            body = (response["body"] or "").encode()
            write_landing_files(
                tmp_path / table, {template.format(row=i, **response): encode(body)}
            )
    for job in (jobs.ingest_product_feed, jobs.ingest_store_map):
        assert_matches_sql(job(spark, str(tmp_path)), sample, get_job_sql(job.__name__))


def test_corrupt_files_are_quarantined_without_affecting_valid_files(
    spark, tmp_path, target
):
    def make_page(name: str) -> bytes:
        return json.dumps({"products": [{"product_name": name}]}, indent=1).encode()

    # These files are corrupted on purpose.
    corrupt_files = {
        "week 1/3.json": make_page("cut off")[:-5],
        "week 1/4.json.gz": gzip.compress(make_page("cut off") * 50)[:-30],
        "week 1/5.json": make_page("Latin-1").replace(b"-", b"\xe9"),
        "week 1/index.json": make_page("no page number"),
    }
    write_landing_files(tmp_path / "product_pages", corrupt_files)
    valid_files = {
        "week 1/1.json": b"\xef\xbb\xbf" + make_page("marked"),
        "week 1/2.json.gz": gzip.compress(make_page("packed")),
        "week 1/6.json.part": make_page("still landing"),
        "week 2/1.json": b'{"products": []}',
        "week 2/2.json": make_page("after the end"),
    }
    write_landing_files(tmp_path / "product_pages", valid_files)
    products_df = jobs.ingest_product_feed(spark, str(tmp_path), target)
    assert collect_rows(products_df, "product_name") == [("marked",), ("packed",)]
    quarantined_df = Warehouse(spark, target).read("unreadable_product_pages")
    assert [
        (Path(path).name, size)
        for path, size in collect_rows(quarantined_df, *FILE_COLUMNS)
    ] == [(Path(name).name, len(content)) for name, content in corrupt_files.items()]

    responses = {
        "7.json": json.dumps({"elements": [make_osm_shop(1)]}).encode(),
        "8.json": b"<html>",
    }
    write_landing_files(tmp_path / "map_responses", responses)
    os.utime(tmp_path / "map_responses" / "7.json", (0, 86_400))
    responses_df = Sources(spark, str(tmp_path)).checked("map_responses")
    assert collect_rows(responses_df, "response_id", "fetched_at")[0] == (
        7,
        datetime(1970, 1, 2),
    )
    assert collect_rows(
        jobs.ingest_store_map(spark, str(tmp_path), target), "osm_id"
    ) == [(1,)]
    quarantined_df = Warehouse(spark, target).read("unreadable_map_replies")
    assert collect_rows(quarantined_df, "response_id", "reason", "file_bytes") == [
        (8, "not_json", 6)
    ]
