"""End-to-end tests for the scheduled pipelines, including restarts, and for the CLI."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_matches_sql,
    collect_by_key,
    run_sql_definition,
    collect_rows,
)
from tests.inputs import (
    make_brand,
    make_category,
    make_line,
    page,
    make_receipt,
    make_response,
    make_osm_shop,
    make_text_embedding,
)
from tillroll import cli
from tillroll.delivery.jobs import export_panel_summary
from tillroll.models.panel import STORED_MODELS, VIEWS
from tillroll.plans import jobs
from tillroll.sources.schemas import MissingColumnsError
from tillroll.sql_definitions import get_job_sql
from tillroll.storage.warehouse import Warehouse


def test_full_build_writes_models_matching_sql_definitions(
    spark, data_dir, inputs, target
):
    source = str(data_dir / "sf0.001")
    warehouse = Warehouse(spark, target)
    # Simulate a partial file left by an interrupted build, using dummy content.
    stale_file = Path(
        target, "fact_transactions", "year_month=2030-01", "part-0.parquet"
    )
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("cut off")

    summary = jobs.monthly_full_build(spark, source, target)
    counts = {
        name: len(run_sql_definition(source, name)) for name in STORED_MODELS + VIEWS
    }
    assert collect_by_key(summary, "model_name", "row_count") == counts
    assert summary.filter("is_stored").count() == 12
    for name in STORED_MODELS:
        stored_df = warehouse.read(name)
        stored_df = (
            stored_df.drop("year_month") if name == "fact_transactions" else stored_df
        )
        assert_matches_sql(stored_df, source, get_job_sql(name))

    results = warehouse.read("data_test_results").collect()
    failed = Counter(row.model_name for row in results if not row.passed)
    assert collect_by_key(summary, "model_name", "failed_tests") == {
        name: failed[name] for name in counts
    }
    exported_df = export_panel_summary(spark, inputs(), built=target)
    assert_matches_sql(exported_df, source, get_job_sql("export_panel_summary"))


@pytest.mark.parametrize("run", [jobs.daily_refresh, jobs.monthly_full_build])
def test_missing_column_fails_run_before_writing(spark, inputs, target, run):
    source = inputs(raw_transactions=[make_line()])
    lines_path = f"{source}/raw_transactions.parquet"
    pq.write_table(pq.read_table(lines_path).drop_columns("item_price"), lines_path)
    with pytest.raises(MissingColumnsError, match="item_price"):
        run(spark, source, target)
    assert not Path(target).exists()


def test_restarted_daily_refresh_builds_models_from_extract(
    spark, inputs, target, monkeypatch
):
    source = inputs(
        raw_transactions=[
            make_line(),
            make_line(normalized_brand=None, item_price=0.5),
            make_line(receipt_id="r2"),
        ],
        raw_receipts=[make_receipt(id="r1"), make_receipt(id="r2", status="completed")],
    )
    original_replace = Warehouse.replace

    def failing_replace(warehouse, name, *args, **kwargs):
        if name == "dim_user":
            raise RuntimeError("power cut")
        return original_replace(warehouse, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Warehouse, "replace", failing_replace)
        jobs.daily_refresh(spark, source, target)

    summary = jobs.daily_refresh(spark, source, target)
    assert collect_rows(summary.groupBy("stage").count()) == [
        ("extract", 4),
        ("model", 12),
    ]
    assert collect_rows(summary.dropna(), "table_name", "row_count", "total_spend") == [
        ("TRANSACTIONS", 3, 4.5),
        ("fact_transactions", 2, 2.5),
        ("mart_category_performance", 1, 2.0),
        ("mart_daily_category_store", 1, 2.5),
        ("mart_panel_summary", 1, 2.5),
    ]


def test_weekly_refresh_falls_back_to_previous_feeds(spark, inputs, target):
    app_tables = {
        "raw_transactions": [
            make_line(normalized_brand=text) for text in ("Moo", "Mooo", "Odd")
        ],
        "raw_receipts": [make_receipt(id="r1", store_branch="Newtown"), make_receipt()],
        "brand_master": [
            make_brand("Moo", 1.0, manufacturer="Dairy Co"),
            make_brand("Emu", 0.0, 1.0),
        ],
        "brand_vectors": [make_text_embedding("Mooo", 1.0)],
    }
    feeds = {
        "product_pages": [page(1, [{"brands": "Moo"}, {}, {}])],
        "map_responses": [
            make_response(
                [make_osm_shop(1, city="Newtown"), make_osm_shop(2, lon=None)]
            )
        ],
    }
    downstream_steps = [
        (3, "build_brand_index", 2, 1),
        (4, "match_new_brands", 2, 1),
        (5, "enrich_store_locations", 2, 1),
    ]
    summary = jobs.weekly_master_data_refresh(
        spark, inputs(**app_tables, **feeds), target
    )
    assert collect_rows(summary) == [
        (1, "ingest_product_feed", 3, 2),
        (2, "ingest_store_map", 2, 1),
        *downstream_steps,
    ]
    summary = jobs.weekly_master_data_refresh(spark, inputs(**app_tables), target)
    assert collect_rows(summary) == [
        (1, "ingest_product_feed", 0, 0),
        (2, "ingest_store_map", 0, 0),
        *downstream_steps,
    ]


def test_cli_runs_job_with_options(spark, inputs, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    source = inputs(raw_transactions=[make_line()])
    output = str(tmp_path / "result")
    options = ["--source", source, "--as-of", "2026-03-09", "--output", output]
    assert cli.main(["invalid_purchase_dates", *options]) == 0
    assert collect_rows(spark.read.parquet(output), "problem") == [("future",)]


@pytest.mark.parametrize("job", ["daily_refresh", "monthly_full_build"])
@pytest.mark.parametrize(("as_of", "status"), [("2026-03-10", 0), ("2026-03-09", 1)])
def test_scheduled_build_exits_nonzero_on_data_test_failure_but_keeps_tables(
    spark, inputs, target, monkeypatch, job, as_of, status
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    source = inputs(
        raw_transactions=[make_line()], category_hierarchy=[make_category("Milk")]
    )
    assert (
        cli.main([job, "--source", source, "--target", target, "--as-of", as_of])
        == status
    )
    assert Warehouse(spark, target).read("mart_category_performance").count() == 1


def test_weekly_refresh_does_not_match_removed_brand(spark, inputs, target):
    base_tables = {
        "raw_transactions": [make_line()],
        "brand_vectors": [make_text_embedding("Moo", 1.0)],
    }
    active_brand = make_brand("Kept", 1.0, 0.1)
    for brands in ([make_brand("Withdrawn", 1.0), active_brand], [active_brand]):
        jobs.weekly_master_data_refresh(
            spark, inputs(brand_master=brands, **base_tables), target
        )
    matches = Warehouse(spark, target).read("confident_brand_matches")
    assert collect_rows(matches, "matched_brand") == [("Kept",)]


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)
