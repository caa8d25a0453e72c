"""Scheduled pipelines that read the inputs in `source` and write the warehouse in `target`.

Each pipeline is idempotent: rerunning it after an interruption produces the same tables.
"""

from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF
from tillroll.functions.numbers import exact_sum, or_zero
from tillroll.master_data import jobs as master_jobs
from tillroll.master_data.resolution import MasterData
from tillroll.models.panel import LAYERS, STORED_MODELS
from tillroll.plans import build, release
from tillroll.quality.waivers import read_waivers
from tillroll.sources import app_database
from tillroll.sources import jobs as source_jobs
from tillroll.sources.tables import Sources
from tillroll.storage.scratch import as_table
from tillroll.storage.warehouse import Warehouse

# Tables with monetary amounts, mapped to the column used to reconcile them with each other.
SPEND_COLUMNS = {
    "TRANSACTIONS": "item_price",
    "fact_transactions": "item_price",
    "mart_category_performance": "total_spend",
    "mart_daily_category_store": "total_spend",
    "mart_panel_summary": "total_spend",
}


def daily_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Extract the app database, rebuild and test every model, and summarize the tables written.

    A failed extract aborts the run before any model is modified.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    sources.require(set(build.INPUT_TABLES) - set(app_database.RAW_LAYER))
    source_jobs.ingest_app_database(spark, source, warehouse.folder, jdbc_url=jdbc_url)
    extracted = app_database.read_raw_layer(warehouse)
    panel, _ = build.build_warehouse(sources.replacing(extracted), warehouse, as_of)

    def summarize_table(name: str, stage: str, df: DataFrame) -> DataFrame:
        spend = exact_sum(SPEND_COLUMNS[name]) if name in SPEND_COLUMNS else F.lit(None)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
            spend.cast("double").alias("total_spend"),
        )

    summaries = [
        *[
            summarize_table(app_database.RAW_LAYER[name], "extract", extracted[name])
            for name in extracted
        ],
        *[summarize_table(name, "model", panel.model(name)) for name in STORED_MODELS],
    ]
    return warehouse.replace(
        "daily_refresh_summary", reduce(DataFrame.union, summaries)
    )


def monthly_full_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild and test the whole warehouse from the raw tables.

    Returns the row count and number of failed tests per model. A missing column in a raw table
    aborts the run before anything is written.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    sources.require(build.INPUT_TABLES)
    panel, (results, row_counts) = build.build_warehouse(
        sources, warehouse, as_of, LAYERS["staging"]
    )

    def get_row_count(name: str) -> DataFrame:
        if name in row_counts:
            return spark.range(1, numPartitions=1).select(
                F.lit(row_counts[name]).alias("row_count")
            )
        return panel.model(name).agg(F.count("*").alias("row_count"))

    model_summaries = [
        get_row_count(name).select(
            F.lit(name).alias("model_name"),
            F.lit(layer).alias("layer"),
            F.lit(name in STORED_MODELS).alias("is_stored"),
            "row_count",
        )
        for layer, names in LAYERS.items()
        for name in names
    ]
    failures = results.groupBy("model_name").agg(
        F.count_if(~F.col("passed")).alias("failed_tests")
    )
    summary = reduce(DataFrame.union, model_summaries).join(
        failures, "model_name", "left"
    )
    return warehouse.replace(
        "monthly_build_summary",
        summary.withColumn("failed_tests", or_zero("failed_tests")),
    )


def monthly_product_release(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    waivers: str | None = None,
) -> DataFrame:
    """Rebuild and test the warehouse, and release all client files only if every test passes.

    Extracts and reports are always written from the materialized marts. They are then either
    published atomically as the current release or held, leaving the previous release unchanged.
    Returns each job's row count and status. `waivers` is the path to a CSV file of failures that
    do not block the release; an unreadable file aborts the run before the build.
    """
    warehouse = Warehouse(spark, target)
    waivers_df = as_table(read_waivers(spark, waivers)) if waivers else None
    build_summary = monthly_full_build(spark, source, warehouse.folder, as_of)
    stored_row_count = (
        build_summary.filter("is_stored").agg(F.sum("row_count")).first()[0]
    )
    outcome = release.prepare_and_release(source, warehouse, as_of, waivers_df)
    failure_count = len(outcome.failed_tests)
    steps = [
        ("monthly_full_build", stored_row_count, "built"),
        ("run_data_tests", failure_count, "failed" if failure_count else "passed"),
        *[
            (name, row_count, outcome.status)
            for name, row_count in outcome.row_counts.items()
        ],
    ]
    columns = [
        pa.array(range(1, len(steps) + 1), pa.int32()),
        *zip(*steps, strict=True),
    ]
    summary = pa.table(columns, ["step_no", "job_name", "row_count", "status"])
    return warehouse.replace(
        "monthly_release_summary", spark.createDataFrame(summary).coalesce(1)
    )


def weekly_master_data_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh both feeds and the brand index, match new brands and locate store branches.

    Returns each step's row count and how many rows need review. A failed step aborts the run.
    """
    master = MasterData.open(spark, source)
    warehouse = Warehouse(spark, target)
    products = source_jobs.ingest_product_feed(spark, source, warehouse.folder)
    locations = source_jobs.ingest_store_map(spark, source, warehouse.folder)
    master.index = master_jobs.build_brand_index(spark, source, warehouse.folder)
    # Read the persisted table, which still holds last week's stores if the feed was empty.
    master.panel.map_locations = warehouse.read(
        source_jobs.MAP_LOCATIONS_TABLE, locations.schema
    )
    matches = master_jobs.publish_brand_matches(master.brand_matches, warehouse)
    branches = master_jobs.publish_branch_locations(master, warehouse)

    has_no_owner = (F.col("manufacturer") == "") & (F.col("retailer_owner") == "")
    steps = [
        ("ingest_product_feed", products, F.col("primary_brand") == ""),
        ("ingest_store_map", locations, F.isnull("lat") | F.isnull("lng")),
        ("build_brand_index", master.index, has_no_owner),
        ("match_new_brands", matches, ~F.col("is_confident")),
        ("enrich_store_locations", branches, F.col("match_score") == 0),
    ]
    summaries = [
        df.agg(
            F.lit(step_no).alias("step_no"),
            F.lit(name).alias("job_name"),
            F.count("*").alias("row_count"),
            F.count_if(needs_review).alias("open_count"),
        )
        for step_no, (name, df, needs_review) in enumerate(steps, start=1)
    ]
    return warehouse.replace(
        "weekly_refresh_summary", reduce(DataFrame.union, summaries)
    )
