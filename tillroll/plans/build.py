"""Build all warehouse models in dependency order."""

from collections.abc import Sequence
from datetime import date

from tillroll.models.panel import Panel
from tillroll.quality import warehouse_tests
from tillroll.session import run_concurrently
from tillroll.sources import jobs as source_jobs
from tillroll.sources.app_database import RAW_LAYER
from tillroll.sources.tables import Sources
from tillroll.storage.warehouse import Warehouse

INPUT_TABLES = [
    *RAW_LAYER,
    "product_pages",
    "map_responses",
    "store_lookup",
    "category_hierarchy",
    "brand_master",
    "lookup_lines",
]

# Materialized models. Those in one stage are written concurrently and read only earlier stages.
BUILD_STAGES = [
    [
        "fact_transactions",
        "dim_user",
        "dim_brand",
        "dim_store",
        "dim_time",
        "dim_category",
    ],
    ["monthly_panel_size", "reference_prices"],
    [
        "mart_category_performance",
        "mart_daily_category_store",
        "mart_panel_summary",
        "purchase_frequency",
    ],
]


def build_warehouse(
    sources: Sources,
    warehouse: Warehouse,
    as_of: date,
    models_to_count: Sequence[str] = (),
) -> tuple[Panel, warehouse_tests.DataTestReport]:
    """Reload the lookups, overwrite every materialized model and run the data tests.

    Returns the panel, now backed by the materialized tables, and the test results with row counts
    for `models_to_count`. Each table is overwritten before it is read, so output from an earlier
    or interrupted run has no effect.
    """
    spark = warehouse.spark
    source_jobs.load_lookup_files(spark, sources.folder, warehouse.folder)
    holidays = warehouse.read(source_jobs.get_lookup_table_name("holidays"))
    panel = Panel(sources.replacing({"holidays": holidays}), as_of).share_staged_lines()
    for stage in BUILD_STAGES:
        run_concurrently(spark, lambda name: panel.store(name, warehouse), stage)
    return panel, warehouse_tests.run_and_store_tests(panel, warehouse, models_to_count)
