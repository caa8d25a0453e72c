"""Jobs that load the inputs under `source` into raw and lookup tables under `target`."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import run_concurrently
from tillroll.sources import app_database, lookup_files, product_feed, store_map
from tillroll.sources.schemas import LOOKUPS
from tillroll.sources.tables import Sources
from tillroll.storage.scratch import checkpoint
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

OUT_OF_RANGE_TABLE = "lookup_values_out_of_range"
FEED_PRODUCTS_TABLE = "feed_products"
MAP_LOCATIONS_TABLE = "map_locations"


def get_lookup_table_name(lookup: str) -> str:
    """Return the warehouse table name for a lookup."""
    return f"lookup_{lookup}"


def ingest_app_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    append: bool = False,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Ingest the app's four tables into the raw layer and return load metrics for each.

    Reads from the live database if `jdbc_url` is given, otherwise from its dump in `source`.
    Only receipts whose status is exactly 'COMPLETED' are ingested.
    """
    if jdbc_url:
        read_table = app_database.JdbcDatabase(spark, jdbc_url).read
    else:
        read_table = Sources(spark, source).checked
    return app_database.extract_tables(read_table, Warehouse(spark, target), append)


def ingest_product_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw product table from the landed catalogue pages and return the new rows.

    Unreadable pages are quarantined. A feed with no products leaves the existing table unchanged.
    """
    warehouse = Warehouse(spark, target)
    parsed_df = product_feed.parse_pages(Sources(spark, source)["product_pages"])
    warehouse.replace(
        "unreadable_product_pages", product_feed.find_unreadable_pages(parsed_df)
    )
    return warehouse.replace_unless_empty(
        FEED_PRODUCTS_TABLE, product_feed.products(parsed_df)
    )


def ingest_store_map(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw location table from the landed map responses and return the new rows.

    Unreadable responses are quarantined. A feed with no stores leaves the existing table unchanged.
    """
    warehouse = Warehouse(spark, target)
    responses_df = Sources(spark, source)["map_responses"]
    warehouse.replace(
        "unreadable_map_replies", store_map.find_unreadable_responses(responses_df)
    )
    return warehouse.replace_unless_empty(
        MAP_LOCATIONS_TABLE, store_map.parse_locations(responses_df)
    )


def load_lookup_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each lookup CSV file into a typed table and report the outcome of every line.

    Rejected lines are quarantined with a reason, and out-of-range numbers are recorded separately.
    A header that is missing a declared column fails the job before anything is written.
    """
    warehouse = Warehouse(spark, target)
    lines_df = Sources(spark, source)["lookup_lines"]
    lookup_files.validate_headers(lines_df)
    parsed_df = checkpoint(lookup_files.parse_lines(lines_df))
    tables = {
        get_lookup_table_name(name): lookup_files.build_typed_table(parsed_df, name)
        for name in LOOKUPS
    }
    tables["rejected_lookup_lines"] = lookup_files.get_rejected_lines(parsed_df)
    tables[OUT_OF_RANGE_TABLE] = lookup_files.find_out_of_range_values(parsed_df)
    *_, out_of_range_df = run_concurrently(
        spark, lambda name: warehouse.replace(name, tables[name]), tables
    )
    if not out_of_range_df.isEmpty():
        logger.warning(
            "some numbers are too large and were loaded as null; see %s",
            OUT_OF_RANGE_TABLE,
        )
    return lookup_files.build_load_report(parsed_df)
