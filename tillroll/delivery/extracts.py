"""CSV extracts of the marts, filtered by each client's subscriptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_null_safe
from tillroll.storage import files
from tillroll.storage.csv_files import add_text_files, read_csv, write_csv
from tillroll.storage.scratch import checkpoint

DELIVERY_ORDER = [
    "year_month",
    "granular_category",
    "store_name",
    "brand_name",
    "parent_category",
]
SUBSCRIPTION_FILTER_COLUMNS = ["parent_category", "store_name", "year_month"]
MAX_SLUG_LENGTH = 60


def _delivery_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in DELIVERY_ORDER]


def filter_by_values(df: DataFrame, **allowed_values: Sequence[str]) -> DataFrame:
    """Filter each named column to its allowed values; an empty list applies no filter."""
    for column, values in allowed_values.items():
        if values:
            df = df.filter(F.col(column).isin(*values))
    return df


def select_cells(
    mart: DataFrame,
    categories: Sequence[str] = (),
    stores: Sequence[str] = (),
    year_months: Sequence[str] = (),
) -> DataFrame:
    """Filter and sort the mart for an ad hoc extract; an empty list applies no filter."""
    cells = filter_by_values(
        mart, parent_category=categories, store_name=stores, year_month=year_months
    )
    return cells.orderBy(*_delivery_order())


def apply_subscriptions(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each row once per client with a matching subscription. Scans `df` twice.

    A subscription has pipe-delimited lists of categories, stores and months. A null list is a
    wildcard, and only a wildcard matches null values. Subscriptions are evaluated against the
    distinct (category, store, month) combinations rather than every row.
    """

    def split_list(column: str) -> Column:
        return F.split(column, r"\|")

    def matches_filter(filter_column: str, column: str) -> Column:
        return F.isnull(filter_column) | F.array_contains(filter_column, F.col(column))

    # Use the category as the join key, with null for wildcard subscriptions. Each combination is
    # exploded to its own category and null, so it joins only to subscriptions that could match.
    filters = subscriptions.dropna(subset="client_name").select(
        "client_name",
        F.explode_outer(F.array_distinct(split_list("categories"))).alias(
            "filed_under"
        ),
        split_list("stores").alias("stores"),
        split_list("year_months").alias("year_months"),
    )
    distinct_keys = df.select(*SUBSCRIPTION_FILTER_COLUMNS).distinct()
    distinct_keys = distinct_keys.withColumn(
        "filed_under", F.explode(F.array("parent_category", F.lit(None)))
    )
    matched_keys = (
        join_null_safe(distinct_keys, filters.distinct(), ["filed_under"])
        .filter(
            matches_filter("stores", "store_name")
            & matches_filter("year_months", "year_month")
        )
        .select("client_name", *SUBSCRIPTION_FILTER_COLUMNS)
        .distinct()
    )
    return join_null_safe(df, matched_keys, SUBSCRIPTION_FILTER_COLUMNS).select(
        "client_name", *df.columns
    )


def folder_name(column: str) -> Column:
    """Build a readable, filesystem-safe slug with a hash suffix to prevent collisions."""
    slug = F.regexp_replace(column, r"[^A-Za-z0-9_]+", "_")
    digest = F.substring(F.sha2(column, 256), 1, 16)
    return F.concat_ws("-", F.substring(slug, 1, MAX_SLUG_LENGTH), digest)


def write_client_extracts(
    cells: DataFrame, subscriptions: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite `output_dir` with one sorted CSV extract per client and read the extracts back.

    All clients share one range-partitioned write, so large extracts are split across tasks.
    Clients with no rows get a header-only file.
    """
    spark = cells.sparkSession
    client_partition = folder_name("client_name").alias("client")
    client_cells = checkpoint(cells.select("*", client_partition))
    clients = subscriptions.dropna(subset="client_name").select(client_partition)
    clients_without_rows = clients.subtract(client_cells.select("client").distinct())
    with files.replacing(spark, output_dir) as path:
        write_csv(
            client_cells.orderBy("client", *_delivery_order()),
            path,
            partition_by="client",
        )
        headers = clients_without_rows.withColumn(
            "header", F.lit(",".join(cells.columns))
        )
        add_text_files(headers, "header", path, extension="csv")
    return read_csv(spark, output_dir, cells.schema)


def write_panel_summary(summary: DataFrame, output_dir: str) -> DataFrame:
    """Write the panel summary as one CSV sorted by month and return its rows with line numbers.

    There is one row per calendar month, so a single partition is safe at any panel size.
    """
    write_csv(
        summary.repartition(1).sortWithinPartitions(F.asc_nulls_last("year_month")),
        output_dir,
    )
    written_df = read_csv(summary.sparkSession, output_dir, summary.schema)
    return written_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("line_no"), "*"
    )
