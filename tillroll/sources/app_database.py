"""Ingest the receipt app's four database tables into the raw layer."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.session import run_concurrently
from tillroll.sources.tables import conform_to_schema
from tillroll.storage.warehouse import Warehouse

# Maps each input table to its raw layer name. The app database uses that name in lower case.
RAW_LAYER = {
    "raw_transactions": "TRANSACTIONS",
    "raw_receipts": "RECEIPTS",
    "raw_users": "USERS",
    "raw_user_profiles": "USER_PROFILES",
}

TableReader = Callable[[str], DataFrame]


def build_partition_predicates(count: int) -> list[str]:
    """Build SQL predicates that split UUID keys into equal, disjoint ranges covering every row."""
    bounds = [
        f"'{index * 2**32 // count:08x}-0000-0000-0000-000000000000'"
        for index in range(1, count)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [f"id >= {low} AND id < {high}" for low, high in pairwise(bounds)]
    return [f"id < {bounds[0]} OR id IS NULL", *inner_ranges, f"id >= {bounds[-1]}"]


@dataclass(frozen=True)
class JdbcDatabase:
    """JDBC reader for the live app database, partitioned into `connections` primary key ranges."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, table: str) -> DataFrame:
        """Read an input table's required columns; filters are pushed down to the database."""
        df = self.spark.read.jdbc(
            self.url,
            RAW_LAYER[table].lower(),
            predicates=build_partition_predicates(self.connections),
            properties={
                "fetchsize": "10000",
                "preferTimestampNTZ": "true",
                **self.properties,
            },
        )
        return conform_to_schema(df, table)


def load_table(
    warehouse: Warehouse, name: str, df: DataFrame, append: bool = False
) -> DataFrame:
    """Write `df` with upper-case column names and return one row of load metrics.

    Metrics are observed during the write, so the source is scanned once and the target is never
    scanned. An empty source leaves the existing table unchanged.
    """
    df = df.toDF(*map(str.upper, df.columns))
    observation = Observation()
    # Cast the timestamp to a string so it reaches Python without a time zone conversion.
    observed_df = df.observe(
        observation,
        F.count("*").alias("rows"),
        sum(map(F.count, df.columns)).alias("values"),
        F.max("UPDATED_AT").cast("string").alias("latest"),
    )
    if warehouse.has(name) and not append and df.isEmpty():
        metrics = {"rows": 0, "values": 0, "latest": None}
    else:
        (warehouse.append if append else warehouse.replace)(name, observed_df)
        metrics = observation.get
    null_count = metrics["rows"] * len(df.columns) - metrics["values"]
    return warehouse.spark.range(1, numPartitions=1).select(
        F.lit(name).alias("table_name"),
        F.lit(metrics["rows"]).cast("long").alias("rows_loaded"),
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(null_count).cast("long").alias("null_values"),
        F.lit(metrics["latest"]).cast("timestamp_ntz").alias("latest_update"),
    )


def extract_tables(
    read_table: TableReader, warehouse: Warehouse, append: bool = False
) -> DataFrame:
    """Load all four tables and return one row of load metrics per table.

    All sources are opened first, so a missing column fails the run before anything is written.
    The tables are then loaded sequentially, stopping at the first failure.
    """
    sources = dict(
        zip(
            RAW_LAYER,
            run_concurrently(warehouse.spark, read_table, RAW_LAYER),
            strict=True,
        )
    )
    sources["raw_receipts"] = sources["raw_receipts"].filter(
        F.col("status") == "COMPLETED"
    )
    metrics_dfs = [
        load_table(warehouse, RAW_LAYER[name], df, append)
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, metrics_dfs)


def read_raw_layer(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the raw layer tables, using the table and column names that the models expect."""
    raw_dfs = run_concurrently(warehouse.spark, warehouse.read, RAW_LAYER.values())
    return {
        table: df.toDF(*map(str.lower, df.columns))
        for table, df in zip(RAW_LAYER, raw_dfs, strict=True)
    }
