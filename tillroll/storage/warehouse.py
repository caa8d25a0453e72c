"""A folder of named Parquet tables, used as the target of every job that writes output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.functions import ColumnOrName
from tillroll.operators.joins import empty_like
from tillroll.storage import files, scratch
from tillroll.storage.bucketed_table import BucketedTable
from tillroll.storage.keyed_table import KeyedTable


class Warehouse:
    """Reads and writes tables under `folder`, which defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch.new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table exists and its write completed."""
        return files.is_complete(self.spark, files.current(self.spark, self.path(name)))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. An incomplete table raises an error instead of appearing empty."""
        folder = files.current(self.spark, self.path(name))
        if not files.is_complete(self.spark, folder):
            raise FileNotFoundError(f"no complete table at {folder}")
        if schema is None:
            return self.spark.read.parquet(folder)
        return self.spark.read.schema(schema).parquet(folder).select(*schema.names)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        sort_by: tuple[ColumnOrName, ...] = (),
    ) -> DataFrame:
        """Overwrite the table with `rows` and read it back. A failed write keeps the old data.

        Small partitions get one file each, while large ones are split across tasks. With `sort_by`,
        each partition's rows are sorted across its files in file name order.
        """
        partition_cols = [partition_by] if partition_by else []
        output_df = rows
        if sort_by:
            output_df = rows.orderBy(*partition_cols, *sort_by)
        elif partition_by:
            output_df = rows.hint("rebalance", partition_by)
        with files.replacing(self.spark, self.path(name)) as folder:
            output_df.write.options(**files.PARQUET_OPTIONS).parquet(
                folder, partitionBy=partition_cols
            )
        return self.read(name, rows.schema)

    def replace_unless_empty(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table unless it exists and `rows` is empty, so an outage cannot wipe it.

        Return the rows written by this call.
        """
        if self.has(name) and rows.isEmpty():
            return empty_like(rows)
        return self.replace(name, rows)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to the table, creating it if needed."""
        files.recover_interrupted_replace(self.spark, self.path(name))
        rows.write.options(**files.PARQUET_OPTIONS).parquet(
            self.path(name), mode="append"
        )

    def keyed(
        self, name: str, keys: list[str], partition: Column | None = None
    ) -> KeyedTable:
        """Return the named table as a `KeyedTable` that merges rows on `keys`."""
        return KeyedTable(self.spark, self.path(name), keys, partition)

    def bucketed(
        self,
        name: str,
        keys: list[str],
        bucket_by: list[str] | None = None,
        partition: Column | None = None,
    ) -> BucketedTable:
        """Return a bucketed keyed table, for large tables where each batch looks up few keys."""
        return BucketedTable(self.spark, self.path(name), keys, bucket_by, partition)
