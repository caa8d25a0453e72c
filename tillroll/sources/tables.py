"""Read the input tables using their declared schemas."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import run_concurrently
from tillroll.sources import csv_inputs, landed_json, lookup_files, schemas
from tillroll.storage import files


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the required columns and cast them to their declared types; fail if any is missing."""
    actual_columns = {name.lower() for name in df.columns}
    required_columns = schemas.get_required_columns(table)
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise schemas.MissingColumnsError(f"{table} lacks {', '.join(missing)}")
    return df.select(
        *[F.col(name).cast(schemas.TABLES[table][name]) for name in required_columns]
    )


class Sources:
    """Reader for the input tables in `folder`, with `overrides` taking precedence.

    Tables are stored as `<table>.parquet`. Manually maintained inputs may instead be CSV: master
    tables as `<table>.csv`, and lookup files in a `lookups` folder in place of `lookup_lines`. The
    two external feeds may be `<table>` folders of JSON files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.overrides = dict(overrides or {})

    def replacing(self, tables: Mapping[str, DataFrame]) -> "Sources":
        """Return a copy in which the given tables or lookups override the stored ones."""
        return Sources(self.spark, self.folder, {**self.overrides, **tables})

    def __getitem__(self, table: str) -> DataFrame:
        return self._open(table, schemas.to_ddl(schemas.TABLES[table]))

    def checked(self, table: str) -> DataFrame:
        """Read a table's required columns, validating that they exist in the source files."""
        return conform_to_schema(self._open(table, schema=None), table)

    def require(self, tables: Iterable[str]) -> None:
        """Fail if any table is missing a required column, which would otherwise be read as null."""
        run_concurrently(self.spark, self.checked, tables)

    def stored_tables(self) -> list[str]:
        """List the input tables stored as Parquet in the folder."""
        return [
            table
            for table in schemas.TABLES
            if files.exists(self.spark, self.path(table))
        ]

    def lookup(self, name: str) -> DataFrame:
        """Return the valid lines of a lookup file as a typed table, including `line_no`."""
        if name in self.overrides:
            return self.overrides[name]
        return lookup_files.build_typed_table(
            lookup_files.parse_lines(self["lookup_lines"]), name
        )

    def path(self, table: str) -> str:
        """Return the Parquet path for a table."""
        return f"{self.folder}/{table}.parquet"

    def _open(self, table: str, schema: str | None) -> DataFrame:
        if table in self.overrides:
            return self.overrides[table]
        if table == "lookup_lines" and files.exists(
            self.spark, f"{self.folder}/lookups"
        ):
            return csv_inputs.read_lines(self.spark, f"{self.folder}/lookups")
        if table in landed_json.READERS and files.exists(
            self.spark, f"{self.folder}/{table}"
        ):
            return landed_json.READERS[table](self.spark, f"{self.folder}/{table}")
        csv_path = f"{self.folder}/{table}.csv"
        if table in csv_inputs.MASTER_TABLES and files.exists(self.spark, csv_path):
            return csv_inputs.read_master_table(self.spark, csv_path, table)
        return self.spark.read.load(self.path(table), "parquet", schema)
