"""Helpers to collect and compare results, ignoring row order and floating-point error."""

import csv
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import TABLES
from tillroll.sql_definitions import get_job_sql

# Spark thresholds scaled down to match the size of the test data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def collect_by_key(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = collect_rows(df, key_column, value_column)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def read_csv_rows(folder: Path | str) -> list[dict]:
    """Read the rows of a folder's CSV part files in order, as an external consumer would."""
    rows = []
    for part_path in sorted(Path(folder).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def run_sql(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in `source` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def run_sql_definition(source: str, job_name: str) -> list[dict]:
    """Run a job's SQL definition and return the rows as dicts."""
    columns, rows = run_sql(source, get_job_sql(job_name))
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _sort_key(row: tuple) -> list:
    rounded = [round(value, 6) if isinstance(value, float) else value for value in row]
    return [(value is None, value) for value in rounded]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    actual = collect_rows(df)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    columns, expected = run_sql(source, sql)
    assert df.columns == columns, f"got {df.columns}, wanted {columns}"
    assert_same_rows(df, expected)
