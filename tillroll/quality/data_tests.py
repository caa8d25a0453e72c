"""Declarative data tests. However many tests a sound table has, it is read once.

Each test turns a row into at most one piece of evidence: a failing row, or a value to be counted.
All evidence is counted in one aggregation, and each kind of test reads its failures off those
counts. No test can stop another, and failing rows are reported but never removed.

Keys are as many as the rows, so they are shuffled as 64-bit digests. Only a column in which a
digest repeats is read again, to count the values behind those digests exactly.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.operators import sieve
from tillroll.storage.scratch import as_table

TableResolver = Callable[[str], DataFrame]


@dataclass(frozen=True, eq=False)
class DataTest:
    """A named expectation about one column of a model. Build one with the functions below."""

    model: str
    column: str
    name: str
    counts: Literal["rows", "repeated_values", "orphan_rows", "orphan_values"]
    applies_to: Column
    parent: tuple[str, str] | None = None


def row_check(model: str, column: str, name: str, fails: Column) -> DataTest:
    """Counts the rows that meet the condition `fails`."""
    return DataTest(model, column, name, "rows", fails)


def not_null(model: str, column: str) -> DataTest:
    """Counts the rows in which the column is null."""
    return row_check(model, column, "not_null", F.isnull(column))


def unique(model: str, column: str) -> DataTest:
    """Counts the distinct non-null values that occur more than once."""
    return DataTest(model, column, "unique", "repeated_values", F.isnotnull(column))


def relationships(model: str, column: str, parent: tuple[str, str]) -> DataTest:
    """Counts the rows whose non-null value is missing from `parent`, a model and its column."""
    return DataTest(
        model, column, "relationships", "orphan_rows", F.isnotnull(column), parent
    )


def relationship_check(
    model: str, column: str, name: str, parent: tuple[str, str]
) -> DataTest:
    """Counts the distinct non-null values that are missing from `parent`."""
    return DataTest(model, column, name, "orphan_values", F.isnotnull(column), parent)


def _digest(value: Column) -> Column:
    return F.xxhash64(value.cast("string"))


def _build_test_inputs(tests: Sequence[DataTest], tables: TableResolver) -> DataFrame:
    def piece(test_no: int, value: Column, in_parent: bool) -> Column:
        is_key = tests[test_no].counts == "repeated_values"
        return F.struct(
            F.lit(test_no).alias("test_no"),
            (F.lit(None) if is_key else value).cast("string").alias("value"),
            (_digest(value) if is_key else F.lit(None)).cast("long").alias("digest"),
            F.lit(in_parent).alias("in_parent"),
        )

    values = defaultdict(list)
    checks = defaultdict(dict)
    for test_no, test in enumerate(tests):
        if test.counts == "rows":
            checks[test.model][test_no] = test.applies_to
        else:
            value = piece(test_no, F.col(test.column), False)
            values[test.model].append(F.when(test.applies_to, value))
        if test.parent:
            model, column = test.parent
            values[model].append(piece(test_no, F.col(column), True))

    def of_model(model: str) -> DataFrame:
        # A row that passes all its checks, as nearly all do, costs nothing but their conditions.
        fails_any = reduce(or_, checks[model].values(), F.lit(False))
        failed = [
            F.when(fails, piece(test_no, F.lit(None), False))
            for test_no, fails in checks[model].items()
        ]
        found = F.when(fails_any, F.array(*values[model], *failed))
        return tables(model).select(F.inline(found.otherwise(F.array(*values[model]))))

    return reduce(DataFrame.union, map(of_model, {**values, **checks})).dropna(
        subset="test_no"
    )


def _find_failing_values(tests: Sequence[DataTest], tables: TableResolver) -> DataFrame:
    """The `test_no` and number of `rows` of each failing value; a row check has just one."""
    repeats = F.col("rows") > 1
    is_key = F.isnotnull("digest")
    suspects = as_table(
        _build_test_inputs(tests, tables)
        .groupBy("test_no", "value", "digest")
        .agg(F.count("*").alias("rows"), F.max("in_parent").alias("in_parent"))
        .filter(F.when(is_key, repeats).otherwise(~F.col("in_parent")))
        .select("test_no", "digest", "rows")
    )

    def confirmed(test_no: int) -> DataFrame:
        test = tests[test_no]
        digests = suspects.filter(F.col("test_no") == test_no)
        values = (
            tables(test.model)
            .filter(test.applies_to)
            .select(F.col(test.column).alias("value"))
        )
        doubted = values.join(
            digests, _digest(F.col("value")) == F.col("digest"), "left_semi"
        )
        counted = doubted.groupBy("value").agg(F.count("*").alias("rows"))
        return counted.filter(repeats).select(F.lit(test_no), "rows")

    with_repeats = suspects.filter(is_key).select("test_no").distinct().collect()
    certain = suspects.filter(~is_key).drop("digest")
    return reduce(
        DataFrame.union, [confirmed(test_no) for (test_no,) in with_repeats], certain
    )


def run(tests: Sequence[DataTest], tables: TableResolver) -> DataFrame:
    """One row per test with its number of `failures` and whether it `passed`."""
    tallies = F.sum("rows").alias("rows"), F.count("*").alias("values")
    found = _find_failing_values(tests, tables).groupBy("test_no").agg(*tallies)
    declared = pa.Table.from_pylist(
        [
            {
                "test_no": test_no,
                "model_name": test.model,
                "column_name": test.column,
                "test_name": test.name,
                "counts_rows": test.counts in ("rows", "orphan_rows"),
            }
            for test_no, test in enumerate(tests)
        ]
    )
    failures = or_zero(
        F.when(F.col("counts_rows"), F.col("rows")).otherwise(F.col("values"))
    )
    return (
        found.sparkSession.createDataFrame(declared)
        .join(found, "test_no", "left")
        .select(
            "model_name",
            "column_name",
            "test_name",
            failures.alias("failures"),
            (failures == 0).alias("passed"),
        )
    )


def get_failing_rows(test: DataTest, tables: TableResolver) -> DataFrame:
    """The model's rows behind a test's failures, for finding out what went wrong."""
    rows = tables(test.model).filter(test.applies_to)
    if test.parent:
        model, column = test.parent
        return rows.join(
            tables(model).select(column).toDF(test.column), test.column, "left_anti"
        )
    if test.counts == "repeated_values":
        repeated = rows.groupBy(test.column).count().filter(F.col("count") > 1)
        return rows.join(repeated, test.column, "left_semi")
    return rows


def get_failures_by_row(
    model: str, tests: Sequence[DataTest], tables: TableResolver
) -> DataFrame:
    """Each row of the model once for every `test` that it fails, named as model.column.test.

    One pass over the rows serves all tests. Only one of uniqueness reads its column beforehand.
    """
    rows, verdicts = tables(model), []
    for test_no, test in enumerate(test for test in tests if test.model == model):
        fails = test.applies_to
        match = f"_match_{test_no}"
        if test.parent:
            parent, column = test.parent
            rows = _with_match(
                rows, test.column, tables(parent).select(column).distinct(), match
            )
            fails &= F.isnull(match)
        elif test.counts == "repeated_values":
            _, doubted = sieve.split_duplicate_candidates(
                tables(model).filter(test.applies_to), [test.column]
            )
            counts = doubted.groupBy(test.column).count()
            repeated = counts.filter(F.col("count") > 1).select(test.column)
            rows = _with_match(rows, test.column, repeated, match)
            fails &= F.isnotnull(match)
        verdicts.append(F.when(fails, f"{model}.{test.column}.{test.name}"))
    failed = F.array_compact(F.array(*verdicts).cast("array<string>"))
    return rows.select(F.explode(failed).alias("test"), *tables(model).columns)


def _with_match(
    rows: DataFrame, column: str, values: DataFrame, name: str
) -> DataFrame:
    # Stored values have a known size, so the rows are not shuffled to meet a few of them.
    return rows.join(as_table(values.toDF(name)), F.col(column) == F.col(name), "left")
