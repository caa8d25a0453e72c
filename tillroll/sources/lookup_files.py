"""Parse the raw lines of manually maintained CSV files into typed lookup tables.

The files are edited by hand, so each line is validated independently: a malformed line is reported
with its line number and never causes adjacent lines to be dropped or misaligned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_digits
from tillroll.sources.schemas import LOOKUPS, MissingColumnsError

HEADER_LINE = 1
MAX_COLUMN_COUNT = max(map(len, LOOKUPS.values()))

# Matches a field and its trailing comma: either quoted (with inner quotes doubled) or unquoted.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_TYPED_COLUMNS = {
    name: dtype
    for columns in LOOKUPS.values()
    for name, dtype in columns.items()
    if dtype != "string"
}


def file_name(lookup: str) -> str:
    """Return the CSV file name for a lookup."""
    return f"{lookup}.csv"


def _split(line_column: str) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        value = F.when(field.like('"%"'), unescaped).otherwise(field)
        return F.when(~field.isin("", '""'), value)

    return F.transform(
        F.regexp_extract_all(F.concat(line_column, F.lit(",")), F.lit(_FIELD_PATTERN)),
        unquote,
    )


def _get_field(column: str) -> Column:
    return F.get("fields", (F.array_position("header", column) - 1).cast("int"))


def _matches_type(text: Column, dtype: str) -> Column:
    if dtype == "date":
        return (
            text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z")
            & text.try_cast("date").isNotNull()
        )
    return is_digits(text)


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    headers_df = lines_df.filter(F.col("line_no") == HEADER_LINE)
    return headers_df.select("file_name", _split("line_text").alias("header"))


def validate_headers(lines_df: DataFrame) -> None:
    """Raise `MissingColumnsError` if a known file's header is missing a declared column."""
    expected_columns = {
        file_name(lookup): columns for lookup, columns in LOOKUPS.items()
    }
    for row in (
        _parse_headers(lines_df)
        .filter(F.col("file_name").isin(*expected_columns))
        .collect()
    ):
        if missing := [
            name for name in expected_columns[row.file_name] if name not in row.header
        ]:
            raise MissingColumnsError(f"{row.file_name} lacks {', '.join(missing)}")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line, adding its `fields`, `header` and validation `outcome`."""
    outcome = F.when(F.size("fields") != F.size("header"), "bad_field_count")
    for column, dtype in _TYPED_COLUMNS.items():
        value = _get_field(column)
        outcome = outcome.when(
            value.isNotNull() & ~_matches_type(value, dtype), "bad_value"
        )
    return (
        lines_df.filter((F.col("line_no") > HEADER_LINE) & (F.col("line_text") != ""))
        .withColumn("fields", _split("line_text"))
        .join(_parse_headers(lines_df), "file_name", "left")
        .withColumn("header", F.coalesce("header", F.array()))
        .withColumn("outcome", outcome.otherwise("loaded"))
    )


def build_typed_table(parsed_df: DataFrame, lookup: str) -> DataFrame:
    """Return a lookup's valid rows with `line_no` and its declared columns, resolved by name.

    Evaluating a column that is missing from the header raises an error.
    """
    columns = [
        F.when(F.array_contains("header", name), _get_field(name).try_cast(dtype))
        .otherwise(F.raise_error(f"{file_name(lookup)} lacks {name}"))
        .alias(name)
        for name, dtype in LOOKUPS[lookup].items()
    ]
    is_loaded = (F.col("file_name") == file_name(lookup)) & (
        F.col("outcome") == "loaded"
    )
    return parsed_df.filter(is_loaded).select("line_no", *columns)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    rejected_df = parsed_df.filter(F.col("outcome") != "loaded")
    return rejected_df.select(
        "file_name", "line_no", F.col("outcome").alias("reason"), "line_text"
    )


def find_out_of_range_values(parsed_df: DataFrame) -> DataFrame:
    """Return the numbers that overflow their column type and were loaded as null."""
    overflow_columns = [
        F.when(_get_field(name).try_cast(dtype).isNull(), _get_field(name)).alias(name)
        for name, dtype in _TYPED_COLUMNS.items()
    ]
    overflow_df = parsed_df.filter(F.col("outcome") == "loaded").select(
        "file_name", "line_no", *overflow_columns
    )
    return overflow_df.unpivot(
        ["file_name", "line_no"], None, "column_name", "value"
    ).dropna()


def build_load_report(parsed_df: DataFrame) -> DataFrame:
    """Return each line's outcome and, for loaded lines, the field values as strings."""
    values = F.when(F.col("outcome") == "loaded", F.col("fields"))
    fields = [
        F.get(values, index).alias(f"field_{index + 1}")
        for index in range(MAX_COLUMN_COUNT)
    ]
    return parsed_df.select("file_name", "line_no", "outcome", *fields)
