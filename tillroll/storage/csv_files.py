"""Read and write spreadsheet-compatible CSV (RFC 4180) with lossless round trips.

Nulls are written as empty fields and empty strings as "". A CSV "file" is a folder of part files,
each with its own header; reading them in file name order preserves the row order.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.storage import files

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Overwrite `folder` with `df` as CSV, preserving row order."""
    writer = df.write.options(**CSV_OPTIONS, **files.WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with files.replacing(df.sparkSession, folder) as path:
        writer.csv(path)


def add_text_files(
    df: DataFrame, text_column: str, folder: str, extension: str
) -> None:
    """Append one line per `text_column` value from the executors, partitioned by the other columns.

    Control characters are replaced with spaces. Spark's text writer cannot set `extension` (which
    must be three letters), so this uses the CSV writer with nothing left to delimit or quote.
    """
    lines_df = df.withColumn(
        text_column, F.regexp_replace(text_column, r"\p{Cntrl}", " ")
    )
    raw_text_options = {
        "sep": "\x01",
        "quote": "\x02",
        "escape": "\x02",
        "extension": extension,
    }
    writer = lines_df.write.options(**raw_text_options, **files.WRITE_OPTIONS)
    writer.partitionBy(df.drop(text_column).columns).csv(folder, mode="append")


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by `write_csv`."""
    # Spark reads "" as null by default. A unique null marker keeps empty strings distinct.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine="true", nullValue=uuid4().hex, mode="FAILFAST"
    )
    return reader.schema(schema).csv(folder).select(*schema.names)
