"""Read the two external feeds directly from their landed JSON response files.

`product_pages` has one subfolder per crawl, where the first number in a file name is the page
number, e.g. `2026-03-29/page-7.retry.json`. `map_responses` has one file per response, at any
depth. Files end in `.json`, or `.json.gz` if compressed, and their modification time is used as the
fetch time. Each file is read whole by a single task, so a corrupt file never affects the others.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.storage import files

JSON_FILE_GLOB = "*.{json,json.gz}"
FILE_COLUMNS = ["file_path", "file_bytes"]


def get_file_columns(responses_df: DataFrame) -> list[str]:
    """Return the source file metadata columns present in `responses_df`, if any."""
    return [name for name in FILE_COLUMNS if name in responses_df.columns]


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read every non-empty file. `body` is null if decompression or UTF-8 validation fails."""
    modified_at = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros("modificationTime"),
        F.expr("TIMESTAMP_NTZ '1970-01-01'"),
    )
    files_df = files.list_files(spark, folder, JSON_FILE_GLOB)
    files_df = files_df.select("_metadata.file_path", "length", "path", modified_at)
    reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    body = F.regexp_replace(F.try_validate_utf8("value"), r"\A﻿", "").alias("body")
    text_df = reader.text(folder, wholetext=True, pathGlobFilter=JSON_FILE_GLOB)
    # Force a sort-merge join: Spark estimates from compressed file sizes and might broadcast.
    bodies_df = text_df.select("_metadata.file_path", body).hint("merge")
    return files_df.toDF(*FILE_COLUMNS, "path", "fetched_at").join(
        bodies_df, "file_path", "left"
    )


def _id_from_name(name: Column) -> Column:
    return F.coalesce(name.try_cast("bigint"), F.xxhash64(name))


def _relative_path(spark: SparkSession, folder: str) -> Column:
    return F.substr("path", F.lit(len(files.qualify_path(spark, folder)) + 2))


def product_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed catalogue pages. A file whose name holds no page number counts as unreadable."""
    path = _relative_path(spark, folder)
    page_no = F.regexp_extract(path, r"(\d+)[^/]*\z", 1).try_cast("int")
    return _read_responses(spark, folder).select(
        _id_from_name(F.regexp_replace(path, r"/?[^/]*\z", "")).alias("crawl_id"),
        page_no.alias("page_no"),
        "fetched_at",
        F.when(page_no.isNotNull(), F.col("body")).alias("body"),
        *FILE_COLUMNS,
    )


def map_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed map service responses."""
    name = F.regexp_replace(_relative_path(spark, folder), r"\.json(\.gz)?\z", "")
    response_id = _id_from_name(name).alias("response_id")
    return _read_responses(spark, folder).select(
        response_id, "fetched_at", "body", *FILE_COLUMNS
    )


READERS = {"product_pages": product_pages, "map_responses": map_responses}
