"""Read manually maintained inputs directly from their CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import schemas

MASTER_TABLES = ("store_lookup", "category_hierarchy", "brand_master", "brand_aliases")


def read_master_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a master table with its declared schema, failing on a header mismatch or malformed row.

    The file has no `embedding` column, so that column is null until an encoder populates it.
    """
    schema = schemas.TABLES[table]
    csv_schema = {name: dtype for name, dtype in schema.items() if name != "embedding"}
    df = spark.read.csv(
        path,
        schemas.to_ddl(csv_schema),
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    return df.withColumns(
        {
            name: F.lit(None).cast(schema[name])
            for name in schema.keys() - csv_schema.keys()
        }
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files as numbered lines, stripping any BOM added by a spreadsheet."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
    lines = F.split(F.regexp_replace("value", r"\A\uFEFF", ""), r"\r?\n")
    return files_df.select(
        F.col("_metadata.file_name"), F.posexplode(lines).alias("line_no", "line_text")
    ).withColumn("line_no", F.col("line_no") + 1)
