"""Read a source table and newly arriving files as a single stream."""

from pyspark.sql import DataFrame

from tillroll.sources import schemas
from tillroll.sources.tables import Sources
from tillroll.storage import files

MAX_BATCH_BYTES = 64 * 2**30


def read_input_stream(
    sources: Sources, table: str, inbox: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the source table's files in place, unioned with files added to `<inbox>/<table>`.

    Each micro-batch reads whole files, up to `batch_bytes` from each of the two locations.
    """
    reader = sources.spark.readStream.schema(schemas.to_ddl(schemas.TABLES[table]))
    reader = reader.options(maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    files.make_folder(sources.spark, f"{inbox}/{table}")
    # A glob pattern lets the path be either a single file or a folder.
    history = reader.parquet(f"{sources.folder}/{{{table}.parquet}}")
    return history.union(reader.parquet(f"{inbox}/{table}"))
