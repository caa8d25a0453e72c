"""Count tokens per document in flat, unindexed token files.

Each file is a plain array of token IDs with a separator after each document. Files are split into
blocks that are scanned in parallel. A prefix scan over one summary row per block then gives each
block the number of preceding documents and the start offset of the document that extends into it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.llm.arrays import to_list_array
from tillroll.llm.steps import stored
from tillroll.operators.joins import spread
from tillroll.storage.files import resolve_arrow_path

BLOCK_KEY = ["path", "block_start"]


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` and byte `length` of each file in a directory or matching a glob."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], separator: int, token_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Add an `ends` column with each block's document ends, as token offsets in the file."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            start = block["block_start"]
            end = block["block_end"]
            itemsize = token_type.itemsize
            # Spark has no byte-range reader.
            file_system, path = resolve_arrow_path(block["path"])
            with file_system.open_input_file(path) as file:
                content = file.read_at((end - start) * itemsize, start * itemsize)
            tokens = np.frombuffer(content, token_type, end - start)
            ends = start + np.flatnonzero(tokens == separator)
            if end == block["file_tokens"] and tokens[-1] != separator:
                ends = np.append(ends, end)
            yield batch.slice(row_index, 1).append_column(
                "ends", to_list_array([0, len(ends)], ends)
            )


def count_tokens(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = 2_000_000,
) -> DataFrame:
    """Count tokens per document in `files` (`path`, `length`), read as NumPy dtype `token_type`.

    Returns one row per document with `path`, `doc_index` (zero-based within the file), `start`
    (the offset of its first token), `n_tokens` (excluding the separator) and `terminated`, which
    is false for tokens after a file's last separator. Consecutive separators delimit an empty
    document, and a document may span any number of blocks. Trailing bytes that do not form a
    complete token are ignored. Empty files, rows with a null path or length, and empty input
    produce no rows. Duplicate file entries are counted once, and other columns are ignored.
    """
    dtype = np.dtype(token_type)
    file_tokens = F.expr(f"length DIV {dtype.itemsize}").alias("file_tokens")
    file_sizes = (
        files.select("path", file_tokens).dropna().filter("file_tokens > 0").distinct()
    )
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks = file_sizes.withColumn("block_start", F.explode(block_starts)).withColumn(
        "block_end", F.least(F.col("block_start") + block_tokens, "file_tokens")
    )
    scanned_blocks = stored(
        spread(blocks, *BLOCK_KEY)
        .mapInArrow(
            partial(_scan_blocks, separator=separator, token_type=dtype),
            "path string, file_tokens long, block_start long, block_end long, ends array<long>",
        )
        .withColumns({"n_ends": F.size("ends"), "last_end": F.array_max("ends")})
    )

    prefix_window = Window.partitionBy("path").orderBy("block_start")
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = scanned_blocks.select(
        *BLOCK_KEY,
        or_zero(F.sum("n_ends").over(prefix_window)).alias("documents_before"),
        F.coalesce(F.max("last_end").over(prefix_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.array_prepend(
        F.slice("ends", 1, F.col("n_ends") - 1), F.col("end_before")
    )
    document_bounds = F.arrays_zip(
        previous_ends.alias("previous"), F.col("ends").alias("end")
    )
    documents = scanned_blocks.filter("n_ends > 0").join(block_offsets, BLOCK_KEY)
    documents = documents.select(
        "*", F.posexplode(document_bounds).alias("number", "document")
    )
    start = F.col("document.previous") + 1
    end = F.col("document.end")
    return documents.select(
        "path",
        (F.col("documents_before") + F.col("number")).alias("doc_index"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < F.col("file_tokens")).alias("terminated"),
    )
