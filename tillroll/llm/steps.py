"""Shared Spark utilities for the corpus operators."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.storage import scratch

DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 1 << 20
BITMAP_FILTER_WORDS = 1 << 19

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ["id_hash", "text_hash"]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup; a written table survives executor loss."""
    previous = spark.conf.get(DROP_SHUFFLE_FILES)
    spark.conf.set(DROP_SHUFFLE_FILES, True)
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, previous)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in shared scratch storage and read them back."""
    with releasing_shuffles(rows.sparkSession):
        return scratch.as_table(rows)


def bounded_sample(rows: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Sample up to `max_rows` rows for model training, selected by a hash of `columns`."""
    hash_bucket = F.pmod(F.xxhash64(*columns), F.lit(max(rows.count(), 1)))
    return rows.filter(hash_bucket < max_rows).orderBy(F.hash(*columns)).limit(max_rows)


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to `MAX_BATCH_BYTES` unless a limit is already configured.

    Text expands tenfold in memory during processing. Spark reads the setting at execution time, so
    it must remain set.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, MAX_BATCH_BYTES)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF, marked nondeterministic so Spark evaluates it once per row."""
    prefer_small_batches(spark)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        # Python workers are reused and would otherwise hold this memory through all later stages.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(process_batch, return_type).asNondeterministic()


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle, including the library classes it needs."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size to the executors; each Python worker loads it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` column expressions for a documents DataFrame."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def prefilter_documents(
    documents: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for an `id_hash` in `keys` and definite non-matches.

    Only the possible matches need to be shuffled for a join.
    """
    return prefilter_by_hash(
        documents, F.xxhash64("doc_id"), keys.select("id_hash"), BITMAP_FILTER_WORDS
    )


def prefilter_by_hash(
    rows: DataFrame, row_hash: Column, hashes: DataFrame, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by `row_hash` into possible matches in `hashes` and definite non-matches.

    `hashes` must have a single column. It is broadcast as a bitmap of at most `num_words` 64-bit
    words, so the false positive rate grows with the number of hashes.
    """

    def word_index(hash_col: Column) -> Column:
        return F.pmod(F.shiftright(hash_col, 6), F.lit(num_words))

    def bit_mask(hash_col: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), hash_col.bitwiseAND(63)
        )

    index_name = temp_column_name()
    bits_name = temp_column_name()
    key_hash = F.col(*hashes.columns)
    bitmap = hashes.groupBy(word_index(key_hash).alias(index_name)).agg(
        F.bit_or(bit_mask(key_hash)).alias(bits_name)
    )
    joined = rows.join(
        F.broadcast(bitmap), word_index(row_hash) == F.col(index_name), "left"
    )
    is_set = or_zero(bits_name).bitwiseAND(bit_mask(row_hash)) != 0
    return joined.filter(is_set).drop(index_name, bits_name), joined.filter(
        ~is_set
    ).drop(index_name, bits_name)


def with_document_results(
    documents: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` to `documents` and add the columns returned by `derive_columns`.

    `derive_columns` receives the matching result row as a struct, or null if there is no match.
    `results` must have at most one row per `DOCUMENT_KEY`.
    """
    temp_name = temp_column_name()
    result = F.col(temp_name)
    result_structs = results.select(F.struct("*").alias(temp_name))
    join_condition = [
        column == result[key]
        for column, key in zip(document_key(), DOCUMENT_KEY, strict=True)
    ]
    candidates, unmatched = prefilter_documents(documents, results)
    joined = candidates.join(result_structs, join_condition, "left").union(
        unmatched.withColumn(temp_name, F.lit(None))
    )
    return joined.withColumns(derive_columns(result)).drop(temp_name)
