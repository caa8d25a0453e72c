"""Exact, mergeable bitmaps of dense integer IDs, stored as rows of 64-bit words.

A bitmap has one row per non-zero word, so sparse bitmaps stay small and large ones are distributed
across tasks. Spark's built-in bitmap functions use 4 KB even for a single member. All aggregations
here are plain hash aggregates, with partial aggregation before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.storage.scratch import as_table

WORD, BITS = "word_no", "bits"


def assign_dense_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate the rows and assign each an integer ID in `id_col`.

    IDs within a partition are consecutive and start on a word boundary, so each partition leaves at
    most one word partly filled. The result is materialized because the IDs are non-deterministic.
    """
    return as_table(df.distinct().withColumn(id_col, F.monotonically_increasing_id()))


def build_bitmaps(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Build a bitmap of the dense IDs in `id_col` per group, as rows of `keys`, `WORD` and `BITS`."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(id_col).bitwiseAND(63)
    )
    return union_bitmaps(
        df.select(*keys, F.shiftright(id_col, 6).alias(WORD), bit_mask.alias(BITS)),
        keys,
    )


def union_bitmaps(bitmaps: DataFrame, keys: list[str]) -> DataFrame:
    """Merge bitmaps with the same `keys` using bitwise OR."""
    return bitmaps.groupBy(*keys, WORD).agg(F.bit_or(BITS).alias(BITS))


def count_bitmap_members(
    bitmaps: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Merge bitmaps by `keys` and return each group's cardinality in `output_col`."""
    return (
        union_bitmaps(bitmaps, keys)
        .groupBy(*keys)
        .agg(F.sum(F.bit_count(BITS)).alias(output_col))
    )


def count_distinct_per_slot(
    df: DataFrame, keys: list[str], slot_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Count distinct non-null values per group and dense ID in `slot_col`, as `output_col`.

    Intended for many values and few slots, such as receipts and categories. Each value gets a bitmap
    of its slots, so a receipt's line items are shuffled as one word and values need no dense IDs.
    """
    slot_bitmaps = build_bitmaps(
        df.dropna(subset=value_col), [*keys, value_col], slot_col
    )
    bit_positions = slot_bitmaps.withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    slot_id = (F.shiftleft(WORD, 6) + F.col("_place")).alias(slot_col)
    set_bits = bit_positions.filter(F.getbit(BITS, "_place") == 1)
    return set_bits.groupBy(*keys, slot_id).agg(F.count("*").alias(output_col))
