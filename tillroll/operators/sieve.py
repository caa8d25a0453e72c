"""Exact joins that use a bitmap pre-filter to shuffle only the rows that the join may affect.

The relevant join keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is
broadcast. A row whose bit is unset has none of those keys and skips the shuffle. All other rows are
candidates and go through the actual join. More keys raise the false positive rate but never change
the result.

The inputs are read more than once, so they should come from materialized tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.operators.bitmaps import BITS, WORD, build_bitmaps
from tillroll.operators.joins import join_null_safe
from tillroll.storage.scratch import as_table

# The bitmap has 2**SLOT_BITS bits, stored in at most 524,288 words.
SLOT_BITS = 25
# A lookup table of up to this many ids takes a few megabytes, so Spark broadcasts it automatically.
SMALL_LOOKUP_ROWS = 100_000


def _digest(keys: list[str]) -> Column:
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])


def _split(
    rows: DataFrame, digests: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    slots = digests.select(F.shiftrightunsigned("digest", 64 - SLOT_BITS).alias("slot"))
    bitmap = build_bitmaps(slots, [], "slot").withColumnsRenamed(
        {WORD: "_word", BITS: "_bits"}
    )
    slot = F.shiftrightunsigned(_digest(keys), 64 - SLOT_BITS)
    joined_df = rows.join(
        F.broadcast(bitmap), F.shiftright(slot, 6) == F.col("_word"), "left"
    )
    bit = F.getbit(or_zero("_bits"), slot.bitwiseAND(63).cast("int"))
    bypass_df, candidate_df = (
        joined_df.filter(bit == value).drop("_word", "_bits") for value in (0, 1)
    )
    return bypass_df, candidate_df


def split(
    rows: DataFrame, small_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into definite non-matches and possible null-safe key matches with `small_df`."""
    return _split(rows, small_df.select(_digest(keys).alias("digest")), keys)


def split_duplicate_candidates(
    rows: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with definitely unique keys and possible duplicates, shuffling only digests."""
    counts = rows.groupBy(_digest(keys).alias("digest")).count()
    return _split(rows, as_table(counts.filter(F.col("count") > 1)), keys)


def join_sparse(
    rows: DataFrame, small_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run an inner, left, left_semi or left_anti `join_null_safe` where most rows have no match."""
    unmatched_df, candidate_df = split(rows, small_df, keys)
    joined_df = join_null_safe(candidate_df, small_df, keys, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return unmatched_df.unionByName(joined_df, allowMissingColumns=True)


def join_with_defaults(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, **defaults: Column
) -> DataFrame:
    """Run an inner, left or left_semi join where most rows have one match, with default values.

    `defaults` gives each non-key column of `lookup` as a constant or an expression of the key.
    Distinct keys are compared first, and only rows with no match, multiple matches or non-default
    values are joined.
    """
    if lookup.limit(SMALL_LOOKUP_ROWS + 1).count() <= SMALL_LOOKUP_ROWS:
        return rows.join(lookup, key, how)
    is_default = F.count("*") == 1
    for name, value in defaults.items():
        is_default &= F.bool_and(F.col(name).eqNullSafe(value))
    default_keys = (
        lookup.groupBy(key).agg(is_default.alias("_is_usual")).filter("_is_usual")
    )
    flagged_keys = (
        rows.select(key).distinct().join(default_keys.hint("merge"), key, "left")
    )
    default_df, candidate_df = split(
        rows, flagged_keys.filter(F.isnull("_is_usual")), [key]
    )
    return candidate_df.join(lookup, key, how).unionByName(
        default_df.withColumns(defaults)
    )
