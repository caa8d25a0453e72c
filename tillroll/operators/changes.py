"""Row-level diffs and patches between two versions of a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_null_safe

ADDED, WITHDRAWN, REVISED, UNCHANGED = KINDS = (
    "added",
    "withdrawn",
    "revised",
    "unchanged",
)


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key in either version with its `change` (one of `KINDS`), `before` and `after`.

    `before` and `after` are structs of the non-key columns, or null if that version lacks the key.
    Keys must be unique in both versions. Key and value comparisons are null-safe.
    """
    value_cols = new_df.drop(*keys).columns

    def pack_structs(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*value_cols).alias(struct_name)
        )

    change_type = (
        F.when(F.isnull("before"), ADDED)
        .when(F.isnull("after"), WITHDRAWN)
        .when(F.col("before") != F.col("after"), REVISED)
        .otherwise(UNCHANGED)
    )
    joined_df = pack_structs(old_df, "before").join(
        pack_structs(new_df, "after"), "key", "full"
    )
    return joined_df.select("key.*", change_type.alias("change"), "before", "after")


def build_patch(diff_df: DataFrame) -> DataFrame:
    """Flatten the changed rows from `diff_rows` into a patch from the old version to the new one.

    Each row has its key, its `change` and its new values, which are null for withdrawn rows.
    """
    key_and_change_cols = diff_df.drop("before", "after").columns
    return diff_df.filter(F.col("change") != UNCHANGED).select(
        *key_and_change_cols, "after.*"
    )


def apply_patch(old_df: DataFrame, patch_df: DataFrame, keys: list[str]) -> DataFrame:
    """Apply a patch's upserts and deletes to produce the new version. This is idempotent."""
    unchanged_df = join_null_safe(old_df, patch_df.select(*keys), keys, "left_anti")
    return unchanged_df.unionByName(
        patch_df.filter(F.col("change") != WITHDRAWN).drop("change")
    )
