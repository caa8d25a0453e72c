"""Ownership, referential integrity and uniqueness checks for manually maintained master data."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import null_to_false
from tillroll.functions.text import is_non_empty
from tillroll.operators.joins import join_null_safe


def _count_pairs(df: DataFrame, subject_col: str, detail_col: str) -> DataFrame:
    pairs = df.groupBy(
        F.col(subject_col).alias("subject"), F.col(detail_col).alias("detail")
    )
    return pairs.agg(F.count("*").alias("row_count"))


def _apply_checks(pairs: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Return one row per (subject, detail) pair and failed check."""
    failed_checks = F.array(
        *[F.when(condition, name) for name, condition in checks.items()]
    )
    violations = pairs.select(
        F.explode(failed_checks).alias("check_name"), "subject", "detail", "row_count"
    )
    return violations.dropna(subset="check_name")


def _with_key_match(pairs: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Add `known_<column>`, which is null unless the value is in `keys`. Keys must be unique."""
    match_col = f"known_{column}"
    return pairs.join(keys.toDF(match_col), F.col(column) == F.col(match_col), "left")


def _check_brands(brand_master: DataFrame) -> DataFrame:
    has_retailer_owner = is_non_empty("retailer_owner")
    brands = brand_master.withColumns(
        {
            "subject": F.col("master_brand"),
            "detail": F.lit(None).cast("string"),
            "row_count": F.lit(1).cast("bigint"),
        }
    )
    checks = {
        "both_owners": has_retailer_owner & is_non_empty("manufacturer"),
        "label_flag": null_to_false("is_private_label") != has_retailer_owner,
        "embedding_string": ~F.col("embedding_string").eqNullSafe(
            F.lower("master_brand")
        ),
    }
    return _apply_checks(brands, checks)


def _check_aliases(aliases: DataFrame, brands: DataFrame) -> DataFrame:
    brand_counts = aliases.groupBy(F.col("alias_string").alias("detail")).agg(
        F.count_distinct("master_brand").alias("brands_served")
    )
    pairs = _count_pairs(aliases, "master_brand", "alias_string").join(
        brand_counts, "detail", "left"
    )
    checks = {
        "alias_brand_missing": F.isnull("known_subject"),
        "alias_repeated": F.col("row_count") > 1,
        "alias_ambiguous": F.col("brands_served") > 1,
    }
    return _apply_checks(_with_key_match(pairs, "subject", brands), checks)


def _check_bridge(
    bridge: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    pairs = _with_key_match(
        _count_pairs(bridge, "master_brand", "granular_category"), "subject", brands
    )
    checks = {
        "bridge_brand_missing": F.isnull("known_subject"),
        "bridge_category_missing": F.isnull("known_detail"),
        "bridge_repeated": F.col("row_count") > 1,
    }
    return _apply_checks(_with_key_match(pairs, "detail", categories), checks)


def _check_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    name_counts = products.groupBy(F.col("normalized_name").alias("subject")).count()
    pairs = _count_pairs(products, "normalized_name", "granular_category")
    pairs = join_null_safe(pairs, name_counts, ["subject"])
    checks = {
        "product_category_missing": F.isnull("known_detail"),
        "product_repeated": F.col("count") > 1,
    }
    return _apply_checks(_with_key_match(pairs, "detail", categories), checks)


def find_integrity_violations(
    brand_master: DataFrame,
    aliases: DataFrame,
    brand_categories: DataFrame,
    product_categories: DataFrame,
    category_hierarchy: DataFrame,
) -> DataFrame:
    """Return each distinct violation's `check_name`, `subject`, `detail` and `row_count`."""
    brands = brand_master.select("master_brand")
    categories = category_hierarchy.select("granular_category")
    return reduce(
        DataFrame.unionByName,
        [
            _check_brands(brand_master),
            _check_aliases(aliases, brands),
            _check_bridge(brand_categories, brands, categories),
            _check_products(product_categories, categories),
        ],
    )
