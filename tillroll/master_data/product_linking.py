"""Link receipt products to catalogue barcodes, which are not printed on receipts.

A product is identified by brand, name and pack size. It links to the catalogue entry of the same
brand with the closest name, using pack size as a tie-breaker. A product with no brand, or no match
within its brand, gets no barcode. It falls back to the most common grades among catalogue entries
with a matching name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.functions.text import (
    lower_and_strip,
    is_non_empty,
    or_empty,
    normalize_alphanumeric,
    edit_similarity,
)
from tillroll.master_data.brand_matching import resolve_by_spelling
from tillroll.operators.aggregates import compute_modes_and_means
from tillroll.operators.edit_distance import keep_close, with_blocking_keys
from tillroll.operators.joins import prevent_broadcast
from tillroll.operators.ranking import first_per_group
from tillroll.storage.scratch import checkpoint, checkpoint_all

# Maps each unit used on packs and receipts to (base unit, conversion factor).
UNIT_CONVERSIONS = {
    "kg": ("kg", 1.0),
    "g": ("kg", 0.001),
    "l": ("l", 1.0),
    "cl": ("l", 0.01),
    "ml": ("l", 0.001),
    "piece": ("piece", 1.0),
}
PACK_SIZE_PATTERN = rf"(?i)\b(\d+(?:[.,]\d+)?) ?({'|'.join(UNIT_CONVERSIONS)})s?\b"

PACK_COLUMNS = ["pack_size", "pack_unit"]
NAME_JOIN_KEYS = ["brand_key", "name_key"]
GRADE_COLUMNS = ["nutriscore", "nova_group", "ecoscore"]
CATALOGUE_COLUMNS = ["barcode", "feed_product_name", *GRADE_COLUMNS]
# Weight applied to the name similarity for each link status, in descending order of confidence.
LINK_SCORES = {"same_pack": 1.0, "other_pack": 0.8, "name_only": 0.5}


def _normalise_pack_size(amount: Column, unit: Column) -> list[Column]:
    """Return `pack_size` and `pack_unit` in base units; both null if either input is invalid."""
    base_units, factors = map(list, zip(*UNIT_CONVERSIONS.values(), strict=True))
    unit_index = (
        F.array_position(
            F.lit(list(UNIT_CONVERSIONS)), F.when(amount > 0, F.lower(unit))
        ).cast("int")
        - 1
    )
    return [
        F.round(amount * F.get(F.lit(factors), unit_index), 4).alias("pack_size"),
        F.get(F.lit(base_units), unit_index).alias("pack_unit"),
    ]


def _with_brand_name(
    df: DataFrame, brand_master: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add `brand_name`: the resolved master brand, falling back to `input_brand`."""
    resolved = resolve_by_spelling(df, brand_master, aliases, ignore_list=None)
    return resolved.withColumn("brand_name", F.coalesce("master_brand", "input_brand"))


def _build_join_keys(name_col: str) -> list[Column]:
    """Build brand and name keys, ignoring case, accents, punctuation and pack sizes in the name."""
    return [
        normalize_alphanumeric("brand_name").alias("brand_key"),
        normalize_alphanumeric(F.regexp_replace(name_col, PACK_SIZE_PATTERN, "")).alias(
            "name_key"
        ),
    ]


def receipt_products(
    staged_lines: DataFrame, brand_master: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the distinct receipt products, with brand variants resolved to their master brand.

    Lines with no pack size are assigned the product's most frequent pack size.
    """
    raw_products = (
        staged_lines.filter(is_non_empty("normalized_name"))
        .groupBy(
            "normalized_brand", "normalized_name", "weight_or_volume", "unit_of_measure"
        )
        .count()
        .select(
            or_empty("normalized_brand").alias("input_brand"),
            lower_and_strip("normalized_name").alias("normalized_name"),
            *_normalise_pack_size(F.col("weight_or_volume"), F.col("unit_of_measure")),
            "count",
        )
    )
    product_keys = ["brand_name", "normalized_name"]
    pack_counts = checkpoint(
        _with_brand_name(raw_products, brand_master, aliases)
        .groupBy(*product_keys, *PACK_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )
    default_packs = first_per_group(
        pack_counts.dropna(subset=PACK_COLUMNS),
        product_keys,
        [F.desc("count"), *PACK_COLUMNS],
    )
    return (
        pack_counts.join(
            default_packs.select(*product_keys, F.struct(*PACK_COLUMNS).alias("usual")),
            product_keys,
            "left",
        )
        .groupBy(
            *product_keys,
            *[
                F.coalesce(column, f"usual.{column}").alias(column)
                for column in PACK_COLUMNS
            ],
        )
        .agg(F.sum("count").alias("line_count"))
        .select("*", *_build_join_keys("normalized_name"))
    )


def catalogue_products(
    feed_products: DataFrame, brand_master: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return catalogue entries that have a barcode and a name, with join keys and pack sizes."""
    amount = F.translate(
        F.regexp_extract("quantity", PACK_SIZE_PATTERN, 1), ",", "."
    ).try_cast("double")
    pack_cols = _normalise_pack_size(
        amount, F.regexp_extract("quantity", PACK_SIZE_PATTERN, 2)
    )
    valid_products = feed_products.filter(
        is_non_empty("barcode") & is_non_empty("product_name")
    )
    valid_products = valid_products.withColumnsRenamed(
        {"primary_brand": "input_brand", "product_name": "feed_product_name"}
    )
    return _with_brand_name(valid_products, brand_master, aliases).select(
        *_build_join_keys("feed_product_name"), *pack_cols, *CATALOGUE_COLUMNS
    )


def _fuzzy_match_names(products: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Pair each receipt `name_key` with every catalogue `listed_key` within two edits."""
    receipt_names = products.select("name_key", F.lit(False).alias("is_listed"))
    names = receipt_names.union(catalogue.select("name_key", F.lit(True))).filter(
        is_non_empty("name_key")
    )
    keyed_names = with_blocking_keys(checkpoint(names.distinct()), "name_key")
    catalogue_names = keyed_names.filter("is_listed").select(
        "spelling_key", F.col("name_key").alias("listed_key")
    )
    return (
        keyed_names.filter(~F.col("is_listed"))
        .join(prevent_broadcast(catalogue_names), "spelling_key")
        .select("name_key", "listed_key")
        .distinct()
        .transform(keep_close, "name_key", "listed_key")
    )


def link(products: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Link each product to the catalogue, adding `link_status` and a `match_score` from 0 to 1.

    The status is 'same_pack' if brand, name and pack size match, and 'other_pack' if the barcode
    may belong to another size. 'name_only' has grades but no barcode, and 'unlinked' has neither.
    """
    products, catalogue = checkpoint_all(products, catalogue)
    name_matches = checkpoint(_fuzzy_match_names(products, catalogue))
    match_order = ["edit_distance", "listed_key"]
    entries = catalogue.withColumnRenamed("name_key", "listed_key")
    entry_struct = F.struct("listed_key", *CATALOGUE_COLUMNS)

    def join_best_entry(df: DataFrame, join_keys: list[str], status: str) -> DataFrame:
        completeness_order = [*map(F.isnull, GRADE_COLUMNS), *CATALOGUE_COLUMNS]
        best_entries = first_per_group(entries, join_keys, completeness_order).select(
            *join_keys, entry_struct.alias(status)
        )
        return df.join(best_entries, join_keys, "left")

    same_brand_matches = (
        products.filter(is_non_empty("brand_key"))
        .select(*NAME_JOIN_KEYS)
        .join(name_matches, "name_key")
        .join(entries, ["brand_key", "listed_key"], "left_semi")
    )
    modes_by_name = compute_modes_and_means(
        entries, ["listed_key"], ["feed_product_name", *GRADE_COLUMNS]
    )
    name_only_matches = (
        first_per_group(name_matches, ["name_key"], match_order)
        .join(
            modes_by_name.withColumn("barcode", F.lit(None).cast("string")),
            "listed_key",
        )
        .select("name_key", entry_struct.alias("name_only"))
    )
    linked = (
        products.join(
            first_per_group(same_brand_matches, NAME_JOIN_KEYS, match_order),
            NAME_JOIN_KEYS,
            "left",
        )
        .transform(
            join_best_entry, ["brand_key", "listed_key", *PACK_COLUMNS], "same_pack"
        )
        .transform(join_best_entry, ["brand_key", "listed_key"], "other_pack")
        .join(name_only_matches, "name_key", "left")
    )

    best_match = F.coalesce(*LINK_SCORES)
    link_status = F.coalesce(
        *[F.when(F.isnotnull(status), status) for status in LINK_SCORES]
    )
    link_weight = F.coalesce(
        *[F.when(F.isnotnull(status), weight) for status, weight in LINK_SCORES.items()]
    )
    return linked.select(
        "brand_name",
        "normalized_name",
        *PACK_COLUMNS,
        "line_count",
        F.coalesce(link_status, F.lit("unlinked")).alias("link_status"),
        or_zero(
            link_weight * edit_similarity("name_key", best_match["listed_key"])
        ).alias("match_score"),
        *[best_match[column].alias(column) for column in CATALOGUE_COLUMNS],
    )
