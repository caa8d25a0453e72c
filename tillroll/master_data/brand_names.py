"""Extract and rank the brand texts on receipts, and identify unknown ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import lower_and_strip, is_non_empty, or_empty
from tillroll.operators.ranking import first_per_group, with_rank
from tillroll.storage.scratch import checkpoint


def brand_texts(raw_lines: DataFrame) -> DataFrame:
    """Return the unmodified brand text of each branded raw line as `input_brand`."""
    branded_lines = raw_lines.filter(is_non_empty("normalized_brand"))
    return branded_lines.select(F.col("normalized_brand").alias("input_brand"))


def count_lines_by_brand(raw_lines: DataFrame) -> DataFrame:
    """Return each distinct `input_brand` with its `line_count`."""
    return (
        brand_texts(raw_lines)
        .groupBy("input_brand")
        .agg(F.count("*").alias("line_count"))
    )


def rank_by_line_count(raw_lines: DataFrame) -> DataFrame:
    """Rank brand texts by line count. Ties get the same rank."""
    counts = (
        raw_lines.filter(is_non_empty("normalized_brand"))
        .groupBy(F.col("normalized_brand").alias("brand_name"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct("user_id").alias("unique_buyers"),
        )
    )
    return with_rank(checkpoint(counts), [], "transaction_count")


def unknown(
    texts: DataFrame, brand_master: DataFrame, ignore_list: DataFrame
) -> DataFrame:
    """Return rows whose `input_brand` has no exact master brand or normalized ignore list match."""
    input_brand = F.col("input_brand")
    return texts.join(
        brand_master.select("master_brand"),
        input_brand == F.col("master_brand"),
        "left_anti",
    ).join(
        ignore_list.select("ignored_brand"),
        lower_and_strip(input_brand) == lower_and_strip("ignored_brand"),
        "left_anti",
    )


def build_initial_lookup(
    raw_lines: DataFrame, feed_products: DataFrame, brand_master: DataFrame
) -> DataFrame:
    """List all receipt and catalogue brands with a private label flag and an empty manufacturer.

    A brand is a private label if it matches a retailer-owned master brand, ignoring case.
    """
    catalogue_brands = feed_products.select("primary_brand").filter(
        is_non_empty("primary_brand")
    )
    names = brand_texts(raw_lines).union(catalogue_brands).toDF("brand_name").distinct()
    retailer_brands = brand_master.filter(is_non_empty("retailer_owner")).withColumn(
        "lower_name", F.lower("master_brand")
    )
    private_labels = first_per_group(retailer_brands, ["lower_name"], ["master_brand"])
    return names.join(
        private_labels, F.lower("brand_name") == F.col("lower_name"), "left"
    ).select(
        "brand_name",
        F.col("lower_name").isNotNull().alias("is_private_label"),
        or_empty("retailer_owner").alias("retailer_owner"),
        F.lit("").alias("manufacturer"),
    )
