"""Parse the landed JSON pages of the product catalogue feed into one row per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import json
from tillroll.functions.numbers import or_zero
from tillroll.functions.text import or_empty, strip
from tillroll.sources.landed_json import get_file_columns
from tillroll.storage.scratch import checkpoint

PRODUCT_SCHEMA = """
    struct<
        code: string,
        product_name: string,
        brands: string,
        categories_tags: array<string>,
        stores: string,
        quantity: string,
        nutriscore_grade: string,
        nova_group: variant,
        ecoscore_grade: string
    >
"""


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Deduplicate pages, parse them into `is_readable` and `products`, and checkpoint for reuse."""
    dedup_keys = ["crawl_id", "page_no", "body"]
    deduped_df = pages_df.select(
        *dedup_keys, *get_file_columns(pages_df)
    ).dropDuplicates(dedup_keys)
    return checkpoint(
        deduped_df.select(
            "crawl_id",
            "page_no",
            *get_file_columns(pages_df),
            json.is_single_object("body").alias("is_readable"),
            json.parse_array_field("body", "products", PRODUCT_SCHEMA).alias(
                "products"
            ),
        )
    )


def find_unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages whose body is missing, truncated or not valid JSON."""
    return parsed_df.filter(~F.col("is_readable")).select(
        "crawl_id", "page_no", *get_file_columns(parsed_df)
    )


def products(parsed_df: DataFrame) -> DataFrame:
    """Return one row per listed product, ending each crawl at its first readable empty page."""
    readable_df = parsed_df.filter("is_readable")
    end_pages_df = (
        readable_df.filter(or_zero(F.array_size("products")) == 0)
        .groupBy("crawl_id")
        .agg(F.min("page_no").alias("end_page"))
    )
    products_df = (
        readable_df.join(end_pages_df, "crawl_id", "left")
        .filter(F.col("end_page").isNull() | (F.col("page_no") < F.col("end_page")))
        .select(F.inline("products"))
    )
    first_category = or_empty(F.get("categories_tags", 0))
    return products_df.select(
        F.col("code").alias("barcode"),
        "product_name",
        F.col("brands").alias("brands_raw"),
        strip(F.substring_index(or_empty("brands"), ",", 1)).alias("primary_brand"),
        F.replace(first_category, F.lit("en:"), F.lit("")).alias("off_category"),
        "stores",
        "quantity",
        F.col("nutriscore_grade").alias("nutriscore"),
        json.variant_to_int(F.col("nova_group")).alias("nova_group"),
        F.col("ecoscore_grade").alias("ecoscore"),
    )
