"""Build the search index of canonical brand names and their aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.vectors import unit_vector, invalid_vector_reason
from tillroll.models.dimensions import ownership_columns
from tillroll.operators.ranking import first_per_group

ENTRY_KEY = ["master_brand", "entry_kind", "entry_text"]
OWNERSHIP_COLUMNS = ["is_private_label", "retailer_owner", "manufacturer"]


def _validate_entries(brand_master: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return all names and aliases with brand ownership and any rejection reason in `problem`."""

    def to_entries(df: DataFrame, kind: str, text_column: str) -> DataFrame:
        return df.select("master_brand", F.lit(kind), text_column, "embedding").toDF(
            *ENTRY_KEY, "embedding"
        )

    ownership = brand_master.select(
        "master_brand", *ownership_columns(), F.lit(True).alias("is_known")
    )
    rejection_reason = (
        F.when(F.col("entry_text").isNull(), "no_text")
        .when(F.col("is_known").isNull(), "unknown_brand")
        .otherwise(invalid_vector_reason("embedding"))
    )
    return (
        to_entries(brand_master, "canonical", "embedding_string")
        .unionByName(to_entries(aliases, "alias", "alias_string"))
        .join(ownership, "master_brand", "left")
        .withColumn("problem", rejection_reason)
    )


def entries(brand_master: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one unit vector per valid name and alias. Duplicates keep the vector sorting first."""
    valid_entries = _validate_entries(brand_master, aliases).filter(
        F.col("problem").isNull()
    )
    return first_per_group(valid_entries, ENTRY_KEY, ["embedding"]).select(
        *ENTRY_KEY, unit_vector("embedding").alias("embedding"), *OWNERSHIP_COLUMNS
    )


def rejected_entries(brand_master: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the names and aliases that cannot be indexed, with the rejection reason."""
    return (
        _validate_entries(brand_master, aliases)
        .select(*ENTRY_KEY, "problem")
        .dropna(subset="problem")
    )
