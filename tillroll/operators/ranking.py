"""Top-N and ranking per group, without sorting a whole group in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName
from tillroll.functions.numbers import or_zero
from tillroll.operators.joins import join_null_safe

# Values below about -3,000 share the lowest band in `with_rank`.
LOWEST_BAND = -9


def top_per_group(
    rows: DataFrame, keys: list[str], order: list[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows of each group by `order`, with a 1-based `rank_no`.

    Spark applies the limit in every task before the shuffle, so a skewed group stays small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", row_number).filter(F.col("rank_no") <= count)


def first_per_group(
    rows: DataFrame, keys: list[str], order: list[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group by `order`."""
    return top_per_group(rows, keys, order, 1).drop("rank_no")


def with_rank(rows: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Add `rank_no`, the SQL RANK within each group by `value_col` descending; null for null values.

    Only distinct values are sorted, partitioned into bands by order of magnitude. A value's rank
    is its rank within its band plus the row count of all higher bands. `rows` is read three
    times, so checkpoint it if it is expensive to compute.
    """
    magnitude = F.signum(value_col) * F.ceil(F.log1p(F.abs(value_col)))
    band = F.greatest(magnitude.cast("int"), F.lit(LOWEST_BAND)).alias("_band")
    non_null_df = rows.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, band
    )
    value_counts = non_null_df.groupBy(*keys, "_band", value_col).agg(
        F.count("*").alias("_rows")
    )

    band_offsets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .filter(F.col("_band") > LOWEST_BAND)
        .withColumn(
            "_band", F.explode(F.sequence(F.lit(LOWEST_BAND), F.col("_band") - 1))
        )
        .groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_above"))
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(F.desc(value_col))
    value_offsets = value_counts.withColumn(
        "_ahead", F.sum("_rows").over(band_window) - F.col("_rows")
    )
    ranks = join_null_safe(
        value_offsets, band_offsets, [*keys, "_band"], "left"
    ).select(
        *keys, value_col, (1 + F.col("_ahead") + or_zero("_above")).alias("rank_no")
    )
    return join_null_safe(rows, ranks, [*keys, value_col], "left")
