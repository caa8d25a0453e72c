"""Bootstrap confidence intervals that quantify sampling error in brand shares."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import in_calendar, quarter_label
from tillroll.functions.numbers import or_zero, percent
from tillroll.functions.vectors import from_matrix, to_matrix
from tillroll.models.measures import is_branded, sum_spend
from tillroll.operators.bootstrap import compute_replicate_sums
from tillroll.storage.scratch import checkpoint

REPLICATES = 2000
MIN_BUYERS = 3
# Lower and upper quantiles of a 95% confidence interval.
CI_QUANTILES = (0.025, 0.975)
# Sentinel brand name for category total rows; real brand names are never empty.
WHOLE_MARKET = ""


def _interval_bounds(brand_spend: pa.Array, market_spend: pa.Array) -> pa.Array:
    """Return the share's confidence bounds, using only replicates with non-zero market spend."""
    market_matrix = to_matrix(market_spend)
    shares = np.divide(
        to_matrix(brand_spend),
        market_matrix,
        out=np.ones_like(market_matrix),
        where=market_matrix > 0,
    )
    last_valid_index = np.maximum(np.count_nonzero(market_matrix, axis=1) - 1, 0)
    quantile_indices = np.rint(np.outer(last_valid_index, CI_QUANTILES)).astype(int)
    bounds = np.take_along_axis(np.sort(shares, axis=1), quantile_indices, axis=1)
    return from_matrix(100 * bounds.clip(0, 1))


def share_intervals(fact: DataFrame, num_replicates: int = REPLICATES) -> DataFrame:
    """Compute quarterly brand shares with 95% bootstrap confidence intervals.

    Resamples whole panelists (a cluster bootstrap) because their purchases are not independent.
    """
    market_keys = ["year_quarter", "parent_category"]
    group_keys = [*market_keys, "brand_name"]
    brand_labels = F.array(
        F.lit(WHOLE_MARKET), F.when(is_branded(), F.col("brand_name"))
    )
    buyer_spend = checkpoint(
        fact.filter(in_calendar("date_key") & (F.col("item_price") > 0))
        .withColumn("year_quarter", quarter_label("date_key"))
        .withColumn("brand_name", F.explode(brand_labels))
        .dropna(subset="brand_name")
        .groupBy(*group_keys, "user_key")
        .agg(or_zero(sum_spend()).alias("spend"))
    )
    observed_totals = (
        buyer_spend.groupBy(*group_keys)
        .agg(F.count("*").alias("unique_buyers"), F.sum("spend").alias("spend"))
        .filter(F.col("unique_buyers") >= MIN_BUYERS)
    )
    sampling_units = buyer_spend.select(
        *group_keys,
        F.xxhash64("user_key", "year_quarter").alias("seed"),
        (F.col("spend") * 100).cast("double").alias("cents"),
    ).join(observed_totals.drop("spend"), group_keys)
    replicate_sums = compute_replicate_sums(
        sampling_units, group_keys, "unique_buyers", "seed", "cents", num_replicates
    )
    group_totals = checkpoint(observed_totals.join(replicate_sums, group_keys))

    market_totals = group_totals.filter(F.col("brand_name") == WHOLE_MARKET).select(
        *market_keys,
        F.col("spend").alias("market_spend"),
        F.col("replicates").alias("market_replicates"),
    )
    bounds = F.arrow_udf(_interval_bounds, "array<double>")(
        "replicates", "market_replicates"
    )
    return (
        group_totals.filter(is_branded())
        .join(market_totals, market_keys)
        .withColumn("ends", bounds)
        .select(
            *group_keys,
            "unique_buyers",
            percent("spend", "market_spend").alias("share_pct"),
            F.col("ends")[0].alias("lower_pct"),
            F.col("ends")[1].alias("upper_pct"),
        )
    )
