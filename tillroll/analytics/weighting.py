"""Panel weighting to match the census population distribution."""

from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero, percent
from tillroll.models import facts, staging
from tillroll.models.dimensions import UNIT_WEIGHT, user_key
from tillroll.models.measures import has_month, is_branded, sum_spend
from tillroll.storage.scratch import checkpoint

CELL_KEY = ["gender", "age_range"]
RAKING_COLUMNS = ["gender", "age_range", "household_size"]
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-9
CELLS_PER_TASK = 1_000_000


def get_panelists(
    fact: DataFrame, raw_users: DataFrame, raw_profiles: DataFrame
) -> DataFrame:
    """Return users with at least one purchase, with demographics from their latest profile."""
    return checkpoint(
        raw_users.join(
            staging.get_latest_profiles(raw_profiles), "firebase_uid", "left"
        )
        .select(user_key("id"), *RAKING_COLUMNS)
        .join(fact.select("user_key").distinct(), "user_key", "left_semi")
    )


def _population_totals(census: DataFrame, columns: list[str]) -> DataFrame:
    grouped = census.dropna(subset=columns).groupBy(*columns)
    return grouped.agg(F.sum("population").alias("population")).filter(
        F.col("population") > 0
    )


def post_stratification_weights(panelists: DataFrame, census: DataFrame) -> DataFrame:
    """Weight each panelist by their cell's population share divided by its panel share.

    A cell is a (gender, age range) pair. Panelists whose cell has no census population get weight 1.
    """
    populations = _population_totals(census, CELL_KEY)
    cells = (
        panelists.groupBy(*CELL_KEY)
        .agg(F.count("*").alias("members"))
        .join(populations, CELL_KEY)
    )
    population_share = (
        F.col("population") / populations.agg(F.sum("population")).scalar()
    )
    panel_share = F.col("members") / cells.agg(F.sum("members")).scalar()
    weights = cells.select(
        *CELL_KEY, (population_share / panel_share).alias("panel_weight")
    )
    return (
        panelists.join(weights, CELL_KEY, "left")
        .fillna(UNIT_WEIGHT, "panel_weight")
        .select("user_key", *CELL_KEY, "panel_weight")
    )


@dataclass(frozen=True)
class RakingResult:
    """Raked weights, with the iteration count (`sweeps`) and convergence flag (`settled`)."""

    weights: DataFrame
    sweeps: int
    settled: bool


def _fit_margins(cells: DataFrame) -> tuple[Column, int, bool]:
    """Run iterative proportional fitting. A cell's weight is a product of per-column factors."""
    factors = {column: {} for column in RAKING_COLUMNS}
    factor_exprs, weight = {}, F.lit(UNIT_WEIGHT)
    for iteration in range(1, MAX_ITERATIONS + 1):
        previous_weight = weight
        for column in RAKING_COLUMNS:
            by_level = cells.groupBy(column, f"{column}_population")
            margins = by_level.agg(
                F.sum("members"), F.sum(weight * F.col("members"))
            ).collect()
            if not margins:
                return weight, iteration, True
            _, populations, member_counts, _ = zip(*margins, strict=True)
            scale = sum(member_counts) / sum(populations)
            factors[column] = {
                level: factors[column].get(level, 1.0)
                * population
                * scale
                / weighted_count
                for level, population, _, weighted_count in margins
            }
            entries = map(F.lit, chain.from_iterable(factors[column].items()))
            factor_exprs[column] = F.create_map(*entries)[F.col(column)]
            weight = reduce(mul, factor_exprs.values())
        if cells.filter(
            F.abs(weight - previous_weight) > CONVERGENCE_TOLERANCE
        ).isEmpty():
            return weight, iteration, True
    return weight, MAX_ITERATIONS, False


def rake(panelists: DataFrame, census: DataFrame) -> RakingResult:
    """Adjust weights until the gender, age range and household size margins match the census.

    Panelists with the same demographics share a weight, so the iterations run on cell counts.
    The driver collects only one row per census level, regardless of the number of cells.
    Panelists with a level missing from the census are not raked and get weight 1.
    """
    cells = panelists.groupBy(*RAKING_COLUMNS).agg(F.count("*").alias("members"))
    for column in RAKING_COLUMNS:
        cells = cells.join(
            _population_totals(census, [column]).toDF(column, f"{column}_population"),
            column,
        )
    cells = checkpoint(cells)
    weight, iterations, converged = _fit_margins(
        cells.coalesce(cells.count() // CELLS_PER_TASK + 1)
    )
    weights = cells.select(*RAKING_COLUMNS, weight.alias("raked_weight"))
    weighted_panelists = panelists.join(weights, RAKING_COLUMNS, "left")
    return RakingResult(
        weighted_panelists.select(
            "user_key",
            *RAKING_COLUMNS,
            F.col("raked_weight").isNotNull().alias("is_raked"),
            F.coalesce("raked_weight", F.lit(UNIT_WEIGHT)).alias("panel_weight"),
        ),
        iterations,
        converged,
    )


def weighted_brand_performance(purchases: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute weighted penetration, spend and share per month, parent category and brand.

    Spend is summed exactly per distinct weight before the weight is applied, so a purchase and
    its refund always net to zero.
    """
    market_key = ["year_month", "parent_category"]
    weight = F.col("panel_weight")
    weights = checkpoint(weights.select("user_key", weight))
    dated_purchases = purchases.filter(has_month())
    panel_sizes = (
        dated_purchases.select("year_month", "user_key")
        .distinct()
        .join(weights, "user_key")
        .groupBy("year_month")
        .agg(F.sum(weight).alias("panel_size"))
    )
    totals_by_weight = checkpoint(
        dated_purchases.groupBy(*market_key, "brand_name", "user_key")
        .agg(or_zero(sum_spend()).alias("spend"))
        .join(weights, "user_key")
        .groupBy(*market_key, "brand_name", weight)
        .agg(F.count("*").alias("buyers"), F.sum("spend").alias("spend"))
    )
    market_totals = (
        totals_by_weight.groupBy(*market_key, weight)
        .agg(F.sum("spend").alias("spend"))
        .groupBy(*market_key)
        .agg(F.sum(weight * F.col("spend")).alias("market_spend"))
    )
    return (
        totals_by_weight.filter(is_branded())
        .groupBy(*market_key, "brand_name")
        .agg(
            F.sum("buyers").alias("unique_buyers"),
            F.sum(weight * F.col("buyers")).alias("weighted_buyers"),
            F.sum(weight * F.col("spend")).alias("weighted_spend"),
        )
        .join(market_totals, market_key)
        .transform(facts.with_panel_size, panel_sizes)
        .select(
            *market_key,
            "brand_name",
            "unique_buyers",
            "weighted_buyers",
            F.col("panel_size").alias("weighted_panel"),
            percent("weighted_buyers", "panel_size").alias("weighted_penetration_pct"),
            "weighted_spend",
            percent("weighted_spend", "market_spend").alias("weighted_share_pct"),
        )
    )
