"""Category report metrics, computed for all parent categories and months at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import as_double, exact_sum, or_zero, ratio
from tillroll.models.measures import has_month
from tillroll.operators.ranking import top_per_group
from tillroll.storage.scratch import as_table

REPORT_KEY = ["parent_category", "year_month"]
HEADLINE_METRICS = ["total_spend", "unique_brands", "unique_stores", "avg_penetration"]
TOP_N = 10


def report_cells(mart: DataFrame) -> DataFrame:
    """Filter the performance mart to rows that have a reporting month."""
    return mart.filter(has_month())


def _aggregate_entries(cells: DataFrame) -> DataFrame:
    """Aggregate brand and store totals per report, keyed by `list_kind` and `entry_name`."""
    names_by_kind = F.create_map(
        F.lit("brand"), "brand_name", F.lit("store"), "store_name"
    )
    return (
        cells.select("*", F.explode(names_by_kind).alias("list_kind", "entry_name"))
        .dropna(subset="entry_name")
        .groupBy(*REPORT_KEY, "list_kind", "entry_name")
        .agg(
            or_zero(exact_sum("total_spend")).alias("total_spend"),
            exact_sum("penetration_pct").alias("penetration_sum"),
            F.count("penetration_pct").alias("cell_count"),
        )
    )


def build_summaries(cells: DataFrame) -> DataFrame:
    """Compute headline metrics per report. Ties for top brand or store go to the first by name."""
    return _summarize_entries(_aggregate_entries(cells))


def _summarize_entries(entries: DataFrame) -> DataFrame:
    is_brand = F.col("list_kind") == "brand"

    def sum_over_brands(column: str) -> Column:
        return F.sum(F.when(is_brand, F.col(column)))

    def get_top_name(condition: Column) -> Column:
        return F.min(F.when(condition, F.struct(-F.col("total_spend"), "entry_name")))[
            "entry_name"
        ]

    avg_penetration = ratio(
        sum_over_brands("penetration_sum"), sum_over_brands("cell_count")
    )
    return entries.groupBy(*REPORT_KEY).agg(
        sum_over_brands("total_spend").cast("double").alias("total_spend"),
        F.count_if(is_brand).alias("unique_brands"),
        F.count_if(~is_brand).alias("unique_stores"),
        avg_penetration.alias("avg_penetration"),
        get_top_name(is_brand).alias("top_brand"),
        get_top_name(~is_brand).alias("top_store"),
    )


def build_rankings(cells: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top N brands and top N stores by spend for each report."""
    return _rank_entries(_aggregate_entries(cells), top_n)


def _rank_entries(entries: DataFrame, top_n: int) -> DataFrame:
    ranking_key = [*REPORT_KEY, "list_kind"]
    top_entries = top_per_group(
        entries, ranking_key, [F.desc("total_spend"), "entry_name"], top_n
    )
    return top_entries.select(
        *ranking_key, "rank_no", "entry_name", as_double("total_spend")
    )


def build_contents(cells: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Build one row per report with its `HEADLINE_METRICS` and its top `brands` and `stores`."""
    entries = as_table(_aggregate_entries(cells))
    entry_struct = F.struct("rank_no", "entry_name", "total_spend")

    def collect_ranking(kind: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("list_kind") == kind, entry_struct))
        )

    by_report = _rank_entries(entries, top_n).groupBy(*REPORT_KEY)
    rankings = by_report.agg(
        collect_ranking("brand").alias("brands"),
        collect_ranking("store").alias("stores"),
    )
    return as_table(
        _summarize_entries(entries)
        .select(*REPORT_KEY, *HEADLINE_METRICS)
        .join(rankings, REPORT_KEY)
    )
