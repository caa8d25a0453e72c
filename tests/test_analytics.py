"""Market-research jobs: boundary cases on handwritten rows, and estimates versus exact results."""

import math
from collections import Counter, defaultdict
from datetime import date
from hashlib import md5
from statistics import mean

import numpy as np
import pandas as pd
import pytest

from tests.compare import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    collect_rows,
)
from tests.inputs import (
    make_category,
    make_line,
    lookup,
    profile,
    make_receipt,
    make_response,
    make_osm_shop,
)
from tillroll.analytics import jobs, weighting


@pytest.fixture(scope="module")
def purchases(sample) -> pd.DataFrame:
    return pd.DataFrame(run_sql_definition(sample, "purchases"))


def quarter_of(year_month: str) -> str:
    return f"{year_month[:4]}-Q{(int(year_month[5:]) + 2) // 3}"


def test_prior_period_share_is_null_for_missing_month(spark, inputs):
    lines = [
        make_line(date=day)
        for day in (date(2025, 3, 1), date(2025, 12, 31), date(2026, 1, 1))
    ]
    lines += [
        make_line(),
        make_line(normalized_brand="Rival"),
        make_line(normalized_brand="", item_price=4.0),
    ]
    lines += [make_line(normalized_brand="Unpriced", item_price=None)]
    trend_df = jobs.brand_share_trend(spark, inputs(raw_transactions=lines))
    assert collect_rows(trend_df.drop("parent_category", "total_spend")) == [
        ("2025-03", "Moo", 100.0, 1, None, None),
        ("2025-12", "Moo", 100.0, 1, None, None),
        ("2026-01", "Moo", 100.0, 1, 100.0, None),
        ("2026-03", "Moo", 25.0, 1, None, 100.0),
        ("2026-03", "Rival", 25.0, 1, None, None),
        ("2026-03", "Unpriced", None, None, None, None),
    ]


def test_rollup_separates_null_keys_from_subtotals_and_counts_distinct_buyers(
    spark, inputs
):
    source = inputs(
        raw_transactions=[
            make_line(),
            make_line(granular_category="Unlisted", receipt_id="r2"),
        ],
        category_hierarchy=[make_category("Milk")],
    )
    rollup_df = jobs.category_rollup(spark, source)
    assert rollup_df.count() == 14
    top_levels_df = rollup_df.where(
        "store_level = 'all' AND category_level IN ('total', 'group')"
    )
    assert collect_rows(
        top_levels_df, "category_level", "group_name", "unique_buyers", "total_trips"
    ) == [
        ("group", "Fresh", 1, 1),
        ("group", None, 1, 1),
        ("total", None, 1, 2),
    ]


def test_regional_share_uses_receipt_location_and_keeps_unmatched_lines(spark, inputs):
    source = inputs(
        raw_transactions=[
            make_line(),
            make_line(store_name="Misread", item_price=6.0),
            make_line(receipt_id="r2"),
        ],
        raw_receipts=[
            make_receipt(id="r1", store_branch="Newtwn"),
            make_receipt(id="r2", store_name=None),
        ],
        map_responses=[
            make_response(
                [
                    make_osm_shop(osm_id, city="Newtown", province=" North ")
                    for osm_id in (1, 2)
                ]
            )
        ],
        store_lookup=[{"store_name": "Corner", "retailer_group": "Corner Group"}],
    )
    assert collect_rows(
        jobs.regional_retailer_share(spark, source).drop("year_month")
    ) == [
        ("North", "Corner Group", 1, 1, 2.0, 25.0),
        ("North", "Unknown", 1, 1, 6.0, 75.0),
        ("Unknown", "Corner Group", 1, 1, 2.0, 100.0),
    ]


def test_exactly_eighty_percent_of_interpolated_median_is_a_promotion(spark, inputs):
    prices = [0.56, 0.57, 0.69, 0.71, 0.8, 0.9]
    source = inputs(
        raw_transactions=[
            make_line(unit_price=price, store_name=None) for price in prices
        ]
    )
    promos_df = jobs.promo_detection(spark, source)
    mart_df = jobs.mart_promo_intelligence(spark, source)
    assert collect_rows(promos_df, "unit_price", "reference_price") == [(0.56, 0.7)]
    assert collect_rows(mart_df, "judged_lines", "promo_lines") == [(6, 1)]


def test_rolling_reference_price_lookback_is_exactly_ninety_days(spark, inputs):
    dates_by_brand = {
        "inside": date(2025, 1, 30),
        "outside": date(2025, 1, 29),
        "undated": None,
    }
    lines = [
        make_line(normalized_brand=brand, date=day)
        for brand, day in dates_by_brand.items()
        for _ in range(3)
    ]
    history_df = jobs.rolling_reference_prices(spark, inputs(raw_transactions=lines))
    assert history_df.count() == 7
    assert collect_rows(
        history_df.where("as_of_date > '2025-04-01'"), "as_of_date", "brand_name"
    ) == [(date(2025, 4, 30), "inside")]


def test_retention_includes_inactive_months_and_reactivations(spark, inputs):
    days = [date(2015, 1, 1), date(2025, 12, 1), date(2026, 2, 1), date(2026, 4, 1)]
    retention_df = jobs.panel_retention(
        spark, inputs(raw_transactions=[make_line(date=day) for day in days])
    )
    assert collect_by_key(retention_df, "months_since", "active_panelists") == {
        0: 1,
        1: 0,
        2: 1,
        3: 0,
    }


def test_cell_weights_match_census_proportions(spark, inputs):
    genders = {
        "a": "MALE",
        "b": "MALE",
        "c": "FEMALE",
        "d": "FEMALE",
        "e": "FEMALE",
        "f": "OTHER",
    }
    source = inputs(
        raw_transactions=[
            make_line(user_id=user_id) for user_id in [*genders, "no profile"]
        ],
        raw_user_profiles=[
            profile(user_id, gender=gender, age_range="25-34")
            for user_id, gender in genders.items()
        ],
        lookup_lines=lookup(
            "census",
            "MALE,25-34,1,9",
            "MALE,25-34,1,9",
            "FEMALE,25-34,,82",
            ",25-34,1,500",
        ),
    )
    weights = collect_by_key(
        jobs.panel_weights(spark, source), "user_key", "panel_weight"
    )
    expected = {"a": 0.45, "c": 0.82 / 0.6, "f": 1.0, "no profile": 1.0}
    for user_id, weight in expected.items():
        assert weights[md5(user_id.encode()).hexdigest()] == pytest.approx(weight)


def test_raked_weights_reproduce_every_census_margin(spark, sample):
    weights = jobs.raked_panel_weights(spark, sample).toPandas()
    assert set(weights[~weights.is_raked].panel_weight) == {1.0}
    raked = weights[weights.is_raked].astype({"household_size": int})
    census_rows = [
        row
        for row in run_sql_definition(sample, "load_lookup_files")
        if row["file_name"] == "census.csv"
    ]
    for position, column in enumerate(weighting.RAKING_COLUMNS, start=1):
        population = Counter()
        for row in filter(lambda row: row["field_4"], census_rows):
            population[row[f"field_{position}"]] += int(row["field_4"])
        expected = {
            level: len(raked) * size / population.total()
            for level, size in population.items()
        }
        actual = raked.groupby(raked[column].astype(str)).panel_weight.sum()
        assert actual.to_dict() == pytest.approx(expected)


def test_raking_satisfies_later_margin_when_margins_conflict(spark):
    demographics_schema = "gender string, age_range string, household_size int"
    panelists_df = spark.createDataFrame(
        [("F", "young", 1, "a"), ("M", "old", 1, "b")],
        f"{demographics_schema}, user_key string",
    )
    census_df = spark.createDataFrame(
        [("F", "old", 1, 9), ("M", "young", 1, 1)],
        f"{demographics_schema}, population bigint",
    )
    result = weighting.rake(panelists_df, census_df)
    assert collect_by_key(result.weights, "user_key", "panel_weight") == pytest.approx(
        {"a": 0.2, "b": 1.8}
    )
    assert (result.sweeps, result.settled) == (2, True)


def test_approx_buyer_reach_is_close_to_exact_counts(spark, sample, purchases):
    buyers, line_counts = defaultdict(set), Counter()
    for row in purchases.dropna(subset="year_month").itertuples():
        for period in (row.year_month, quarter_of(row.year_month), "all"):
            buyers[period].add(row.user_key)
            if row.brand_name:
                buyers[period, row.brand_name].add(row.user_key)
                line_counts[period, row.brand_name] += 1

    estimates = jobs.approx_buyer_reach(spark, sample).collect()
    assert {
        (row.period_name, row.brand_name): row.line_count for row in estimates
    } == line_counts
    for row in estimates:
        assert row.approx_buyers == pytest.approx(
            len(buyers[row.period_name, row.brand_name]), rel=0.03
        )
        assert row.approx_panel_size == pytest.approx(
            len(buyers[row.period_name]), rel=0.03
        )


def test_approx_quantiles_are_within_one_percent_rank_error(spark, inputs):
    prices = np.random.default_rng(2).permutation(20_000) + 1.0
    source = inputs(raw_transactions=[make_line(unit_price=price) for price in prices])
    estimate = jobs.approx_reference_prices(spark, source).first()
    assert estimate[3:] == pytest.approx((20_000, 2_000, 10_000, 18_000), abs=200)


def test_frequent_category_sets_match_exhaustive_search(spark, sample, purchases):
    categorized = purchases[purchases.granular_category != ""]
    baskets_by_category = (
        categorized.groupby("granular_category").receipt_id.agg(set).to_dict()
    )
    total_baskets = categorized.receipt_id.nunique()

    def find_frequent_itemsets(itemset, baskets):
        for category in baskets_by_category:
            shared_baskets = (
                baskets & baskets_by_category[category]
                if not itemset or category > itemset[-1]
                else ()
            )
            if len(shared_baskets) >= max(10, total_baskets / 100):
                yield [*itemset, category], len(shared_baskets)
                yield from find_frequent_itemsets([*itemset, category], shared_baskets)

    def make_expected_row(itemset, count):
        expected_support = math.prod(
            len(baskets_by_category[category]) / total_baskets for category in itemset
        )
        support = count / total_baskets
        return (
            "|".join(itemset),
            len(itemset),
            count,
            100 * support,
            support / expected_support,
        )

    expected = [
        make_expected_row(*entry)
        for entry in find_frequent_itemsets([], set(categorized.receipt_id))
        if len(entry[0]) > 1
    ]
    assert_same_rows(jobs.frequent_category_sets(spark, sample), expected)


def test_share_intervals_match_panelist_level_bootstrap(spark, sample, purchases):
    priced_lines = purchases[purchases.item_price > 0].dropna(subset="year_month")
    rng, expected = np.random.default_rng(6), {}
    for quarter, lines in priced_lines.groupby(priced_lines.year_month.map(quarter_of)):
        users = lines.user_key.unique()
        draws = rng.multinomial(
            len(users), np.full(len(users), 1 / len(users)), size=10_000
        )

        def resample_spend(subset, draws=draws.astype(float), users=users):
            spend = subset.groupby("user_key").item_price.sum()
            return draws @ spend.reindex(users, fill_value=0).to_numpy()

        for category, category_lines in lines.groupby("parent_category"):
            totals = resample_spend(category_lines)
            for brand, brand_lines in category_lines[
                category_lines.brand_name != ""
            ].groupby("brand_name"):
                if brand_lines.user_key.nunique() >= 3:
                    bootstrap_shares = (
                        100
                        * resample_spend(brand_lines)[totals > 0]
                        / totals[totals > 0]
                    )
                    share = (
                        100
                        * brand_lines.item_price.sum()
                        / category_lines.item_price.sum()
                    )
                    expected[quarter, category, brand] = share, *np.percentile(
                        bootstrap_shares, [2.5, 97.5]
                    )

    intervals = collect_rows(jobs.brand_share_intervals(spark, sample))
    assert intervals == collect_rows(jobs.brand_share_intervals(spark, sample))
    assert [row[:3] for row in intervals] == sorted(expected)
    actual_values = np.array([row[4:] for row in intervals])
    expected_values = np.array([expected[row[:3]] for row in intervals])
    assert actual_values[:, 0] == pytest.approx(expected_values[:, 0])
    errors = np.abs(actual_values - expected_values).max(axis=1) / (
        expected_values[:, 2] - expected_values[:, 1] + 1e-9
    )
    assert mean((errors <= 0.25).tolist()) >= 0.97
