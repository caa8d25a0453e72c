"""Check the price index and buyer analyses against hand-computed results on synthetic rows."""

from datetime import date, datetime

from tests.compare import assert_same_rows
from tests.inputs import make_line, profile
from tillroll.analytics import jobs


def test_price_index_chains_matched_items_only_across_consecutive_months(spark, inputs):
    prices = {
        ("milk", 1): [1.0, 3.0],
        ("tea", 1): [10.0],
        ("milk", 2): [4.0, 4.0, 99.0],
        ("tea", 2): [80.0],
        ("newcomer", 2): [500.0],
        ("milk", 4): [8.0],
        ("milk", 5): [4.0, 0.0],
    }
    lines = [
        make_line(normalized_name=product, date=date(2025, month, 9), unit_price=price)
        for (product, month), unit_prices in prices.items()
        for price in unit_prices
    ]
    assert_same_rows(
        jobs.category_price_index(spark, inputs(raw_transactions=lines)),
        [
            ("Dairy", "2025-01", 2, 0, None, 100.0),
            ("Dairy", "2025-02", 3, 2, 4.0, 400.0),
            ("Dairy", "2025-04", 1, 0, None, 400.0),
            ("Dairy", "2025-05", 1, 1, 0.5, 200.0),
        ],
    )


def test_cross_shopping_computes_wallet_share_and_returns_null_for_zero_spend(
    spark, inputs
):
    retailer_groups = {
        "Corner": "North",
        "Corner XL": "North",
        "Rival": "South",
        "Outlet": "West",
    }
    purchases = [
        ("ann", "Corner", 1.0),
        ("ann", "Corner XL", 2.0),
        ("ann", "Rival", 5.0),
    ]
    purchases += [("bob", "Corner", 2.0), ("bob", "Unknown", 50.0)]
    purchases += [("cy", "Outlet", 0.1), ("cy", "Outlet", -0.1)]
    source = inputs(
        raw_transactions=[
            make_line(user_id=user_id, store_name=store, item_price=price)
            for user_id, store, price in purchases
        ],
        store_lookup=[
            {"store_name": store, "retailer_group": retailer_groups[store]}
            for store in retailer_groups
        ],
    )
    assert_same_rows(
        jobs.retailer_cross_shopping(spark, source).drop("year_month"),
        [
            ("North", "North", 2, 2, 100.0, 5.0, 50.0),
            ("North", "South", 2, 1, 50.0, 5.0, 50.0),
            ("South", "North", 1, 1, 100.0, 3.0, 37.5),
            ("South", "South", 1, 1, 100.0, 5.0, 62.5),
            ("West", "West", 1, 1, 100.0, 0.0, None),
        ],
    )


def test_brand_buyer_profile_is_indexed_against_all_category_buyers(spark, inputs):
    brand_by_user = {"ann": "Moo", "bob": "Moo", "cy": None, "di": ""}
    source = inputs(
        raw_transactions=[
            make_line(user_id=user_id, normalized_brand=brand_by_user[user_id])
            for user_id in brand_by_user
        ],
        raw_user_profiles=[
            profile("ann", gender="MALE", created_at=datetime(2025, 1, 1)),
            profile("ann", gender=" female", created_at=datetime(2025, 2, 1)),
            profile("cy", gender=" "),
        ],
    )
    gender_profile_df = jobs.brand_buyer_profile(spark, source).filter(
        "attribute = 'gender'"
    )
    assert_same_rows(
        gender_profile_df.drop("parent_category", "attribute"),
        [
            ("2026-Q1", "Moo", "FEMALE", 1, 2.0, 50.0, 25.0, 200.0),
            ("2026-Q1", "Moo", "unknown", 1, 2.0, 50.0, 75.0, 200 / 3),
        ],
    )


def test_brand_growth_is_decomposed_by_buyer_type(spark, inputs):
    same_brand = {}
    other_brand = {"normalized_brand": None}
    other_category = {"category": "Tea"}
    purchases_by_buyer_type = {
        "joined_panel": (None, same_brand),
        "left_panel": (same_brand, None),
        "retained": (same_brand, {"item_price": 6.0}),
        "entered_category": (other_category, same_brand),
        "left_category": (same_brand, other_category),
        "won": (other_brand, same_brand),
        "lost": (same_brand, other_brand),
    }
    lines = [
        make_line(user_id=buyer_type, date=day, **overrides)
        for buyer_type, purchases in purchases_by_buyer_type.items()
        for day, overrides in zip(
            [date(2025, 12, 31), date(2026, 1, 1)], purchases, strict=True
        )
        if overrides is not None
    ]
    lines += [
        make_line(user_id="left_panel", item_price=-2.0),
        make_line(date=date(2025, 4, 1)),
    ]
    growth_df = jobs.brand_growth_sources(spark, inputs(raw_transactions=lines))
    gained_types = ["joined_panel", "entered_category", "won"]
    assert_same_rows(
        growth_df.filter("parent_category = 'Dairy'").drop(
            "parent_category", "brand_name"
        ),
        [
            *[
                ("2026-Q1", buyer_type, 1, 0.0, 2.0, 25.0)
                for buyer_type in gained_types
            ],
            *[
                ("2026-Q1", buyer_type, 1, 2.0, 0.0, -25.0)
                for buyer_type in ("left_panel", "left_category")
            ],
            ("2026-Q1", "lost", 1, 2.0, 0.0, -25.0),
            ("2026-Q1", "retained", 1, 2.0, 6.0, 50.0),
        ],
    )
