"""Tests that run jobs on small synthetic inputs and compare with hand-calculated results."""

from datetime import date, datetime, timedelta

from tests.compare import assert_same_rows, read_csv_rows, collect_rows
from tests.inputs import (
    UPLOADED_AT,
    alias,
    make_brand,
    make_category,
    make_line,
    lookup,
    page,
    profile,
    make_receipt,
)
from tillroll.analytics import jobs as analytics
from tillroll.delivery import jobs as delivery
from tillroll.master_data import jobs as master_data
from tillroll.models import jobs as models
from tillroll.quality import jobs as quality
from tillroll.streaming import jobs as streaming

MARCH = "2026-03"
STORES = [
    {"store_name": "Corner", "retailer_group": "North"},
    {"store_name": "Corner XL", "retailer_group": "North"},
    {"store_name": "Rival", "retailer_group": "South"},
]


def make_purchase(user_id, brand_name, price, **overrides):
    return make_line(
        user_id=user_id, normalized_brand=brand_name, item_price=price, **overrides
    )


def test_staged_receipts_filter_completed_status_case_insensitively(spark, inputs):
    receipts = [
        make_receipt(
            id="kept",
            status="Completed",
            store_name=" Corner\t ",
            source=" ",
            user_id="gone",
        ),
        make_receipt(id="saved", total_savings=1.5, store_name=None),
        *[make_receipt(status=status) for status in ("COMPLETED ", None, "FAILED")],
    ]
    staged_df = models.stg_receipts(spark, inputs(raw_receipts=receipts))
    assert collect_rows(
        staged_df, "receipt_id", "status", "store_name", "source", "total_savings"
    ) == [
        ("kept", "COMPLETED", "Corner\t", "", 0.0),
        ("saved", "COMPLETED", None, None, 1.5),
    ]


def test_feed_brand_attributes_use_mode_and_break_ties_by_smallest_value(spark, inputs):
    products = [
        {"brands": "Moo, Dairy Co", "nutriscore_grade": "c", "nova_group": 4},
        {
            "brands": "Moo",
            "nutriscore_grade": "b",
            "nova_group": 4,
            "categories_tags": ["en:milk"],
        },
        {"brands": " Moo", "nova_group": 1},
        {"brands": "MOO", "categories_tags": ["en:milk"]},
        {"nutriscore_grade": "a"},
    ]
    assert collect_rows(
        models.stg_feed_brands(spark, inputs(product_pages=[page(1, products)]))
    ) == [
        ("MOO", 1, None, None, "milk"),
        ("Moo", 3, "b", 4, ""),
    ]


def test_detects_orphan_categories_and_parent_mismatches(spark, inputs):
    lines = [
        make_line(granular_category=name)
        for name in ("Milk", "milk", "milk", "", None, "Bags")
    ]
    lines += [
        make_line(category="Drinks", item_price=price) for price in (0.1, 0.2, None)
    ]
    lines += [make_line(category="Toys", item_price=None)]
    hierarchy = [make_category("Milk"), make_category("Bags", "Promos & Discounts")]
    source = inputs(raw_transactions=lines, category_hierarchy=hierarchy)
    assert collect_rows(quality.orphan_categories(spark, source)) == [
        ("", 1),
        ("Bags", 1),
        ("milk", 2),
    ]
    assert collect_rows(quality.parent_category_mismatches(spark, source)) == [
        ("Milk", "Drinks", "Dairy", 3, 0.3),
        ("Milk", "Toys", "Dairy", 1, 0.0),
    ]


def test_master_data_integrity_reports_violations_of_every_rule(spark, inputs):
    source = inputs(
        brand_master=[
            make_brand("Moo", manufacturer="Dairy Co", retailer_owner=""),
            make_brand(
                "Own",
                manufacturer="Dairy Co",
                retailer_owner="North",
                embedding_string=None,
            ),
        ],
        brand_aliases=[
            alias("Moo", "m"),
            alias("Moo", "m"),
            alias("Own", "m"),
            alias(None, "x"),
        ],
        category_hierarchy=[make_category("Milk")],
        lookup_lines=lookup("brand_categories", "Moo,Milk", "Moo,Milk", "Gone,")
        + lookup("product_categories", "skyr,Milk,ann", "skyr,milk,"),
    )
    assert collect_rows(quality.master_data_integrity(spark, source)) == [
        ("alias_ambiguous", "Moo", "m", 2),
        ("alias_ambiguous", "Own", "m", 1),
        ("alias_brand_missing", None, "x", 1),
        ("alias_repeated", "Moo", "m", 2),
        ("both_owners", "Own", None, 1),
        ("bridge_brand_missing", "Gone", None, 1),
        ("bridge_category_missing", "Gone", None, 1),
        ("bridge_repeated", "Moo", "Milk", 2),
        ("embedding_string", "Own", None, 1),
        ("label_flag", "Own", None, 1),
        ("product_category_missing", "skyr", "milk", 1),
        ("product_repeated", "skyr", "Milk", 1),
        ("product_repeated", "skyr", "milk", 1),
    ]


def test_unmatched_brands_use_exact_match_and_normalized_ignore_list(spark, inputs):
    texts = [
        "Moo",
        "moo",
        "moo",
        "Moo ",
        " ",
        "",
        None,
        "\N{NO-BREAK SPACE}MISC\t",
        "mu",
    ]
    source = inputs(
        raw_transactions=[make_line(normalized_brand=text) for text in texts],
        raw_receipts=[],
        brand_master=[make_brand("Moo")],
        brand_aliases=[alias("Moo", "mu")],
        lookup_lines=lookup("brand_ignore", "Misc", "misc"),
    )
    expected = [(" ", 1), ("Moo ", 1), ("moo", 2), ("mu", 1)]
    assert collect_rows(master_data.unmatched_brands(spark, source)) == expected


def test_brand_categories_include_listed_and_purchased_pairs(spark, inputs):
    source = inputs(
        raw_transactions=[
            make_line(),
            make_line(),
            make_line(granular_category="Cream"),
            make_purchase("ann", "X", 1.0),
        ],
        brand_master=[make_brand("Moo")],
        category_hierarchy=[
            make_category("Milk"),
            make_category("Cream"),
            make_category("Ice", "Frozen"),
        ],
        lookup_lines=lookup(
            "brand_categories", "Moo,Milk", "Moo,Milk", "Moo,Ice", "Moo,Toys"
        ),
    )
    pairs_df = master_data.dim_brand_category(spark, source)
    assert collect_rows(pairs_df.drop("brand_category_key")) == [
        ("Moo", "Cream", "Dairy", "Fresh", "", "", False, False, 1),
        ("Moo", "Ice", "Frozen", "Fresh", "", "", False, True, 0),
        ("Moo", "Milk", "Dairy", "Fresh", "", "", False, True, 2),
    ]
    assert pairs_df.select("brand_category_key").dropna().distinct().count() == 3


def test_conflicts_report_top_two_categories(spark, inputs):
    categories_by_product = {
        "torn": ["Milk", "Milk", "Cream", "Butter"],
        "decided": ["A", "B"],
        "blank": ["A", ""],
    }
    source = inputs(
        raw_transactions=[
            make_line(normalized_name=name, granular_category=category)
            for name, categories in categories_by_product.items()
            for category in categories
        ],
        lookup_lines=lookup("product_categories", "decided,A,ann"),
    )
    conflicts_df = master_data.category_conflicts(spark, source)
    assert collect_rows(conflicts_df) == [("torn", "Milk", 2, "Butter", 1, 3, "r1")]


def test_canonical_performance_resolves_aliases_and_applies_category_overrides(
    spark, inputs
):
    source = inputs(
        raw_transactions=[
            make_purchase("ann", "Moo", 1.0),
            make_purchase("ann", "MU", 2.0, granular_category="Cream", quantity=3),
            make_purchase("bob", "misc", 9.0),
            make_purchase("bob", " Odd ", None),
            make_purchase("cas", "Moo", 5.0, date=None),
        ],
        brand_master=[make_brand("Moo")],
        brand_aliases=[alias("Moo", "mu")],
        category_hierarchy=[make_category("Milk")],
        lookup_lines=lookup("brand_ignore", "Misc")
        + lookup("product_categories", "whole milk,Milk,"),
    )
    assert collect_rows(analytics.canonical_category_performance(spark, source)) == [
        (MARCH, "Milk", "Corner", "Moo", 1, 50.0, 3.0, 4, 25.0),
        (MARCH, "Milk", "Corner", "Odd", 1, 50.0, None, 1, None),
    ]


def test_manufacturer_share_deduplicates_buyers_across_brands(spark, inputs):
    lines = [
        make_purchase("ann", "Moo", 1.0),
        make_purchase("ann", "Emu", 2.0),
        make_purchase("bob", None, 9.0),
    ]
    lines += [
        make_purchase("ann", "Moo", price, category="Refunded")
        for price in (0.1, 0.2, -0.3)
    ]
    brands = [make_brand(name, manufacturer="Dairy Co") for name in ("Moo", "Emu")]
    source = inputs(raw_transactions=lines, brand_master=brands)
    assert collect_rows(analytics.manufacturer_share(spark, source)) == [
        (MARCH, "Dairy", "Dairy Co", 2, 1, 50.0, 3.0, 25.0),
        (MARCH, "Refunded", "Dairy Co", 1, 1, 50.0, 0.0, None),
    ]


def test_private_label_price_comparison_excludes_unbranded_products(spark, inputs):
    lines = [
        make_purchase("ann", "Own", 1.0, unit_price=1.0),
        make_purchase("ann", "Own", 1.0, unit_price=0.0),
        make_purchase("bob", "Moo", 4.0, unit_price=4.0, store_name="Corner XL"),
        make_purchase("cas", None, 2.0, unit_price=50.0),
        make_purchase("ann", "Moo", 3.0, store_name="Rival"),
        make_purchase("ann", "Own", 3.0, store_name="Unlisted"),
    ]
    private_label = make_brand("Own", is_private_label=True)
    source = inputs(
        raw_transactions=lines, brand_master=[private_label], store_lookup=STORES
    )
    assert collect_rows(analytics.private_label_share(spark, source)) == [
        (MARCH, "Dairy", "North", 8.0, 3, 2.0, 1, 25.0, 0.25),
        (MARCH, "Dairy", "South", 3.0, 1, 0.0, 0, 0.0, None),
    ]


def test_penetration_by_retailer_deduplicates_shoppers_within_retailer_group(
    spark, inputs
):
    lines = [
        make_purchase("ann", "Moo", 1.5, store_name=store)
        for store in ("Corner", "Corner XL")
    ]
    lines += [
        make_purchase("bob", None, 9.0),
        make_purchase("bob", "Moo", 1.0, store_name="Rival"),
    ]
    lines += [make_purchase("cas", "Moo", 7.0, store_name=None)]
    source = inputs(raw_transactions=lines, store_lookup=STORES)
    assert collect_rows(analytics.brand_penetration_by_retailer(spark, source)) == [
        (MARCH, "North", "Moo", 1, 2, 50.0, 3.0, 75.0),
        (MARCH, "South", "Moo", 1, 1, 100.0, 1.0, 25.0),
    ]


def test_rolling_penetration_at_window_boundaries(spark, inputs):
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2026, 4, 1), None]
    lines = [
        make_purchase("old", "Emu", 1.0, date=day, receipt_id=str(day)) for day in days
    ]
    lines += [
        make_line(date=date(2025, 12, 31), receipt_id="r0"),
        make_line(),
        make_line(date=date(2026, 3, 31)),
    ]
    lines += [make_purchase("bob", None, 1.0, receipt_id="r2")]
    assert collect_rows(
        analytics.rolling_brand_penetration(spark, inputs(raw_transactions=lines))
    ) == [
        ("2025-01", 12, "Emu", 1, 1, 100.0, 1.0),
        *[
            (month, window_months, "Moo", 1, 1, 100.0, 1.0)
            for month in ("2025-12", "2026-01", "2026-02")
            for window_months in (3, 12)
        ],
        (MARCH, 3, "Moo", 1, 2, 50.0, 1.0),
        (MARCH, 12, "Moo", 1, 2, 50.0, 2.0),
    ]


def test_price_positioning_computes_medians_per_unit_of_measure(spark, inputs):
    prices = [
        ("Moo", "l", 1.0),
        ("Moo", "L", 2.0),
        ("Moo", "l", 4.0),
        ("Moo", "l", 9.0),
    ]
    prices += [(None, "l", 1.0), ("Emu", "l", 1.0), ("Emu", "l", 3.0)]
    prices += [
        ("Emu", "kg", 3.0),
        ("Emu", "l", 0.0),
        ("Emu", "", 3.0),
        ("Emu", "l", None),
    ]
    lines = [
        make_line(
            normalized_brand=name, unit_of_measure=unit, price_per_unit_measure=price
        )
        for name, unit, price in prices
    ]
    positioning_df = analytics.brand_price_positioning(
        spark, inputs(raw_transactions=lines)
    )
    assert collect_rows(positioning_df) == [
        (MARCH, "Milk", "l", "Moo", 4, 3.0, 2.0, 150.0)
    ]


def test_stores_tied_for_lowest_price_have_index_100(spark, inputs):
    prices = [
        ("A", 1.0),
        ("A", 3.0),
        ("B", 2.0),
        ("C", 3.0),
        ("D", 0.0),
        (None, 1.0),
        ("", 1.0),
    ]
    lines = [make_line(store_name=store, unit_price=price) for store, price in prices]
    source = inputs(
        raw_transactions=[*lines, make_line(normalized_name="sold in one store")]
    )
    assert collect_rows(analytics.cross_store_prices(spark, source)) == [
        (MARCH, "Moo", "whole milk", "A", 2, 3, 2.0, 2.0, 100.0),
        (MARCH, "Moo", "whole milk", "B", 1, 3, 2.0, 2.0, 100.0),
        (MARCH, "Moo", "whole milk", "C", 1, 3, 3.0, 2.0, 150.0),
    ]


def test_loyalty_counts_distinct_purchase_days(spark, inputs):
    lines = [
        make_purchase("ann", "Moo", 1.0),
        make_purchase("ann", "Moo", 1.0, date=date(2026, 3, 11)),
    ]
    lines += [make_purchase("ann", None, 5.0), make_purchase("bob", "Emu", None)]
    lines += [
        make_purchase("bob", "Moo", 1.0, date=day)
        for day in (date(2026, 3, 1),) * 2 + (None,)
    ]
    assert collect_rows(
        analytics.brand_loyalty(spark, inputs(raw_transactions=lines))
    ) == [
        ("Milk", "Emu", 1, 0, 0.0, 0, None, 3.0, None),
        ("Milk", "Moo", 2, 1, 50.0, 1, 5.0, 10.0, 50.0),
    ]


def test_switching_uses_top_brand_per_day_and_breaks_ties_by_name(spark, inputs):
    purchases = [(1, "Moo", 2.0), (1, "Emu", None), (2, "Moo", 1.0), (3, None, 9.0)]
    purchases += [
        (31, "Moo", 0.1),
        (31, "Moo", 0.2),
        (31, "Emu", 0.3),
        (32, "Moo", 1.0),
    ]
    lines = [
        make_purchase("ann", name, price, date=date(2026, 2, 28) + timedelta(day))
        for day, name, price in purchases
    ]
    assert collect_rows(
        analytics.brand_switching(spark, inputs(raw_transactions=lines))
    ) == [
        ("Milk", "Moo", "Emu", 1, 1, 50.0),
        ("Milk", "Moo", "Moo", 1, 1, 50.0),
    ]


def test_weighted_performance_counts_weight_once_per_buyer(spark, inputs):
    # The weights are 0.75 / 0.5 for ann, 0.25 / 0.5 for bob, and 1 for cas, who has no profile.
    lines = [make_purchase("ann", "Moo", price) for price in (1.0, 1.0, None)]
    source = inputs(
        raw_transactions=[
            *lines,
            make_purchase("bob", "Moo", 2.0),
            make_purchase("cas", None, 4.0),
        ],
        raw_user_profiles=[
            profile("ann", gender="female", age_range="25-34"),
            profile("bob", gender="MALE", age_range="25-34"),
        ],
        lookup_lines=lookup("census", "FEMALE,25-34,1,300", "MALE,25-34,1,100"),
    )
    assert_same_rows(
        analytics.weighted_brand_performance(spark, source),
        [(MARCH, "Dairy", "Moo", 2, 2.0, 3.0, 200 / 3, 4.0, 50.0)],
    )


def test_selection_export_preserves_total_market_shares_and_sort_order(
    spark, inputs, target
):
    lines = [
        make_purchase("ann", "Moo", 1.0),
        make_purchase("ann", "Emu", 2.0),
        make_line(date=date(2026, 2, 1)),
    ]
    lines += [make_purchase("bob", "Moo", 5.0, store_name=None)]
    source = inputs(raw_transactions=lines)
    filters = {"stores": ["Corner"], "year_months": [MARCH]}
    delivery.export_category_selection(spark, source, target, **filters)
    exported_rows = read_csv_rows(f"{target}/category_selection.csv")
    actual = [
        (row["brand_name"], row["penetration_pct"], row["category_share_pct"])
        for row in exported_rows
    ]
    assert actual == [("Emu", "50.0", "25.0"), ("Moo", "50.0", "12.5")]


def test_rankings_break_ties_by_name_and_keep_top_ten(spark, inputs):
    lines = [make_purchase("ann", name, 1.0) for name in "JIHGFEDCBA"] + [
        make_purchase("ann", None, 99.0)
    ]
    lines += [
        make_purchase("ann", "Z", 5.0, store_name=None),
        make_purchase("ann", "A", None, store_name=""),
    ]
    rankings_df = delivery.category_report_rankings(
        spark, inputs(raw_transactions=lines)
    )
    assert collect_rows(rankings_df) == [
        ("Dairy", MARCH, "brand", 1, "Z", 5.0),
        *[
            ("Dairy", MARCH, "brand", rank, name, 1.0)
            for rank, name in enumerate("ABCDEFGHI", start=2)
        ],
        ("Dairy", MARCH, "store", 1, "Corner", 10.0),
        ("Dairy", MARCH, "store", 2, "", 0.0),
    ]


def test_upload_freshness_at_and_just_past_thresholds(spark, inputs):
    deadline = UPLOADED_AT + timedelta(hours=4)
    microsecond = timedelta(microseconds=1)
    uploads = [
        make_receipt(source="app", receipt_date=date(2026, 3, 3), updated_at=deadline),
        make_receipt(source=" app", status="failed", receipt_date=date(2026, 3, 2)),
        make_receipt(source="app", status="FAILED ", updated_at=deadline + microsecond),
        make_receipt(status=None, created_at=datetime(2026, 3, 11) - microsecond),
        make_receipt(created_at=None),
    ]
    assert collect_rows(
        streaming.stream_upload_freshness(spark, inputs(raw_receipts=uploads))
    ) == [
        (date(2026, 3, 10), "app", 3, 1, 1, 1, 1),
        (date(2026, 3, 10), None, 1, 0, 0, 0, 0),
    ]
