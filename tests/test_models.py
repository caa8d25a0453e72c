"""Edge-case tests for the warehouse models: nulls, ties, boundary values and duplicate keys."""

from datetime import date, datetime
from hashlib import md5

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.inputs import (
    make_brand,
    make_category,
    make_line,
    lookup,
    page,
    profile,
    make_receipt,
    make_response,
    make_osm_shop,
    user,
)
from tillroll.models import jobs
from tillroll.models.incremental import IncrementalFact
from tillroll.models.staging import LEGACY_CATEGORIES
from tillroll.sources.tables import Sources
from tillroll.storage.warehouse import Warehouse


def test_staging_keeps_product_lines_of_completed_receipts(spark, inputs):
    statuses = {
        "r1": "Completed",
        "padded": "COMPLETED ",
        "open": "PENDING",
        "blank": None,
    }
    valid_lines = [
        make_line(id="defaults", quantity=None, store_name=" Corner\t "),
        make_line(id="legacy", category="ALCOHOL"),
        make_line(id="padded legacy", category=" MEAT_FISH "),
        make_line(
            id="recased", granular_category="discount", category="", is_discount=True
        ),
    ]
    excluded_lines = [
        make_line(receipt_id=key) for key in ("padded", "open", "blank", "deleted")
    ]
    excluded_lines += [
        make_line(category=None),
        make_line(granular_category=None),
        make_line(is_deposit=True),
    ]
    excluded_lines += [
        make_line(granular_category=" Coupon "),
        make_line(category="Promos & Discounts"),
    ]
    source = inputs(
        raw_transactions=valid_lines + excluded_lines,
        raw_receipts=[
            make_receipt(id=key, status=status) for key, status in statuses.items()
        ],
    )
    staged_df = jobs.stg_transactions(spark, source)
    assert collect_rows(
        staged_df,
        "transaction_id",
        "store_name",
        "quantity",
        "parent_category",
        "is_discount",
    ) == [
        ("defaults", "Corner\t", 1, "Dairy", False),
        ("legacy", "Corner", 1, LEGACY_CATEGORIES["ALCOHOL"], False),
        ("padded legacy", "Corner", 1, "MEAT_FISH", False),
        ("recased", "Corner", 1, "", True),
    ]


def test_latest_profile_is_used_even_with_null_values(spark, inputs):
    old_ts = datetime(2025, 1, 1)
    new_ts = datetime(2025, 2, 1)
    source = inputs(
        raw_users=[user(user_id) for user_id in ("ann", "bob", "cy", "di")],
        raw_user_profiles=[
            profile("ann", gender=" female ", created_at=old_ts),
            profile("ann", gender="MALE", created_at=None),
            profile("bob", gender=None, created_at=new_ts),
            profile("bob", gender="MALE", created_at=old_ts),
            profile("cy", id="b", gender="male", created_at=new_ts),
            profile("cy", id="a", gender="FEMALE", created_at=new_ts),
            profile("deleted", gender="MALE"),
        ],
    )
    genders = collect_by_key(jobs.stg_users(spark, source), "user_id", "gender")
    assert genders == {"ann": "FEMALE", "bob": None, "cy": "MALE", "di": None}


def test_holidays_are_deduplicated_by_date_keeping_first_entry(spark, inputs):
    source = inputs(
        lookup_lines=lookup("holidays", "2024-12-30,First,,", "2024-12-30,Second,x,y")
    )
    calendar_df = jobs.dim_time(spark, source)
    assert calendar_df.count() == 2557
    holidays_df = calendar_df.filter("is_holiday")
    assert collect_rows(
        holidays_df,
        "holiday_name",
        "holiday_name_nl",
        "day_of_week",
        "week_of_year",
        "year",
    ) == [("First", None, 1, 1, 2024)]


def test_feed_case_variants_are_aggregated_without_join_fanout(spark, inputs):
    grades = [("MOO", "b"), ("moo", "a"), ("Moo", None)]
    source = inputs(
        raw_transactions=[
            make_line(normalized_brand=name) for name in ("MOO", "New", " ", None)
        ],
        brand_master=[make_brand("Moo", manufacturer="Dairy Co")],
        product_pages=[
            page(
                1,
                [{"brands": name, "nutriscore_grade": grade} for name, grade in grades],
            )
        ],
        store_lookup=[
            {"store_name": name, "retailer_group": "G"} for name in ("Corner", "Web")
        ],
        map_responses=[
            make_response(
                [
                    make_osm_shop(1, "CORNER", lat=50.0, city="B"),
                    make_osm_shop(2, "corner ", lat=52.0, city="A"),
                ]
            )
        ],
    )
    brands_df = jobs.dim_brand(spark, source)
    assert collect_rows(
        brands_df,
        "brand_name",
        "manufacturer",
        "off_product_count",
        "typical_nutriscore",
    ) == [
        ("MOO", "", 3, "a"),
        ("Moo", "Dairy Co", 3, "a"),
        ("New", "", None, None),
    ]
    stores_df = jobs.dim_store(spark, source)
    assert collect_rows(
        stores_df, "store_name", "location_count", "typical_city", "avg_latitude"
    ) == [
        ("Corner", 2, "A", 51.0),
        ("Web", None, None, None),
    ]


def test_panelist_is_active_for_exactly_sixty_days(spark, inputs):
    last_purchase_dates = {
        "edge": date(2025, 1, 1),
        "lapsed": date(2024, 12, 31),
        "undated": None,
    }
    source = inputs(
        raw_transactions=[
            make_line(user_id=user_id, date=day)
            for user_id, day in last_purchase_dates.items()
        ],
        raw_users=[user(user_id) for user_id in (*last_purchase_dates, "idle")],
    )
    users_df = jobs.dim_user(spark, source, as_of=date(2025, 3, 2))
    assert collect_rows(users_df, "user_id", "total_items", "is_active") == [
        ("edge", 1, True),
        ("idle", 0, False),
        ("lapsed", 1, False),
        ("undated", 1, False),
    ]


def test_fact_table_drops_unknown_users_and_is_partitioned_by_month(
    spark, inputs, tmp_path
):
    lines = [
        make_line(),
        make_line(date=date(2053, 1, 1)),
        make_line(user_id="deleted"),
    ]
    source = inputs(raw_transactions=lines, raw_users=[user("ann")])
    fact_df = jobs.fact_transactions(spark, source, str(tmp_path))
    assert collect_rows(fact_df, "user_key") == [(md5(b"ann").hexdigest(),)] * 2
    assert (tmp_path / "fact_transactions" / "year_month=2026-03").is_dir()

    panel_sizes_df = jobs.monthly_panel_size(spark, inputs(), built=str(tmp_path))
    assert collect_rows(panel_sizes_df) == [("2026-03", 1), (None, 1)]


def test_reference_prices_require_three_observations_in_last_ninety_days(spark, inputs):
    eligible_lines = [
        make_line(store_name=None, unit_price=1.0, date=date(2025, 12, 31)),
        make_line(
            store_name=None, unit_price=2.0, price_per_unit_measure=-1.0, quantity=9
        ),
        make_line(
            store_name=None,
            unit_price=3.0,
            price_per_unit_measure=4.0,
            date=date(2053, 1, 1),
        ),
    ]
    excluded_lines = [
        make_line(store_name=None, date=day) for day in (date(2025, 12, 30), None)
    ]
    excluded_lines += [
        make_line(store_name=None, unit_price=price) for price in (0.0, None)
    ] + [make_line(), make_line()]
    prices_df = jobs.reference_prices(
        spark, inputs(raw_transactions=eligible_lines + excluded_lines)
    )
    assert collect_rows(prices_df) == [
        ("Moo", None, "Milk", 2.0, 2.0, 1.0, 1.0, 3.0, 3, 1.5, 1.5)
    ]


def test_performance_metrics_round_half_up_and_handle_zero_spend(spark, inputs):
    lines = [
        make_line(item_price=1.0, unit_price=1.0, is_premium=True, health_score=2.0),
        make_line(
            item_price=1.01,
            unit_price=1.01,
            health_score=2.5,
            user_id="bob",
            receipt_id="r2",
        ),
        make_line(item_price=5.99, normalized_brand=None, user_id="cy"),
        *[
            make_line(item_price=price, normalized_brand="Refunded")
            for price in (0.1, 0.2, -0.3)
        ],
        make_line(item_price=None, unit_price=None, normalized_brand="Unpriced"),
        make_line(normalized_brand="Undated", date=None),
    ]
    mart_df = jobs.mart_category_performance(
        spark,
        inputs(raw_transactions=lines, category_hierarchy=[make_category("Milk")]),
    )
    metrics = [
        "penetration_pct",
        "avg_spend_per_buyer",
        "avg_unit_price",
        "category_share_pct",
    ]
    assert collect_rows(
        mart_df, "brand_name", *metrics, "premium_spend_pct", "avg_health_score"
    ) == [
        ("Moo", 66.67, 1.01, 1.01, 25.13, 49.75, 2.3),
        ("Refunded", 33.33, 0.0, 2.0, 0.0, None, None),
        ("Undated", None, 2.0, 2.0, None, 0.0, None),
        ("Unpriced", 33.33, None, None, None, None, None),
    ]


def test_shared_receipt_counts_as_one_trip_per_user(spark, inputs):
    lines = [
        make_line(),
        make_line(),
        make_line(user_id="bob"),
        make_line(user_id="bob", receipt_id="r2"),
    ]
    source = inputs(raw_transactions=lines)
    assert collect_rows(
        jobs.purchase_frequency(spark, source), "unique_buyers", "total_trips"
    ) == [(2, 3)]
    summary_df = jobs.mart_panel_summary(spark, source)
    assert collect_rows(summary_df, "active_panelists", "total_receipts") == [(2, 2)]


def test_incremental_fact_applies_updates_and_resumes_idempotently(
    spark, inputs, target
):
    def make_batch(*lines):
        return Sources(spark, inputs(raw_transactions=list(lines)))["raw_transactions"]

    def reopen_fact():
        return IncrementalFact(Warehouse(spark, target), sources)

    sources = Sources(spark, inputs(raw_transactions=[make_line()]))
    first_df = make_batch(
        make_line(id="repriced"),
        make_line(id="deposit"),
        make_line(id="sorted later", category=None),
    )
    second_df = make_batch(
        make_line(id="repriced", item_price=9.0, updated_at=datetime(2026, 3, 12)),
        make_line(id="repriced", item_price=5.0, updated_at=datetime(2026, 3, 11)),
        make_line(id="deposit", is_deposit=True),
        make_line(id="sorted later"),
        make_line(id="new"),
    )
    assert reopen_fact().last_batch() is None
    reopen_fact().apply(first_df, 1)
    for batch_no, batch_df in [
        (1, first_df),
        (2, second_df),
        (2, second_df),
        (1, first_df),
    ]:
        reopen_fact().apply(batch_df, batch_no)

    assert reopen_fact().last_batch() == 2
    assert_same_rows(
        reopen_fact()
        .read()
        .select("transaction_id", "item_price", "first_batch", "last_batch"),
        [("new", 2.0, 2, 2), ("repriced", 9.0, 1, 2), ("sorted later", 2.0, 1, 2)],
    )
