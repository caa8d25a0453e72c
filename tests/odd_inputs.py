"""Small synthetic test tables in which nearly every value is an edge case.

Columns have low cardinality, so ties, nulls, empty strings and zero sums are common.
"""

import random
from datetime import date, datetime, timedelta

from tests.inputs import (
    alias,
    make_brand,
    make_category,
    make_line,
    lookup,
    page,
    profile,
    make_receipt,
    make_response,
    make_osm_shop,
    make_text_embedding,
    user,
)

USERS = ["shared"] * 4 + ["ann", "bob", "cy", "di", "ed", "flo", "deleted"]
STORES = ["Corner", "Corner", " Corner", "CORNER", "Hyper", "Web\t", "", None]
# The last two sort differently in code point order and UTF-16 order.
BRANDS = [
    "Moo",
    "Moo",
    "Moo",
    "moo ",
    "Mooo",
    "mu",
    "Own",
    "MISC",
    " ",
    "",
    None,
    "Ｚ",
    "😀",
]
NAMES = [
    "whole milk",
    "Whole Milk",
    "whole milks",
    "crème fraîche",
    "crème fraîche",
    "",
    None,
]
CATEGORIES = [("Milk", "Dairy")] * 5 + [
    ("Milk ", "ALCOHOL"),
    ('Bread, "rye"', "Bakery"),
    ("Unlisted", ""),
    ("", "Dairy"),
    ("Coupon", "Dairy"),
    (None, "Dairy"),
    ("Milk", None),
]
PRICES = [0.1, 0.2, -0.3, 0.0, 0.8, 1.0, 1.0, 1.005, -1.0, 250.0, None]
DAYS = [date(2026, 3, 31)] * 3 + [
    date(2026, 4, 1),
    date(2026, 2, 28),
    date(2026, 1, 30),
    date(2025, 12, 31),
    date(2025, 3, 1),
    date(2024, 2, 29),
    date(2031, 1, 1),
    date(1026, 3, 1),
    None,
]
TIMESTAMPS = [
    datetime(1969, 12, 31),
    datetime(2025, 12, 31, 23, 59, 59),
    datetime(2026, 3, 1, 4),
    datetime(2026, 3, 8, 2, 30),
    None,
]
FLAGS = [True, False, None]


def _make_app_tables(choice) -> dict[str, list[dict]]:
    def make_timestamps():
        created_at = choice(TIMESTAMPS)
        delay = timedelta(hours=choice([0, 4, 5, 900]))
        return {
            "created_at": created_at,
            "updated_at": choice([created_at and created_at + delay, *TIMESTAMPS]),
        }

    receipts = [
        make_receipt(
            id=f"r{i}",
            user_id=choice(USERS),
            store_name=choice(STORES),
            store_branch=choice(["Newtown", " newtwn", "", None]),
            status=choice(
                ["COMPLETED"] * 8 + ["completed", "COMPLETED ", "Failed", None]
            ),
            source=choice(["camera", "camera ", None]),
            receipt_date=choice(DAYS),
            receipt_time=choice(["14:05:00", "14h05", "14:05", "9:05", None]),
            total_amount=choice([0.0, 0.0, 0.0, 2.2, None]),
            **make_timestamps(),
        )
        for i in range(120)
    ]
    lines = [
        make_line(
            user_id=choice(USERS),
            receipt_id=choice(["deleted", *[row["id"] for row in receipts]]),
            store_name=choice(STORES),
            normalized_name=choice(NAMES + [f"only {granular_category}"]),
            normalized_brand=choice(BRANDS),
            granular_category=granular_category,
            category=parent_category,
            item_price=choice(PRICES),
            unit_price=choice(PRICES),
            price_per_unit_measure=choice(PRICES),
            unit_of_measure=choice(["kg", " KG", "", None]),
            quantity=choice([1, 2, 0, -1, None]),
            health_score=choice([2.0, 2.5, 0.05, None]),
            is_premium=choice(FLAGS),
            is_discount=choice(FLAGS),
            is_deposit=choice([False] * 9 + FLAGS),
            date=choice(DAYS),
            **make_timestamps(),
        )
        for granular_category, parent_category in CATEGORIES * 150
    ]
    profiles = [
        profile(
            user_id,
            gender=choice(["MALE", " female", "FEMALE", "", None]),
            age_range=choice(["18-24", "18-24", "65+", None]),
            household_size=choice([1, 1, 2, None]),
            **make_timestamps(),
        )
        for user_id in USERS * 2
    ]
    return {
        "raw_transactions": lines,
        "raw_receipts": receipts,
        "raw_users": [
            user(user_id, **make_timestamps())
            for user_id in sorted({*USERS, "idle"} - {"deleted"})
        ],
        "raw_user_profiles": profiles,
    }


def _make_feed_tables(choice) -> dict[str, list[dict]]:
    def make_product():
        return {
            "code": choice(["007", None]),
            "product_name": choice(NAMES),
            "brands": choice([*BRANDS, "MOO,Own", " Moo"]),
            "categories_tags": choice([["en:milk"], ["cream", "x"], [None], [], None]),
            "nutriscore_grade": choice(["a", "b", "", None]),
            "nova_group": choice([1, "2", "", None]),
        }

    shops = [
        make_osm_shop(
            choice(range(30)),
            choice(STORES),
            lat=choice([None, *[50 + i**2 / 997] * 5]),
            lon=choice([4.0, 4.37]),
            city=choice(["Newtown", "Oldtown ", "", None]),
            province=choice(["North", "South ", " ", None]),
        )
        for i in range(40)
    ]
    pages = [
        page(choice([1, 2, 4]), [make_product() for _ in range(8)], choice([1, 2]))
        for _ in range(8)
    ]
    return {
        "product_pages": [*pages, *pages[:2], page(3, []), page(1, None)],
        "map_responses": [
            make_response(shops[:25]),
            make_response(shops[15:]),
            make_response(None),
            make_response("[]"),
        ],
    }


def _make_master_tables() -> dict[str, list[dict]]:
    aliases = [
        alias("Moo", "mu", 2.0, 1.0),
        alias("Own", "mu", 2.0, 1.0),
        alias("Gone", "moo"),
    ]
    return {
        "store_lookup": [
            {
                "store_name": "Corner",
                "retailer_group": "Corner, Ltd",
                "is_discounter": True,
            },
            {"store_name": "Hyper", "retailer_group": "", "store_type": "Large"},
        ],
        "category_hierarchy": [
            make_category("Milk"),
            make_category('Bread, "rye"', "Bakery"),
            make_category("Coupon"),
        ],
        "brand_master": [
            make_brand(" 😀 "),
            make_brand("Moo", 1.0, manufacturer="Dairy Co"),
            make_brand("MOO", 1.0, manufacturer="Dairy Co", retailer_owner="Hyper"),
            make_brand(
                "Own",
                retailer_owner="Corner, Ltd",
                is_private_label=True,
                embedding_string=None,
            ),
        ],
        "brand_aliases": [
            *aliases,
            aliases[0],
            alias(None, "mu"),
            *[alias(None, None)] * 2,
        ],
        "brand_vectors": [
            make_text_embedding("Mooo", 9.0, 1.0),
            make_text_embedding("Ｚ", 0.0, 0.0, 1.0),
        ]
        * 2
        + [
            make_text_embedding("mu", 4.0, 2.0),
            make_text_embedding("😀", -1.0),
            make_text_embedding(" "),
        ],
        "lookup_lines": [
            *lookup(
                "holidays",
                '2026-03-31,"A, b",,',
                "2026-03-31,Again,,",
                "2026-02-30,x,,",
                ",y,,",
            ),
            *lookup("brand_ignore", " misc", '""', "a,b"),
            *lookup(
                "brand_categories",
                "Moo,Milk",
                "Moo,Milk",
                "MOO,Milk",
                "Gone,",
                ",",
                "Own,Coupon",
            ),
            *lookup(
                "product_categories",
                'whole milk,"Bread, ""rye""",',
                "whole milk,Milk,ann",
                "whole milks,Coupon,ann",
                ",Milk,ann",
                ",,",
            ),
            *lookup(
                "subscriptions",
                "a,,,",
                "A,Dairy|,Corner|,",
                "A,,,2026-03",
                "b/c,Toys,,",
                ",,,",
            ),
            *lookup(
                "census",
                "MALE,18-24,1,7",
                "FEMALE,18-24,2,3",
                "FEMALE,65+,1,0",
                "MALE,65+,,",
            ),
        ],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice
    return {
        **_make_app_tables(choice),
        **_make_feed_tables(choice),
        **_make_master_tables(),
    }
