"""Bitmap aggregates produce the same exact distinct counts as Python sets."""

import random
from collections import Counter

from tests.compare import LARGE_DATA_CONF, assert_same_rows, collect_rows, settings
from tillroll.operators import bitmaps


def test_bitmap_union_has_exact_cardinality_across_words_and_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "b", None]), n % 3, f"{rng.randrange(4000)}")
        for n in range(9000)
    ]
    purchases_df = spark.createDataFrame(rows, "brand string, month int, buyer string")
    with settings(spark, LARGE_DATA_CONF):
        buyer_ids_df = bitmaps.assign_dense_ids(purchases_df.select("buyer"), "number")
    partition_ids = {
        buyer_id >> 33 for (buyer_id,) in collect_rows(buyer_ids_df, "number")
    }
    monthly_df = bitmaps.build_bitmaps(
        purchases_df.join(buyer_ids_df, "buyer"), ["brand", "month"], "number"
    )
    assert len(partition_ids) > 1 and bitmaps.union_bitmaps(
        monthly_df, []
    ).count() <= 4000 / 64 + len(partition_ids)

    expected = Counter(
        brand for brand, _ in {(brand, buyer) for brand, _, buyer in rows}
    )
    assert_same_rows(
        bitmaps.count_bitmap_members(monthly_df, ["brand"], "buyers"),
        list(expected.items()),
    )


def test_count_distinct_per_slot_handles_skew_and_nulls(spark):
    rng = random.Random(1)
    slots = [0, 1, 63, 64, 127, 2**33, 2**33 + 63]
    rows = [
        (
            rng.choice(["a", None]),
            rng.choice(slots),
            rng.choice([0, None, rng.randrange(300)]),
        )
        for _ in range(3000)
    ]
    lines_df = spark.createDataFrame(rows, "store string, slot long, receipt int")
    expected = Counter(
        (store, slot) for store, slot, receipt in set(rows) if receipt is not None
    )
    counts_df = bitmaps.count_distinct_per_slot(
        lines_df, ["store"], "slot", "receipt", "receipts"
    )
    assert_same_rows(counts_df, [(*key, count) for key, count in expected.items()])
