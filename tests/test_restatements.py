"""Tests that restatements report exactly which months changed in each client's extract."""

import shutil
from collections import Counter, defaultdict
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.compare import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    collect_rows,
)
from tests.inputs import make_line, lookup
from tillroll.delivery.jobs import client_restatements
from tillroll.models.marts import PERFORMANCE_KEY
from tillroll.operators.changes import KINDS, build_patch, apply_patch, diff_rows
from tillroll.sources.schemas import TABLES

FIRST_OF_MONTH = datetime(2026, 3, 1)


def test_diff_and_patch_are_null_safe_for_keys_and_values(spark):
    unchanged = [(None, 1, None), ("blank", None, None)]
    previous = [
        *unchanged,
        ("gone", None, None),
        ("swapped", 1, None),
        ("filled", None, 2),
    ]
    current = [*unchanged, ("new", None, None), ("swapped", None, 1), ("filled", 0, 2)]
    schema = "key string, a int, b int"
    dfs = [spark.createDataFrame(rows, schema) for rows in (previous, current)]
    assert collect_by_key(diff_rows(*dfs, ["key"]), "key", "change") == {
        None: "unchanged",
        "blank": "unchanged",
        "gone": "withdrawn",
        "new": "added",
        "swapped": "revised",
        "filled": "revised",
    }
    patch_df = build_patch(diff_rows(*dfs, ["key"]))
    result_df = apply_patch(dfs[0], patch_df, ["key"])
    assert patch_df.count() == 4
    assert (
        collect_rows(result_df)
        == collect_rows(apply_patch(result_df, patch_df, ["key"]))
        == collect_rows(dfs[1])
    )


def test_late_arriving_panelist_restates_month_for_clients_of_other_stores(
    spark, inputs
):
    before_cutoff = datetime(2026, 2, 28, 23, 59, 59)
    february = date(2026, 2, 1)
    lines = [
        make_line(date=date(2026, 1, 1), created_at=None),
        make_line(date=february, created_at=before_cutoff),
        make_line(
            date=february, created_at=FIRST_OF_MONTH, user_id="bob", store_name="Other"
        ),
    ]
    subscriptions = lookup(
        "subscriptions", "Acme,,,", "Bolt,,Corner,", "Core,,,2026-01"
    )
    source = inputs(raw_transactions=lines, lookup_lines=subscriptions)
    assert collect_rows(client_restatements(spark, source)) == [
        ("Acme", "2026-02", 1, 0, 1, 0, 2.0, 4.0),
        ("Bolt", "2026-02", 0, 0, 1, 0, 2.0, 2.0),
    ]


def test_restatements_match_full_diff_of_extracts(spark, sample, tmp_path):
    for table in TABLES:
        shutil.copyfile(f"{sample}/{table}.parquet", tmp_path / f"{table}.parquet")
    created_at = pc.field("created_at")
    lines_path = tmp_path / "raw_transactions.parquet"
    is_before_cutoff = created_at.is_null() | (created_at < FIRST_OF_MONTH)
    pq.write_table(pq.read_table(lines_path).filter(is_before_cutoff), lines_path)

    def get_extract_rows(source: str) -> dict[tuple, dict]:
        rows = run_sql_definition(source, "export_category_performance")
        return {
            tuple(map(row.get, ["client_name", *PERFORMANCE_KEY])): row for row in rows
        }

    previous = get_extract_rows(str(tmp_path))
    current = get_extract_rows(sample)
    monthly_totals = defaultdict(Counter)
    for key in previous | current:
        before = previous.get(key, {})
        after = current.get(key, {})
        change_if_matched = "unchanged" if before == after else "revised"
        monthly_totals[key[:2]][
            "added" if not before else "withdrawn" if not after else change_if_matched
        ] += 1
        monthly_totals[key[:2]]["before"] += before.get("total_spend") or 0.0
        monthly_totals[key[:2]]["after"] += after.get("total_spend") or 0.0
    expected = [
        (*client_month, *[totals[name] for name in (*KINDS, "before", "after")])
        for client_month, totals in monthly_totals.items()
        if totals["added"] or totals["withdrawn"] or totals["revised"]
    ]
    assert len(expected) > 10
    assert_same_rows(client_restatements(spark, sample), expected)
