"""Tests for waiver scope and for tracing data test failures to rows and clients."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tests.compare import collect_rows
from tests.inputs import make_category, make_line, lookup
from tillroll.quality import data_tests
from tillroll.quality.jobs import client_failure_exposure
from tillroll.quality.waivers import read_waivers, get_waived_failures

HEADER = "test,max_failures,valid_until,reason"
RESULT_COLUMNS = (
    "model_name string, column_name string, test_name string, failures long"
)


def test_waiver_respects_failure_limit_and_expiry_date(spark, tmp_path):
    entries = [
        'm.c.at_both_limits,5,2026-03-31,"Known, ""harmless"""',
        "m.c.grown,4,2026-12-31,Known",
        "m.c.lapsed,9,2026-03-30,Known",
        "m.c.no_limit,,2026-12-31,Known",
        "m.c.no_end,9,,Known",
        "m.c.no_reason,9,2026-12-31, ",
        "m.c.renewed,9,2026-04-30,First",
        "m.c.renewed,9,2026-05-31,Second",
        "m.c.renewed,1,2026-06-30,Too tight",
        "m.c.passing,9,2026-12-31,Known",
    ]
    path = tmp_path / "waivers.csv"
    path.write_text("\n".join([HEADER, *entries, "m.c.unknown,9,2026-12-31,Known"]))
    test_names = {entry.split(",")[0].removeprefix("m.c.") for entry in entries} | {
        "unlisted"
    }
    failure_counts = [
        ("m", "c", name, 0 if name == "passing" else 5) for name in test_names
    ]
    results_df = spark.createDataFrame(failure_counts, RESULT_COLUMNS).selectExpr(
        "*", "failures = 0 passed"
    )
    assert collect_rows(
        get_waived_failures(
            results_df, read_waivers(spark, str(path)), date(2026, 3, 31)
        )
    ) == [
        ("m.c.at_both_limits", 5, 'Known, "harmless"'),
        ("m.c.renewed", 5, "Second"),
    ]


@pytest.mark.parametrize(
    "text", [f"{HEADER}\nm.c.t,many,2026-12-31,Known", "test,reason\nm.c.t,x"]
)
def test_malformed_waiver_file_raises(spark, tmp_path, text):
    (tmp_path / "waivers.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="waivers.csv"):
        read_waivers(spark, str(tmp_path)).collect()


def test_row_is_reported_once_per_failed_test(spark):
    rows = [(1, "a"), (2, "b"), (2, None), (None, "a"), (None, "a")]
    tables = {
        "m": spark.createDataFrame(rows, "id int, kind string"),
        "kinds": spark.createDataFrame([("a",), ("a",), (None,)], "kind string"),
    }
    tests = [
        data_tests.unique("m", "id"),
        data_tests.not_null("m", "id"),
        data_tests.relationships("m", "kind", ("kinds", "kind")),
        data_tests.not_null("kinds", "kind"),
    ]
    assert collect_rows(data_tests.get_failures_by_row("m", tests, tables.get)) == [
        *[("m.id.not_null", None, "a")] * 2,
        ("m.id.unique", 2, "b"),
        ("m.id.unique", 2, None),
        ("m.kind.relationships", 2, "b"),
    ]


def test_failing_lines_count_only_for_clients_with_matching_subscriptions(
    spark, inputs
):
    april = date(2026, 4, 1)
    lines = [
        make_line(),
        make_line(item_price=None),
        make_line(date=april, normalized_brand=None),
    ]
    lines += [
        make_line(date=april),
        make_line(date=april),
        make_line(date=april, store_name="Other"),
    ]
    source = inputs(
        raw_transactions=lines,
        category_hierarchy=[make_category("Milk")],
        lookup_lines=lookup(
            "subscriptions", "Acme,,,", "Bolt,,Other,", "Core,,,2026-01"
        ),
    )
    assert collect_rows(client_failure_exposure(spark, source)) == [
        ("Acme", "fact_transactions.date_key.no_future_dates", 2, 3, 6.0),
        ("Acme", "stg_transactions.item_price.not_null", 1, 1, 0.0),
        ("Bolt", "fact_transactions.date_key.no_future_dates", 1, 1, 2.0),
    ]
