"""Check each client's HTML report files and their visible text. All clients are fictional."""

from datetime import date
from hashlib import md5
from html.parser import HTMLParser
from pathlib import Path

from tests.compare import assert_matches_sql, collect_rows
from tests.inputs import make_line, lookup
from tillroll.delivery.jobs import deliver_client_reports
from tillroll.sql_definitions import get_job_sql

SPECIAL_CHARS_BRAND = '<Crème> & "Brûlée\'s" 100%s'
LINES = [
    make_line(
        normalized_brand=SPECIAL_CHARS_BRAND, item_price=1234.4, user_id="shopper-1"
    ),
    make_line(item_price=0.25, store_name="Market", user_id="shopper-2"),
    make_line(category="Bakery", store_name=None, date=date(2026, 2, 1)),
    make_line(category="Toys", normalized_brand=None),
]


def extract_visible_text(html: str) -> list[str]:
    """Return the stripped, non-empty text nodes in the HTML body."""
    text_nodes, parser = [], HTMLParser()
    parser.handle_data = text_nodes.append
    parser.feed(html.partition("<body>")[2])
    return [text.strip() for text in text_nodes if text.strip()]


def read_output_files(target: str, subdir: str = "client_reports") -> dict[str, str]:
    root = Path(target, subdir)
    file_paths = (path for path in root.glob("*/**/*") if path.is_file())
    return {
        str(path.relative_to(root)): path.read_bytes().decode() for path in file_paths
    }


def test_sample_reports_match_sql_definition_and_output_files(spark, data_dir, target):
    source = str(data_dir / "sf0.001")
    reports_df = deliver_client_reports(spark, source, target)
    contents_df = reports_df.drop("file_name", "page")
    assert_matches_sql(contents_df, source, get_job_sql("client_report_contents"))
    assert sorted(read_output_files(target).items()) == collect_rows(
        reports_df, "file_name", "page"
    )


def test_writes_one_confidential_file_per_client_report_and_rerun_removes_stale_files(
    spark, inputs, target
):
    subscriptions = [
        "Omni,,,",
        "Omni,Dairy,,",
        "../A&B,Dairy|Toys,Corner,",
        "../A/B,,,2026-02",
    ]
    subscriptions += ["Idle,Bakery,,2026-03", ",,,"]
    source = inputs(
        raw_transactions=LINES, lookup_lines=lookup("subscriptions", *subscriptions)
    )
    reports_df = deliver_client_reports(spark, source, target)
    assert collect_rows(
        reports_df, "client_name", "parent_category", "top_brands", "top_stores"
    ) == [
        ("../A&B", "Dairy", [SPECIAL_CHARS_BRAND, "Moo"], ["Corner", "Market"]),
        ("../A/B", "Bakery", ["Moo"], []),
        ("Omni", "Bakery", ["Moo"], []),
        ("Omni", "Dairy", [SPECIAL_CHARS_BRAND, "Moo"], ["Corner", "Market"]),
    ]
    assert sorted(read_output_files(target).items()) == collect_rows(
        reports_df, "file_name", "page"
    )

    html = reports_df.filter("client_name = '../A&B'").first().page
    assert extract_visible_text(html) == [
        *["Dairy, 2026-03", "Prepared for", "../A&B"],
        *["Spend on brands", "€1,235", "Brands bought", "2", "Stores visited", "2"],
        *["Mean penetration", "33.3%"],
        *["Leading brands", "Rank", "Name", "Spend"],
        *["1", SPECIAL_CHARS_BRAND, "€1,234.40", "2", "Moo", "€0.25"],
        *["Leading stores", "Rank", "Name", "Spend"],
        *["1", "Corner", "€1,234.40", "2", "Market", "€0.25"],
        *["Confidential to", "../A&B", ". Do not pass this report on."],
    ]
    for forbidden_text in (
        "Omni",
        "shopper-1",
        md5(b"shopper-1").hexdigest(),
        "http",
        "src=",
    ):
        assert forbidden_text not in html

    updated_source = inputs(
        raw_transactions=LINES, lookup_lines=lookup("subscriptions", "Omni,Bakery,,")
    )
    reports_df = deliver_client_reports(spark, updated_source, target)
    assert list(read_output_files(target)) == [reports_df.first().file_name]


def test_ad_hoc_report_needs_no_subscription_and_writes_to_separate_directory(
    spark, inputs, target
):
    source = inputs(raw_transactions=LINES)
    report_df = deliver_client_reports(
        spark, source, target, request=("New", "Dairy", "2026-03")
    )
    empty_df = deliver_client_reports(
        spark, source, target, request=("New", "Dairy", "2026-02")
    )
    assert empty_df.isEmpty()
    assert list(read_output_files(target, "requested_reports").items()) == collect_rows(
        report_df, "file_name", "page"
    )
    assert collect_rows(report_df, "client_name", "total_spend") == [("New", 1234.65)]
    assert not Path(target, "client_reports").exists()
