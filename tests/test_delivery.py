"""Tests for client extracts and reports that read the output files as a client would."""

import re
from datetime import date
from pathlib import Path

import pyarrow.csv as pacsv
import pyarrow.parquet as pq

from tests.compare import LARGE_DATA_CONF, read_csv_rows, collect_rows, settings
from tests.inputs import make_line, lookup
from tillroll.delivery import extracts, jobs
from tillroll.models.panel import Panel

CSV_READ_OPTIONS = {
    "parse_options": pacsv.ParseOptions(newlines_in_values=True),
    "convert_options": pacsv.ConvertOptions(
        null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False
    ),
}
SPECIAL_CHARS_BRAND = 'Crème, "the"\nbest'
LINES = [
    make_line(normalized_brand=SPECIAL_CHARS_BRAND),
    make_line(date=None),
    make_line(store_name=None),
    make_line(category="Bakery", granular_category="Bread", date=date(2026, 2, 1)),
]


def get_delivery_folders(target):
    """Return delivery folders keyed by the sanitized client name in each folder name."""
    folders = Path(target, "deliveries").glob("client=*")
    return {
        folder.name.removeprefix("client=").split("-")[0]: folder for folder in folders
    }


def test_client_extracts_are_filtered_deduplicated_and_sorted(spark, inputs, target):
    subscriptions = [
        "all,,,",
        "all,Dairy,,",
        "narrow,Dairy|Dairy,Corner,2026-03|2026-04",
    ]
    subscriptions += ["../idle,Toys,,", ",,,"]
    source = inputs(
        raw_transactions=LINES, lookup_lines=lookup("subscriptions", *subscriptions)
    )
    delivered_df = jobs.export_category_performance(spark, source, target)
    assert collect_rows(delivered_df.groupBy("client_name").count()) == [
        ("all", 4),
        ("narrow", 1),
    ]

    def read_extract(client):
        rows = read_csv_rows(get_delivery_folders(target)[client])
        return [
            (row["year_month"], row["store_name"], row["brand_name"]) for row in rows
        ]

    assert read_extract("narrow") == [("2026-03", "Corner", SPECIAL_CHARS_BRAND)]
    assert read_extract("all") == [
        ("2026-02", "Corner", "Moo"),
        ("2026-03", "Corner", SPECIAL_CHARS_BRAND),
        ("2026-03", "", "Moo"),
        ("", "Corner", "Moo"),
    ]
    (header_only_file,) = get_delivery_folders(target)["_idle"].glob("*.csv")
    assert header_only_file.read_text() == ",".join(delivered_df.columns) + "\n"

    updated_source = inputs(
        raw_transactions=LINES, lookup_lines=lookup("subscriptions", "narrow,Toys,,")
    )
    assert jobs.export_category_performance(spark, updated_source, target).isEmpty()
    assert list(get_delivery_folders(target)) == ["narrow"]


def test_deliveries_are_sorted_across_part_files(spark, data_dir, target):
    jobs.export_category_performance(spark, str(data_dir / "sf0.1"), target)
    folders = get_delivery_folders(target).values()
    assert max(len(list(folder.glob("*.csv"))) for folder in folders) > 1
    for folder in folders:
        parts = [
            pacsv.read_csv(part, **CSV_READ_OPTIONS)
            for part in sorted(folder.glob("*.csv"))
        ]
        sort_keys = [
            [(row[name] is None, row[name]) for name in extracts.DELIVERY_ORDER]
            for part in parts
            for row in part.select(extracts.DELIVERY_ORDER).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_ad_hoc_extract_does_not_require_subscription(spark, inputs):
    mart_df = Panel.open(
        spark, inputs(raw_transactions=LINES)
    ).mart_category_performance
    selected_df = extracts.select_cells(
        mart_df, categories=["Dairy", "O'Brien"], stores=["Corner"]
    )
    assert [row.year_month for row in selected_df.collect()] == ["2026-03", None]


def test_panel_summary_is_single_file_sorted_by_month(spark, inputs, target):
    summary_df = jobs.export_panel_summary(
        spark, inputs(raw_transactions=LINES), target
    )
    assert collect_rows(summary_df, "line_no", "year_month") == [
        (1, "2026-02"),
        (2, "2026-03"),
        (3, None),
    ]

    assert jobs.export_panel_summary(spark, inputs(), target).isEmpty()
    (file,) = Path(target, "panel_summary.csv").glob("*.csv")
    assert file.read_text() == ",".join(summary_df.columns[1:]) + "\n"


def test_report_breaks_ties_by_name_and_sorts_cells_by_spend(spark, inputs, target):
    prices_by_brand = {"B": [0.1, 0.2], "A": [0.3], "C": [None], "D": [0.2]}
    lines = [
        make_line(normalized_brand=brand, item_price=price, store_name=None)
        for brand, prices in prices_by_brand.items()
        for price in prices
    ]
    summary_df = jobs.category_report_summary(
        spark, inputs(raw_transactions=lines), target
    )
    assert collect_rows(summary_df) == [
        ("Dairy", "2026-03", 0.8, 4, 0, 100.0, "A", None)
    ]
    cells = pq.read_table(f"{target}/report_cells")
    assert cells["total_spend"].to_pylist() == [0.3, 0.3, 0.2, None]


def test_report_page_lists_top_ten_brands_and_escapes_html(spark, inputs, target):
    lines = [
        make_line(normalized_brand=f"<{n}> & co", item_price=1000.0 + n)
        for n in range(12)
    ]
    html = (
        jobs.category_report_pages(spark, inputs(raw_transactions=lines), target)
        .first()
        .html
    )
    assert "<h1>Dairy, 2026-03</h1>" in html
    assert "<dd>&euro;12,066</dd>" in html
    first_row_pattern = "<tbody><tr><td>1</td><td>&lt;11&gt; &amp; co</td>.*<td>&euro;1,011.00</td></tr>"
    assert re.search(first_row_pattern, html)
    assert html.count("<tr><td>") == 11
    (html_file,) = Path(target).glob("report_proofs/Dairy-*/2026-03.html")
    assert html_file.read_text() == html


def test_report_cells_are_sorted_across_files_within_month_partition(
    spark, sample, target
):
    with settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"},
    ):
        jobs.category_report_summary(spark, sample, target)
    files_per_month = [
        sorted(month.glob("*.parquet"))
        for month in Path(target).glob("report_cells/*=*")
    ]
    assert max(map(len, files_per_month)) > 2
    for parts in files_per_month:
        cells = [
            row for part in parts for row in pq.ParquetFile(part).read().to_pylist()
        ]
        sort_keys = [(row["parent_category"], row["total_spend"]) for row in cells]
        assert sort_keys == sorted(
            sort_keys, key=lambda x: (x[0], x[1] is None, -(x[1] or 0))
        )
