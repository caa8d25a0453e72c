"""Render category reports as self-contained HTML pages formatted for A4 printing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.numbers import percent

# These are Java format strings, so a literal percent sign is escaped as %%.
PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<meta name="viewport" content="width=device-width, initial-scale=1">
<title>%2$s, %3$s</title>
<style>
@page { size: A4; margin: 18mm }
body { font: 10pt sans-serif; max-width: 174mm; margin: auto }
h1, strong, td { white-space: pre-wrap; overflow-wrap: break-word }
dl { display: grid; grid-template-columns: max-content auto; gap: 1mm 8mm }
dd { margin: 0; font-weight: bold }
table { width: 100%%; border-collapse: collapse; break-inside: avoid }
td, th { padding: 1mm 2mm; border-bottom: thin solid silver; text-align: left }
td:last-child, th:last-child { text-align: right }
.bar { width: 30%% }
.bar div { border-top: 2.5mm solid steelblue }
footer { margin-top: 10mm; color: dimgray }
</style>
</head>
<body>
<h1>%2$s, %3$s</h1>
<p>Prepared for <strong>%1$s</strong></p>
<dl>
<dt>Spend on brands</dt><dd>&euro;%4$,.0f</dd>
<dt>Brands bought</dt><dd>%5$d</dd>
<dt>Stores visited</dt><dd>%6$d</dd>
<dt>Mean penetration</dt><dd>%7$.1f%%</dd>
</dl>
<h2>Leading brands</h2>
%8$s
<h2>Leading stores</h2>
%9$s
<footer>Confidential to <strong>%1$s</strong>. Do not pass this report on.</footer>
</body>
</html>
"""
TABLE_TEMPLATE = """<table>
<thead><tr><th>Rank</th><th colspan="2">Name</th><th>Spend</th></tr></thead>
<tbody>%s</tbody>
</table>"""
TABLE_ROW_TEMPLATE = (
    '<tr><td>%d</td><td>%s</td><td class="bar"><div style="width: %.0f%%"></div></td>'
    "<td>&euro;%,.2f</td></tr>"
)
EMPTY_TABLE_HTML = "<p>None is named on the receipts.</p>"
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def _escape_html(text: ColumnOrName) -> Column:
    text = as_column(text)
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _render_ranking(ranking_column: str) -> Column:
    def render_row(entry: Column) -> Column:
        spend = entry["total_spend"]
        name = _escape_html(entry["entry_name"])
        bar_width = F.when(
            spend > 0, percent(spend, F.get(ranking_column, 0)["total_spend"])
        ).otherwise(0.0)
        return F.format_string(
            TABLE_ROW_TEMPLATE, entry["rank_no"], name, bar_width, spend
        )

    table = F.format_string(
        TABLE_TEMPLATE, F.array_join(F.transform(ranking_column, render_row), "\n")
    )
    return F.when(F.size(ranking_column) > 0, table).otherwise(EMPTY_TABLE_HTML)


def page(recipient: ColumnOrName) -> Column:
    """Render a row of `reports.build_contents` as HTML, marked confidential to `recipient`."""
    return F.format_string(
        PAGE_TEMPLATE,
        _escape_html(recipient),
        _escape_html("parent_category"),
        "year_month",
        "total_spend",
        "unique_brands",
        "unique_stores",
        "avg_penetration",
        _render_ranking("brands"),
        _render_ranking("stores"),
    )
