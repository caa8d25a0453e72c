"""Jobs that write client extracts and reports under `target`.

Set `built` to the target of a completed warehouse build to read from its stored tables.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF
from tillroll.delivery import client_reports, extracts, pages, reports, restatements
from tillroll.models.marts import PERFORMANCE_INPUTS
from tillroll.models.panel import FACT, Panel
from tillroll.sources.tables import Sources
from tillroll.storage.csv_files import read_csv, write_csv
from tillroll.storage.scratch import checkpoint
from tillroll.storage.text_files import write_text_files
from tillroll.storage.warehouse import Warehouse

EXTRACTS, PATCHES = "deliveries", "patches"
IN_HOUSE_RECIPIENT = "the panel team"


def _performance_mart(spark: SparkSession, source: str, built: str | None) -> DataFrame:
    panel = Panel.open(
        spark, source, built=built, stored=[FACT, "mart_category_performance"]
    )
    return panel.share_fact(*PERFORMANCE_INPUTS).mart_category_performance


def export_category_performance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Export each client's subscribed rows of the performance mart as CSV.

    Shares and panel sizes still refer to the whole market. Returns the exported rows.
    """
    subscriptions = Sources(spark, source).lookup("subscriptions")
    mart = _performance_mart(spark, source, built)
    cells = extracts.apply_subscriptions(
        mart if built else checkpoint(mart), subscriptions
    )
    return extracts.write_client_extracts(
        cells, subscriptions, Warehouse(spark, target).path(EXTRACTS)
    )


def _previous_and_current_marts(
    spark: SparkSession, source: str, as_of: date, built: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the performance marts for uploads before the `as_of` month and for all uploads."""
    sources = Sources(spark, source)
    is_before_cutoff = F.isnull("created_at") | (
        F.to_date("created_at") < as_of.replace(day=1)
    )
    source_overrides = {
        "raw_transactions": sources["raw_transactions"].filter(is_before_cutoff)
    }
    previous_panel = Panel(sources.replacing(source_overrides)).share_fact(
        *PERFORMANCE_INPUTS
    )
    return previous_panel.mart_category_performance, _performance_mart(
        spark, source, built
    )


def client_restatements(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Summarize how uploads since the start of the month change each client's extract.

    Returns one row per client and changed month, to notify clients ahead of the next release.
    Line items with no upload timestamp are treated as uploaded before this month.
    """
    subscriptions = Sources(spark, source).lookup("subscriptions")
    previous, current = _previous_and_current_marts(spark, source, as_of, built)
    return restatements.build_mart_notices(previous, current, subscriptions)


def export_client_patches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Export a CSV patch per client with only the cells changed by this month's uploads.

    Each row has the extract's columns and is marked 'added', 'revised' or 'withdrawn'. Applying
    the patch to the start-of-month extract yields the current one. Returns the exported rows.
    """
    subscriptions = Sources(spark, source).lookup("subscriptions")
    previous, current = _previous_and_current_marts(spark, source, as_of, built)
    patches = restatements.build_mart_patches(previous, current, subscriptions)
    return extracts.write_client_extracts(
        patches, subscriptions, Warehouse(spark, target).path(PATCHES)
    )


def export_category_selection(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
    categories: Sequence[str] = (),
    stores: Sequence[str] = (),
    year_months: Sequence[str] = (),
) -> DataFrame:
    """Export the performance mart as sorted CSV, filtered by parent category, store and month.

    Intended for ad hoc requests outside any subscription. An empty list applies no filter.
    Returns the exported rows.
    """
    mart = _performance_mart(spark, source, built)
    output_dir = Warehouse(spark, target).path("category_selection.csv")
    write_csv(extracts.select_cells(mart, categories, stores, year_months), output_dir)
    return read_csv(spark, output_dir, mart.schema)


def export_panel_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Export monthly panel health metrics as one CSV sorted by month and return its rows."""
    panel = Panel.open(spark, source, built=built, stored=["mart_panel_summary"])
    output_dir = Warehouse(spark, target).path("panel_summary.csv")
    return extracts.write_panel_summary(panel.mart_panel_summary, output_dir)


def category_report_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Write the headline metrics and underlying cells for each category and month.

    Cells are clustered by report and sorted by descending spend. Returns the headline metrics.
    """
    warehouse = Warehouse(spark, target)
    cells = warehouse.replace(
        "report_cells",
        reports.report_cells(_performance_mart(spark, source, built)),
        partition_by="year_month",
        sort_by=("parent_category", F.desc("total_spend")),
    )
    return warehouse.replace(
        "report_summaries",
        reports.build_summaries(cells),
        partition_by="year_month",
        sort_by=("parent_category",),
    )


def category_report_rankings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Write the top ten brands and top ten stores by spend for each category and month."""
    panel = Panel.open(spark, source, built=built, stored=["mart_category_performance"])
    cells = reports.report_cells(panel.mart_category_performance)
    return Warehouse(spark, target).replace(
        "report_rankings",
        reports.build_rankings(cells),
        partition_by="year_month",
        sort_by=("parent_category", "list_kind", "rank_no"),
    )


def _report_contents(
    spark: SparkSession,
    source: str,
    built: str | None,
    categories: Sequence[str] = (),
    year_months: Sequence[str] = (),
) -> DataFrame:
    mart = _performance_mart(spark, source, built)
    filtered_mart = extracts.filter_by_values(
        mart, parent_category=categories, year_month=year_months
    )
    return reports.build_contents(reports.report_cells(filtered_mart))


def deliver_client_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
    request: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Write an HTML report per client for each subscribed parent category and month with data.

    Overwrites `client_reports` and returns one row per file. If `request` is given as (client,
    category, month), only that report is added to `requested_reports`. A request needs no
    subscription and leaves `client_reports` unchanged.
    """
    warehouse = Warehouse(spark, target)
    if request:
        client, category, month = request
        contents = _report_contents(spark, source, built, [category], [month])
        report = client_reports.render_reports(
            contents.withColumn("client_name", F.lit(client))
        )
        write_text_files(
            report, "file_name", "page", warehouse.path("requested_reports")
        )
        return report
    subscriptions = Sources(spark, source).lookup("subscriptions")
    contents = _report_contents(spark, source, built)
    rendered_reports = client_reports.render_reports(
        client_reports.join_subscribers(contents, subscriptions)
    )
    client_reports.overwrite_files(rendered_reports, warehouse.path("client_reports"))
    return rendered_reports


def category_report_pages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
    categories: Sequence[str] = (),
    year_months: Sequence[str] = (),
) -> DataFrame:
    """Write an internal preview of every category report, regardless of subscriptions.

    Overwrites `report_proofs`, and also stores and returns the pages as a table. Use `categories`
    and `year_months` to filter the reports; an empty list applies no filter.
    """
    warehouse = Warehouse(spark, target)
    contents = _report_contents(spark, source, built, categories, year_months)
    html = pages.page(F.lit(IN_HOUSE_RECIPIENT)).alias("html")
    stored_pages = warehouse.replace(
        "report_pages", contents.select(*reports.REPORT_KEY, html)
    )
    previews = stored_pages.select(client_reports.report_path(), "html").toDF(
        "file_name", "page"
    )
    client_reports.overwrite_files(previews, warehouse.path("report_proofs"))
    return stored_pages
