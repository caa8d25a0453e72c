"""Match category reports to subscribers, render them and write the HTML files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.delivery import pages, reports
from tillroll.delivery.extracts import folder_name, apply_subscriptions
from tillroll.operators.joins import spread
from tillroll.storage import files
from tillroll.storage.scratch import as_table
from tillroll.storage.text_files import write_text_files


def report_path() -> Column:
    """Return a report's path relative to its recipient's folder."""
    return F.concat(
        folder_name("parent_category"), F.lit("/"), "year_month", F.lit(".html")
    )


def join_subscribers(contents: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per report and `client_name` subscribed to its category and month.

    Reports cover the whole market, so subscription store filters are ignored.
    """
    null_string = F.lit(None).cast("string")
    all_store_subscriptions = subscriptions.withColumn("stores", null_string)
    return apply_subscriptions(
        contents.withColumn("store_name", null_string), all_store_subscriptions
    ).drop("store_name")


def render_reports(client_contents: DataFrame) -> DataFrame:
    """Render and materialize each client report with its `file_name`, metrics and HTML `page`."""
    # Partition by client and report key to avoid skew from clients subscribed to every report.
    return as_table(
        spread(client_contents, "client_name", *reports.REPORT_KEY).select(
            "client_name",
            *reports.REPORT_KEY,
            F.concat_ws("/", folder_name("client_name"), report_path()).alias(
                "file_name"
            ),
            *reports.HEADLINE_METRICS,
            F.col("brands.entry_name").alias("top_brands"),
            F.col("stores.entry_name").alias("top_stores"),
            pages.page("client_name").alias("page"),
        )
    )


def overwrite_files(rendered_pages: DataFrame, output_dir: str) -> None:
    """Write each `page` to its `file_name`, replacing the entire contents of `output_dir`."""
    spark = rendered_pages.sparkSession
    with files.replacing(spark, output_dir) as path:
        write_text_files(rendered_pages, "file_name", "page", path)
        files.mark_complete(spark, path)
