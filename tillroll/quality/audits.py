"""Receipt audits for excluded, misread, duplicate and late-arriving data."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import CALENDAR_END, CALENDAR_START
from tillroll.functions.dates import interval, month_label
from tillroll.functions.numbers import to_decimal, null_to_false, or_zero, percent
from tillroll.functions.text import is_non_empty
from tillroll.models import staging
from tillroll.models.measures import sum_spend, sum_spend_if
from tillroll.operators import sieve

KEPT = "kept"
# Maximum rounding difference allowed between a printed total and the sum of its line items.
ROUNDING_TOLERANCE = Decimal("0.01")
# Time between the end of a month and the publication of its figures.
PUBLICATION_DELAY = timedelta(hours=4)


def find_orphan_categories(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Return fact table categories missing from the hierarchy, with the affected row counts."""
    counts = fact.groupBy("granular_category").agg(
        F.count("*").alias("orphan_transactions")
    )
    return counts.join(dim_category, "granular_category", "left_anti")


def find_parent_mismatches(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Summarize line items whose parent category differs from the one in the hierarchy.

    The marts group by the line item's parent, so these rows are reported under the wrong category.
    """
    expected = dim_category.select(
        "granular_category", F.col("parent_category").alias("expected")
    )
    return (
        fact.groupBy("granular_category", "parent_category")
        .agg(
            F.count("*").alias("line_count"),
            or_zero(sum_spend()).cast("double").alias("total_spend"),
        )
        .join(expected, "granular_category")
        .filter(F.col("parent_category") != F.col("expected"))
        .select(
            "granular_category",
            F.col("parent_category").alias("extracted_parent"),
            F.col("expected").alias("expected_parent"),
            "line_count",
            "total_spend",
        )
    )


def find_invalid_dates(fact: DataFrame, as_of: date) -> DataFrame:
    """Return fact rows with an invalid purchase date, with the reason in `problem`."""
    date_key = F.col("date_key")
    problem = (
        F.when(date_key.isNull(), "missing")
        .when(date_key < CALENDAR_START, "before_calendar")
        .when(date_key > CALENDAR_END, "after_calendar")
        .otherwise("future")
    )
    is_invalid = (
        date_key.isNull()
        | (date_key < CALENDAR_START)
        | (date_key > min(as_of, CALENDAR_END))
    )
    return fact.filter(is_invalid).select(
        "transaction_id", date_key, "store_name", problem.alias("problem")
    )


def classify_line_outcomes(
    raw_lines: DataFrame, raw_receipts: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Add an `outcome` to each cleaned line item: kept, or the first exclusion rule it matches."""
    receipts = raw_receipts.select(
        F.col("id").alias("receipt_id"),
        null_to_false(staging.has_status("COMPLETED")).alias("completed"),
    )
    users = raw_users.select(
        F.col("id").alias("user_id"), F.lit(True).alias("known_user")
    )
    outcome = (
        F.when(F.isnull("completed"), "no_receipt")
        .when(~F.col("completed"), "not_completed")
        .when(F.col("is_deposit"), "deposit")
        .when(
            F.isnull("parent_category") | F.isnull("granular_category"), "no_category"
        )
        .when(~staging.is_product_category(), "excluded_category")
        .when(F.isnull("known_user"), "unknown_user")
        .otherwise(KEPT)
    )
    lines = staging.clean_line_items(raw_lines)
    joined = sieve.join_with_defaults(
        lines, receipts, "receipt_id", "left", completed=F.lit(True)
    )
    joined = sieve.join_with_defaults(
        joined, users, "user_id", "left", known_user=F.lit(True)
    )
    return joined.select(*lines.columns, outcome.alias("outcome"))


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate line count and spend by upload month and outcome, covering all raw line items."""
    return outcomes.groupBy(
        month_label("created_at").alias("upload_month"), "outcome"
    ).agg(
        F.count("*").alias("line_count"),
        or_zero(sum_spend()).cast("double").alias("total_spend"),
    )


def reconcile_totals(staged_receipts: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Reconcile each receipt's printed total with its line items, including rebates and deposits."""
    line_totals = raw_lines.groupBy("receipt_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.isnull("item_price")).alias("unpriced"),
        sum_spend().alias("spend"),
    )
    difference = to_decimal("total_amount") - or_zero("spend")
    outcome = (
        F.when(F.isnull("lines"), "no_lines")
        .when(F.isnull("total_amount"), "no_total")
        .when(F.abs(difference) <= ROUNDING_TOLERANCE, "balanced")
        .otherwise("mismatch")
    )
    return staged_receipts.join(line_totals, "receipt_id", "left").select(
        "receipt_id",
        "total_amount",
        or_zero("lines").alias("line_count"),
        or_zero("unpriced").alias("unpriced_lines"),
        or_zero("spend").cast("double").alias("line_total"),
        difference.cast("double").alias("difference"),
        outcome.alias("outcome"),
    )


def find_duplicate_receipts(staged_receipts: DataFrame) -> DataFrame:
    """Return receipts that match any user's earlier upload on store, date, minute and total."""
    time_digits = F.regexp_replace("receipt_time", "[^0-9]", "")
    dedup_key = ["chain", "receipt_date", "minute", "total_amount"]
    uploads = (
        staged_receipts.filter(
            is_non_empty("store_name") & (F.length(time_digits) >= 4)
        )
        .dropna(subset=["receipt_date", "total_amount"])
        .withColumns(
            {"chain": F.upper("store_name"), "minute": F.substring(time_digits, 1, 4)}
        )
    )
    earliest = F.min(
        F.struct(F.isnull("created_at"), "created_at", "receipt_id", "user_id")
    )
    duplicate_groups = (
        uploads.groupBy(*dedup_key)
        .agg(earliest.alias("original"), F.count("*").alias("upload_count"))
        .filter(F.col("upload_count") > 1)
    )
    return (
        uploads.join(duplicate_groups, dedup_key)
        .filter(F.col("receipt_id") != F.col("original.receipt_id"))
        .select(
            "receipt_id",
            F.col("original.receipt_id").alias("original_receipt_id"),
            (F.col("user_id") == F.col("original.user_id")).alias("same_user"),
            "upload_count",
            "total_amount",
        )
    )


def compute_restatements(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compare originally published and current buyers and spend per month and parent category."""
    next_month = F.date_add(F.last_day("date_key"), 1).cast("timestamp_ntz")
    published_at = next_month + interval(PUBLICATION_DELAY)
    is_late = null_to_false(F.col("created_at") >= published_at)
    group_cols = ["year_month", "parent_category"]
    per_buyer = (
        purchases.filter(F.col("date_key").between(CALENDAR_START, as_of))
        .groupBy(*group_cols, "user_key")
        .agg(
            F.count_if(is_late).alias("late_lines"),
            F.bool_or(~is_late).alias("was_published"),
            sum_spend_if(~is_late).alias("published_spend"),
            sum_spend_if(is_late).alias("late_spend"),
        )
    )
    published_spend = F.sum("published_spend")
    late_spend = F.sum("late_spend")
    return per_buyer.groupBy(*group_cols).agg(
        F.sum("late_lines").alias("late_lines"),
        F.count_if("was_published").alias("published_buyers"),
        F.count("*").alias("final_buyers"),
        published_spend.cast("double").alias("published_spend"),
        (published_spend + late_spend).cast("double").alias("final_spend"),
        percent(late_spend, published_spend).alias("restated_pct"),
    )
