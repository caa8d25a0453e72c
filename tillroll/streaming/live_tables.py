"""Streaming transformations. Each takes raw input streams and a runner that persists the results.

Results are independent of arrival order and batch boundaries. Joins run per micro-batch, so
adaptive query execution can handle whichever keys are skewed in that batch.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_month, interval
from tillroll.functions.numbers import as_double, exact_sum
from tillroll.functions.text import trim_columns
from tillroll.master_data import brand_matching, brand_names
from tillroll.models import dimensions, staging
from tillroll.models.admission import BucketedIdLookups
from tillroll.models.incremental import IncrementalFact
from tillroll.sources.tables import Sources
from tillroll.storage.scratch import checkpoint
from tillroll.streaming.distinct import RunningFigures, sightings
from tillroll.streaming.pairing import LineReceiptJoiner
from tillroll.streaming.running import StreamRunner

LATE_AFTER_DAYS = 7
# An upload should be processed within this time.
FRESHNESS_SLA = timedelta(hours=4)
# Fact table columns used by the incremental aggregates.
METRIC_INPUT_COLUMNS = [
    "date_key",
    "parent_category",
    "store_name",
    "user_key",
    "receipt_id",
    "quantity",
    "item_price",
]


def maintain_staged_lines(
    runner: StreamRunner, raw_lines: DataFrame, raw_receipts: DataFrame
) -> DataFrame:
    """Join product lines to their completed receipts, in any arrival order, and store them."""
    joiner = LineReceiptJoiner(runner.warehouse)
    combined_stream = raw_lines.select(F.struct("*").alias("line")).unionByName(
        raw_receipts.select(F.struct("*").alias("receipt")), allowMissingColumns=True
    )

    def join_batch(batch_df: DataFrame, batch_no: int) -> None:
        joiner.apply(batch_df.select("line.*"), batch_df.select("receipt.*"), batch_no)

    runner.for_each_batch("streamed_lines", combined_stream, join_batch, joiner.paired)
    return joiner.paired.read()


def maintain_fact_table(
    runner: StreamRunner, raw_lines: DataFrame, sources: Sources, recheck: bool = False
) -> DataFrame:
    """Upsert new and corrected lines into the fact table, keeping the last updated version.

    Pending lines that lack a receipt or panelist are re-evaluated at the start of each run, and
    before each batch if the runner has a trigger interval. With `recheck`, the run first
    revalidates the lines already in the fact table.
    """
    fact = IncrementalFact(runner.warehouse, sources)

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        if runner.interval:
            fact.admit_waiting()
        fact.apply(batch_df, batch_no)

    if recheck:
        fact.withdraw_lapsed()
    fact.admit_waiting()
    runner.for_each_batch("current_fact", raw_lines, upsert_batch, fact.table)
    return fact.read().drop("first_batch", "last_batch")


def _maintain_aggregates(
    aggregates: RunningFigures,
    runner: StreamRunner,
    raw_lines: DataFrame,
    sources: Sources,
) -> DataFrame:
    lookups = BucketedIdLookups(runner.warehouse, aggregates.name, sources)

    def aggregate_batch(batch_df: DataFrame, batch_no: int) -> None:
        aggregates.add(
            checkpoint(lookups.fact_rows(batch_df).select(*METRIC_INPUT_COLUMNS)),
            batch_no,
        )

    runner.for_each_batch(aggregates.name, raw_lines, aggregate_batch, aggregates.table)
    return aggregates.table.read()


def maintain_daily_category_store(
    runner: StreamRunner, raw_lines: DataFrame, sources: Sources
) -> DataFrame:
    """Maintain buyer, receipt, unit and spend totals per day, parent category and store.

    No watermark is used: lines can arrive weeks late, and a misread year must not finalize any day.
    """
    aggregates = RunningFigures(
        runner.warehouse,
        "live_daily_category_store",
        keys=["date_key", "parent_category", "store_name"],
        partition=calendar_month("date_key"),
        distinct={"unique_buyers": "user_key", "total_receipts": "receipt_id"},
        measures={
            "total_transactions": (F.count("*"), F.sum),
            "total_units": (F.sum("quantity"), F.sum),
            "total_spend": (exact_sum("item_price"), F.sum),
        },
    )
    daily_metrics = _maintain_aggregates(aggregates, runner, raw_lines, sources)
    return daily_metrics.withColumn("total_spend", as_double("total_spend"))


def maintain_panelist_activity(
    runner: StreamRunner, raw_lines: DataFrame, sources: Sources, as_of: date
) -> DataFrame:
    """Maintain activity metrics for each panelist.

    The active flag is computed at read time, since it can change without any new lines.
    """
    aggregates = RunningFigures(
        runner.warehouse,
        "live_panelist_activity",
        keys=["user_key"],
        partition=None,
        distinct={"total_receipts": "receipt_id", "distinct_stores": "store_name"},
        measures={
            "total_items": (F.count("*"), F.sum),
            "first_transaction_date": (F.min("date_key"), F.min),
            "last_transaction_date": (F.max("date_key"), F.max),
        },
    )
    is_active = dimensions.is_active("last_transaction_date", as_of).alias("is_active")
    return _maintain_aggregates(aggregates, runner, raw_lines, sources).select(
        "user_key", "total_receipts", *aggregates.measures, "distinct_stores", is_active
    )


def maintain_brand_review_queue(
    runner: StreamRunner, raw_lines: DataFrame, sources: Sources, brand_index: DataFrame
) -> DataFrame:
    """Match each new brand text once, and queue low-confidence matches for review."""
    brand_master = sources["brand_master"]
    vectors = sources["brand_vectors"]
    ignore_list = sources.lookup("brand_ignore")

    def find_low_confidence_matches(texts: DataFrame) -> DataFrame:
        new_texts = brand_names.unknown(
            texts.filter("is_new"), brand_master, ignore_list
        )
        matches = brand_matching.best_matches(new_texts, vectors, brand_index)
        return matches.filter(~F.col("is_confident")).select(
            "input_brand", "matched_brand", "similarity"
        )

    texts = sightings(brand_names.brand_texts(raw_lines), ["input_brand"])
    return runner.upsert(
        "brand_review_queue", ["input_brand"], texts, find_low_confidence_matches
    )


def maintain_upload_freshness(
    runner: StreamRunner, raw_receipts: DataFrame
) -> DataFrame:
    """Maintain total, completed, failed, late and slow upload counts per day and channel."""
    upload_day = F.col("created_at").cast("date")
    days_since_purchase = F.datediff(upload_day, "receipt_date")
    deadline = F.col("created_at") + interval(FRESHNESS_SLA)
    upload_counts = (
        raw_receipts.dropna(subset="created_at")
        .groupBy(upload_day.alias("upload_day"), *trim_columns("source"))
        .agg(
            F.count("*").alias("uploads"),
            F.count_if(staging.has_status("COMPLETED")).alias("completed"),
            F.count_if(staging.has_status("FAILED")).alias("failed"),
            F.count_if(days_since_purchase > LATE_AFTER_DAYS).alias("late_uploads"),
            F.count_if(F.col("updated_at") > deadline).alias("slow_updates"),
        )
    )
    return runner.upsert("upload_freshness", ["upload_day", "source"], upload_counts)
