"""Streaming jobs that read tables from `source` and each maintain an output table under `target`.

The first run backfills from the source files in place, in batches of at most `batch_bytes`. Later
runs on the same target resume where the last one stopped and process files since added to the
source table or to `<target>/inbox/<table>`. Each job processes all available data and returns its
table, or keeps running if given a trigger `interval`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_AS_OF
from tillroll.master_data.learning_loop import LearningLoop
from tillroll.master_data.resolution import MasterData
from tillroll.sources.tables import Sources
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming import live_tables
from tillroll.streaming.inbox import MAX_BATCH_BYTES, read_input_stream
from tillroll.streaming.running import StreamRunner


def stream_staged_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Join the line and receipt streams, and add the cleaned product lines to a table.

    Either side of the join may arrive first, and late data is never dropped.
    """
    sources = Sources(spark, source)
    runner = StreamRunner(Warehouse(spark, target), interval)
    lines = read_input_stream(
        sources, "raw_transactions", runner.warehouse.path("inbox"), batch_bytes
    )
    receipts = read_input_stream(
        sources, "raw_receipts", runner.warehouse.path("inbox"), batch_bytes
    )
    return live_tables.maintain_staged_lines(runner, lines, receipts)


def stream_fact_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    recheck: bool = False,
) -> DataFrame:
    """Incrementally upsert a stream of new and corrected lines into the fact table.

    This job uses `changes_inbox`, since the other streams would count a correction as a new line.
    `recheck` first deletes the lines of deleted panelists and of receipts that are no longer
    completed, which requires a scan of the stored IDs.
    """
    sources = Sources(spark, source)
    runner = StreamRunner(Warehouse(spark, target), interval)
    inbox = runner.warehouse.path("changes_inbox")
    lines = read_input_stream(sources, "raw_transactions", inbox, batch_bytes)
    return live_tables.maintain_fact_table(runner, lines, sources, recheck)


def stream_daily_category_store(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain daily buyer counts, receipt counts and spend per parent category and store."""
    sources = Sources(spark, source)
    runner = StreamRunner(Warehouse(spark, target), interval)
    lines = read_input_stream(
        sources, "raw_transactions", runner.warehouse.path("inbox"), batch_bytes
    )
    return live_tables.maintain_daily_category_store(runner, lines, sources)


def stream_panelist_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Maintain each panelist's receipt, item and store counts, activity dates and active flag."""
    sources = Sources(spark, source)
    runner = StreamRunner(Warehouse(spark, target), interval)
    lines = read_input_stream(
        sources, "raw_transactions", runner.warehouse.path("inbox"), batch_bytes
    )
    return live_tables.maintain_panelist_activity(runner, lines, sources, as_of)


def stream_brand_review_queue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Match each new brand text once, and queue low-confidence matches for review."""
    master = MasterData.open(spark, source)
    sources = master.sources
    runner = StreamRunner(Warehouse(spark, target), interval)
    lines = read_input_stream(
        sources, "raw_transactions", runner.warehouse.path("inbox"), batch_bytes
    )
    return live_tables.maintain_brand_review_queue(runner, lines, sources, master.index)


def stream_labelled_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    learned: str | None = None,
    overrule: bool = False,
) -> DataFrame:
    """Label each micro-batch of lines, then update the learned master data from it.

    This is the streaming version of `apply_learned_master_data`, with one run per batch. Its tables
    are stored under `live_master_data`. `learned` is the target of an `apply_brand_review` run.
    With `overrule`, the manually curated lists first override any conflicting learned entries.
    """
    master = MasterData.open(spark, source, learned)
    sources = master.sources
    runner = StreamRunner(Warehouse(spark, target), interval)
    lines = read_input_stream(
        sources, "raw_transactions", runner.warehouse.path("inbox"), batch_bytes
    )
    loop = LearningLoop(
        master, Warehouse(spark, runner.warehouse.path("live_master_data"))
    )
    loop.adopt_hand_kept()
    if overrule:
        loop.overrule_learned()
    runner.for_each_batch("labelled_lines", lines, loop.run, loop.labels)
    return loop.labels.read()


def stream_upload_freshness(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain daily counts of total, failed, late and slowly processed uploads per channel."""
    sources = Sources(spark, source)
    runner = StreamRunner(Warehouse(spark, target), interval)
    receipts = read_input_stream(
        sources, "raw_receipts", runner.warehouse.path("inbox"), batch_bytes
    )
    return live_tables.maintain_upload_freshness(runner, receipts)
