"""Incremental maintenance of the fact table from batches of new and corrected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_month
from tillroll.functions.numbers import null_to_false
from tillroll.models import facts, staging
from tillroll.models.admission import LINE_JOIN_KEYS, BucketedIdLookups
from tillroll.models.dimensions import user_key
from tillroll.operators import sieve
from tillroll.operators.joins import spread
from tillroll.operators.ranking import first_per_group
from tillroll.sources.tables import Sources
from tillroll.storage.keyed_table import TOMBSTONE_COLUMN
from tillroll.storage.scratch import as_table, checkpoint
from tillroll.storage.warehouse import Warehouse

TABLE = "fact_transactions_current"
KEY = "transaction_id"
TRACKED_WAITING = "waiting"
# Estimated size of a stored line, used to size the buckets before a batch is written.
LINE_BYTES = 80
# Larger batches that arrive as a single partition are repartitioned to avoid running in one task.
MAX_LINES_WITHOUT_REPARTITION = 10_000


def _creation_month() -> Column:
    return calendar_month(F.col("created_at").cast("date"))


class IncrementalFact:
    """A fact table maintained by merging batches instead of by full rebuilds.

    The table holds the latest version of each line, partitioned by the month of `created_at`,
    which corrections must not change. A line has a `user_key` only while it qualifies as a fact
    row. Product lines whose receipt or panelist is still missing are also written to the
    `TRACKED_WAITING` partition. Each batch's rows and number are committed atomically, so a
    restart resumes at `last_batch() + 1` without data loss or duplicates. Large months are split
    into hash buckets, so a small batch neither reads nor compacts an entire month.
    """

    def __init__(self, warehouse: Warehouse, sources: Sources):
        self.table = warehouse.bucketed(
            TABLE, [KEY, "filed_under"], [KEY], F.col("filed_under")
        )
        self.admission = BucketedIdLookups(warehouse, TABLE, sources)

    def last_batch(self) -> int | None:
        """Return the last applied batch number, or None if no batch has been applied."""
        return self.table.last_batch()

    def apply(self, raw_lines: DataFrame, batch_no: int) -> None:
        """Merge a batch of raw lines, unless it or a later batch has already been applied.

        Qualifying lines are upserted. A line that no longer qualifies (e.g. one corrected to a
        deposit) is removed from the fact rows. The most recently updated version of a line is
        kept across all batches, with ties broken by the latest arrival.
        """
        if self.table.has_applied(batch_no):
            return
        unique_lines, duplicate_candidates = sieve.split_duplicate_candidates(
            raw_lines, ["id"]
        )
        deduplicated = first_per_group(
            duplicate_candidates, ["id"], [F.desc("updated_at"), *raw_lines.columns]
        )
        latest_lines = unique_lines.union(as_table(deduplicated))
        lines = staging.clean_line_items(latest_lines, F.col("updated_at")).withColumns(
            {
                "filed_under": _creation_month(),
                "first_batch": F.lit(batch_no),
                "last_batch": F.lit(batch_no),
                "is_waiting": F.lit(False),
            }
        )
        if self.table.exists():
            lines = as_table(self._superseding(lines))
        month_counts = lines.groupBy("filed_under").count().collect()
        if sum(count for _, count in month_counts) > MAX_LINES_WITHOUT_REPARTITION:
            lines = (
                spread(lines, KEY) if raw_lines.rdd.getNumPartitions() == 1 else lines
            )
        keyed_lines = self._judged(lines)
        max_month_rows = max((count for _, count in month_counts), default=0)
        self.table.make_room(self._filed(keyed_lines), LINE_BYTES * max_month_rows)
        self._store(keyed_lines, batch_no)

    def admit_waiting(self) -> None:
        """Promote waiting lines whose receipt is now completed and whose panelist is known."""
        if self.table.exists():
            waiting = self.table.read_within(TRACKED_WAITING).drop("user_key")
            waiting = waiting.withColumn("filed_under", _creation_month())
            valid_lines = checkpoint(self._judged(waiting).dropna(subset="user_key"))
            if not valid_lines.isEmpty():
                self._store(valid_lines)

    def withdraw_lapsed(self) -> None:
        """Move lines back to waiting if they no longer have a completed receipt or known panelist.

        This scans the ids of all stored lines, so run it daily rather than on every batch.
        """
        if self.table.exists():
            fact_lines = self.table.read().dropna(subset="user_key")
            ids = fact_lines.select(*self.table.keys, "receipt_id", "user_id")
            invalid_ids = checkpoint(
                self._with_user_key(ids).filter(F.isnull("user_key"))
            )
            if not invalid_ids.isEmpty():
                null_key = F.lit(None).cast("string")
                self._store(
                    self.table.lookup(invalid_ids).withColumn("user_key", null_key)
                )

    def read(self) -> DataFrame:
        """Return the current fact rows with the batches that inserted and last updated each."""
        lines = self.table.read().dropna(subset="user_key")
        return facts.select_fact_columns(lines, "first_batch", "last_batch")

    def _superseding(self, lines: DataFrame) -> DataFrame:
        """Drop lines older than their stored version and carry over its tracking columns."""
        tracking_cols = ["first_batch", "is_waiting"]
        old_version = F.struct("updated_at", *tracking_cols).alias("old")
        existing = as_table(self.table.lookup(lines).select(KEY, old_version))
        return (
            sieve.join_sparse(lines, existing, [KEY], "left")
            .filter(
                F.isnull("old.updated_at")
                | (F.col("updated_at") >= F.col("old.updated_at"))
            )
            .withColumns(
                {name: F.coalesce(f"old.{name}", name) for name in tracking_cols}
            )
            .drop("old")
        )

    def _judged(self, lines: DataFrame) -> DataFrame:
        """Add `user_key`, which is null unless the line qualifies as a fact row."""
        product_user_key = F.when(staging.is_product_line(), F.col("user_key"))
        return self._with_user_key(lines).withColumn("user_key", product_user_key)

    def _with_user_key(self, lines: DataFrame) -> DataFrame:
        """Add `user_key`, which is null unless the receipt is completed and the panelist known."""
        rejected_ids = self.admission.refused(lines).withColumn(
            "is_refused", F.lit(True)
        )
        return (
            sieve.join_sparse(lines, rejected_ids, LINE_JOIN_KEYS, "left")
            .withColumn("user_key", F.when(F.isnull("is_refused"), user_key("user_id")))
            .drop("is_refused")
        )

    def _store(self, keyed_lines: DataFrame, batch_no: int | None = None) -> None:
        self.table.merge(self._filed(keyed_lines), batch_no)

    def _filed(self, keyed_lines: DataFrame) -> DataFrame:
        """Build the change set: line upserts, plus upserts or tombstones for `TRACKED_WAITING`."""
        should_wait = null_to_false(staging.is_product_line()) & F.isnull("user_key")
        partitions = F.when(
            should_wait | F.col("is_waiting"),
            F.array("filed_under", F.lit(TRACKED_WAITING)),
        )
        changes = keyed_lines.withColumn(
            "filed_under", F.explode(partitions.otherwise(F.array("filed_under")))
        )
        is_tombstone = F.col("filed_under").eqNullSafe(TRACKED_WAITING) & ~should_wait
        return changes.withColumns(
            {"is_waiting": should_wait, TOMBSTONE_COLUMN: is_tombstone}
        )
