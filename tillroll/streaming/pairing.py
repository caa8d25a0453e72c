"""Join product lines to their receipts, regardless of arrival order or delay.

A stream-stream join would need either a watermark, which drops late rows, or unbounded state.
Instead, receipts and unmatched lines are buffered in tables partitioned by month. A line is created
within a week of its receipt's upload, so a batch reads only its own and adjacent month partitions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_month, interval
from tillroll.models import staging
from tillroll.operators.joins import empty_like
from tillroll.operators.ranking import first_per_group
from tillroll.storage.keyed_table import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    collect_partition_values,
)
from tillroll.storage.scratch import checkpoint, checkpoint_all
from tillroll.storage.warehouse import Warehouse

# Lines created more than this long after their receipt's upload are left to the batch build.
PAIRING_WINDOW = timedelta(days=7)

RECEIPT_COLUMNS = ["store_branch", "source", "uploaded_at"]
PAIRED_COLUMNS = [
    "transaction_id",
    "receipt_id",
    "user_id",
    "store_name",
    "store_branch",
    "source",
    "normalized_brand",
    "granular_category",
    "parent_category",
    "item_price",
    "quantity",
    "transaction_date",
    "uploaded_at",
    "created_at",
]


def _month_partition(timestamp_col: str, offset_days: int = 0) -> Column:
    return calendar_month(F.date_add(F.col(timestamp_col).cast("date"), offset_days))


def _read_month_partitions(
    table: KeyedTable, schema_df: DataFrame, df: DataFrame, *months: Column
) -> DataFrame:
    """Read the table partitions found by evaluating the `months` expressions on `df`."""
    return (
        table.read(collect_partition_values(df, *months))
        if table.exists()
        else empty_like(schema_df)
    )


class LineReceiptJoiner:
    """Joins product lines to completed receipts, buffering receipts and unmatched lines."""

    def __init__(self, warehouse: Warehouse):
        self.paired = warehouse.keyed(
            "streamed_lines", ["transaction_id"], _month_partition("created_at")
        )
        self.unpaired = warehouse.keyed(
            "unpaired_lines", ["transaction_id"], _month_partition("created_at")
        )
        self.receipts = warehouse.keyed(
            "streamed_receipts", ["receipt_id"], _month_partition("uploaded_at")
        )

    def apply(
        self, raw_lines: DataFrame, raw_receipts: DataFrame, batch_no: int
    ) -> None:
        """Process a micro-batch of lines and receipts. Safe to replay after a restart."""
        line_columns = [name for name in PAIRED_COLUMNS if name not in RECEIPT_COLUMNS]
        lines = (
            staging.get_product_lines(raw_lines)
            .dropna(subset="created_at")
            .select(*line_columns)
        )
        receipts = (
            staging.receipts(raw_receipts.dropna(subset=["id", "created_at"]))
            .withColumnRenamed("created_at", "uploaded_at")
            .select("receipt_id", *RECEIPT_COLUMNS)
            .transform(first_per_group, ["receipt_id"], RECEIPT_COLUMNS)
        )
        lines, receipts = checkpoint_all(lines, receipts)

        window_days = PAIRING_WINDOW.days
        uploaded_at = F.col("uploaded_at")
        receipt_months = _month_partition("created_at"), _month_partition(
            "created_at", -window_days
        )
        line_months = _month_partition("uploaded_at"), _month_partition(
            "uploaded_at", window_days
        )
        stored_receipts = _read_month_partitions(
            self.receipts, receipts, lines, *receipt_months
        )
        known_receipts = receipts.unionByName(
            stored_receipts.join(receipts, "receipt_id", "left_anti")
        )
        buffered_lines = _read_month_partitions(
            self.unpaired, lines, receipts, *line_months
        )
        incoming_lines = checkpoint(lines.join(known_receipts, "receipt_id", "left"))
        matched_buffered_lines = checkpoint(buffered_lines.join(receipts, "receipt_id"))

        # Merge each table before the tables it is derived from, so replaying a batch is idempotent.
        within_window = F.col("created_at").between(
            uploaded_at, uploaded_at + interval(PAIRING_WINDOW)
        )
        paired_lines = incoming_lines.unionByName(matched_buffered_lines).filter(
            within_window
        )
        self.paired.merge(paired_lines.select(*PAIRED_COLUMNS), batch_no)
        unmatched_lines = incoming_lines.filter(uploaded_at.isNull()).withColumn(
            TOMBSTONE_COLUMN, F.lit(False)
        )
        changes = unmatched_lines.unionByName(
            matched_buffered_lines.withColumn(TOMBSTONE_COLUMN, F.lit(True))
        )
        self.unpaired.merge(changes.drop(*RECEIPT_COLUMNS), batch_no)
        self.receipts.merge(receipts, batch_no)
