"""Backfill previously labelled lines with what the master data loop has since learned.

Without a backfill, a brand whose misspelling is learned in March would appear to grow in March.
Stored labels are an immutable record of what each run knew, so corrections are stored separately.
Consumers can then choose between the originally labelled history and the restated history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import exact_sum, or_zero
from tillroll.master_data.learning_loop import LABEL_COLUMNS
from tillroll.operators import sieve

# Maps each label column (excluding provenance) to the correction column holding its previous value.
PREVIOUS_COLUMNS = {
    "master_brand": "previous_brand",
    "granular_category": "previous_category",
    "parent_category": "previous_parent",
}


def find_corrections(labels: DataFrame, recomputed_labels: DataFrame) -> DataFrame:
    """Return the old and new labels of lines whose brand or categories changed on recomputation.

    A change in only the label's source needs no correction. Lines missing from either table are
    excluded.
    """
    previous = labels.select(
        "transaction_id", "run_no", *PREVIOUS_COLUMNS
    ).withColumnsRenamed(PREVIOUS_COLUMNS)
    is_changed = ~F.array(*PREVIOUS_COLUMNS).eqNullSafe(
        F.array(*PREVIOUS_COLUMNS.values())
    )
    return (
        previous.join(recomputed_labels, "transaction_id")
        .filter(is_changed)
        .select(*previous.columns, *LABEL_COLUMNS)
    )


def apply_corrections(labels: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the labels with corrections upserted by `transaction_id`."""
    unchanged = labels.join(corrections, "transaction_id", "left_anti")
    return unchanged.unionByName(corrections.select(*labels.columns))


def compute_spend_shifts(corrections: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the monthly lines gained, lines lost and net spend per label due to corrections.

    `label_kind` indicates whether `label` is a master brand or a granular category. A null label
    represents unlabelled lines, so the shifts for each month and kind sum to zero.
    """
    shift_structs = [
        F.struct(
            F.lit(kind).alias("label_kind"),
            F.col(label_column).alias("label"),
            F.lit(label_column == column).alias("is_gain"),
            F.col(column).eqNullSafe(F.col(PREVIOUS_COLUMNS[column])).alias("stays"),
        )
        for kind, column in (
            ("brand", "master_brand"),
            ("category", "granular_category"),
        )
        for label_column in (column, PREVIOUS_COLUMNS[column])
    ]
    _, affected_purchases = sieve.split(purchases, corrections, ["transaction_id"])
    prices = affected_purchases.select("transaction_id", "year_month", "item_price")
    shifts = corrections.join(prices, "transaction_id").select(
        "year_month", "item_price", F.inline(F.array(*shift_structs))
    )
    is_gain = F.col("is_gain")
    price = F.col("item_price")
    net_spend = or_zero(exact_sum(F.when(is_gain, price).otherwise(-price)))
    return (
        shifts.filter(~F.col("stays"))
        .groupBy("year_month", "label_kind", "label")
        .agg(
            F.count_if(is_gain).alias("lines_gained"),
            F.count_if(~is_gain).alias("lines_lost"),
            net_spend.cast("double").alias("net_spend"),
        )
    )
