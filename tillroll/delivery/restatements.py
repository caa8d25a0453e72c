"""Detect which months of each client's extract have changed since the previous delivery.

Receipts arrive weeks late, so a release also restates closed months. A single late-reporting
panelist changes the panel size, and therefore the penetration in every cell of that month.

A notice counts the changed cells. A patch contains them, so clients can update their own database
incrementally instead of reloading the full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.delivery.extracts import SUBSCRIPTION_FILTER_COLUMNS, apply_subscriptions
from tillroll.functions.numbers import exact_sum, or_zero
from tillroll.models.marts import PERFORMANCE_KEY
from tillroll.operators.changes import KINDS, build_patch, diff_rows
from tillroll.storage.scratch import as_table

NOTICE_KEY = ["client_name", "year_month"]
DELIVERED_KEY = ["client_name", *PERFORMANCE_KEY]
VERSIONS = ("before", "after")


def _tallies(changes: DataFrame, keys: list[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(
        *[F.count_if(F.col("change") == kind).alias(f"{kind}_cells") for kind in KINDS],
        *[
            or_zero(exact_sum(f"{version}.total_spend")).alias(f"spend_{version}")
            for version in VERSIONS
        ],
    )


def _build_notices(change_stats: DataFrame) -> DataFrame:
    monthly_stats = change_stats.groupBy(*NOTICE_KEY).agg(
        *[F.sum(f"{kind}_cells").alias(f"{kind}_cells") for kind in KINDS],
        *[
            F.sum(f"spend_{version}").cast("double").alias(f"spend_{version}")
            for version in VERSIONS
        ],
    )
    return monthly_stats.filter(
        F.greatest("added_cells", "withdrawn_cells", "revised_cells") > 0
    )


def diff_deliveries(
    previous: DataFrame, current: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compare the previous and current extracts of all clients and return (notices, patches).

    There is one notice per client and changed month, with cell counts by change type and the spend
    before and after. Cells count as added for new subscriptions and as withdrawn for ended ones.
    """
    changes = as_table(diff_rows(previous, current, DELIVERED_KEY))
    patches = build_patch(changes).select(
        "client_name", "change", *current.drop("client_name").columns
    )
    return _build_notices(_tallies(changes, NOTICE_KEY)), patches


def build_mart_notices(
    previous: DataFrame, current: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Build notices from two versions of the performance mart, using the same subscriptions.

    Each cell is compared once regardless of subscriber count; only aggregates fan out to clients.
    """
    change_stats = as_table(
        _tallies(
            diff_rows(previous, current, PERFORMANCE_KEY), SUBSCRIPTION_FILTER_COLUMNS
        )
    )
    return _build_notices(apply_subscriptions(change_stats, subscriptions))


def build_mart_patches(
    previous: DataFrame, current: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Build each client's patch between two mart versions; only changed cells are fanned out."""
    changed_cells = build_patch(diff_rows(previous, current, PERFORMANCE_KEY)).select(
        "change", *current.columns
    )
    return apply_subscriptions(as_table(changed_cells), subscriptions)
