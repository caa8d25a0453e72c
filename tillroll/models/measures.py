"""Core panel measures and row predicates shared by all marts and analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import exact_sum, or_zero
from tillroll.functions.text import is_non_empty


def is_branded() -> Column:
    """Return whether a fact row has a non-empty brand name."""
    return is_non_empty("brand_name")


def has_month() -> Column:
    """Return whether a purchase falls within the reporting calendar."""
    return F.col("year_month").isNotNull()


def count_buyers(condition: Column | None = None) -> Column:
    """Count distinct panelists, optionally only over rows matching `condition`."""
    return F.count_distinct(
        "user_key" if condition is None else F.when(condition, F.col("user_key"))
    )


def count_trips() -> Column:
    """Count distinct receipts."""
    return F.count_distinct("receipt_id")


def sum_spend() -> Column:
    """Return the exact sum of line totals, or null if no line has a price."""
    return exact_sum("item_price")


def sum_spend_if(condition: Column) -> Column:
    """Return the exact spend over rows matching `condition`, or 0 if there is none."""
    return or_zero(exact_sum(F.when(condition, F.col("item_price"))))
