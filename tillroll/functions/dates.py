"""Months, quarters and instants. Nothing here depends on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import CALENDAR_END, CALENDAR_START
from tillroll.functions import ColumnOrName, as_column


def in_calendar(day: ColumnOrName) -> Column:
    """Whether the day lies within the reporting calendar."""
    return as_column(day).between(CALENDAR_START, CALENDAR_END)


def month_label(day: ColumnOrName) -> Column:
    """The month of a date or timestamp, such as '2025-03'."""
    return F.date_format(as_column(day).cast("date"), "yyyy-MM")


def quarter_label(day: ColumnOrName) -> Column:
    """The quarter of a date, such as '2025-Q1'."""
    return F.concat(
        F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string")
    )


def calendar_month(day: ColumnOrName) -> Column:
    """The reporting month of a day; null outside the calendar."""
    return F.when(in_calendar(day), month_label(day))


def month_index(day: ColumnOrName) -> Column:
    """A number for the day's month that grows by one from each month to the next."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(index: ColumnOrName) -> Column:
    """The first day of the month with that `month_index`."""
    index = as_column(index)
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def trailing_months(day: date, count: int) -> range:
    """The `month_index` values of the `count` months that end with the month of `day`."""
    following = day.year * 12 + day.month
    return range(following - count, following)


def month_range_bounds(months: range) -> tuple[date, date]:
    """The first and the last day of a run of `month_index` values."""
    first, after = (
        date(index // 12, index % 12 + 1, 1) for index in (months.start, months.stop)
    )
    return first, after - timedelta(days=1)


def interval(duration: timedelta) -> Column:
    """A duration that can be added to a timestamp."""
    return F.expr(f"INTERVAL {duration.total_seconds():f} SECONDS")
