"""Date arithmetic relative to an as-of date. Nothing here depends on the system clock."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_format,
    date_sub,
    last_day,
    lit,
    trunc,
)

# A Python date, a Column or a column name. None is the as-of date of a log with no dated rows.
DateLike = date | Column | str | None


def to_date_column(day: DateLike) -> Column:
    """Convert `day` to a Column. Python dates become literals, which allows predicate pushdown."""
    if isinstance(day, Column):
        return day
    return col(day) if isinstance(day, str) else lit(day).cast("date")


def start_of_day(day: date) -> Column:
    """Return midnight on `day` as a timestamp without a time zone."""
    return lit(day).cast("timestamp_ntz")


def in_trailing_days(day: DateLike, anchor: DateLike, days: int) -> Column:
    """Check whether `day` is in the trailing window of `days` days ending on `anchor`, inclusive."""
    end = to_date_column(anchor)
    return to_date_column(day).between(date_sub(end, days - 1), end)


def month_start(day: DateLike, offset: int | Column | None = None) -> Column:
    """Return the first day of the month containing `day`, optionally shifted by `offset` months."""
    first_day = trunc(to_date_column(day), "month")
    return first_day if offset is None else add_months(first_day, offset)


def in_month(day: DateLike, anchor: DateLike, offset: int = 0) -> Column:
    """Check whether `day` is in the calendar month `offset` months after the month of `anchor`."""
    first_day = month_start(anchor, offset)
    return to_date_column(day).between(first_day, last_day(first_day))


def in_trailing_months(day: DateLike, anchor: DateLike, months: int) -> Column:
    """Check whether `day` is in the last `months` calendar months, counting the final month only up to `anchor`."""
    return to_date_column(day).between(
        month_start(anchor, 1 - months), to_date_column(anchor)
    )


def calendar_months_between(end: DateLike, start: DateLike) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    end = to_date_column(end)
    start = to_date_column(start)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_key(day: DateLike) -> Column:
    """Format the month as a `yyyy-MM` string."""
    return date_format(to_date_column(day), "yyyy-MM")


def month_number(day: DateLike) -> Column:
    """Return the month as a `yyyyMM` integer, or 0 for a null date. Used as the partition key of tables."""
    day = to_date_column(day)
    return coalesce(F.year(day) * 100 + F.month(day), lit(0))


def month_ends(end_date: date, months: int) -> list[date]:
    """Return the month-end dates of the last `months` months, through the month of `end_date`, oldest first."""
    end_index = end_date.year * 12 + end_date.month - 1
    periods = (
        divmod(index, 12) for index in range(end_index - months + 1, end_index + 1)
    )
    return [
        date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in periods
    ]
