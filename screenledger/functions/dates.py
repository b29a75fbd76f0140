"""Date and time expressions that are independent of the session time zone."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = dt.timedelta(days=1)

# A date, or None for rows with a null date.
Day = dt.date | None


def shift_dates(dates: Collection[Day], *offsets: int) -> set[Day]:
    """Shift each date by each day offset, dropping out-of-range results and preserving None."""
    ordinals = {day.toordinal() + offset for day in dates if day for offset in offsets}
    shifted = {
        dt.date.fromordinal(n) for n in ordinals if 1 <= n <= dt.date.max.toordinal()
    }
    return shifted | {day for day in dates if day is None}


def is_in_dates(column: str, dates: Collection[Day]) -> Column:
    """Check whether a date column's value is in `dates`, where None matches null."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, dates)))
    predicate = F.expr(f"{column} IN ({literals})" if literals else "false")
    return predicate | F.isnull(column) if None in dates else predicate


def midnight(day: dt.date) -> Column:
    """Return the start of `day` as a `timestamp_ntz`, directly comparable to stored timestamps."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(date_col, "week")


def day_label(date_col: Column | str) -> Column:
    """Format a date as a month-year-day chart label, e.g. 2020-10-08 becomes `OCT-20-08`."""
    return F.upper(F.date_format(date_col, "MMM-yy-dd"))


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if `end` is earlier."""
    return F.when(start <= end, F.sequence(start, end))


def hour_boundaries_between(start_col: str, end_col: str) -> Column:
    """Count hour boundaries between two dates or timestamps, e.g. 09:59 to 10:01 crosses one."""
    start_ts, end_ts = (
        F.col(name).cast("timestamp_ntz") for name in (start_col, end_col)
    )
    return (
        F.datediff(end_ts, start_ts).cast("bigint") * 24
        + F.hour(end_ts)
        - F.hour(start_ts)
    )


def hours_to_days(hours: Column) -> Column:
    """Convert `hours` to whole days, truncating toward zero."""
    return F.call_function("div", hours, F.lit(24))
