"""Flag the feed rows that open or close an outage case.

A device's rows are ordered by date, then type, inventory id and site, with nulls last.

* A row is **new** unless the preceding row is dated the previous day. Rows on the feed's first
  day are the initial backlog and are never new. Duplicate rows are flagged as new, so they are
  included in the counts.
* A row is **closed** if the next row is more than a day later, or if it is the last one and not
  dated today. A case therefore closes on the last day the issue is reported.
* A row with a null date is neither.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import indicator
from screenledger.functions.dates import hour_boundaries_between, hours_to_days
from screenledger.operators.calendars import first_date
from screenledger.operators.neighbours import with_adjacent_dates
from screenledger.operators.tallies import pack_daily_counts, unpack_daily_counts

FEED_COLUMNS = ("date", "asset_id", "ams_id", "cmh_id", "device_type")
SAME_DAY_ORDER = ("device_type", "ams_id", "cmh_id")

_TEMP_COLUMNS = ("prev_date", "next_date", "follows_on", "goes_on", "is_last")


def with_surroundings(rows: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Add adjacency flags `follows_on`, `goes_on` and `is_last`, as in `unpack_daily_counts`."""
    return (
        with_adjacent_dates(rows, "asset_id", ties)
        .selectExpr(
            "*",
            "datediff(date, prev_date) <=> 1 AS follows_on",
            "coalesce(datediff(next_date, date) <= 1, false) AS goes_on",
            "next_date IS NULL AS is_last",
        )
        .drop("prev_date", "next_date")
    )


def new_rows(first_day: Column, row_count: Column) -> Column:
    """Count how many of `row_count` consecutive same-day rows are new, using adjacency flags."""
    return F.when(
        F.col("date") != first_day, row_count - F.expr("int(follows_on)")
    ).otherwise(0)


def closed_rows(today: dt.date | None) -> Column:
    """Return 1 if a row's adjacency flags show that it closes its case, otherwise 0.

    A device's last row stays open if it is dated `today`. If `today` is None, no date is exempt.
    """
    still_open = F.col("is_last") & F.col("date").eqNullSafe(today)
    return indicator(F.expr("date IS NOT NULL AND NOT goes_on") & ~still_open)


def case_flags(
    feed: DataFrame, today: dt.date | None, first_day: Column | None = None
) -> DataFrame:
    """Add `new_case` and `closed_case` flags (1 or 0), preserving all feed rows and columns."""
    tiebreakers = [
        name for name in (*SAME_DAY_ORDER, "loaded_at") if name in feed.columns
    ]
    first_day = first_date(feed, first_day)
    flags = {
        "new_case": new_rows(first_day, F.lit(1)),
        "closed_case": closed_rows(today),
    }
    # Temporarily rename any extra input columns that collide with the temporary columns.
    return (
        feed.withColumnsRenamed({name: f"_extra_{name}" for name in _TEMP_COLUMNS})
        .transform(with_surroundings, tiebreakers)
        .withColumns(flags)
        .drop(*_TEMP_COLUMNS)
        .withColumnsRenamed({f"_extra_{name}": name for name in _TEMP_COLUMNS})
    )


def flag_new_case(feed: DataFrame, first_day: Column | None = None) -> DataFrame:
    """Add only the `new_case` flag, which does not depend on the current date."""
    return case_flags(feed, None, first_day).drop("closed_case")


def flag_closed_case(feed: DataFrame, today: dt.date) -> DataFrame:
    """Add only the `closed_case` flag, which does not depend on earlier days."""
    return case_flags(feed, today).drop("new_case")


def hourly_gap_flags(feed: DataFrame) -> DataFrame:
    """Return a debugging view of each row's adjacent dates and flags, with no dates exempted.

    `x` and `y` are the hour offsets to the previous and next rows, converted to whole days. A row
    is new unless `x` is -1, and closed unless `y` is 1.
    """
    return (
        with_adjacent_dates(feed.select(*FEED_COLUMNS), "asset_id", SAME_DAY_ORDER)
        .withColumn("x", hours_to_days(hour_boundaries_between("date", "prev_date")))
        .withColumn("y", hours_to_days(hour_boundaries_between("date", "next_date")))
        .selectExpr(
            *FEED_COLUMNS,
            "prev_date",
            "x",
            "if(x = -1, 0, 1) AS new_case",
            "next_date",
            "y",
            "if(y = 1, 0, 1) AS closed_case",
        )
    )


def count_feed_rows(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Count feed rows per device, type and day, packed as `flag_daily_counts` expects."""
    return pack_daily_counts(feed, "asset_id", "device_type", *aggregates)


def flag_daily_counts(
    packed_counts: DataFrame, first_day: Column, today: dt.date | None
) -> DataFrame:
    """Return total (`copies`), `new_rows` and `closed_rows` counts per device, day and type.

    Rows sharing those three keys are adjacent in the flag sort order, so the ledgers can count
    their flags without sorting individual rows.
    """
    return unpack_daily_counts(packed_counts).withColumns(
        {
            "new_rows": new_rows(first_day, F.col("copies")),
            "closed_rows": closed_rows(today),
        }
    )
