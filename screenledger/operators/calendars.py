"""Calendars derived from observed dates, and daily running balances."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.dates import Day, date_sequence


def first_date(df: DataFrame, known_date: Column | None = None) -> Column:
    """Return `known_date` (e.g. from metadata), or else a lazy subquery for the earliest `date`."""
    return df.agg(F.min("date")).scalar() if known_date is None else known_date


def live_first_date(df: DataFrame, first_listed_date: dt.date) -> Column:
    """Return a subquery for the table's earliest `date` at read time.

    Scans only partitions up to `first_listed_date`, including any backfilled since the listing.
    If they have all been emptied or removed, the same subquery falls back to the later partitions.
    """
    pruned_min_date = first_date(df.filter(F.col("date") <= first_listed_date))
    return first_date(
        df.filter(F.col("date") <= F.coalesce(pruned_min_date, F.col("date")))
    )


def first_date_from_lower_bound(df: DataFrame, lower_bound: Column | None) -> Column:
    """Return the earliest `date` in a table subset, given the table's earliest as `lower_bound`.

    The result is usually the bound itself, which a single matching row confirms while partition
    pruning and statistics skip the other dates. Otherwise, falls back to a lazy subquery of `df`.
    """
    has_rows_at_bound = (
        lower_bound is not None
        and not df.filter(F.col("date") == lower_bound).isEmpty()
    )
    return first_date(df, lower_bound if has_rows_at_bound else None)


def collect_distinct_days(df: DataFrame, column: str) -> set[Day]:
    """Collect the distinct values of a date column, at most one per calendar day."""
    return {day for (day,) in df.select(column).distinct().collect()}


def observed_days(df: DataFrame) -> DataFrame:
    """Return each distinct `date` with its zero-based `day_no` and the observed `previous_date`.

    The result has at most one row per calendar day, so it is always safe to broadcast.
    """
    return (
        df.select("date")
        .filter(not_null("date"))
        .distinct()
        .agg(F.sort_array(F.collect_list("date")).alias("dates"))
        .selectExpr("dates", "posexplode(dates) AS (day_no, date)")
        .selectExpr("date", "day_no", "get(dates, day_no - 1) AS previous_date")
    )


def daily_balance(
    movements: DataFrame, keys: Sequence[str], first_day: Column, last_day: Column
) -> DataFrame:
    """Compute the daily running balance of `opened` minus `closed` from `first_day` to `last_day`.

    Returns `keys`, `date`, the day's `opened` and `closed`, and the end-of-day `balance`, which
    includes movements before `first_day`. Only days with movements are shuffled; the remaining
    days are generated afterwards by forward-filling the balance.
    """
    window = Window.partitionBy(*keys).orderBy("moved_on")
    is_first = F.lag("moved_on").over(window).isNull()
    return (
        movements.groupBy(*keys, F.col("date").alias("moved_on"))
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumns(
            {
                "balance": F.sum(F.col("opened") - F.col("closed")).over(window),
                "from_day": F.greatest(first_day, F.when(~is_first, F.col("moved_on"))),
                "to_day": F.least(
                    last_day, F.date_sub(F.lead("moved_on").over(window), 1)
                ),
            }
        )
        .withColumn(
            "date", F.explode(date_sequence(F.col("from_day"), F.col("to_day")))
        )
        .selectExpr(
            *keys,
            "date",
            "if(date = moved_on, opened, 0) AS opened",
            "if(date = moved_on, closed, 0) AS closed",
            "if(date >= moved_on, balance, 0) AS balance",
        )
    )
