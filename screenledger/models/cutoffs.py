"""Point-in-time views of cases at cutoff dates, for models with a one-week forecast horizon.

These models are trained on all earlier cutoffs on the same weekday, whose horizon has ended by the
scoring cutoff, and are then applied at the scoring cutoff.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.operators.calendars import collect_distinct_days

HORIZON_DAYS = 7


def weekly_cutoffs(feed: DataFrame, cutoff: dt.date) -> list[dt.date]:
    """Return `cutoff` and each earlier weekly cutoff since feed start with rows in its horizon."""
    days = collect_distinct_days(feed.filter(F.col("date") <= cutoff), "date")
    history_days = max(((cutoff - day).days for day in days), default=0)
    weeks_back = {0} | {(cutoff - day).days // 7 + 1 for day in days}
    return sorted(
        cutoff - dt.timedelta(weeks=weeks)
        for weeks in weeks_back
        if 7 * weeks <= history_days
    )


def at_each_cutoff(
    spans: DataFrame, cutoffs: list[dt.date], lookback_days: int
) -> DataFrame:
    """Explode each span into one row per `cutoff` whose horizon or lookback window it overlaps."""
    last_cutoff = F.lit(max(cutoffs))
    min_weeks = F.greatest(
        F.ceil((F.datediff(last_cutoff, "end_date") - lookback_days) / 7), F.lit(0)
    )
    max_weeks = F.floor((F.datediff(last_cutoff, "start_date") + HORIZON_DAYS) / 7)
    return (
        spans.filter(min_weeks <= max_weeks)
        .withColumn("cutoff", F.explode(F.sequence(min_weeks, max_weeks)))
        .withColumn("cutoff", F.date_sub(last_cutoff, 7 * F.col("cutoff").cast("int")))
        .filter(F.col("cutoff").isin(cutoffs))
    )


def days_covered(start_offset: int, end_offset: int) -> Column:
    """Count a span's days between `cutoff + start_offset` and `cutoff + end_offset`, inclusive."""
    overlap = f"datediff(least(end_date, cutoff + {end_offset}), greatest(start_date, cutoff + {start_offset}))"
    return F.expr(f"greatest({overlap} + 1, 0)")
