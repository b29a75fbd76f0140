"""Case counts for currently installed devices by site ranking, overall and per platform."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.functions.dates import ONE_DAY
from screenledger.operators.calendars import first_date
from screenledger.operators.joins import lookup
from screenledger.reports.dimensions import is_installed
from screenledger.reports.flags import (
    FEED_COLUMNS,
    SAME_DAY_ORDER,
    closed_rows,
    new_rows,
    with_surroundings,
)
from screenledger.vocabulary import ANDROID, LINUX

# Maps the column prefix of each group of measures to its row filter.
SCOPE_FILTERS = {
    "": "true",
    "lmp_": f"device_type = '{LINUX.feed_type}'",
    "amp_": f"device_type = '{ANDROID.feed_type}'",
}

# Snapshot columns in published order, grouped by the day they are computed for.
TODAY_COLUMNS = (
    "total_disconnects",
    "previously_opened_cases",
    "new_cases",
    "lmp_total_disconnects",
    "lmp_new_cases",
    "lmp_previously_opened_cases",
    "amp_total_disconnects",
    "amp_previously_opened_cases",
    "amp_new_cases",
)
YESTERDAY_COLUMNS = ("closed_cases", "lmp_closed_cases", "amp_closed_cases")


def installed_case_flags(
    feed: DataFrame,
    assets: DataFrame,
    accounts: DataFrame,
    today: dt.date,
    first_day: Column | None = None,
) -> DataFrame:
    """Flag the feed rows of installed devices, under each ranking of their site.

    Duplicate inventory or account rows fan out the feed row, and each duplicate counts as a new
    case. The fan-out is counted rather than materialized: each row represents `copies` identical
    rows, of which `new_case` open a case and `closed_case` close one.
    """
    installed = (
        assets.filter(is_installed())
        .groupBy("ams_id")
        .agg(F.count("*").alias("listings"))
    )
    rankings = accounts.groupBy("cmh_id", "ranking").agg(F.count("*").alias("accounts"))
    joined = (
        feed.select(*FEED_COLUMNS)
        .transform(lookup, installed, "ams_id", "inner")
        .transform(lookup, rankings, "cmh_id")
        .selectExpr(
            *FEED_COLUMNS, "ranking", "listings * coalesce(accounts, 1) AS copies"
        )
    )
    return with_surroundings(joined, [*SAME_DAY_ORDER, "ranking"]).select(
        "date",
        "ranking",
        "device_type",
        "ams_id",
        new_rows(first_date(feed, first_day), F.col("copies")).alias("new_case"),
        closed_rows(today).alias("closed_case"),
        "copies",
    )


def daily_rank_summary(
    feed: DataFrame,
    assets: DataFrame,
    accounts: DataFrame,
    today: dt.date,
    first_day: Column | None = None,
) -> DataFrame:
    """Count total, continuing, new and closed cases by day and ranking, overall and by platform."""
    return _summarise(installed_case_flags(feed, assets, accounts, today, first_day))


def current_snapshot(
    feed: DataFrame, assets: DataFrame, accounts: DataFrame, today: dt.date
) -> DataFrame:
    """Return today's open and new case counts and yesterday's closure counts, per ranking.

    These measures depend on no other dates, so only two days of the feed are read.
    """
    yesterday = today - ONE_DAY
    recent_feed = feed.filter(F.col("date").between(yesterday, today))
    # The feed's first day only matters if it is today, and any earlier row rules that out.
    earlier_day = feed.filter(F.col("date") < today).select("date").limit(1).scalar()
    first_day = F.coalesce(earlier_day, F.lit(today))
    summary = _summarise(
        installed_case_flags(recent_feed, assets, accounts, today, first_day)
    )
    measures = [
        F.expr(f"sum({column}) FILTER (WHERE date = DATE '{day}') AS {column}")
        for day, columns in ((today, TODAY_COLUMNS), (yesterday, YESTERDAY_COLUMNS))
        for column in columns
    ]
    return (
        summary.groupBy("ranking").agg(*measures).orderBy(F.asc_nulls_last("ranking"))
    )


def _summarise(flagged: DataFrame) -> DataFrame:
    """Aggregate case flags per date and ranking.

    Pre-aggregating by device avoids six distinct counts, which would expand every row into seven.
    """
    device_aggs, daily_aggs = [], []
    for prefix, condition in SCOPE_FILTERS.items():
        device_aggs += [
            f"max(new_case < copies) FILTER (WHERE {condition}) AS {prefix}continues",
            f"sum(new_case) FILTER (WHERE {condition}) AS {prefix}new",
            f"sum(closed_case) FILTER (WHERE {condition}) AS {prefix}closed",
        ]
        daily_aggs += [
            f"count({prefix}continues) AS {prefix}total_disconnects",
            f"count_if({prefix}continues) AS {prefix}previously_opened_cases",
            f"sum({prefix}new) AS {prefix}new_cases",
            f"sum({prefix}closed) AS {prefix}closed_cases",
        ]
    return (
        flagged.groupBy("date", "ranking", "ams_id")
        .agg(*map(F.expr, device_aggs))
        .groupBy("date", "ranking")
        .agg(*map(F.expr, daily_aggs))
    )
