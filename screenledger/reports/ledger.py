"""Daily outage case balances and movements. `flags` defines when a row is new or closed.

Several functions accept `first_day`, the earliest date of the full feed. Pass it to avoid a scan
when it is available from metadata, or when `feed` contains only a subset of the dates.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows, not_null
from screenledger.functions.dates import ONE_DAY
from screenledger.operators.calendars import first_date
from screenledger.operators.joins import lookup
from screenledger.reports.dimensions import under_each_ranking
from screenledger.reports.flags import (
    FEED_COLUMNS,
    case_flags,
    count_feed_rows,
    flag_daily_counts,
)

_CONTINUES_CASE = "new_rows < copies"
_OPENS_CASE = "new_rows > 0"
_CLOSES_CASE = "closed_rows > 0"

_DAILY_KEYS = ("device_type", "date")
_SUMMARY_COUNTS = ("open_cases", "new_cases", "previously_opened_cases", "closed_cases")
_LEDGER_COUNTS = ("carried", "opening", "closing")


def daily_case_summary(
    feed: DataFrame, today: dt.date, first_day: Column | None = None
) -> DataFrame:
    """Count open, new, continuing and closed cases per device type and day, including today.

    Open and continuing cases count devices; new and closed cases count rows.
    """
    return _aggregate_case_counts(_flag_feed(feed, today, first_day)).drop(
        *_LEDGER_COUNTS
    )


def lead_case_ledger(
    feed: DataFrame, today: dt.date, first_day: Column | None = None
) -> DataFrame:
    """Build the legacy ledger, which takes balances from each device type's next reported date.

    That date may be much later, and its balance already excludes the closures subtracted from
    it, so this ledger does not roll forward. Prefer `case_ledger` for new work.
    """
    return _lead_ledger(daily_case_summary(feed, today, first_day), today)


def case_ledger(
    feed: DataFrame, today: dt.date, first_day: Column | None = None
) -> DataFrame:
    """Build the ledger per device type and day: net = starting balance + new - closed cases.

    A new case is recorded on the day before it starts, so that one day's net is the next day's
    starting balance.
    """
    return as_published(roll_forward(_flag_feed(feed, None, first_day)), today)


def case_ledger_by_rank(
    feed: DataFrame,
    accounts: DataFrame,
    today: dt.date,
    first_day: Column | None = None,
) -> DataFrame:
    """Build `case_ledger` by site ranking, assigning devices to sites as in `asset_site_map`."""
    ranked = under_each_ranking(_count_with_sites(feed), accounts)
    flagged_counts = flag_daily_counts(ranked, first_date(feed, first_day), None)
    return _ranked_ledger(_aggregate_case_counts(flagged_counts, "ranking"), today)


def shared_case_counts(
    feed: DataFrame,
    accounts: DataFrame,
    today: dt.date,
    first_day: Column | None = None,
) -> DataFrame:
    """Count cases per device type, day and ranking for `build_ledgers`, in one pass over the feed.

    Devices at a site with multiple rankings are counted under each ranking. All but the first
    ranking are flagged `is_repeat`.
    """
    row_number = F.row_number().over(Window.partitionBy("cmh_id").orderBy("ranking"))
    rankings = (
        accounts.select("cmh_id", "ranking")
        .distinct()
        .withColumn("is_repeat", row_number > 1)
    )
    ranked = lookup(_count_with_sites(feed), rankings, "cmh_id")
    flagged_counts = flag_daily_counts(ranked, first_date(feed, first_day), today)
    return _aggregate_case_counts(flagged_counts, "ranking", "is_repeat")


def build_ledgers(shared_counts: DataFrame, today: dt.date) -> dict[str, DataFrame]:
    """Build the summary and three ledgers, keyed by name, from the small `shared_case_counts`."""
    totals = (F.sum(name).alias(name) for name in (*_SUMMARY_COUNTS, *_LEDGER_COUNTS))
    counts = (
        shared_counts.filter("is_repeat IS NOT TRUE").groupBy(*_DAILY_KEYS).agg(*totals)
    )
    return {
        "daily_case_summary": counts.drop(*_LEDGER_COUNTS),
        "lead_case_ledger": _lead_ledger(counts, today),
        "case_ledger": as_published(_compute_balances(counts), today),
        "case_ledger_by_rank": _ranked_ledger(shared_counts, today),
    }


def roll_forward(flagged_counts: DataFrame) -> DataFrame:
    """Compute the ledger for all dates. Each date needs only its own and the next day's counts."""
    return _compute_balances(_aggregate_case_counts(flagged_counts))


def as_published(ledger: DataFrame, today: dt.date) -> DataFrame:
    """Exclude today, whose closures are not yet known, and sort by type, then date descending."""
    return ledger.filter(F.col("date") != today).orderBy(
        F.asc_nulls_last("device_type"), F.desc("date")
    )


def ledger_balance_check(
    feed: DataFrame, today: dt.date, first_day: Column | None = None
) -> DataFrame:
    """Compare each day's net with the next day's starting balance, up to the last published pair.

    An `imbalance` is caused by duplicate rows or by devices that change type during a case.
    """
    type_window = Window.partitionBy("device_type").orderBy("date")
    next_starting_balance = F.when(
        F.datediff(F.lead("date").over(type_window), "date") == 1,
        F.lead("starting_balance").over(type_window),
    ).otherwise(0)
    return (
        roll_forward(_flag_feed(feed, None, first_day))
        .select(
            "device_type",
            "date",
            "net_cases",
            next_starting_balance.alias("next_starting_balance"),
        )
        .withColumn("imbalance", F.expr("net_cases - next_starting_balance"))
        .filter(F.col("date") < today - ONE_DAY)
    )


def ledger_entries(
    feed: DataFrame, today: dt.date, first_day: Column | None = None
) -> DataFrame:
    """Return distinct ledger entries: each row's opening, dated a day earlier, and its closing."""
    entries = explode_rows(
        {
            "date": F.date_sub("date", 1),
            "new_case": F.col("new_case"),
            "closed_case": 0,
        },
        {"date": F.col("date"), "new_case": 0, "closed_case": F.col("closed_case")},
    )
    return (
        case_flags(feed.select(*FEED_COLUMNS), today, first_day)
        .select("ams_id", "asset_id", "cmh_id", "device_type", entries)
        .select(
            "ams_id",
            "asset_id",
            "cmh_id",
            "date",
            "device_type",
            "new_case",
            "closed_case",
        )
        .distinct()
    )


def asset_site_map(feed: DataFrame) -> DataFrame:
    """Map each asset tag to its maximum inventory id and maximum site id in the feed."""
    return feed.groupBy("asset_id").agg(
        F.max("ams_id").alias("ams_id"), F.max("cmh_id").alias("cmh_id")
    )


def closing_counts(
    feed: DataFrame, today: dt.date, first_day: Column | None = None
) -> DataFrame:
    """Count devices with continuing and closing cases per device type and day."""
    return (
        _flag_feed(feed, today, first_day)
        .groupBy("device_type", "date")
        .agg(
            _count_devices_where(_CONTINUES_CASE).alias("starting_balance_2"),
            _count_devices_where(_CLOSES_CASE).alias("closed_cases"),
        )
    )


def opening_counts(feed: DataFrame, first_day: Column | None = None) -> DataFrame:
    """Count devices with continuing and new cases per device type, dated one day earlier."""
    return (
        _flag_feed(feed, None, first_day)
        .groupBy("device_type", F.date_sub("date", 1).alias("date"))
        .agg(
            _count_devices_where(_CONTINUES_CASE).alias("starting_balance"),
            _count_devices_where(_OPENS_CASE).alias("new_cases"),
        )
    )


def ledger_dates(feed: DataFrame) -> DataFrame:
    """Return the dates that can have a ledger entry: every feed date and the day before it."""
    return feed.selectExpr("explode(array(date, date_sub(date, 1))) AS date").distinct()


def _flag_feed(
    feed: DataFrame, today: dt.date | None, first_day: Column | None
) -> DataFrame:
    return flag_daily_counts(count_feed_rows(feed), first_date(feed, first_day), today)


def _count_with_sites(feed: DataFrame) -> DataFrame:
    site_id = F.when(
        not_null("asset_id"), F.max("cmh_id").over(Window.partitionBy("asset_id"))
    )
    return count_feed_rows(feed, F.max("cmh_id").alias("cmh_id")).withColumn(
        "cmh_id", site_id
    )


def _aggregate_case_counts(flagged_counts: DataFrame, *extra_keys: str) -> DataFrame:
    return flagged_counts.groupBy(*_DAILY_KEYS, *extra_keys).agg(
        F.count("asset_id").alias("open_cases"),
        F.sum("new_rows").alias("new_cases"),
        _count_devices_where(_CONTINUES_CASE).alias("previously_opened_cases"),
        F.sum("closed_rows").alias("closed_cases"),
        _count_devices_where(f"{_CONTINUES_CASE} AND NOT kind_on_eve").alias("carried"),
        _count_devices_where(_OPENS_CASE).alias("opening"),
        _count_devices_where(_CLOSES_CASE).alias("closing"),
    )


def _compute_balances(counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute balances by splitting each day's counts into same-day and previous-day entries.

    The starting balance counts the devices present that day plus the `carried` devices. These
    continue a case the next day but have no row of that type on the current day, because they are
    part of the feed's initial backlog or changed type.
    """
    prev_day = F.date_sub("date", 1)
    day = F.col("date")
    entries = explode_rows(
        {
            "date": prev_day,
            "held": F.col("carried"),
            "new": F.col("opening"),
            "closed": 0,
        },
        {
            "date": day,
            "held": F.col("open_cases"),
            "new": 0,
            "closed": F.col("closing"),
        },
    )
    return (
        counts.filter(not_null("date"))
        .select("device_type", *extra_keys, entries)
        .groupBy(*_DAILY_KEYS, *extra_keys)
        .agg(
            F.sum("held").alias("starting_balance"),
            F.sum("new").alias("new_cases"),
            F.sum("closed").alias("closed_cases"),
        )
        .withColumn("net_cases", F.expr("starting_balance + new_cases - closed_cases"))
    )


def _lead_ledger(summary: DataFrame, today: dt.date) -> DataFrame:
    type_window = Window.partitionBy("device_type").orderBy(F.asc_nulls_last("date"))
    return summary.select(
        *_DAILY_KEYS,
        F.lead("new_cases").over(type_window).alias("new_cases"),
        F.lead("previously_opened_cases").over(type_window).alias("starting_balance"),
        "closed_cases",
        (F.lead("open_cases").over(type_window) - F.col("closed_cases")).alias(
            "net_cases"
        ),
    ).transform(as_published, today)


def _ranked_ledger(counts: DataFrame, today: dt.date) -> DataFrame:
    return (
        _compute_balances(counts, "ranking")
        .withColumn("ranking", F.col("ranking").cast("string"))
        .withColumnRenamed("ranking", "clinic_ranking")
        .filter(F.col("date") != today)
        .orderBy(
            F.desc("date"), *map(F.asc_nulls_last, ("device_type", "clinic_ranking"))
        )
    )


def _count_devices_where(condition: str) -> Column:
    """Count tagged devices. A group has one row per device, so no distinct count is needed."""
    return F.expr(f"count_if(asset_id IS NOT NULL AND {condition})")
