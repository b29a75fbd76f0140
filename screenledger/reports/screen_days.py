"""Installed days and outage days per screen.

A screen-day is an inventory id and a date for which the next morning's export lists an installed
waiting-room screen. It is down if the feed reports that id on that date. Screen-days are stored as
bitmasks (see `operators.day_masks`), so the inventory history is shuffled at most once.
"""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.dates import ONE_DAY, is_in_dates, midnight
from screenledger.operators.day_masks import keep_greatest_per_day, pack_days
from screenledger.reports.dimensions import is_installed
from screenledger.sources.metadata import is_partitioned_by_effective_date
from screenledger.vocabulary import SCREEN_PRODUCT


def with_effective_date(history: DataFrame) -> DataFrame:
    """Add each inventory row's effective `date`: the day before its export."""
    return history.withColumn("date", F.expr("date_sub(to_date(export_date), 1)"))


def filter_history_since(history: DataFrame, since: dt.date) -> DataFrame:
    """Return history rows with an effective `date` on or after `since`.

    Spark cannot prune partitions by a computed date, so the filter uses the stored columns. Earlier
    partitions are then skipped whether the history is partitioned by effective or export date.
    """
    if is_partitioned_by_effective_date(history):
        history = history.filter(F.col("date") >= since)
    return with_effective_date(
        history.filter(F.col("export_date") >= midnight(since + ONE_DAY))
    )


def filter_history_on_days(history: DataFrame, days: Collection[dt.date]) -> DataFrame:
    """Return history rows effective on `days`, pruning partitions if partitioned by `date`."""
    if is_partitioned_by_effective_date(history):
        history = history.filter(is_in_dates("date", days))
    return with_effective_date(history).filter(is_in_dates("date", days))


def get_latest_export(history: DataFrame) -> DataFrame:
    """Return the latest export's rows, reading only the last partition if partitioned by `date`."""
    if is_partitioned_by_effective_date(history):
        history = history.filter(F.col("date") == history.agg(F.max("date")).scalar())
    return history.filter(
        F.col("export_date") == history.agg(F.max("export_date")).scalar()
    )


def exports(history: DataFrame) -> DataFrame:
    """Return each distinct `export_date` with its effective `date`."""
    return with_effective_date(history.select("export_date").distinct())


def installed_screens(history: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Return installed screens' history with its effective `date`, optionally from `since` on."""
    screens = history.filter(is_installed() & (F.col("product") == SCREEN_PRODUCT))
    return (
        with_effective_date(screens)
        if since is None
        else filter_history_since(screens, since)
    )


def identified_screens(history: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Return the `installed_screens` rows with a non-null inventory id."""
    return installed_screens(history, since).filter(not_null("ams_id"))


def screens_by_site(history: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Build screen-day bitmasks per `ams_id` and `cmh_id`.

    A screen listed at multiple sites on the same day is assigned to the highest `cmh_id`.
    """
    masks = pack_days(identified_screens(history, since), ["ams_id", "cmh_id"])
    return keep_greatest_per_day(masks, "ams_id", ["cmh_id"])


def reported_days(feed: DataFrame) -> DataFrame:
    """Build the `reported` bitmask of days present in the feed, per `ams_id` and block."""
    masks = pack_days(feed.filter(not_null("ams_id", "date")), ["ams_id"])
    return masks.withColumnRenamed("days", "reported")


def with_down_days(masks: DataFrame, feed: DataFrame) -> DataFrame:
    """Add the `down` bitmask: the subset of `days` on which the feed reports the device."""
    return (
        masks.join(reported_days(feed), ["ams_id", "block"], "left")
        .withColumn("down", F.expr("days & coalesce(reported, 0)"))
        .drop("reported")
    )
