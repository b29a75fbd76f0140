"""Disconnected screens compared with the installed fleet, by day and site ranking.

The numerator and denominator come from different systems. The fleet is that day's inventory
snapshot, while disconnects cover currently installed devices of any product. A rate can therefore
exceed 100%; `availability.point_in_time_outage_rate` uses the same population for both.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.dates import day_label
from screenledger.operators.day_masks import pack_days, unpack_days
from screenledger.operators.joins import lookup
from screenledger.reports.dimensions import (
    installed_ids,
    registered_types,
    join_non_null_rankings,
    under_each_ranking,
    with_platforms,
)
from screenledger.reports.screen_days import installed_screens
from screenledger.vocabulary import ANDROID, LINUX

# The published band labels, and the first ranking of the upper band. Despite the labels, ranking
# 5 has always been reported in the upper band; a boundary of 6 would match the labels.
LOWER_BAND = "1-5"
UPPER_BAND = "6-10"
BAND_BOUNDARY = 5


def installed_fleet_by_rank(
    history: DataFrame,
    accounts: DataFrame,
    registry: DataFrame,
    sku: DataFrame,
    sku_type: DataFrame,
    since: dt.date | None = None,
) -> DataFrame:
    """Count distinct installed screens per day and non-null ranking, in total and by SKU type."""
    masks = pack_days(
        installed_screens(history, since), ["ams_id", "cmh_id", "asset_tag"]
    )
    platform_masks = with_platforms(
        join_non_null_rankings(masks, accounts),
        registered_types(registry, sku, sku_type),
    )
    return _count_devices_per_day(
        platform_masks,
        total_wrs=F.lit(True),
        total_lmp=F.col("is_linux"),
        total_amp=F.col("is_android"),
    )


def disconnects_by_rank(
    feed: DataFrame, assets: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count distinct currently installed devices in the feed per day and ranking.

    Platform counts use the feed's `device_type`.
    """
    masks = pack_days(feed, ["ams_id", "cmh_id", "device_type"])
    return _count_devices_per_day(
        under_each_ranking(
            lookup(masks, installed_ids(assets), "ams_id", "inner"), accounts
        ),
        total_disconnectd=F.lit(True),
        num_amp=F.col("device_type") == ANDROID.feed_type,
        num_lmp=F.col("device_type") == LINUX.feed_type,
    )


def fleet_coverage(
    history: DataFrame,
    accounts: DataFrame,
    registry: DataFrame,
    sku: DataFrame,
    sku_type: DataFrame,
    feed: DataFrame,
    assets: DataFrame,
    since: dt.date,
) -> DataFrame:
    """Left join fleet counts to disconnect counts (null if none) from `since` onwards."""
    fleet = installed_fleet_by_rank(history, accounts, registry, sku, sku_type, since)
    disconnects = disconnects_by_rank(
        feed.filter(F.col("date") >= since), assets, accounts
    )
    return fleet.join(disconnects, ["date", "ranking"], "left")


def rank_band_rate(coverage: DataFrame, boundary: int = BAND_BOUNDARY) -> DataFrame:
    """Return the daily disconnect percentage per ranking band from `fleet_coverage`.

    Rankings below `boundary` form the lower band, and the rest form the upper band.
    """
    band = F.when(F.col("ranking") < boundary, LOWER_BAND).otherwise(UPPER_BAND)
    return (
        coverage.groupBy(
            "date", day_label("date").alias("date2"), band.alias("rank_grp")
        )
        .agg(*(F.sum(name).alias(name) for name in ("total_disconnectd", "total_wrs")))
        .withColumn("percent_", F.try_divide("total_disconnectd", "total_wrs") * 100)
    )


def daily_total_joinback(coverage: DataFrame) -> DataFrame:
    """Return each `fleet_coverage` row with `ttl`, the day's disconnects across all rankings."""
    daily_total = F.sum("total_disconnectd").over(Window.partitionBy("date"))
    return coverage.select(
        "date", "ranking", "total_wrs", "total_disconnectd", daily_total.alias("ttl")
    )


def _count_devices_per_day(masks: DataFrame, **conditions: Column) -> DataFrame:
    """Count the distinct inventory ids that meet each named condition, per date and ranking."""
    device_masks = masks.groupBy("ranking", "ams_id", "block").agg(
        F.bit_or("days").alias("days"),
        *(
            F.bit_or(F.when(cond, F.col("days"))).alias(name)
            for name, cond in conditions.items()
        ),
    )
    return (
        unpack_days(device_masks, *conditions)
        .groupBy("date", "ranking")
        .agg(
            *(
                F.expr(f"count_if({name} AND ams_id IS NOT NULL) AS {name}")
                for name in conditions
            )
        )
    )
