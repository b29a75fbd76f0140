"""Availability of installed screens by day, device, site, model and age. See `screen_days`."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.dates import week_start
from screenledger.operators.day_masks import (
    earliest_day,
    keep_greatest_per_day,
    pack_days,
    split_by_month,
    total_days,
    unpack_days,
    unpack_ordinals,
)
from screenledger.operators.joins import lookup
from screenledger.operators.spans import merge_spans, span_days
from screenledger.reports.dimensions import sku_type_names, with_ranking, with_sku
from screenledger.reports.screen_days import (
    identified_screens,
    screens_by_site,
    with_down_days,
)
from screenledger.sources.workspace import materialize

_AVAILABILITY = "(screen_days - down_days) / screen_days"


def point_in_time_outage_rate(
    history: DataFrame, feed: DataFrame, accounts: DataFrame, since: dt.date
) -> DataFrame:
    """Return the percentage of installed screens that were down per day and non-null ranking."""
    screens = with_down_days(
        screens_by_site(history, since), feed.filter(F.col("date") >= since)
    )
    return (
        unpack_days(with_ranking(screens, accounts).filter(not_null("ranking")), "down")
        .groupBy("date", "ranking")
        .agg(F.count("*").alias("screens"), F.count_if("down").alias("down_screens"))
        .withColumn("down_percent", F.expr("down_screens / screens * 100"))
    )


def device_reliability(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each screen's availability, failures, longest outage and mean days between failures.

    Days out of service are skipped, so they neither end nor extend an outage. An outage that
    starts on a screen's first day is not counted as a failure.
    """
    screen_window = Window.partitionBy("ams_id")
    screens = _screens(history, feed).withColumn(
        "screen_days", total_days("days").over(screen_window)
    )
    # Gaps and islands: the number of preceding uptime days is constant within an outage.
    cumulative_down_days = F.row_number().over(
        screen_window.orderBy(F.asc_nulls_last("ordinal"))
    )
    prior_uptime_days = F.col("ordinal") - cumulative_down_days
    return (
        unpack_ordinals(screens, "ams_id", "down")
        .withColumn("working_before", prior_uptime_days)
        .groupBy("ams_id", "screen_days", "working_before")
        .agg(F.count("ordinal").alias("length"))
        .groupBy("ams_id", "screen_days")
        .agg(
            F.sum("length").alias("down_days"),
            F.expr("count_if(working_before > 0) AS failures"),
            F.max("length").alias("longest_down"),
        )
        .selectExpr(
            "*",
            f"{_AVAILABILITY} AS availability",
            "try_divide(screen_days - down_days, failures) AS days_between_failures",
        )
    )


def site_monthly_availability(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return screen-day availability per site and month, with the previous month's value."""
    site_window = Window.partitionBy("cmh_id").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(site_window), 1) == F.col(
        "month_start"
    )
    return (
        split_by_month(_site_screen_days(history, feed))
        .groupBy("cmh_id", "month_start")
        .agg(
            F.count_distinct("ams_id").alias("screens"),
            total_days("days").alias("screen_days"),
            total_days("days & down").alias("down_days"),
        )
        .withColumn("availability", F.expr(_AVAILABILITY))
        .withColumn(
            "previous_availability",
            F.when(is_consecutive, F.lag("availability").over(site_window)),
        )
    )


def site_wide_outages(
    history: DataFrame, feed: DataFrame, min_screens: int = 2
) -> DataFrame:
    """Return the date ranges when a site had at least `min_screens` screens and all were down."""
    screens = materialize(_site_screen_days(history, feed))
    site_block_keys = ["cmh_id", "block"]
    outage_masks = (
        screens.groupBy(site_block_keys)
        .agg(F.expr("bit_or(down) & ~bit_or(days & ~down) AS dark"))
        .filter("dark != 0")
    )
    outage_days = (
        lookup(screens, outage_masks, site_block_keys, "inner")
        .selectExpr(*site_block_keys, "down & dark AS days")
        .transform(unpack_days)
        .groupBy("cmh_id", "date")
        .count()
        .filter(F.col("count") >= min_screens)
        .selectExpr("cmh_id", "date AS start_date", "date AS end_date", "count")
    )
    return merge_spans(
        outage_days, ["cmh_id"], F.max("count").alias("max_screens")
    ).select(
        "cmh_id", "start_date", "end_date", span_days().alias("days"), "max_screens"
    )


def sku_outage_rates(
    history: DataFrame,
    feed: DataFrame,
    registry: DataFrame,
    sku: DataFrame,
    sku_type: DataFrame,
) -> DataFrame:
    """Return the fraction of screen-days spent down per hardware model.

    Unregistered screens are grouped under a null `sku_id`. A screen-day whose tags map to several
    models is attributed to the maximum `sku_id`.
    """
    return (
        pack_days(identified_screens(history), ["ams_id", "asset_tag"])
        .transform(with_sku, registry)
        .transform(keep_greatest_per_day, "ams_id", ["sku_id"])
        .transform(with_down_days, feed)
        .groupBy("sku_id")
        .agg(
            F.count_distinct("ams_id").alias("screens"),
            total_days("days").alias("screen_days"),
            total_days("down").alias("down_days"),
        )
        .join(sku_type_names(sku, sku_type), "sku_id", "left")
        .select("sku_id", "type_name", "screens", "screen_days", "down_days")
        .withColumn("down_share", F.expr("down_days / screen_days"))
    )


def install_cohort_failures(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate failures of newly installed screens by installation week and age in weeks.

    Screens present in the first export are excluded because their age is unknown.
    """
    masks = pack_days(identified_screens(history), ["ams_id"])
    first_day = F.min(earliest_day())
    installed_on = first_day.over(Window.partitionBy("ams_id"))
    new_installs = masks.withColumn("installed_on", installed_on).filter(
        F.col("installed_on") > masks.agg(first_day).scalar()
    )
    return (
        unpack_days(with_down_days(new_installs, feed), "down")
        .groupBy(
            week_start("installed_on").alias("cohort_week"),
            F.expr("int(datediff(date, installed_on) div 7) AS age_weeks"),
            "ams_id",
        )
        .agg(F.count("*").alias("screen_days"), F.count_if("down").alias("down_days"))
        .groupBy("cohort_week", "age_weeks")
        .agg(
            F.count("*").alias("screens"),
            F.expr("count_if(down_days > 0) AS failed_screens"),
            F.expr("sum(down_days) / sum(screen_days) AS down_share"),
        )
    )


def _screens(history: DataFrame, feed: DataFrame) -> DataFrame:
    return with_down_days(pack_days(identified_screens(history), ["ams_id"]), feed)


def _site_screen_days(history: DataFrame, feed: DataFrame) -> DataFrame:
    return with_down_days(screens_by_site(history.filter(not_null("cmh_id"))), feed)
