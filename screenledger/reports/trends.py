"""Trend reports on affected device counts over time and across sites."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows, not_null
from screenledger.functions.dates import ONE_DAY, week_start
from screenledger.operators.calendars import (
    daily_balance,
    first_date_from_lower_bound,
    observed_days,
)
from screenledger.operators.day_masks import pack_days, total_days, unpack_runs
from screenledger.operators.ranking import top_n_per_group
from screenledger.operators.spans import consecutive_days
from screenledger.reports.cases import filter_valid_rows
from screenledger.reports.dimensions import site_rankings, with_ranking

_BASELINE_DAYS = 7


def weekly_issue_rollup(
    feed: DataFrame, accounts: DataFrame, today: dt.date
) -> DataFrame:
    """Roll up exact distinct counts of devices, sites and device-days by week, type and ranking.

    `level` is each row's aggregation level: `ranking`, `type`, `week` or `all`.
    """
    dimensions = ["week_start", "device_type", "ranking"]
    device_weeks = (
        filter_valid_rows(feed, today)
        .groupBy(
            week_start("date").alias("week_start"), "device_type", "asset_id", "cmh_id"
        )
        .agg(F.expr("bit_or(1 << weekday(date)) AS weekdays"))
    )
    level = (
        F.when(F.grouping("ranking") == 0, "ranking")
        .when(F.grouping("device_type") == 0, "type")
        .when(F.grouping("week_start") == 0, "week")
        .otherwise("all")
    )
    id_columns = ("asset_id", "cmh_id")
    grouping_sets = [
        [*dimensions[:depth], column] for depth in range(4) for column in id_columns
    ]
    counts = (
        with_ranking(device_weeks, accounts)
        .groupingSets(grouping_sets, *dimensions, *id_columns)
        .agg(level.alias("level"), F.bit_count(F.bit_or("weekdays")).alias("days"))
        .groupBy("level", *dimensions)
        .agg(
            F.count("asset_id").alias("assets"),
            F.count("cmh_id").alias("sites"),
            F.expr("sum(days) FILTER (WHERE asset_id IS NOT NULL) AS asset_days"),
        )
    )
    # Weekday bitmasks cannot be merged across weeks. Weeks are disjoint, so sum their counts.
    grand_total = F.sum(F.expr("if(level = 'week', asset_days, 0)")).over(
        Window.partitionBy("device_type", "ranking")
    )
    return counts.withColumn(
        "asset_days",
        F.when(F.col("level") == "all", grand_total).otherwise(F.col("asset_days")),
    )


def dense_site_ledger(
    feed: DataFrame, today: dt.date, first_day: Column | None = None
) -> DataFrame:
    """Build a gap-free daily ledger per site through yesterday, carrying balances forward.

    If a device moves during a case, the case closes at the old site and opens at the new one.
    """
    valid_df = filter_valid_rows(feed, today).filter(not_null("cmh_id"))
    deltas = consecutive_days(valid_df, ["cmh_id", "asset_id"]).select(
        "cmh_id",
        explode_rows(
            {"date": F.date_sub("start_date", 1), "opened": 1, "closed": 0},
            {"date": F.col("end_date"), "opened": 0, "closed": 1},
        ),
    )
    start = first_date_from_lower_bound(valid_df, first_day)
    balances = daily_balance(deltas, ["cmh_id"], start, F.lit(today - ONE_DAY))
    return balances.selectExpr(
        "cmh_id",
        "date",
        "balance - opened + closed AS starting_balance",
        "opened AS new_cases",
        "closed AS closed_cases",
        "balance AS net_cases",
    )


def rolling_affected_devices(
    feed: DataFrame,
    today: dt.date,
    window_sizes: Sequence[int] = (1, 7, 28),
    first_day: Column | None = None,
) -> DataFrame:
    """Compute exact distinct device counts per type for each trailing window, as `assets_<n>d`.

    A device enters a window at the start of a run of consecutive days, and exits when that run
    ages out or its next run starts. A running sum of these deltas replaces the distinct counts.
    """
    valid_df = filter_valid_rows(feed, today)
    device_keys = ["asset_id", "device_type"]
    next_start = F.lead("start_date").over(
        Window.partitionBy(device_keys).orderBy("start_date")
    )
    exit_date = F.least(F.date_add("end_date", "width"), "next_start")
    deltas = (
        unpack_runs(pack_days(valid_df, device_keys))
        .withColumn("next_start", next_start)
        .withColumn("width", F.explode(F.lit(list(window_sizes))))
        .select(
            "device_type",
            "width",
            explode_rows(
                {"date": F.col("start_date"), "opened": 1, "closed": 0},
                {"date": exit_date, "opened": 0, "closed": 1},
            ),
        )
    )
    start = first_date_from_lower_bound(valid_df, first_day)
    return (
        daily_balance(deltas, ["device_type", "width"], start, F.lit(today))
        .groupBy("device_type", "date")
        .agg(
            *(
                F.expr(f"sum(if(width = {n}, balance, 0)) AS assets_{n}d")
                for n in window_sizes
            )
        )
    )


def outage_spike_days(
    feed: DataFrame, today: dt.date, factor: float = 2.0
) -> DataFrame:
    """Flag dates on which a device type's onsets exceed `factor` times their trailing median.

    An onset is a device that did not appear, under any type, on the previous date in the feed.
    """
    lookback = (
        Window.partitionBy("device_type")
        .orderBy("date")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    median = f"if(size(recent) = {_BASELINE_DAYS}, recent[{_BASELINE_DAYS // 2}], NULL)"
    is_spike = F.coalesce(F.col("onsets") > F.col("baseline") * factor, F.lit(False))
    return (
        _daily_onsets(filter_valid_rows(feed, today))
        .withColumn("recent", F.sort_array(F.collect_list("onsets").over(lookback)))
        .selectExpr("device_type", "date", "onsets", f"{median} AS baseline")
        .withColumn("is_spike", is_spike)
    )


def worst_sites_by_rank(
    feed: DataFrame,
    accounts: DataFrame,
    today: dt.date,
    lookback_days: int = 28,
    limit: int = 10,
) -> DataFrame:
    """Return the top `limit` sites per ranking by lost device-days in the last `lookback_days`."""
    recent_df = filter_valid_rows(feed, today).filter(
        not_null("cmh_id") & (F.col("date") > today - dt.timedelta(days=lookback_days))
    )
    site_totals = (
        pack_days(recent_df, ["cmh_id", "asset_id"])
        .groupBy("cmh_id")
        .agg(
            total_days("days").alias("asset_days"),
            F.count_distinct("asset_id").alias("assets"),
        )
    )
    order_by = [F.desc("asset_days"), F.asc("cmh_id")]
    ranked_df = site_totals.join(site_rankings(accounts), "cmh_id", "left")
    return top_n_per_group(
        ranked_df, ["ranking"], order_by, limit, F.col("asset_days")
    ).selectExpr(
        "ranking",
        "place",
        "cmh_id",
        "asset_days",
        "assets",
        "asset_days / group_total AS share",
    )


def _daily_onsets(df: DataFrame) -> DataFrame:
    """Count `onsets` per device type for every feed date except the first, including zeros."""
    feed_dates = observed_days(df).filter(not_null("previous_date"))
    prior_runs_window = (
        Window.partitionBy("asset_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        unpack_runs(pack_days(df, ["asset_id", "device_type"]))
        .withColumnRenamed("start_date", "date")
        .withColumn("seen_until", F.max("end_date").over(prior_runs_window))
        .join(F.broadcast(feed_dates), "date", "left")
        .groupBy("device_type", "date")
        .agg(
            F.expr(
                "count_if(seen_until IS NULL OR seen_until < previous_date) AS onsets"
            )
        )
    )
    # Both collections are bounded: at most one entry per calendar day.
    return (
        counts.groupBy("device_type")
        .agg(F.expr("map_from_entries(collect_list(struct(date, onsets))) AS by_date"))
        .withColumn("dates", feed_dates.agg(F.collect_list("date")).scalar())
        .withColumn("date", F.explode("dates"))
        .selectExpr("device_type", "date", "coalesce(by_date[date], 0) AS onsets")
    )
