"""Approximate dashboard metrics computed from mergeable, bounded-size sketches."""

import datetime as dt
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows, not_null
from screenledger.functions.dates import week_start
from screenledger.operators.day_masks import aggregate_per_day, pack_days
from screenledger.operators.spans import span_days
from screenledger.reports.cases import case_spans, filter_valid_rows
from screenledger.reports.dimensions import join_non_null_rankings
from screenledger.reports.screen_days import identified_screens

# Sketches of 2^14 entries have a standard error of about 0.8%.
_SKETCH_LG_K = 14
# Percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def screen_days_per_site(history: DataFrame) -> DataFrame:
    """Build bitmasks of the days each `ams_id` was an installed screen at each `cmh_id`."""
    return pack_days(
        identified_screens(history).filter(not_null("cmh_id")), ["ams_id", "cmh_id"]
    )


def daily_fleet_sketches(screen_days: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` per day and non-null ranking from `screen_days_per_site`."""
    ranked = join_non_null_rankings(screen_days, accounts)
    sketch_agg = partial(F.hll_sketch_agg, lgConfigK=_SKETCH_LG_K)
    daily_sketches = aggregate_per_day(ranked, ["ranking"], "ams_id", sketch_agg)
    return daily_sketches.withColumnRenamed("aggregate", "sketch")


def approx_fleet_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct screens per ranking by day, week and month from `daily_fleet_sketches`."""
    periods = explode_rows(
        {"grain": "day", "period_start": F.col("date")},
        {"grain": "week", "period_start": week_start("date")},
        {"grain": "month", "period_start": F.trunc("date", "month")},
    )
    return (
        daily_sketches.select(periods, "ranking", "sketch")
        .groupBy("grain", "period_start", "ranking")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("screens"))
    )


def approx_duration_quantiles(
    feed: DataFrame, today: dt.date, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate duration percentiles of closed cases, per device type."""
    quantiles = [percentile / 100 for percentile in percentiles]
    percentile_rows = (
        {"percentile": percentile, "days": F.col("lengths")[index]}
        for index, percentile in enumerate(percentiles)
    )
    return (
        case_spans(filter_valid_rows(feed, today), "device_type")
        .filter(F.col("end_date") < today)
        .groupBy("device_type")
        .agg(
            F.count("*").alias("case_count"),
            F.percentile_approx(span_days(), quantiles, _RANK_ACCURACY).alias(
                "lengths"
            ),
        )
        .select("device_type", "case_count", explode_rows(*percentile_rows))
        .select("device_type", "percentile", "case_count", "days")
    )


def approx_heavy_sites(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every site with at least `min_share` of the feed's rows, and none below half of that.

    A frequent-items sketch with `m` counters overcounts by at most 3.5 / m of all rows, so its
    size depends on `min_share` rather than on the number of sites.
    """
    num_counters = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        feed.filter(not_null("cmh_id"))
        .selectExpr(
            f"approx_top_k(cmh_id, {top_k}, {num_counters}) AS top",
            "count(*) AS total_rows",
        )
        .selectExpr("inline(top) AS (cmh_id, issue_rows)", "total_rows")
        .filter(F.col("issue_rows") >= F.col("total_rows") * (0.75 * min_share))
    )


def weekly_device_sketches(feed: DataFrame, today: dt.date) -> DataFrame:
    """Build a theta `sketch` of affected devices per `week`. Theta sketches can be intersected."""
    return (
        filter_valid_rows(feed, today).groupBy(week_start("date").alias("week"))
        # Hash the tag first, because the sketch ignores empty strings.
        .agg(F.theta_sketch_agg(F.xxhash64("asset_id"), _SKETCH_LG_K).alias("sketch"))
    )


def approx_weekly_overlap(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate each week's device overlap with each later week, from `weekly_device_sketches`."""
    later_sketches = weekly_sketches.selectExpr(
        "week AS later_week", "sketch AS later_sketch"
    )
    return (
        weekly_sketches.withColumn(
            "last_week", weekly_sketches.agg(F.max("week")).scalar()
        )
        .filter("week < last_week")
        .withColumn(
            "later_week",
            F.expr("explode(sequence(week + 7, last_week, INTERVAL 7 DAYS))"),
        )
        .join(later_sketches, "later_week")
        .selectExpr(
            "week AS first_week",
            "later_week",
            "theta_sketch_estimate(sketch) AS first_assets",
            "theta_sketch_estimate(theta_intersection(sketch, later_sketch)) AS shared_assets",
        )
    )
