"""Outage case reports. A case is a run of consecutive days on which a device is in the feed.

Unlike the flags used by the ledgers, cases ignore duplicates and exclude rows with a null tag, a
null date or a future date.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.operators.calendars import first_date_from_lower_bound, observed_days
from screenledger.operators.day_masks import (
    block_of_date,
    has_date,
    pack_days,
    unpack_days,
    unpack_runs,
)
from screenledger.operators.joins import lookup
from screenledger.operators.ranking import top_n_per_group, with_global_row_number
from screenledger.operators.spans import (
    consecutive_days,
    group_spans,
    merge_spans,
    span_days,
)
from screenledger.reports.dimensions import is_installed, site_rankings, with_ranking
from screenledger.reports.inventory import state_periods
from screenledger.sources.workspace import materialize

AUDIT_SAMPLE_SIZE = 20


def filter_valid_rows(feed: DataFrame, today: dt.date) -> DataFrame:
    """Keep feed rows with a non-null `asset_id` and a date on or before `today`."""
    return feed.filter(not_null("asset_id") & (F.col("date") <= today))


def case_spans(
    valid_rows: DataFrame, *attributes: str, taken_on: str = "start_date"
) -> DataFrame:
    """Group `filter_valid_rows` output into cases with `asset_id`, `start_date` and `end_date`.

    Each column in `attributes` takes its maximum value on the case's first day, or on its last
    day if `taken_on` is `end_date`.
    """
    if not attributes:
        return consecutive_days(valid_rows, ["asset_id"])
    return _masks_to_spans(
        pack_days(valid_rows, ["asset_id", *attributes]), attributes, taken_on
    )


def _masks_to_spans(
    masks: DataFrame, attributes: Sequence[str], taken_on: str
) -> DataFrame:
    if taken_on == "start_date":
        opposite_bound, agg_func = F.max("end_date").alias("end_date"), F.min_by
    else:
        opposite_bound, agg_func = F.min("start_date").alias("start_date"), F.max_by
    # Every row on a case's first day starts a segment, and every row on its last day ends one.
    segments = (
        unpack_runs(masks)
        .groupBy("asset_id", taken_on)
        .agg(opposite_bound, *(F.max(name).alias(name) for name in attributes))
    )
    return merge_spans(
        segments,
        ["asset_id"],
        *(agg_func(name, taken_on).alias(name) for name in attributes)
    )


def outage_cases(
    feed: DataFrame, today: dt.date, first_day: Column | None = None
) -> DataFrame:
    """Return each case with its duration, per-device sequence number, and initial type and site.

    `is_open` marks cases that include today, and `opening_stock` marks those that start on the
    feed's first day. Passing `first_day` from the feed's metadata avoids a second scan.
    """
    valid_rows = filter_valid_rows(feed, today)
    device_window = Window.partitionBy("asset_id").orderBy("start_date")
    healthy_days = F.datediff("start_date", F.lag("end_date").over(device_window)) - 1
    return case_spans(valid_rows, "device_type", "cmh_id").select(
        "asset_id",
        "start_date",
        "end_date",
        span_days().alias("days"),
        F.row_number().over(device_window).alias("case_no"),
        healthy_days.alias("healthy_days_before"),
        (F.col("end_date") == today).alias("is_open"),
        (
            F.col("start_date") == first_date_from_lower_bound(valid_rows, first_day)
        ).alias("opening_stock"),
        "device_type",
        "cmh_id",
    )


def bridged_outage_cases(
    feed: DataFrame, today: dt.date, tolerance: int = 1
) -> DataFrame:
    """Merge a device's cases that are separated by at most `tolerance` apparently healthy days.

    Days missing from the entire feed are not counted as healthy, since device status is unknown.
    """
    valid_rows = filter_valid_rows(feed, today)
    feed_days = F.broadcast(observed_days(valid_rows))
    indexed_cases = (
        case_spans(valid_rows)
        .join(
            feed_days.selectExpr("date AS start_date", "day_no AS first_no"),
            "start_date",
        )
        .join(feed_days.selectExpr("date AS end_date", "day_no AS last_no"), "end_date")
    )
    device_window = Window.partitionBy("asset_id").orderBy("start_date")
    healthy_days = F.col("first_no") - F.lag("last_no").over(device_window) - 1
    return group_spans(
        indexed_cases,
        ["asset_id"],
        healthy_days <= tolerance,
        F.sum(span_days()).cast("int").alias("issue_days"),
        F.count("*").cast("int").alias("pieces"),
    )


def open_case_worklist(
    feed: DataFrame, accounts: DataFrame, tickets: DataFrame, today: dt.date
) -> DataFrame:
    """Prioritise open cases by lowest ranking, then oldest, and add each site's open ticket count."""
    open_cases = (
        case_spans(filter_valid_rows(feed, today), "cmh_id", taken_on="end_date")
        .filter(F.col("end_date") == today)
        .select("asset_id", "start_date", span_days().alias("age_days"), "cmh_id")
    )
    open_ticket_counts = (
        tickets.filter(F.isnull("closed_at"))
        .groupBy("cmh_id")
        .agg(F.count("*").alias("open_tickets"))
    )
    sites = site_rankings(accounts).join(open_ticket_counts, "cmh_id", "full")
    queue = lookup(open_cases, sites, "cmh_id")
    sort_order = [F.asc_nulls_last("ranking"), F.desc("age_days"), F.asc("asset_id")]
    return with_global_row_number(
        queue.fillna({"open_tickets": 0}), sort_order, "queue_position"
    )


def case_closure_reasons(
    feed: DataFrame, history: DataFrame, today: dt.date
) -> DataFrame:
    """Classify why each closed case ended, based on the day after its end date.

    The `reason` is `feed_gap` if that day is missing from the feed, `relabelled` if the inventory
    id is still reported under another tag, and otherwise `recovered`, `uninstalled` or `unknown`
    according to the latest inventory state as of that day.
    """
    masks = materialize(
        pack_days(filter_valid_rows(feed, today), ["asset_id", "ams_id"])
    )
    feed_days = unpack_days(masks.groupBy("block").agg(F.bit_or("days").alias("days")))
    reported_masks = masks.groupBy("ams_id", "block").agg(
        F.bit_or("days").alias("reported")
    )
    closed_cases = (
        _masks_to_spans(masks, ["ams_id"], "end_date")
        .filter(F.col("end_date") < today)
        .withColumn("date", F.date_add("end_date", 1))
        .withColumn("block", block_of_date())
    )
    periods = state_periods(
        history.withColumn("installed", is_installed()), ["installed"]
    )
    as_of_condition = F.expr(
        "valid_from <= date AND (valid_to IS NULL OR date < valid_to)"
    )
    reason = (
        F.when(F.isnull("day_no"), "feed_gap")
        .when(has_date("reported"), "relabelled")
        .when(F.isnull("installed"), "unknown")
        .when(F.col("installed"), "recovered")
        .otherwise("uninstalled")
    )
    return (
        closed_cases.join(F.broadcast(observed_days(feed_days)), "date", "left")
        .transform(lookup, reported_masks, ["ams_id", "block"])
        .transform(lookup, periods, "ams_id", where=as_of_condition)
        .select("asset_id", "end_date", "ams_id", reason.alias("reason"))
    )


def sample_cases_for_audit(
    feed: DataFrame, accounts: DataFrame, today: dt.date, size: int = AUDIT_SAMPLE_SIZE
) -> DataFrame:
    """Sample `size` closed cases per ranking, ordering by a hash so the result is deterministic."""
    closed_cases = case_spans(filter_valid_rows(feed, today), "cmh_id").filter(
        F.col("end_date") < today
    )
    hashed_cases = with_ranking(closed_cases, accounts).withColumn(
        "lot",
        F.sha2(F.concat_ws("|", "asset_id", F.col("start_date").cast("string")), 256),
    )
    return top_n_per_group(
        hashed_cases, ["ranking"], [F.asc("lot")], size, F.lit(1)
    ).selectExpr(
        "asset_id",
        "start_date",
        "end_date",
        "cmh_id",
        "ranking",
        "group_total AS stratum_cases",
    )
