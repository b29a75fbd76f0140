"""Help desk ticket metrics and reconciliation against the outage cases in the feed."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows, not_null
from screenledger.functions.dates import (
    ONE_DAY,
    hour_boundaries_between,
    midnight,
    hours_to_days,
)
from screenledger.operators.calendars import daily_balance
from screenledger.operators.joins import lookup
from screenledger.operators.ranking import describe_durations
from screenledger.reports.cases import case_spans, filter_valid_rows
from screenledger.reports.dimensions import with_ranking
from screenledger.reports.reconciliation import CLOSURE_COLUMNS
from screenledger.sources.workspace import materialize


def ticket_case_match(
    closures: DataFrame, feed: DataFrame, today: dt.date
) -> DataFrame:
    """Match each ticket closure to its device's latest case starting on or before the closure.

    The `verdict` is `premature` if the case ended after the closure, else `resolved` or `no_case`.
    """
    device_window = Window.partitionBy("asset_id").orderBy("start_date")
    cases = (
        case_spans(filter_valid_rows(feed, today))
        .withColumn("next_start", F.lead("start_date").over(device_window))
        .withColumnRenamed("asset_id", "asset_name")
    )
    as_of_condition = F.expr(
        "start_date <= completed_date AND (next_start IS NULL OR completed_date < next_start)"
    )
    match_status = (
        F.when(F.isnull("lag_days"), "no_case")
        .when(F.col("lag_days") < 0, "premature")
        .otherwise("resolved")
    )
    return (
        lookup(
            closures.select(*CLOSURE_COLUMNS).distinct(),
            cases,
            "asset_name",
            where=as_of_condition,
        )
        .drop("next_start")
        .withColumn("lag_days", F.datediff("completed_date", "end_date"))
        .withColumn("verdict", match_status)
    )


def case_ticket_coverage(
    feed: DataFrame, tickets: DataFrame, today: dt.date
) -> DataFrame:
    """Return each case's count of overlapping site tickets and the days until one was opened.

    Per-site running totals avoid a range join between cases and tickets. The overlap is the number
    of tickets opened by the case's last day minus the number closed before its first.
    """
    cases = materialize(case_spans(filter_valid_rows(feed, today), "cmh_id"))
    case_boundaries = cases.selectExpr(
        "cmh_id",
        "explode(array(start_date, end_date)) AS date",
        "0 AS opened",
        "0 AS closed",
    )
    cumulative_window = Window.partitionBy("cmh_id").orderBy("date")
    lookahead_window = Window.partitionBy("cmh_id").orderBy(F.desc("date"))
    running_totals = (
        _ticket_movements(tickets, "cmh_id")
        .unionByName(case_boundaries)
        .groupBy("cmh_id", "date")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .select(
            "cmh_id",
            "date",
            F.sum("opened").over(cumulative_window).alias("opened_by"),
            (F.sum("closed").over(cumulative_window) - F.col("closed")).alias(
                "closed_before"
            ),
            F.min(F.expr("if(opened > 0, date, NULL)"))
            .over(lookahead_window)
            .alias("next_ticket"),
        )
    )
    start_totals = running_totals.selectExpr(
        "cmh_id", "date AS start_date", "closed_before", "next_ticket"
    )
    end_totals = running_totals.selectExpr("cmh_id", "date AS end_date", "opened_by")
    days_to_ticket = (
        "if(next_ticket <= end_date, datediff(next_ticket, start_date), NULL)"
    )
    return (
        cases.transform(lookup, start_totals, ["cmh_id", "start_date"])
        .transform(lookup, end_totals, ["cmh_id", "end_date"])
        .selectExpr(
            *cases.columns,
            "coalesce(opened_by - closed_before, 0) AS overlapping_tickets",
            f"{days_to_ticket} AS days_to_ticket",
        )
    )


def closure_count_comparison(
    feed: DataFrame, closures: DataFrame, today: dt.date
) -> DataFrame:
    """Count devices per day with a closure in both the feed and the help desk, or in only one."""
    feed_closures = (
        case_spans(filter_valid_rows(feed, today))
        .filter(F.col("end_date") < today)
        .selectExpr("asset_id", "end_date AS date", "true AS from_feed")
    )
    ticket_closures = closures.filter(
        not_null("asset_name", "completed_date")
    ).selectExpr(
        "asset_name AS asset_id", "completed_date AS date", "false AS from_feed"
    )
    return (
        feed_closures.unionByName(ticket_closures)
        .groupBy("asset_id", "date")
        .agg(
            F.expr("max(from_feed) AS in_feed"), F.expr("max(NOT from_feed) AS at_desk")
        )
        .groupBy("date")
        .agg(
            F.expr("count_if(in_feed AND at_desk) AS agreed"),
            F.expr("count_if(NOT at_desk) AS feed_only"),
            F.expr("count_if(NOT in_feed) AS ticket_only"),
        )
    )


def ticket_backlog(
    tickets: DataFrame, accounts: DataFrame, today: dt.date
) -> DataFrame:
    """Count tickets opened, closed and still open per site ranking, for every day through today."""
    opened_tickets = tickets.filter(F.col("opened_at") < midnight(today + ONE_DAY))
    first_day = opened_tickets.agg(F.to_date(F.min("opened_at"))).scalar()
    events = _ticket_movements(with_ranking(opened_tickets, accounts), "ranking")
    balances = daily_balance(events, ["ranking"], first_day, F.lit(today))
    return balances.withColumnRenamed("balance", "backlog")


def ticket_turnaround(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarise ticket resolution time in clock hours per cause and ranking.

    Only tickets with `closed_at` on or after `opened_at` are included.
    """
    closed_tickets = with_ranking(tickets.filter("closed_at >= opened_at"), accounts)
    group_keys = ["cause", "ranking"]
    return describe_durations(
        closed_tickets,
        group_keys,
        hour_boundaries_between("opened_at", "closed_at"),
        {"median_hours": 50},
    ).select(
        *group_keys,
        F.col("count").alias("tickets"),
        F.col("mean").alias("mean_hours"),
        "median_hours",
        hours_to_days(F.col("max")).alias("max_whole_days"),
    )


def _ticket_movements(tickets: DataFrame, key: str) -> DataFrame:
    """Explode each ticket into an open event and, if it has been closed, a close event."""
    return tickets.select(
        key,
        explode_rows(
            {"date": F.to_date("opened_at"), "opened": 1, "closed": 0},
            {"date": _closing_day(), "opened": 0, "closed": 1},
        ),
    ).filter(not_null("date"))


def _closing_day() -> Column:
    """Return the ticket's close date, clamped to be no earlier than its open date."""
    return F.when(
        not_null("closed_at"), F.to_date(F.greatest("opened_at", "closed_at"))
    )
