"""Support ticket metrics and reconciliation against outage cases."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger import clock
from screenledger.reports import help_desk
from screenledger.sources.inputs import read_tables
from screenledger.sources.workspace import keeps_only_result

_TIMES = ("opened_at", "closed_at")


def ticket_case_match(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Match each closed ticket to its outage and check whether the outage had ended by closure."""
    today = today or clock.today()
    closures_df, feed_df = read_tables(
        spark, data_dir, "closed_case_export", "issue_daily"
    )
    return help_desk.ticket_case_match(closures_df, feed_df, today)


@keeps_only_result
def case_ticket_coverage(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Report whether each outage had a ticket at its site, and the days until one was opened."""
    today = today or clock.today()
    feed_df, tickets_df = read_tables(
        spark, data_dir, "issue_daily", "cases", needs=_TIMES
    )
    return help_desk.case_ticket_coverage(feed_df, tickets_df, today)


def closure_count_comparison(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Reconcile daily closures between the feed and the help desk."""
    today = today or clock.today()
    feed_df, closures_df = read_tables(
        spark, data_dir, "issue_daily", "closed_case_export"
    )
    return help_desk.closure_count_comparison(feed_df, closures_df, today)


def ticket_backlog(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Compute the running backlog of open tickets per ranking and day."""
    today = today or clock.today()
    tickets_df, accounts_df = read_tables(
        spark, data_dir, "cases", "accounts", needs=_TIMES
    )
    return help_desk.ticket_backlog(tickets_df, accounts_df, today)


def ticket_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ticket turnaround time in hours, per cause and ranking."""
    tables = read_tables(spark, data_dir, "cases", "accounts", needs=[*_TIMES, "cause"])
    return help_desk.ticket_turnaround(*tables)
