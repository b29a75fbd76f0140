"""Individual outage cases and statistics on their duration and recurrence."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger import clock
from screenledger.plans.defaults import output_path
from screenledger.reports import cases, recovery
from screenledger.sources.inputs import read_feed, read_table, read_tables
from screenledger.sources.outputs import create_table
from screenledger.sources.workspace import keeps_only_result


def outage_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    today: dt.date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one row per outage case to a new table."""
    today = today or clock.today()
    (feed,), first_day = read_feed(spark, data_dir)
    cases_df = cases.outage_cases(feed, today, first_day)
    return create_table(cases_df, output_path(spark, output_dir, "outage_cases"))


def bridged_outage_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    today: dt.date | None = None,
    tolerance: int = 1,
) -> DataFrame:
    """Merge cases separated only by a missing feed day or a brief recovery."""
    today = today or clock.today()
    return cases.bridged_outage_cases(
        read_table(spark, data_dir, "issue_daily"), today, tolerance
    )


@keeps_only_result
def open_case_worklist(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Build the field service worklist from today's open cases."""
    today = today or clock.today()
    tables = read_tables(
        spark, data_dir, "issue_daily", "accounts", "cases", needs=["closed_at"]
    )
    return cases.open_case_worklist(*tables, today)


@keeps_only_result
def case_closure_reasons(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Classify each closed case by whether the device actually recovered."""
    today = today or clock.today()
    feed, history = read_tables(spark, data_dir, "issue_daily", "assets_history")
    return cases.case_closure_reasons(feed, history, today)


@keeps_only_result
def sample_cases_for_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    today: dt.date | None = None,
    size: int = cases.AUDIT_SAMPLE_SIZE,
) -> DataFrame:
    """Draw a deterministic sample of closed cases, stratified by ranking."""
    today = today or clock.today()
    feed, accounts = read_tables(spark, data_dir, "issue_daily", "accounts")
    return cases.sample_cases_for_audit(feed, accounts, today, size)


def case_duration_stats(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Summarise the days to recovery per device type and ranking."""
    today = today or clock.today()
    tables, first_day = read_feed(spark, data_dir, "accounts")
    return recovery.case_duration_stats(*tables, today, first_day)


def case_reopen_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    today: dt.date | None = None,
    within_days: int = 7,
) -> DataFrame:
    """Compute the share of closed cases that reopen within `within_days` days."""
    today = today or clock.today()
    feed = read_table(spark, data_dir, "issue_daily")
    return recovery.case_reopen_rates(feed, today, within_days)


def case_survival_curve(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Estimate the probability that a case is still open after each number of days."""
    today = today or clock.today()
    (feed,), first_day = read_feed(spark, data_dir)
    return recovery.case_survival_curve(feed, today, first_day)
