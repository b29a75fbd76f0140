"""Case flags and the daily ledgers built on them."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger import clock
from screenledger.reports import flags, ledger
from screenledger.sources.inputs import read_feed, read_table
from screenledger.sources.outputs import publish_view


def daily_case_summary(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Publish the view of open, new and closed cases per device type and day."""
    today = today or clock.today()
    (feed_df,), first_day = read_feed(spark, data_dir)
    return publish_view(
        ledger.daily_case_summary(feed_df, today, first_day), "daily_case_summary"
    )


def lead_case_ledger(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Publish the legacy ledger view, whose balances come from the next reported day."""
    today = today or clock.today()
    (feed_df,), first_day = read_feed(spark, data_dir)
    return publish_view(
        ledger.lead_case_ledger(feed_df, today, first_day), "lead_case_ledger"
    )


def case_ledger(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Publish the roll-forward view of case balances per device type and day."""
    today = today or clock.today()
    (feed_df,), first_day = read_feed(spark, data_dir)
    return publish_view(ledger.case_ledger(feed_df, today, first_day), "case_ledger")


def case_ledger_by_rank(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Publish the view of the case ledger grouped by site ranking."""
    today = today or clock.today()
    tables, first_day = read_feed(spark, data_dir, "accounts")
    ledger_df = ledger.case_ledger_by_rank(*tables, today, first_day)
    return publish_view(ledger_df, "case_ledger_by_rank")


def ledger_balance_check(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Reconcile each day's net cases with the next day's starting balance."""
    today = today or clock.today()
    (feed_df,), first_day = read_feed(spark, data_dir)
    return ledger.ledger_balance_check(feed_df, today, first_day)


def ledger_entries(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Return the device-level entries that the ledger aggregates."""
    today = today or clock.today()
    (feed_df,), first_day = read_feed(spark, data_dir)
    return ledger.ledger_entries(feed_df, today, first_day)


def asset_site_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one inventory id and one site to each tag in the feed."""
    return ledger.asset_site_map(read_table(spark, data_dir, "issue_daily"))


def closing_counts(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Count devices with ongoing and closed cases per device type and day."""
    today = today or clock.today()
    (feed_df,), first_day = read_feed(spark, data_dir)
    return ledger.closing_counts(feed_df, today, first_day)


def opening_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices with ongoing and new cases per device type, dated to the previous day."""
    (feed_df,), first_day = read_feed(spark, data_dir)
    return ledger.opening_counts(feed_df, first_day)


def ledger_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed date and the day before it, without duplicates."""
    return ledger.ledger_dates(read_table(spark, data_dir, "issue_daily"))


def case_flags(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Add the `new_case` and `closed_case` flags to each feed row."""
    today = today or clock.today()
    (feed_df,), first_day = read_feed(spark, data_dir, keep_extra=True)
    return flags.case_flags(feed_df, today, first_day)


def flag_new_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the feed rows that open a case."""
    (feed_df,), first_day = read_feed(spark, data_dir, keep_extra=True)
    return flags.flag_new_case(feed_df, first_day)


def flag_closed_case(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Flag the feed rows that close a case."""
    today = today or clock.today()
    feed_df = read_table(spark, data_dir, "issue_daily", keep_extra=True)
    return flags.flag_closed_case(feed_df, today)


def hourly_gap_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with date gaps to the device's previous and next rows, to debug flags."""
    return flags.hourly_gap_flags(read_table(spark, data_dir, "issue_daily"))
