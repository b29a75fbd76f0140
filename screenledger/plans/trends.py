"""Trends in affected devices over time and across sites."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger import clock
from screenledger.reports import trends
from screenledger.sources.inputs import read_feed, read_table, read_tables
from screenledger.sources.workspace import keeps_only_result


def weekly_issue_rollup(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Count affected devices and sites per week, device type and ranking, with subtotals."""
    today = today or clock.today()
    feed, accounts = read_tables(spark, data_dir, "issue_daily", "accounts")
    return trends.weekly_issue_rollup(feed, accounts, today)


def dense_site_ledger(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Build a roll-forward case ledger with one row per site and calendar day."""
    today = today or clock.today()
    (feed,), first_day = read_feed(spark, data_dir)
    return trends.dense_site_ledger(feed, today, first_day)


def rolling_affected_devices(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Count distinct affected devices over rolling 1-, 7- and 28-day windows."""
    today = today or clock.today()
    (feed,), first_day = read_feed(spark, data_dir)
    return trends.rolling_affected_devices(feed, today, first_day=first_day)


def outage_spike_days(
    spark: SparkSession,
    data_dir: str,
    *,
    today: dt.date | None = None,
    factor: float = 2.0,
) -> DataFrame:
    """Flag days with a spike in new outages for each device type."""
    today = today or clock.today()
    return trends.outage_spike_days(
        read_table(spark, data_dir, "issue_daily"), today, factor
    )


@keeps_only_result
def worst_sites_by_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    today: dt.date | None = None,
    days: int = 28,
    limit: int = 10,
) -> DataFrame:
    """List the top `limit` sites per ranking by device-days of downtime in the last `days` days."""
    today = today or clock.today()
    feed, accounts = read_tables(spark, data_dir, "issue_daily", "accounts")
    return trends.worst_sites_by_rank(feed, accounts, today, days, limit)
