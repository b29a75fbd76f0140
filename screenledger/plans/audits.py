"""Audit reports and reconciliation of closed tickets against the inventory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger import clock
from screenledger.plans.defaults import output_path
from screenledger.reports import audits, reconciliation
from screenledger.sources.inputs import read_table, read_tables
from screenledger.sources.outputs import create_table
from screenledger.sources.workspace import keeps_only_result
from screenledger.vocabulary import LINUX

_RECONCILED = ("closed_case_export", "cases", "assets_history")


def case_device_audit(
    spark: SparkSession, data_dir: str, *, sites: list[int] | None = None
) -> DataFrame:
    """List the media players at the site of each closed ticket."""
    tables = read_tables(
        spark, data_dir, "closed_case_export", "cases", "clinics", "devices"
    )
    return audits.case_device_audit(*tables, sites)


def recent_closed_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    now: dt.datetime | None = None,
    device_type: str = LINUX.feed_type,
    lookback_days: int = audits.LOOKBACK_DAYS,
    closed_only: bool = True,
) -> DataFrame:
    """List devices of the given type with a recently closed case."""
    now = now or clock.now()
    feed = read_table(spark, data_dir, "issue_daily")
    return audits.recent_closed_cases(
        feed, now, device_type, lookback_days, closed_only
    )


def players_with_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the enrolled media players that have ever appeared in the issue feed."""
    return audits.players_with_issues(
        *read_tables(spark, data_dir, "devices", "issue_daily")
    )


def reconcile_closed_cases(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each closed ticket's matching inventory devices to a table that must not yet exist."""
    matches = reconciliation.reconcile_closed_cases(
        *read_tables(spark, data_dir, *_RECONCILED)
    )
    return create_table(
        matches, output_path(spark, output_dir, "reconcile_closed_cases")
    )


@keeps_only_result
def unreconciled_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List closed tickets with no inventory match, with the reason for each."""
    return reconciliation.unreconciled_tickets(
        *read_tables(spark, data_dir, *_RECONCILED)
    )


@keeps_only_result
def suggest_ticket_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended asset tag for each mistyped asset name."""
    return reconciliation.suggest_ticket_tags(
        *read_tables(spark, data_dir, *_RECONCILED)
    )
