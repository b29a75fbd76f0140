"""Run the streaming jobs by replaying the archived tables in `batches` micro-batches."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger import clock
from screenledger.plans.defaults import output_path
from screenledger.sources.inputs import read_tables
from screenledger.streaming.alerts import SiteAlerts, TicketRecurrence
from screenledger.streaming.clean_feed import CleanFeed
from screenledger.streaming.inventory_changes import InventoryChanges
from screenledger.streaming.live_cases import LiveOutageCases
from screenledger.streaming.live_counts import LiveCaseLedger, LiveDisconnects
from screenledger.streaming.replay import NUM_BATCHES, replay
from screenledger.streaming.timely_counts import TimelyCounts


def stream_issue_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert feed rows by device and day, removing duplicates and applying corrections."""
    job = CleanFeed(spark, output_path(spark, output_dir, "clean_feed"))
    return replay(job, data_dir, batches)


def stream_disconnects_by_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the counts of disconnected installed devices."""
    assets, accounts = read_tables(spark, data_dir, "assets", "accounts")
    path = output_path(spark, output_dir, "live_disconnects")
    return replay(LiveDisconnects(spark, path, assets, accounts), data_dir, batches)


def stream_case_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
    today: dt.date | None = None,
) -> DataFrame:
    """Incrementally update the case ledger, restating days affected by late-arriving rows."""
    today = today or clock.today()
    job = LiveCaseLedger(
        spark, output_path(spark, output_dir, "live_case_ledger"), today
    )
    return replay(job, data_dir, batches)


def stream_outage_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
    today: dt.date | None = None,
) -> DataFrame:
    """Incrementally update the outage cases table, merging cases when a gap is filled."""
    today = today or clock.today()
    job = LiveOutageCases(
        spark, output_path(spark, output_dir, "live_outage_cases"), today
    )
    return replay(job, data_dir, batches)


def stream_timely_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Maintain daily open-case counts, finalized after three days of allowed lateness."""
    job = TimelyCounts(spark, output_path(spark, output_dir, "timely_counts"))
    return replay(job, data_dir, batches)


def stream_site_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Emit one alert per site and day when the site's third device is reported down."""
    job = SiteAlerts(spark, output_path(spark, output_dir, "site_alerts"))
    return replay(job, data_dir, batches)


def stream_ticket_recurrence(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Report devices that are down again within a week of ticket closure."""
    job = TicketRecurrence(spark, output_path(spark, output_dir, "ticket_recurrence"))
    return replay(job, data_dir, batches)


def stream_inventory_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Log device status and site changes detected in the inventory exports."""
    job = InventoryChanges(spark, output_path(spark, output_dir, "inventory_changes"))
    return replay(job, data_dir, batches)
