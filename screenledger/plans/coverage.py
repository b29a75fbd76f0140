"""Disconnects by site ranking: installed fleet coverage and the current snapshot."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger import clock
from screenledger.jobs.inventory_loading import InventoryHistory
from screenledger.jobs.publishing import COVERAGE_INPUTS
from screenledger.plans.defaults import REPORTED_SINCE, output_path
from screenledger.reports import coverage, rate_audit, snapshot
from screenledger.sources.inputs import read_feed, read_tables
from screenledger.sources.outputs import publish_view
from screenledger.sources.workspace import keeps_only_result

_RANKED_FEED = ("issue_daily", "assets", "accounts")


def fleet_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    since: dt.date = REPORTED_SINCE,
    loaded_dir: str | None = None,
) -> DataFrame:
    """Publish the view of installed and disconnected screens per day and ranking.

    If `loaded_dir` is set, read the history that `load_inventory_exports` wrote to that
    `output_dir`. It excludes incomplete exports, and partitions before `since` are pruned.
    """
    if loaded_dir is None:
        tables = read_tables(spark, data_dir, *COVERAGE_INPUTS)
    else:
        history_table = InventoryHistory(
            spark, output_path(spark, loaded_dir, "inventory")
        ).history
        if not history_table.revisions():
            raise FileNotFoundError(f"no inventory has been loaded into {loaded_dir}")
        tables = [
            history_table.read(),
            *read_tables(spark, data_dir, *COVERAGE_INPUTS[1:]),
        ]
    return publish_view(coverage.fleet_coverage(*tables, since), "fleet_coverage")


def rank_band_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    since: dt.date = REPORTED_SINCE,
    split: int = coverage.BAND_BOUNDARY,
    loaded_dir: str | None = None,
) -> DataFrame:
    """Publish the view of the disconnected percentage per ranking band, from `fleet_coverage`."""
    coverage_df = fleet_coverage(spark, data_dir, since=since, loaded_dir=loaded_dir)
    return publish_view(coverage.rank_band_rate(coverage_df, split), "rank_band_rate")


@keeps_only_result
def audit_outage_rate(
    spark: SparkSession, data_dir: str, *, since: dt.date = REPORTED_SINCE
) -> DataFrame:
    """List the devices that inflate or deflate the published outage rate, each with the reason."""
    tables = read_tables(
        spark, data_dir, "issue_daily", "assets", "assets_history", "accounts"
    )
    return rate_audit.audit_outage_rate(*tables, since)


def daily_total_joinback(
    spark: SparkSession, data_dir: str, *, since: dt.date = REPORTED_SINCE
) -> DataFrame:
    """Return disconnect counts per day and ranking, with the daily total on each row."""
    tables = read_tables(spark, data_dir, *COVERAGE_INPUTS)
    return coverage.daily_total_joinback(coverage.fleet_coverage(*tables, since))


def installed_fleet_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installed screens per day, ranking and platform over the whole history."""
    table_names = ("assets_history", "accounts", "asset_registry", "sku", "sku_type")
    return coverage.installed_fleet_by_rank(*read_tables(spark, data_dir, *table_names))


def disconnects_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disconnected installed devices per day, ranking and platform over the whole feed."""
    return coverage.disconnects_by_rank(*read_tables(spark, data_dir, *_RANKED_FEED))


def current_snapshot(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Publish the view of today's cases and yesterday's closures per ranking."""
    today = today or clock.today()
    tables = read_tables(spark, data_dir, *_RANKED_FEED)
    return publish_view(snapshot.current_snapshot(*tables, today), "current_snapshot")


def daily_rank_summary(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Compute the snapshot metrics for every day."""
    today = today or clock.today()
    tables, first_day = read_feed(spark, data_dir, "assets", "accounts")
    return snapshot.daily_rank_summary(*tables, today, first_day)


def installed_case_flags(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Return the flagged rows for installed devices that the snapshot aggregates."""
    today = today or clock.today()
    tables, first_day = read_feed(spark, data_dir, "assets", "accounts")
    return snapshot.installed_case_flags(*tables, today, first_day)
