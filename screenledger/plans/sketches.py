"""Approximate aggregations using bounded-memory sketches."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger import clock
from screenledger.jobs.stored_sketches import FleetSketches, WeeklyDeviceSketches
from screenledger.plans.defaults import output_path
from screenledger.reports import sketches
from screenledger.sources.inputs import read_table, read_tables


def approx_fleet_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    restate: bool = True,
) -> DataFrame:
    """Refresh the stored daily fleet sketches and use them to estimate fleet size per period.

    If `restate` is False, previously stored days keep the site rankings they were built with.
    """
    store = FleetSketches(spark, output_path(spark, output_dir, "daily_fleet_sketches"))
    store.refresh(*read_tables(spark, data_dir, "assets_history", "accounts"), restate)
    return sketches.approx_fleet_counts(store.read())


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Estimate case duration percentiles per device type."""
    today = today or clock.today()
    return sketches.approx_duration_quantiles(
        read_table(spark, data_dir, "issue_daily"), today
    )


def approx_heavy_sites(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: sites that account for a large share of feed rows."""
    return sketches.approx_heavy_sites(
        read_table(spark, data_dir, "issue_daily"), share
    )


def approx_weekly_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    today: dt.date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored weekly sketches of failing devices and estimate overlap between weeks."""
    today = today or clock.today()
    store = WeeklyDeviceSketches(
        spark, output_path(spark, output_dir, "weekly_device_sketches")
    )
    store.refresh(read_table(spark, data_dir, "issue_daily"), today)
    return sketches.approx_weekly_overlap(store.read())
