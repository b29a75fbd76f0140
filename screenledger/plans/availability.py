"""Availability of the screens that were installed on each day."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger.plans.defaults import REPORTED_SINCE
from screenledger.reports import availability
from screenledger.sources.inputs import read_tables
from screenledger.sources.workspace import keeps_only_result

_SCREEN_DAYS = ("assets_history", "issue_daily")


def point_in_time_outage_rate(
    spark: SparkSession, data_dir: str, *, since: dt.date = REPORTED_SINCE
) -> DataFrame:
    """Compute the percentage of installed screens that were down, per day and ranking."""
    tables = read_tables(spark, data_dir, *_SCREEN_DAYS, "accounts")
    return availability.point_in_time_outage_rate(*tables, since)


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability and failure metrics for each screen."""
    return availability.device_reliability(*read_tables(spark, data_dir, *_SCREEN_DAYS))


def site_monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly availability for each site."""
    return availability.site_monthly_availability(
        *read_tables(spark, data_dir, *_SCREEN_DAYS)
    )


@keeps_only_result
def site_wide_outages(
    spark: SparkSession, data_dir: str, *, min_screens: int = 2
) -> DataFrame:
    """Find the periods in which all screens at a site were down."""
    return availability.site_wide_outages(
        *read_tables(spark, data_dir, *_SCREEN_DAYS), min_screens
    )


def sku_outage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of screen-days with an outage for each hardware model (SKU)."""
    tables = read_tables(
        spark, data_dir, *_SCREEN_DAYS, "asset_registry", "sku", "sku_type"
    )
    return availability.sku_outage_rates(*tables)


def install_cohort_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute screen failures by weekly installation cohort and age in weeks."""
    return availability.install_cohort_failures(
        *read_tables(spark, data_dir, *_SCREEN_DAYS)
    )
