"""Data quality checks to run on the input tables before relying on the reports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger import clock
from screenledger.jobs.publishing import INPUTS
from screenledger.reports import quality
from screenledger.sources.inputs import read_table, read_tables


def validate_inputs(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Count the rows that violate each data quality rule."""
    today = today or clock.today()
    tables = read_tables(
        spark,
        data_dir,
        "issue_daily",
        "assets_history",
        "assets",
        "accounts",
        "asset_registry",
        "closed_case_export",
    )
    return quality.validate_inputs(*tables, today)


def check_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that are unmatched or fan out in each lookup join."""
    return quality.check_join_keys(
        dict(zip(INPUTS, read_tables(spark, data_dir, *INPUTS)))
    )


def feed_calendar_health(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Report daily completeness and timeliness of the feed and the inventory export."""
    today = today or clock.today()
    tables = read_tables(
        spark, data_dir, "issue_daily", "assets_history", needs=["loaded_at"]
    )
    return quality.feed_calendar_health(*tables, today)


def feed_arrival_delays(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Report each day's cumulative device count by arrival delay."""
    today = today or clock.today()
    feed = read_table(spark, data_dir, "issue_daily", needs=["loaded_at"])
    return quality.feed_arrival_delays(feed, today)
