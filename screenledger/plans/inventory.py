"""Inventory change tracking and cross-system identity resolution for devices and accounts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger import clock
from screenledger.plans.defaults import output_path
from screenledger.reports import identity, inventory
from screenledger.sources.inputs import read_table, read_tables
from screenledger.sources.outputs import create_table
from screenledger.sources.workspace import keeps_only_result


def inventory_periods(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the inventory history to a new SCD Type 2 table, one row per validity period."""
    periods_df = inventory.state_periods(read_table(spark, data_dir, "assets_history"))
    return create_table(periods_df, output_path(spark, output_dir, "inventory_periods"))


def installed_fleet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the roll-forward of installed screen counts between consecutive exports."""
    return inventory.installed_fleet_ledger(
        read_table(spark, data_dir, "assets_history")
    )


def inventory_status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices that differ between the current inventory and its latest export."""
    assets_df, history_df = read_tables(spark, data_dir, "assets", "assets_history")
    return inventory.inventory_status_drift(assets_df, history_df)


def device_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tags with conflicting platforms in the source systems."""
    table_names = ("issue_daily", "asset_registry", "sku", "sku_type", "devices")
    return identity.device_type_conflicts(*read_tables(spark, data_dir, *table_names))


def tag_system_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags by the combination of source systems they appear in."""
    table_names = ("issue_daily", "assets_history", "asset_registry", "devices")
    return identity.tag_system_coverage(*read_tables(spark, data_dir, *table_names))


@keeps_only_result
def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group inventory ids into connected components linked by replaced and reused tags."""
    feed_df, history_df = read_tables(spark, data_dir, "issue_daily", "assets_history")
    return identity.device_identity_groups(feed_df, history_df)


@keeps_only_result
def account_group_outages(
    spark: SparkSession, data_dir: str, *, today: dt.date | None = None
) -> DataFrame:
    """Roll up outage device-days through the account hierarchy."""
    today = today or clock.today()
    tables = read_tables(
        spark, data_dir, "accounts", "issue_daily", needs=["parent_cmh_id"]
    )
    return identity.account_group_outages(*tables, today)
