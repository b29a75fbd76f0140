"""Relationships between tags, inventory ids and accounts across the source systems."""

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.text import normalize_tag, folded
from screenledger.operators.day_masks import pack_days, total_days
from screenledger.operators.graphs import (
    break_cycles,
    connected_components,
    aggregate_subtrees,
)
from screenledger.operators.joins import lookup
from screenledger.reports.cases import filter_valid_rows
from screenledger.reports.dimensions import registered_types
from screenledger.sources.workspace import materialize
from screenledger.vocabulary import ANDROID, LINUX


def device_type_conflicts(
    feed: DataFrame,
    registry: DataFrame,
    sku: DataFrame,
    sku_type: DataFrame,
    devices: DataFrame,
) -> DataFrame:
    """Find tags classified as both Linux and Android players, with the type each system reports."""

    def classify_tags(
        df: DataFrame, type_col: str, linux_type: str, android_type: str
    ) -> DataFrame:
        players = df.filter(
            F.col(type_col).isin(linux_type, android_type)
        ).withColumnRenamed("asset_id", "tag")
        return players.select("tag", (F.col(type_col) == linux_type).alias("is_linux"))

    tag_types = registered_types(registry, sku, sku_type)
    systems = {
        "feed": classify_tags(feed, "device_type", LINUX.feed_type, ANDROID.feed_type),
        "registry": classify_tags(
            tag_types, "type_name", LINUX.sku_type, ANDROID.sku_type
        ),
        "devices": classify_tags(
            devices, "type", LINUX.enrolment_type, ANDROID.enrolment_type
        ),
    }
    reported_type_cols = []
    for system in systems:
        has_linux = F.expr(f"any(system = '{system}' AND is_linux)")
        has_android = F.expr(f"any(system = '{system}' AND NOT is_linux)")
        reported_type = (
            F.when(has_linux & has_android, "BOTH")
            .when(has_linux, LINUX.feed_type)
            .when(has_android, ANDROID.feed_type)
        )
        reported_type_cols.append(reported_type.alias(f"{system}_says"))
    return (
        _union_system_tags(systems)
        .groupBy("tag")
        .agg(F.expr("min(is_linux) != max(is_linux) AS disputed"), *reported_type_cols)
        .filter("disputed")
        .drop("disputed")
    )


def tag_system_coverage(
    feed: DataFrame, history: DataFrame, registry: DataFrame, devices: DataFrame
) -> DataFrame:
    """Count tags in each combination of the four systems, with the minimum tag as an example."""
    systems = {
        "in_feed": feed.selectExpr("asset_id AS tag"),
        "in_inventory": history.selectExpr("asset_tag AS tag"),
        "in_registry": registry.selectExpr("field_services_tag AS tag"),
        "in_devices": devices.selectExpr("asset_id AS tag"),
    }
    return (
        _union_system_tags(systems)
        .groupBy("tag")
        .agg(*(F.max(F.col("system") == system).alias(system) for system in systems))
        .groupBy(*systems)
        .agg(F.count("*").alias("tags"), F.min("tag").alias("first_tag"))
    )


def device_identity_groups(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Group inventory ids into connected components linked by shared tags.

    Each group is identified by its minimum id and includes its device and tag counts.
    """
    id_tags = materialize(
        feed.select("ams_id", "asset_id")
        .union(history.select("ams_id", "asset_tag"))
        .filter(not_null("ams_id"))
        .distinct()
        .select("ams_id", normalize_tag("asset_id").alias("tag"))
    )
    # Linking each id to the tag's minimum id connects all ids sharing the tag with one edge each.
    min_ids = (
        id_tags.filter(not_null("tag"))
        .groupBy("tag")
        .agg(F.min("ams_id").alias("owner"))
    )
    edges = lookup(id_tags, min_ids, "tag", "inner").selectExpr(
        "ams_id AS source", "owner AS target"
    )
    components = connected_components(edges).withColumnRenamed("node", "ams_id")

    members = (
        id_tags.selectExpr("ams_id", "0 AS tags")
        .union(min_ids.selectExpr("owner", "1"))
        .groupBy("ams_id")
        .agg(F.sum("tags").alias("tags"))
        .join(components, "ams_id", "left")
        .withColumn("group_id", F.coalesce("component", "ams_id"))
    )
    group_counts = members.groupBy("group_id").agg(
        F.count("*").alias("group_devices"), F.sum("tags").alias("group_tags")
    )
    return lookup(members.select("ams_id", "group_id"), group_counts, "group_id")


def account_group_outages(
    accounts: DataFrame, feed: DataFrame, today: dt.date
) -> DataFrame:
    """Return each account's downtime in device-days, alone and rolled up with its descendants.

    An account with several parents uses the maximum parent id. Unknown parents are ignored, and
    a cycle is broken by removing the parent link of the account with the minimum id.
    """
    sites = (
        accounts.filter(not_null("cmh_id"))
        .groupBy(F.col("cmh_id").alias("node"))
        .agg(F.max("parent_cmh_id").alias("claimed"))
    )
    downtime = (
        pack_days(filter_valid_rows(feed, today), ["cmh_id", "asset_id"])
        .groupBy(F.col("cmh_id").alias("node"))
        .agg(total_days("days").alias("asset_days"))
    )
    nodes = materialize(
        lookup(sites, sites.selectExpr("node AS claimed", "node AS parent"), "claimed")
        .join(downtime, "node", "left")
        .selectExpr(
            "node", "parent", "1L AS sites", "coalesce(asset_days, 0) AS asset_days"
        )
    )
    return (
        aggregate_subtrees(break_cycles(nodes), ["sites", "asset_days"])
        .join(nodes.selectExpr("node", "asset_days AS own_asset_days"), "node")
        .selectExpr(
            "node AS cmh_id",
            "root AS root_cmh_id",
            "depth",
            "own_asset_days",
            "sites AS tree_sites",
            "asset_days AS tree_asset_days",
        )
    )


def _union_system_tags(systems: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources with a `system` label, keeping non-empty tags and upper-casing them."""
    labelled_dfs = (
        df.withColumn("system", F.lit(system)) for system, df in systems.items()
    )
    combined_df = reduce(DataFrame.unionByName, labelled_dfs)
    return combined_df.filter("tag != ''").withColumn("tag", folded("tag"))
