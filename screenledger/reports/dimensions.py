"""Dimension lookups, deduplicated so that repeated keys cannot cause join fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.text import folded
from screenledger.operators.joins import lookup
from screenledger.vocabulary import ANDROID, INSTALLED, LINUX


def is_installed() -> Column:
    """Return a null-safe check that an inventory row's `status` is `INSTALLED`."""
    return F.col("status").eqNullSafe(INSTALLED)


def installed_ids(assets: DataFrame) -> DataFrame:
    """Return each distinct `ams_id` that the current inventory lists as installed."""
    return assets.filter(is_installed()).select("ams_id").distinct()


def site_rankings(accounts: DataFrame) -> DataFrame:
    """Return the maximum `ranking` for each `cmh_id`."""
    return accounts.groupBy("cmh_id").agg(F.max("ranking").alias("ranking"))


def with_ranking(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the maximum `ranking` of each row's site, or null if it has none."""
    return lookup(rows, site_rankings(accounts), "cmh_id")


def under_each_ranking(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join each row to every distinct `ranking` of its site (null if no account matches)."""
    return lookup(rows, accounts.select("cmh_id", "ranking").distinct(), "cmh_id")


def join_non_null_rankings(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Apply `under_each_ranking` and drop rows with a null ranking."""
    return under_each_ranking(rows, accounts).filter(not_null("ranking"))


def with_sku(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the maximum `sku_id` registered for `asset_tag`, or null if there is none."""
    tag_skus = registry.groupBy(folded("field_services_tag").alias("tag")).agg(
        F.max("sku_id").alias("sku_id")
    )
    return lookup(rows.withColumn("tag", folded("asset_tag")), tag_skus, "tag").drop(
        "tag"
    )


def sku_type_names(sku: DataFrame, sku_type: DataFrame) -> DataFrame:
    """Return the `type_name` of each `sku_id` with a known type."""
    models = sku.selectExpr("id AS sku_id", "sku_type_id")
    type_names = sku_type.selectExpr("id AS sku_type_id", "name AS type_name")
    return models.join(type_names, "sku_type_id").select("sku_id", "type_name")


def registered_types(
    registry: DataFrame, sku: DataFrame, sku_type: DataFrame
) -> DataFrame:
    """Return the upper-cased `tag` and the `type_name` of each registry row with a known type."""
    tags = registry.select(folded("field_services_tag").alias("tag"), "sku_id")
    return lookup(tags, sku_type_names(sku, sku_type), "sku_id", "inner").drop("sku_id")


def with_platforms(rows: DataFrame, tag_types: DataFrame) -> DataFrame:
    """Add `is_linux` and `is_android` by looking up `asset_tag` in `registered_types` output.

    Both can be true for a tag that is registered twice. Both are null for an unregistered tag.
    """
    platforms = tag_types.groupBy("tag").agg(
        F.max(F.col("type_name") == LINUX.sku_type).alias("is_linux"),
        F.max(F.col("type_name") == ANDROID.sku_type).alias("is_android"),
    )
    return lookup(rows.withColumn("tag", folded("asset_tag")), platforms, "tag").drop(
        "tag"
    )
