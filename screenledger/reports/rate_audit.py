"""Device-level mismatches between the numerator and denominator of the published outage rate.

A device is **reported** under a ranking if it appears in the feed at a site with that ranking and
is currently installed. This is the rate's numerator. It is **expected** under a ranking if the
inventory listed it as an installed screen at such a site on that date, and it appears in the feed
at any site. This is what the numerator would be if it covered the denominator's population.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.operators.day_masks import pack_days, unpack_days
from screenledger.operators.joins import lookup
from screenledger.reports.dimensions import (
    installed_ids,
    is_installed,
    under_each_ranking,
)
from screenledger.reports.screen_days import filter_history_since
from screenledger.sources.workspace import materialize
from screenledger.vocabulary import SCREEN_PRODUCT

# Day bitmasks per device: in the export, listed as a screen, as an installed screen, in the feed.
_MASK_COLUMNS = ("exported", "screen", "fleet", "issue")


def audit_outage_rate(
    feed: DataFrame,
    assets: DataFrame,
    history: DataFrame,
    accounts: DataFrame,
    since: dt.date,
) -> DataFrame:
    """List devices that are only reported or only expected, per published date and ranking.

    Reported-only devices have `effect` 1 and the first matching `reason`: `not_exported`,
    `other_product`, `not_installed` or `other_ranking`. Expected-only devices have `effect` -1
    and the reason `not_current`, or `other_ranking` if reported under a different ranking.
    """
    device_masks = materialize(_day_masks_per_ranking(feed, history, accounts, since))
    published_days = device_masks.groupBy("ranking", "block").agg(
        F.bit_or("fleet").alias("rated")
    )
    device_window = Window.partitionBy("ams_id", "block")
    combined_masks = {
        f"any_{name}": F.bit_or(name).over(device_window) for name in _MASK_COLUMNS
    }
    mismatches = (
        device_masks.filter(not_null("ams_id"))
        .withColumns(combined_masks)
        .filter("any_issue != 0")
        .transform(
            lookup,
            installed_ids(assets).withColumn("is_current", F.lit(True)),
            "ams_id",
        )
        .withColumn("reported", F.expr("if(is_current, issue, 0)"))
        .withColumn("days", F.expr("reported ^ (fleet & any_issue)"))
        .filter("days != 0")
        .transform(lookup, published_days, ["ranking", "block"], "inner")
        .withColumn("days", F.expr("days & rated"))
    )
    reason = (
        F.when(F.isnull("is_current"), "not_current")
        .when(~F.col("any_exported"), "not_exported")
        .when(~F.col("any_screen"), "other_product")
        .when(~F.col("any_fleet"), "not_installed")
        .otherwise("other_ranking")
    )
    return unpack_days(mismatches, "reported", *combined_masks).select(
        "date",
        "ranking",
        "ams_id",
        F.expr("if(reported, 1, -1) AS effect"),
        reason.alias("reason"),
    )


def _day_masks_per_ranking(
    feed: DataFrame, history: DataFrame, accounts: DataFrame, since: dt.date
) -> DataFrame:
    """Compute the `_MASK_COLUMNS` per `ams_id`, block and ranking, including the null ranking."""
    recent_history = filter_history_since(history, since)
    flags = {
        "is_screen": F.col("product") == SCREEN_PRODUCT,
        "is_installed": is_installed(),
    }
    inventory = pack_days(
        recent_history.withColumns(flags), ["ams_id", "cmh_id", *flags]
    ).selectExpr(
        "*",
        "days AS exported",
        "if(is_screen, days, 0) AS screen",
        "if(is_screen AND is_installed, days, 0) AS fleet",
    )
    issues = pack_days(feed.filter(F.col("date") >= since), ["ams_id", "cmh_id"])
    return (
        inventory.unionByName(
            issues.withColumn("issue", F.col("days")), allowMissingColumns=True
        )
        .transform(under_each_ranking, accounts)
        .groupBy("ams_id", "block", "ranking")
        .agg(*(F.zeroifnull(F.bit_or(name)).alias(name) for name in _MASK_COLUMNS))
    )
