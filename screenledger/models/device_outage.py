"""Predict the probability that a working screen has an outage in the next week."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.dates import shift_dates
from screenledger.models.cutoffs import (
    HORIZON_DAYS,
    at_each_cutoff,
    days_covered,
    weekly_cutoffs,
)
from screenledger.models.scorecard import BinnedFeature, Scorecard
from screenledger.operators.joins import lookup
from screenledger.operators.spans import consecutive_days
from screenledger.reports.dimensions import with_ranking, with_sku
from screenledger.reports.screen_days import filter_history_on_days, identified_screens
from screenledger.sources.workspace import materialize

_LOOKBACK_DAYS = 56

_FEATURES = (
    BinnedFeature("outages", (1, 2, 3, 4, 6)),
    BinnedFeature("days_since_outage", (3, 7, 14, 28)),
    BinnedFeature("try_divide(down_days, outages)", (2, 4, 10)),
    BinnedFeature(
        "try_divide(cmh_id_outages - outages, cmh_id_screens - 1)", (0.25, 0.75, 1.5, 3)
    ),
    BinnedFeature("sku_id_outages / sku_id_screens", (0.5, 0.7, 0.9, 1.1, 1.4)),
    BinnedFeature("ranking", (3, 5, 7, 9)),
)


def predict_device_outage(
    history: DataFrame,
    feed: DataFrame,
    accounts: DataFrame,
    registry: DataFrame,
    cutoff: dt.date,
) -> DataFrame:
    """Return the next-week outage `risk` and `failed` label for each screen working on `cutoff`.

    The risk is based on recent outages at the screen, site and SKU level. The model is trained on
    every week of the feed that has ended by the cutoff.
    """
    cutoffs = weekly_cutoffs(feed, cutoff)
    screens = materialize(
        _get_installed_devices(history, cutoffs)
        .join(_build_outage_features(feed, cutoffs), ["ams_id", "cutoff"], "left")
        .filter("days_since_outage IS DISTINCT FROM 0")
        .fillna(0, ["outages", "failed"])
        .transform(with_ranking, accounts)
        .transform(with_sku, registry)
    )
    examples = screens
    for group_key in ("cmh_id", "sku_id"):
        totals = screens.groupBy(group_key, "cutoff").agg(
            F.sum("outages").alias(f"{group_key}_outages"),
            F.count("*").alias(f"{group_key}_screens"),
        )
        examples = lookup(examples, totals, [group_key, "cutoff"])
    scorecard = Scorecard.fit(
        examples.filter(F.col("cutoff") < cutoff), "failed", _FEATURES
    )
    return examples.filter(F.col("cutoff") == cutoff).select(
        "ams_id", "failed", scorecard.probability().alias("risk")
    )


def _get_installed_devices(history: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Return the screens listed in the export for each cutoff date."""
    return (
        identified_screens(filter_history_on_days(history, shift_dates(cutoffs, -1)))
        .groupBy("ams_id", F.to_date("export_date").alias("cutoff"))
        .agg(F.max("cmh_id").alias("cmh_id"), F.max("asset_tag").alias("asset_tag"))
    )


def _build_outage_features(feed: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Compute recent outage features and the next-week `failed` label per device and cutoff."""
    down_days = days_covered(1 - _LOOKBACK_DAYS, 0)
    days_since_outage = F.when(
        down_days > 0, F.expr("greatest(datediff(cutoff, end_date), 0)")
    )
    return (
        consecutive_days(feed.filter(not_null("ams_id", "date")), ["ams_id"])
        .transform(at_each_cutoff, cutoffs, _LOOKBACK_DAYS)
        .groupBy("ams_id", "cutoff")
        .agg(
            F.count_if(down_days > 0).alias("outages"),
            F.sum(down_days).alias("down_days"),
            F.min(days_since_outage).alias("days_since_outage"),
            F.max(days_covered(1, HORIZON_DAYS) > 0).cast("int").alias("failed"),
        )
    )
