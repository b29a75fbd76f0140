"""Effects of site ranking, platform and weekends on the odds of a screen outage."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows
from screenledger.models.logistic import fit_logistic
from screenledger.operators.day_masks import (
    keep_greatest_per_day,
    pack_days,
    unpack_days,
)
from screenledger.reports.dimensions import (
    registered_types,
    with_platforms,
    with_ranking,
)
from screenledger.reports.screen_days import identified_screens, with_down_days
from screenledger.sources.workspace import materialize
from screenledger.vocabulary import HIGHEST_RANKING, LOWEST_RANKING

TERMS = ("intercept", "ranking", "weekend", "android")
L2_PENALTY = 0.0005

_SCHEMA = "term string, odds_ratio double, screen_days bigint"


def outage_risk_factors(
    history: DataFrame,
    feed: DataFrame,
    accounts: DataFrame,
    registry: DataFrame,
    sku: DataFrame,
    sku_type: DataFrame,
    penalty: float = L2_PENALTY,
) -> DataFrame:
    """Return each term's odds ratio from a logistic model of screen-days at regularly ranked sites.

    The fit minimises the mean log loss plus `penalty` times the squared coefficients, excluding
    the intercept. The result is empty unless the data contains both up and down screen-days.
    """
    tag_types = registered_types(registry, sku, sku_type)
    counts_df = materialize(outcome_counts(history, feed, accounts, tag_types))
    # Collects at most 80 rows: 10 rankings x 2 day types x 2 platforms x 2 outcomes.
    count_rows = sorted(
        counts_df.select(F.lit(1), *TERMS[1:], "down", "count").collect()
    )
    if len({row.down for row in count_rows}) < 2:
        return counts_df.sparkSession.createDataFrame([], _SCHEMA)
    *features, labels, counts = np.array(count_rows, float).T
    odds_ratios = np.exp(
        fit_logistic(np.column_stack(features), labels, counts, penalty)
    )
    rows = (
        {"term": term, "odds_ratio": float(ratio)}
        for term, ratio in zip(TERMS, odds_ratios)
    )
    return counts_df.agg(F.sum("count").alias("screen_days")).select(
        explode_rows(*rows), "screen_days"
    )


def outcome_counts(
    history: DataFrame, feed: DataFrame, accounts: DataFrame, tag_types: DataFrame
) -> DataFrame:
    """Count screen-days by ranking, weekend, android and down (the fit's sufficient statistics)."""
    masks = materialize(
        pack_days(identified_screens(history), ["ams_id", "cmh_id", "asset_tag"])
    )
    android_days = (
        with_platforms(masks, tag_types)
        .filter("is_android")
        .groupBy("ams_id", "block")
        .agg(F.bit_or("days").alias("android"))
    )
    screens = (
        keep_greatest_per_day(masks, "ams_id", ["cmh_id"])
        .join(android_days, ["ams_id", "block"], "left")
        .fillna({"android": 0})
        .transform(with_down_days, feed)
        .transform(with_ranking, accounts)
        .filter(F.col("ranking").between(LOWEST_RANKING, HIGHEST_RANKING))
    )
    return (
        unpack_days(screens, "android", "down")
        .groupBy(
            "ranking", (F.weekday("date") >= 5).alias("weekend"), "android", "down"
        )
        .count()
    )
