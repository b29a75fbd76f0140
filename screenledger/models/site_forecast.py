"""Forecast of each site's open cases for the week after a cutoff."""

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.models.cutoffs import (
    HORIZON_DAYS,
    at_each_cutoff,
    days_covered,
    weekly_cutoffs,
)
from screenledger.operators.calendars import observed_days
from screenledger.operators.spans import consecutive_days
from screenledger.reports.cases import filter_valid_rows
from screenledger.sources.workspace import materialize

_LEVEL_WEEKS = 4
_HORIZONS = range(1, HORIZON_DAYS + 1)

# Bucket open cases by age in days, since recent cases resolve much sooner than old ones.
_AGE_GROUPS = {
    "fresh": "<= 2",
    "young": "BETWEEN 3 AND 6",
    "aged": "BETWEEN 7 AND 14",
    "old": "> 14",
}
_FEATURES = (*_AGE_GROUPS, "level", "weekday_level", "onsets")


def forecast_open_cases(feed: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return the daily `forecast` and `actual` over the horizon for each site seen by `cutoff`.

    All sites share one linear model per horizon, based on open cases by age and the recent average
    (`level`). Sample weights decrease with the level, so a large chain does not dominate the fit.
    With fewer than two distinct training labels, the cutoff day's count is carried forward instead.
    """
    valid_df = filter_valid_rows(feed, cutoff + dt.timedelta(days=HORIZON_DAYS)).filter(
        not_null("cmh_id")
    )
    site_days = _build_site_features(valid_df, weekly_cutoffs(valid_df, cutoff))
    # Train only on observed dates: a date missing from the whole feed does not mean zero cases.
    feed_days = observed_days(valid_df.filter(F.col("date") <= cutoff)).select("date")
    # Most sites share feature values, and aggregating them leaves a least-squares fit unchanged.
    training_df = materialize(
        site_days.join(F.broadcast(feed_days), "date")
        .groupBy("ahead", *_FEATURES)
        .agg(
            F.avg("actual").alias("actual"), F.expr("count(*) / (1 + level) AS weight")
        )
    )
    scoring_df = site_days.filter(F.col("cutoff") == cutoff)
    if training_df.select("actual").distinct().count() < 2:
        predictions = scoring_df.withColumn(
            "prediction", F.expr(" + ".join(_AGE_GROUPS))
        )
    else:
        regression = LinearRegression(
            labelCol="actual", weightCol="weight", fitIntercept=False, regParam=1e-3
        )
        predictions = regression.fit(_with_feature_vector(training_df)).transform(
            _with_feature_vector(scoring_df)
        )
    return predictions.selectExpr(
        "cmh_id", "date", "actual", "greatest(prediction, 0D) AS forecast"
    )


def _with_feature_vector(site_days: DataFrame) -> DataFrame:
    """Add a `features` vector with a separate intercept and set of features for each horizon."""
    terms = (
        f"if(ahead = {n}, double({name}), 0D)"
        for n in _HORIZONS
        for name in (1, *_FEATURES)
    )
    return site_days.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(terms)})"))
    )


def _build_site_features(df: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Build one row per site, cutoff and horizon (`ahead`), with features as of the cutoff."""
    lookback_days = 7 * _LEVEL_WEEKS

    def is_open_sql(offset: int) -> str:
        return f"cutoff + {offset} BETWEEN start_date AND end_date"

    def horizon_struct_sql(horizon: int) -> str:
        same_weekday_offsets = (
            horizon - 7 * weeks for weeks in range(1, _LEVEL_WEEKS + 1)
        )
        past_open_days = " + ".join(
            f"int({is_open_sql(offset)})" for offset in same_weekday_offsets
        )
        return (
            f"struct({horizon} AS ahead, count_if({is_open_sql(horizon)}) AS actual, "
            f"sum({past_open_days}) / {_LEVEL_WEEKS} AS weekday_level)"
        )

    age = "datediff(cutoff, start_date) + 1"
    spans = materialize(consecutive_days(df, ["cmh_id", "asset_id"]).drop("asset_id"))
    # Placeholder spans end before the lookback window, so inactive sites get a row with no counts.
    placeholder_spans = (
        spans.groupBy("cmh_id")
        .agg(F.min("start_date").alias("first_seen"))
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .withColumns(
            dict.fromkeys(["start_date", "end_date"], F.col("cutoff") - lookback_days)
        )
    )
    site_features = materialize(
        at_each_cutoff(spans, cutoffs, lookback_days)
        .unionByName(placeholder_spans, allowMissingColumns=True)
        .groupBy("cmh_id", "cutoff")
        .agg(
            F.min("first_seen").alias("first_seen"),
            (F.sum(days_covered(1 - lookback_days, 0)) / lookback_days).alias("level"),
            F.expr(f"count_if({age} BETWEEN 1 AND {lookback_days}) AS onsets"),
            *(
                F.expr(f"count_if({is_open_sql(0)} AND {age} {bounds}) AS {name}")
                for name, bounds in _AGE_GROUPS.items()
            ),
            F.expr(
                f"array({', '.join(map(horizon_struct_sql, _HORIZONS))}) AS days_ahead"
            ),
        )
        .filter("first_seen <= cutoff")
    )
    return site_features.selectExpr("*", "inline(days_ahead)").withColumn(
        "date", F.expr("cutoff + ahead")
    )
