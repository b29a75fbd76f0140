"""Predict the probability that an open case closes by the next day."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenledger.models.scorecard import BinnedFeature, Scorecard
from screenledger.operators.calendars import observed_days
from screenledger.reports.cases import filter_valid_rows
from screenledger.reports.dimensions import with_ranking
from screenledger.sources.workspace import materialize
from screenledger.vocabulary import ANDROID

_RECENT_DAYS = 56

_FEATURES = (
    BinnedFeature("age", (2, 3, 4, 5, 7, 10, 14, 21, 35)),
    BinnedFeature("recent_cases", (2, 3, 4, 6, 9)),
    BinnedFeature("try_divide(recent_days - age, recent_cases - 1)", (1.5, 2.5, 4, 8)),
    BinnedFeature("weekday(date)", (1, 2, 3, 4, 5, 6)),
    BinnedFeature(
        "if(age <= 2 AND recent_cases > 2, weekday(date), NULL)", (1, 4, 5, 6)
    ),
    BinnedFeature("int(is_android)", (1,)),
    BinnedFeature("ranking", (3, 5, 7, 9)),
)


def predict_case_closure(
    feed: DataFrame, accounts: DataFrame, scored_from: dt.date, today: dt.date
) -> DataFrame:
    """Return `p_close` and the `closed` label for each device and day from `scored_from` onwards.

    The model is trained on days whose outcome was known before `scored_from`, excluding those that
    only appear closed because the next feed day is missing. Features use no future rows.
    """
    valid_rows = filter_valid_rows(feed, today)
    features = materialize(
        with_ranking(_build_device_day_features(valid_rows, today), accounts)
    )
    earlier_feed_days = observed_days(valid_rows.filter(F.col("date") < scored_from))
    labelled_days = earlier_feed_days.select(F.date_sub("date", 1).alias("date"))
    scorecard = Scorecard.fit(
        features.join(F.broadcast(labelled_days), "date"), "closed", _FEATURES
    )
    return features.filter(F.col("date") >= scored_from).select(
        "asset_id", "date", "closed", scorecard.probability().alias("p_close")
    )


def _build_device_day_features(feed: DataFrame, today: dt.date) -> DataFrame:
    """Compute the case `age`, recent case history and `closed` label for each device and day."""
    device_window = Window.partitionBy("asset_id").orderBy("day_no")
    lookback_window = device_window.rangeBetween(1 - _RECENT_DAYS, 0)
    day_no = F.col("day_no")
    is_case_start = ~F.lag("day_no").over(device_window).eqNullSafe(day_no - 1)
    is_case_end = ~F.lead("day_no").over(device_window).eqNullSafe(day_no + 1)
    return (
        feed.groupBy("asset_id", "date")
        .agg(
            F.max("cmh_id").alias("cmh_id"),
            F.max(F.col("device_type") == ANDROID.feed_type).alias("is_android"),
        )
        .withColumn("day_no", F.unix_date("date"))
        .withColumns(
            {
                "opened_on": F.when(is_case_start, day_no),
                "closed": F.when(F.col("date") < today, is_case_end.cast("int")),
            }
        )
        .withColumns(
            {
                "age": day_no - F.max("opened_on").over(device_window) + 1,
                "recent_cases": F.count("opened_on").over(lookback_window),
                "recent_days": F.count("*").over(lookback_window),
            }
        )
    )
