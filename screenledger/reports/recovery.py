"""Duration, reopen rate and survival metrics for outage cases."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.dates import week_start
from screenledger.operators.calendars import first_date_from_lower_bound
from screenledger.operators.ranking import describe_durations
from screenledger.operators.spans import span_days
from screenledger.reports.cases import case_spans, filter_valid_rows
from screenledger.reports.dimensions import with_ranking


def case_duration_stats(
    feed: DataFrame,
    accounts: DataFrame,
    today: dt.date,
    first_day: Column | None = None,
) -> DataFrame:
    """Compute exact days-to-recovery statistics per type and ranking for fully observed cases."""
    cases = _cases_with_known_start(feed, today, first_day, "device_type", "cmh_id")
    closed = cases.filter(F.col("end_date") < today)
    keys = ["device_type", "ranking"]
    return describe_durations(
        with_ranking(closed, accounts),
        keys,
        span_days(),
        {"median_days": 50, "p90_days": 90},
    ).selectExpr(
        *keys,
        "count AS case_count",
        "mean AS mean_days",
        "median_days",
        "p90_days",
        "max AS max_days",
    )


def case_reopen_rates(
    feed: DataFrame, today: dt.date, within_days: int = 7
) -> DataFrame:
    """Compute the share of cases that reopen within `within_days` of ending, per type and week.

    Cases that closed too recently to observe the full period are excluded.
    """
    next_start = F.lead("start_date").over(
        Window.partitionBy("asset_id").orderBy("start_date")
    )
    return (
        case_spans(filter_valid_rows(feed, today), "device_type")
        .withColumn("reopened", F.datediff(next_start, "end_date") <= within_days)
        .filter(F.col("end_date") <= today - dt.timedelta(days=within_days))
        .groupBy("device_type", week_start("end_date").alias("week_start"))
        .agg(
            F.count("*").alias("closed_cases"),
            F.count_if("reopened").alias("reopened_cases"),
        )
        .withColumn("reopen_rate", F.expr("reopened_cases / closed_cases"))
    )


def case_survival_curve(
    feed: DataFrame, today: dt.date, first_day: Column | None = None
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of case duration in days, per device type.

    Open cases are right-censored at yesterday, since it is not yet known whether they end today.
    """
    is_open = F.col("end_date") == today
    type_window = Window.partitionBy("device_type")
    conditional_survival = F.expr("(at_risk - closed_cases) / at_risk")
    return (
        _cases_with_known_start(feed, today, first_day, "device_type")
        .groupBy("device_type", (span_days() - is_open.cast("int")).alias("days"))
        .agg(F.count("*").alias("leaving"), F.count_if(~is_open).alias("closed_cases"))
        .withColumn(
            "at_risk", F.sum("leaving").over(type_window.orderBy(F.desc("days")))
        )
        .filter("closed_cases > 0")
        .select("device_type", "days", "at_risk", "closed_cases")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(type_window.orderBy("days")),
        )
    )


def _cases_with_known_start(
    feed: DataFrame, today: dt.date, first_day: Column | None, *attributes: str
) -> DataFrame:
    """Return cases that started after the feed's first date, so their start date is known."""
    valid_rows = filter_valid_rows(feed, today)
    has_known_start = F.col("start_date") > first_date_from_lower_bound(
        valid_rows, first_day
    )
    return case_spans(valid_rows, *attributes).filter(has_known_start)
