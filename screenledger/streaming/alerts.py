"""Streaming alerts, each emitted once in the micro-batch that first meets its condition."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.operators.joins import lookup
from screenledger.reports.reconciliation import CLOSURE_COLUMNS
from screenledger.streaming.job import DayLog, StreamJob

ALERT_DEVICE_THRESHOLD = 3
RECURRENCE_DAYS = 7


def get_earliest_reports(reports: DataFrame, max_devices: int) -> DataFrame:
    """Return the first `max_devices` devices reported per site and day, with their rank as `place`.

    Spark also applies a limit on `row_number` before the window's shuffle, so each task shuffles
    at most that many rows per day for a large site.
    """
    arrival_window = Window.partitionBy("cmh_id", "date").orderBy(
        "loaded_at", "asset_id"
    )
    return (
        reports.groupBy("cmh_id", "date", "asset_id")
        .agg(F.min("loaded_at").alias("loaded_at"))
        .withColumn("place", F.row_number().over(arrival_window))
        .filter(F.col("place") <= max_devices)
    )


class SiteAlerts(StreamJob):
    """Emits one alert per site and day, timestamped when `threshold` devices were reported down."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        threshold: int = ALERT_DEVICE_THRESHOLD,
    ):
        super().__init__(spark, output_dir)
        self.threshold = threshold
        self.reports = DayLog(
            spark,
            f"{output_dir}/first_reports",
            "cmh_id bigint, date date, asset_id string, loaded_at timestamp_ntz",
        )
        self.alerts = DayLog(
            spark,
            f"{output_dir}/alerts",
            "cmh_id bigint, date date, alerted_at timestamp_ntz",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(not_null("asset_id", "cmh_id", "date"))
        self.reports.append(batch_id, get_earliest_reports(valid_df, self.threshold))
        affected_days = self.reports.days_of(batch_id)
        candidate_alerts = (
            get_earliest_reports(self.reports.read(affected_days), self.threshold)
            .filter(F.col("place") == self.threshold)
            .withColumnRenamed("loaded_at", "alerted_at")
        )
        existing_alerts = self.alerts.read(affected_days, before=batch_id)
        self.alerts.append(
            batch_id, candidate_alerts.join(existing_alerts, ["cmh_id", "date"], "anti")
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class TicketRecurrence(StreamJob):
    """Detects days on which a device is down again up to `within_days` after its ticket closed.

    Each closure is exploded into one row per day of that follow-up window. These rows and the
    issues share one event log, so they are matched regardless of arrival order or lateness.
    """

    inputs = ("closed_case_export", "issue_daily")

    def __init__(
        self, spark: SparkSession, output_dir: str, within_days: int = RECURRENCE_DAYS
    ):
        super().__init__(spark, output_dir)
        self.within_days = within_days
        schema = "case_number bigint, asset_name string, completed_date date, date date"
        self.events = DayLog(spark, f"{output_dir}/events", schema)
        self.matches = DayLog(spark, f"{output_dir}/matches", schema)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Union the follow-up rows, which have a `case_number`, with the issues, which do not."""
        closures, feed = streams
        follow_up_days_expr = (
            f"sequence(completed_date + 1, completed_date + {self.within_days})"
        )
        follow_ups = (
            closures.filter(not_null(*CLOSURE_COLUMNS))
            .selectExpr(*CLOSURE_COLUMNS, f"explode({follow_up_days_expr}) AS date")
            .filter(F.col("date") <= dt.date.max)
        )
        issues = feed.selectExpr("asset_id AS asset_name", "date").dropna()
        return follow_ups.unionByName(issues, allowMissingColumns=True)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.append(batch_id, batch_df)
        affected_days = self.events.days_of(batch_id)
        events = self.events.read(affected_days).distinct()
        issues = events.filter(F.isnull("case_number")).select("asset_name", "date")
        matches = lookup(
            events.filter(not_null("case_number")), issues, issues.columns, "inner"
        )
        existing_matches = self.matches.read(affected_days, before=batch_id)
        self.matches.append(
            batch_id, matches.join(existing_matches, matches.columns, "anti")
        )

    def result(self) -> DataFrame:
        return (
            self.matches.read()
            .withColumnRenamed("date", "issue_date")
            .withColumn("days_after", F.datediff("issue_date", "completed_date"))
        )
