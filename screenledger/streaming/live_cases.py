"""Maintain a table of outage cases, extending and merging them as feed data arrives."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.dates import week_start
from screenledger.operators.joins import lookup
from screenledger.operators.spans import merge_spans, span_days
from screenledger.reports.cases import filter_valid_rows
from screenledger.sources.revisions import MergeOnReadTable
from screenledger.streaming.job import StreamJob

_CASE_COLUMNS = ("asset_id", "start_date", "end_date", "last_loaded_at")
_SCHEMA = (
    "asset_id string, start_date date, end_date date, last_loaded_at timestamp_ntz, "
    "end_week date, sign bigint"
)


class LiveOutageCases(StreamJob):
    """Merges each batch's outage days into the stored cases. Rows dated after `today` are ignored.

    The cases table is also the job's state. A batch reads its devices' cases that overlap or adjoin
    its date range, and writes only those that change: `sign` -1 retracts the old version and +1
    inserts the new one. Cases are partitioned by end week, since a case that ended more than one
    day before a batch's earliest date cannot change.
    """

    def __init__(self, spark: SparkSession, output_dir: str, today: dt.date):
        super().__init__(spark, output_dir)
        self.today = today
        self.cases = MergeOnReadTable(
            spark, f"{output_dir}/cases", _SCHEMA, _compute_net_changes, "end_week"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_rows(batch_df, self.today)
        min_date, max_date = valid_df.agg(F.min("date"), F.max("date")).first()
        if min_date is None:
            return
        weeks = {
            week
            for week in self.cases.partitions(batch_id)
            if (min_date - week).days <= 7
        }
        outage_days = (
            valid_df.groupBy("asset_id", F.col("date").alias("start_date"))
            .agg(F.max("loaded_at").alias("last_loaded_at"))
            .withColumn("end_date", F.col("start_date"))
        )
        candidate_deltas = self.cases.pieces(weeks, before=batch_id).filter(
            (F.col("end_date") >= F.lit(min_date) - 1)
            & (F.col("start_date") <= F.lit(max_date) + 1)
        )
        asset_ids = outage_days.select("asset_id").distinct()
        old_cases = _compute_net_changes(
            lookup(candidate_deltas, asset_ids, "asset_id", "semi")
        ).select(*_CASE_COLUMNS)
        new_cases = merge_spans(
            old_cases.unionByName(outage_days),
            ["asset_id"],
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        changes = old_cases.withColumn("sign", F.lit(-1)).unionByName(
            new_cases.withColumn("sign", F.lit(1))
        )
        self.cases.upsert(
            batch_id, changes.withColumn("end_week", week_start("end_date"))
        )

    def result(self) -> DataFrame:
        return self.cases.read().select(
            "asset_id",
            "start_date",
            "end_date",
            span_days().alias("days"),
            (F.col("end_date") == self.today).alias("is_open"),
            "last_loaded_at",
        )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_CASE_COLUMNS, "end_week")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
