"""Point-in-time history of the daily snapshot, using only rows loaded by each run date."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.dates import is_in_dates, shift_dates
from screenledger.operators.calendars import first_date
from screenledger.operators.day_masks import pack_days, unpack_days
from screenledger.operators.joins import lookup
from screenledger.reports.dimensions import installed_ids, with_ranking
from screenledger.sources.revisions import ReplaceTable, repartition_by_day

_SCHEMA = "run_date date, ranking int, open_cases bigint, new_cases bigint, closed_cases bigint"


class SnapshotHistory:
    """Stored output of `build_point_in_time_snapshots`, partitioned by run date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ReplaceTable(spark, path, _SCHEMA, partition_by="run_date")

    def backfill(
        self,
        feed: DataFrame,
        assets: DataFrame,
        accounts: DataFrame,
        run_dates: Collection[dt.date] | None = None,
        first_day: Column | None = None,
    ) -> None:
        """Rebuild only the `run_dates` partitions, or every load date if `run_dates` is None."""
        snapshots = build_point_in_time_snapshots(
            feed, assets, accounts, run_dates, first_day
        )
        self.table.write(
            self.table.next_revision(),
            repartition_by_day(snapshots, "run_date"),
            covers=self.table.partitions() if run_dates is None else run_dates,
        )

    def read(self) -> DataFrame:
        """Return the stored snapshots."""
        return self.table.read()


def build_point_in_time_snapshots(
    feed: DataFrame,
    assets: DataFrame,
    accounts: DataFrame,
    run_dates: Collection[dt.date] | None = None,
    first_day: Column | None = None,
) -> DataFrame:
    """Count open, new and closed cases for installed devices by run date and ranking.

    Each run uses rows dated that day or the previous day that were loaded by the run date. A row
    therefore affects at most two runs, so all runs are computed in a single pass.
    `first_day` is the feed's earliest date, if already known.
    """
    valid_rows = feed.filter(not_null("asset_id", "date"))
    if run_dates is not None:
        valid_rows = valid_rows.filter(
            is_in_dates("date", shift_dates(run_dates, -1, 0))
        )
    visible_rows = (
        valid_rows.withColumn("age", F.expr("explode(array(0, 1))"))
        .withColumn("date", F.date_add("date", "age"))
        .filter("to_date(loaded_at) <= date")
    )
    asset_window = Window.partitionBy("asset_id", "block")
    masks = (
        pack_days(visible_rows, ["asset_id", "ams_id", "cmh_id", "age"])
        .transform(lookup, installed_ids(assets), "ams_id", "inner")
        .transform(with_ranking, accounts)
        .groupBy("asset_id", "ranking", "block")
        .agg(
            F.bit_or("days").alias("days"),
            F.expr("bit_or(if(age = 0, days, 0)) AS is_open"),
            F.expr("bit_or(if(age = 1, days, 0)) AS was_open"),
        )
        .withColumns(
            {
                f"{name}_at_all": F.bit_or(name).over(asset_window)
                for name in ("is_open", "was_open")
            }
        )
        .selectExpr(
            "ranking",
            "block",
            "days",
            "is_open",
            "is_open & ~was_open_at_all AS is_new",
            "was_open & ~is_open_at_all AS is_closed",
        )
    )
    is_first_day = F.col("date") == first_date(feed, first_day)
    return (
        unpack_days(masks, "is_open", "is_new", "is_closed")
        .groupBy("date", "ranking")
        .agg(
            F.count_if("is_open").alias("open_cases"),
            F.count_if("is_new").alias("new_cases"),
            F.count_if("is_closed").alias("closed_cases"),
        )
        .withColumn("new_cases", F.when(is_first_day, 0).otherwise(F.col("new_cases")))
        .join(_get_run_dates(feed, run_dates), "date")
        .withColumnRenamed("date", "run_date")
    )


def _get_run_dates(
    feed: DataFrame, candidates: Collection[dt.date] | None
) -> DataFrame:
    """Return the distinct load dates as `date`, optionally restricted to `candidates`.

    Rows dated on a candidate date or the day before are nearly always enough to confirm a load.
    The full feed is scanned only if a candidate is unconfirmed, since it may have received only
    late-arriving rows.
    """
    load_date = F.to_date("loaded_at").alias("date")
    if candidates is None:
        return feed.select(load_date).distinct()
    pruned_dates, full_scan_dates = (
        df.select(load_date).filter(is_in_dates("date", candidates)).distinct()
        for df in (
            feed.filter(is_in_dates("date", shift_dates(candidates, -1, 0))),
            feed,
        )
    )
    return (
        pruned_dates
        if pruned_dates.count() == len(set(candidates))
        else full_scan_dates
    )
