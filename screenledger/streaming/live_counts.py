"""Update daily reports incrementally by recomputing only the days that a batch can affect."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.dates import Day, is_in_dates, shift_dates
from screenledger.reports.coverage import disconnects_by_rank
from screenledger.reports.flags import count_feed_rows, flag_daily_counts
from screenledger.reports.ledger import as_published, roll_forward
from screenledger.sources.revisions import ReplaceTable
from screenledger.streaming.job import DayLog, StreamJob


class LiveCaseLedger(StreamJob):
    """Maintains the roll-forward `case_ledger`, restating it when late data arrives.

    Today's rows are stored like any other day's and only filtered out of the result, so the job
    can be resumed on a later day.
    """

    def __init__(self, spark: SparkSession, output_dir: str, today: dt.date):
        super().__init__(spark, output_dir)
        self.today = today
        self.sightings = DayLog(
            spark,
            f"{output_dir}/sightings",
            "asset_id string, date date, device_type string",
        )
        self.ledger = ReplaceTable(
            spark,
            f"{output_dir}/ledger",
            "device_type string, date date, starting_balance bigint, new_cases bigint, "
            "closed_cases bigint, net_cases bigint",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sightings.append(batch_id, batch_df.filter(not_null("date")))
        affected_days = self.sightings.days_of(batch_id)
        if not affected_days:
            return
        previous_first_day = self._first_day(before=batch_id) or min(affected_days)
        first_day = min(previous_first_day, *affected_days)
        if first_day < previous_first_day:
            # Cases in the previous opening balance may now count as new cases.
            affected_days.add(previous_first_day)
        restated_days = shift_dates(affected_days, -1, 0)
        daily_counts = count_feed_rows(
            self.sightings.read(shift_dates(restated_days, 0, 1))
        )
        updates = roll_forward(flag_daily_counts(daily_counts, F.lit(first_day), None))
        ledger = _overwrite_days(
            self.ledger.read(before=batch_id), updates, restated_days
        )
        self.ledger.write(batch_id, ledger, note={"first_day": first_day.isoformat()})

    def result(self) -> DataFrame:
        return as_published(self.ledger.read(), self.today)

    def _first_day(self, before: int) -> Day:
        metadata = self.ledger.last_note(before)
        return metadata and dt.date.fromisoformat(metadata["first_day"])


class LiveDisconnects(StreamJob):
    """Maintains exact `disconnects_by_rank` counts against static inventory and accounts."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        assets: DataFrame,
        accounts: DataFrame,
    ):
        super().__init__(spark, output_dir)
        self.assets = assets
        self.accounts = accounts
        self.sightings = DayLog(
            spark,
            f"{output_dir}/sightings",
            "date date, ams_id bigint, cmh_id bigint, device_type string",
        )
        self.counts = ReplaceTable(
            spark,
            f"{output_dir}/counts",
            "date date, ranking int, total_disconnectd bigint, num_amp bigint, num_lmp bigint",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sightings.append(batch_id, batch_df.filter(not_null("ams_id")))
        affected_days = self.sightings.days_of(batch_id)
        counts = disconnects_by_rank(
            self.sightings.read(affected_days), self.assets, self.accounts
        )
        self.counts.write(
            batch_id,
            _overwrite_days(self.counts.read(before=batch_id), counts, affected_days),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def _overwrite_days(
    existing_df: DataFrame, updates: DataFrame, days: Collection[Day]
) -> DataFrame:
    """Return the rows of `updates` for `days`, and those of `existing_df` for all other days."""
    is_restated = is_in_dates("date", days).eqNullSafe(True)
    return existing_df.filter(~is_restated).unionByName(updates.filter(is_restated))
