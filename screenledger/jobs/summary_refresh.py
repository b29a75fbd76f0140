"""Incrementally refresh the stored daily case summary, recomputing only the affected dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.dates import Day, is_in_dates, shift_dates
from screenledger.reports.ledger import daily_case_summary
from screenledger.sources.digests import Digest, day_digests
from screenledger.sources.revisions import ReplaceTable, repartition_by_day

_MEASURES = ("open_cases", "new_cases", "previously_opened_cases", "closed_cases")
_SCHEMA = "device_type string, date date, " + ", ".join(
    f"{name} bigint" for name in _MEASURES
)
_UNDATED = "undated"


@dataclass(frozen=True)
class RefreshCheckpoint:
    """State of a summary refresh: its as-of date and the digest of each feed date."""

    today: Day = None
    digests: Mapping[Day, Digest] = field(default_factory=dict)

    @classmethod
    def from_note(cls, metadata: Mapping) -> RefreshCheckpoint:
        """Deserialize a checkpoint produced by `to_note`."""
        digests = {
            None if day == _UNDATED else dt.date.fromisoformat(day): Digest(*digest)
            for day, digest in metadata["digests"].items()
        }
        return cls(dt.date.fromisoformat(metadata["today"]), digests)

    def to_note(self) -> dict:
        """Return the checkpoint as a JSON-serializable dict."""
        digests = {str(day or _UNDATED): digest for day, digest in self.digests.items()}
        return {"today": str(self.today), "digests": digests}

    @property
    def first_day(self) -> Day:
        """The feed's earliest date."""
        return min(filter(None, self.digests), default=None)

    @property
    def loaded_through(self) -> str | None:
        """The latest load timestamp among the processed rows."""
        return max(
            (digest.last_arrival for digest in self.digests.values()), default=None
        )


class StoredCaseSummary:
    """`daily_case_summary` as a table partitioned by date.

    Changes are found by comparing each feed date's digest with the recorded one, so rows may arrive
    in any order, be corrected or expire. The replaced dates and the progress are stored in one
    atomic step.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = ReplaceTable(spark, path, _SCHEMA, partition_by="date")

    def progress(self) -> RefreshCheckpoint:
        """Return the latest checkpoint, or an empty one before the first refresh."""
        metadata = self.table.last_note()
        return (
            RefreshCheckpoint.from_note(metadata) if metadata else RefreshCheckpoint()
        )

    def refresh(
        self,
        feed: DataFrame,
        today: dt.date,
        digests: Mapping[Day, Digest] | None = None,
    ) -> set[Day]:
        """Refresh the summary from the full `feed` as of `today` and return the replaced dates.

        Pass the feed's `digests` from a `FileManifest` to avoid computing them with a full scan.
        """
        previous = self.progress()
        current = RefreshCheckpoint(
            today, day_digests(feed) if digests is None else digests
        )
        dates = _get_affected_dates(previous, current)
        if not dates:
            return dates
        # Flags depend only on adjacent days, except that any future-dated row closes today's case.
        input_df = feed.filter(
            is_in_dates("date", shift_dates(dates, -1, 0, 1)) | (F.col("date") > today)
        )
        summary = daily_case_summary(
            input_df, today, F.lit(current.first_day).cast("date")
        )
        self.table.write(
            self.table.next_revision(),
            repartition_by_day(summary.filter(is_in_dates("date", dates)), "date"),
            covers=previous.digests.keys() - current.digests.keys(),
            note=current.to_note(),
        )
        return dates

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self.table.read()

    def changes_since(self, revision: int) -> DataFrame:
        """Return all current rows, marked `inserted`, `updated` or `unchanged` since `revision`."""
        previous = self.table.read(before=revision + 1).select(
            F.struct("device_type", "date").alias("key"),
            F.struct(*_MEASURES).alias("earlier"),
        )
        change_type = (
            F.when(F.isnull("earlier"), "inserted")
            .when(F.struct(*_MEASURES) != F.col("earlier"), "updated")
            .otherwise("unchanged")
        )
        return (
            self.read()
            .join(previous, F.struct("device_type", "date") == F.col("key"), "left")
            .select("device_type", "date", *_MEASURES, change_type.alias("change"))
        )


def _get_affected_dates(
    previous: RefreshCheckpoint, current: RefreshCheckpoint
) -> set[Day]:
    changed_dates = {
        day for day, _ in previous.digests.items() ^ current.digests.items()
    }
    dates = shift_dates(changed_dates, -1, 0, 1)
    for old, new in [
        (previous.today, current.today),
        (previous.first_day, current.first_day),
    ]:
        if old != new:
            dates.update(filter(None, [old, new]))
    if any(day and day > current.today for day in changed_dates):
        dates.add(current.today)
    return dates
