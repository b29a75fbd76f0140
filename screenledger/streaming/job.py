"""Base class and shared storage for streaming jobs.

Most jobs must handle arbitrarily late data, so no watermark could ever evict their state. They
keep it in Parquet tables instead of the state store, and a micro-batch reads back only the days
that it affects. Each write uses the batch ID as its table revision, which makes it idempotent
when Spark retries a batch after a failure.
"""

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from screenledger.functions.dates import Day, is_in_dates, week_start
from screenledger.operators.calendars import collect_distinct_days
from screenledger.sources.locations import Location
from screenledger.sources.revisions import (
    AppendTable,
    RevisionedTable,
    revision_numbers,
)


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables are stored under `output_dir`."""

    # The input tables, in the order in which `start` takes their streams.
    inputs: tuple[str, ...] = ("issue_daily",)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. Without a `trigger`, process all available data and stop."""
        output_location = Location(self.spark, self.output_dir)
        checkpoint = output_location / "checkpoint"
        if not checkpoint.exists() and _contains_tables(output_location):
            # Batch IDs would restart from 0, and those batches would be skipped as already written.
            raise FileExistsError(
                f"{output_location.path} holds tables without their checkpoint"
            )
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def clear_superseded(self) -> None:
        """Delete the superseded revisions written by this instance. Call it between runs."""
        for table in vars(self).values():
            if isinstance(table, RevisionedTable):
                table.clear_superseded()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are passed to `apply_batch`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""


class DayLog:
    """An append-only table with a `date` column, queried by day.

    It is partitioned by week, because late data would create small files in many daily partitions
    with every batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.table = AppendTable(
            spark, path, f"{schema}, week date", partition_by="week"
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, unless it has already been written."""
        df_with_week = df.withColumn("week", week_start("date"))
        self.table.write(batch_id, df_with_week.sortWithinPartitions("week", "date"))

    def days_of(self, batch_id: int) -> set[Day]:
        """Return the distinct dates written by a batch."""
        return collect_distinct_days(self.table.read_revision(batch_id), "date")

    def read(
        self, days: Collection[Day] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the log, optionally filtered to `days` and to batch IDs less than `before`."""
        if days is None:
            return self.table.read(before=before).drop("week")
        weeks = {day and day - dt.timedelta(days=day.weekday()) for day in days}
        return (
            self.table.read(weeks, before)
            .filter(is_in_dates("date", days))
            .drop("week")
        )


def _contains_tables(directory: Location) -> bool:
    return any(revision_numbers(directory / name) for name in directory.children())
