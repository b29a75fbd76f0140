"""Versioned Parquet tables stored as numbered revision directories.

Each revision, `<table>/revision=N`, is committed atomically and is immutable. Writing an existing
revision is a no-op, so a job or micro-batch that is retried after a failure neither loses nor
duplicates rows. Readers see the previous state until the commit. A table supports a single writer.
"""

import datetime as dt
import json
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from screenledger.functions.dates import Day
from screenledger.sources.locations import Location
from screenledger.sources.outputs import staged

# A value of the partition column. An unpartitioned table has a single partition, None.
Partition = Day | int

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_METADATA_FILE = "_note.json"


class RevisionedTable(ABC):
    """Base class for versioned tables. Subclasses define which revisions are visible to readers.

    `schema` is a DDL string. `partition_by` optionally names one of its date or integer columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._listings: dict[int, dict[Partition, str]] = {}
        self._notes: dict[int, dict] = {}
        self._own_revisions: list[int] = []

    def revisions(self, before: int | None = None) -> list[int]:
        """Return the committed revision numbers in ascending order."""
        revisions = revision_numbers(self.location)
        return [
            revision for revision in revisions if before is None or revision < before
        ]

    def partitions(self, before: int | None = None) -> set[Partition]:
        """Return the table's partition values without scanning any data."""
        return {partition for partition, _ in self._visible(self.revisions(before))}

    def next_revision(self) -> int:
        """Return the next revision number, or 0 for a new table."""
        return max(self.revisions(), default=-1) + 1

    def write(
        self,
        revision: int,
        df: DataFrame,
        covers: Collection[Partition] = (),
        note: Mapping[str, object] | None = None,
    ) -> None:
        """Write `df` as `revision`, unless that revision already exists.

        `covers` lists partitions to include in the revision even if they are empty. `note` is
        metadata committed atomically with the data, which is useful for tracking job progress.
        """
        target = self._folder(revision)
        if target.exists():
            return
        writer = df.select(self.schema.names).write
        with staged(target) as staging:
            writer.parquet(staging.path, partitionBy=self.partition_by)
            for partition in covers:
                value = _NULL_PARTITION if partition is None else partition
                (staging / f"{self.partition_by}={value}").make_folder()
            if note is not None:
                (staging / _METADATA_FILE).write_text(json.dumps(note))
        self._own_revisions.append(revision)

    def note(self, revision: int) -> dict:
        """Return the metadata committed with `revision`."""
        if revision not in self._notes:
            self._notes[revision] = json.loads(
                (self._folder(revision) / _METADATA_FILE).read_text()
            )
        return self._notes[revision]

    def last_note(self, before: int | None = None) -> dict | None:
        """Return the latest revision's metadata, or None if there are no revisions."""
        revisions = self.revisions(before)
        return self.note(revisions[-1]) if revisions else None

    def read(
        self, partitions: Collection[Partition] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to `partitions` or as it was `before` a revision."""
        entries = self._visible(self.revisions(before))
        paths = [
            path for value, path in entries if partitions is None or value in partitions
        ]
        return self._load(paths)

    def read_revision(self, revision: int) -> DataFrame:
        """Read only the rows written in `revision`."""
        return self._load(list(self._partitions(revision).values()))

    def superseded_folders(self, before: int | None = None) -> list[str]:
        """List the data directories that current readers no longer need, for retention cleanup."""
        revisions = self.revisions(before)
        stale_entries = set(self._written(revisions)) - set(self._visible(revisions))
        return sorted(path for _, path in stale_entries)

    def clear_superseded(self) -> None:
        """Delete the superseded directories written by this instance.

        The snapshot before the latest revision is retained, since a retried batch starts from it.
        Directories from previous runs are left to the retention policy.
        """
        stale_paths = self.superseded_folders(before=self.next_revision() - 1)
        for _, path in self._written(self._own_revisions):
            if path in stale_paths:
                Location(self.spark, path).remove()
        self._listings.clear()

    @abstractmethod
    def _visible(self, revisions: list[int]) -> list[tuple[Partition, str]]:
        """Return the (partition, path) pairs visible after applying `revisions`."""

    def _written(self, revisions: list[int]) -> list[tuple[Partition, str]]:
        return [
            entry
            for revision in revisions
            for entry in self._partitions(revision).items()
        ]

    def _folder(self, revision: int) -> Location:
        return self.location / f"revision={revision}"

    def _partitions(self, revision: int) -> dict[Partition, str]:
        revision_dir = self._folder(revision)
        if self.partition_by is None:
            return {None: revision_dir.path}
        if revision not in self._listings:
            self._listings[revision] = {
                self._partition_of(name): (revision_dir / name).path
                for name in revision_dir.children()
                if name.startswith(f"{self.partition_by}=")
            }
        return self._listings[revision]

    def _partition_of(self, dir_name: str) -> Partition:
        value = dir_name.partition("=")[2]
        if value == _NULL_PARTITION:
            return None
        is_date = self.schema[self.partition_by].dataType == DateType()
        return dt.date.fromisoformat(value) if is_date else int(value)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            # limit(0) lets the optimizer treat this as an empty relation and skip execution.
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*paths).select(self.schema.names)


class AppendTable(RevisionedTable):
    """An append-only table containing the rows of all its revisions."""

    def _visible(self, revisions: list[int]) -> list[tuple[Partition, str]]:
        return self._written(revisions)


class ReplaceTable(RevisionedTable):
    """A table where each revision overwrites its partitions, or all data if unpartitioned."""

    def _visible(self, revisions: list[int]) -> list[tuple[Partition, str]]:
        latest_by_partition = dict(self._written(revisions))
        return list(latest_by_partition.items())


class MergeOnReadTable(RevisionedTable):
    """A merge-on-read table, where an upsert only needs to write the new rows.

    Revisions hold deltas, which the `fold` function merges by key at read time. It must accept its
    own output, and keep each key within one partition. A partition that reaches `max_pieces` delta
    directories is compacted into one by the next upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
        max_pieces: int = 16,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.fold = fold
        self.max_pieces = max_pieces

    def upsert(self, revision: int, df: DataFrame, **note: object) -> None:
        """Merge `df` by key and write it as `revision` with `note` metadata, unless it exists."""
        counts = Counter(
            partition for partition, _ in self._visible(self.revisions(revision))
        )
        to_compact = [
            partition for partition, count in counts.items() if count >= self.max_pieces
        ]
        self.write(
            revision,
            self.fold(
                self.pieces(to_compact, revision).union(df.select(self.schema.names))
            ),
            note={**note, "replaces": list(map(str, to_compact))},
        )

    def pieces(
        self, partitions: Collection[Partition] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the unmerged deltas, so that callers can filter by key before merging."""
        return super().read(partitions, before)

    def read(
        self, partitions: Collection[Partition] | None = None, before: int | None = None
    ) -> DataFrame:
        return self.fold(self.pieces(partitions, before)).select(self.schema.names)

    def _visible(self, revisions: list[int]) -> list[tuple[Partition, str]]:
        visible, compacted = [], set()
        for revision in reversed(revisions):
            entries = self._partitions(revision).items()
            visible += [
                (value, path) for value, path in entries if str(value) not in compacted
            ]
            compacted.update(self.note(revision)["replaces"])
        return visible


def revision_numbers(table_dir: Location) -> list[int]:
    """Return the revision numbers in a table directory in ascending order."""
    name_parts = (name.partition("=") for name in table_dir.children())
    return sorted(int(value) for key, _, value in name_parts if key == "revision")


def repartition_by_day(summary: DataFrame, date_column: str) -> DataFrame:
    """Repartition a summary with few rows per day so that its days are written in parallel."""
    return summary.repartition(
        summary.sparkSession.sparkContext.defaultParallelism, date_column
    )
