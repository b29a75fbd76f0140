"""Input change detection using digests that are independent of row order."""

import re
from collections import defaultdict
from collections.abc import Collection
from functools import reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.dates import Day, is_in_dates
from screenledger.sources.revisions import ReplaceTable

_FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]
_MAX_RANGES = 32
_MANIFEST_SCHEMA = (
    "file_path string, file_size bigint, file_modification_time timestamp, date date, "
    "rows bigint, checksum decimal(38), last_arrival timestamp_ntz"
)


class ChangedInputError(ValueError):
    """Raised when previously processed input is redelivered with different content."""


class Digest(NamedTuple):
    """Row count, sum of row hashes and latest `loaded_at` (if any) for a set of rows."""

    rows: int
    checksum: int
    last_arrival: str | None


def checksum(df: DataFrame) -> Column:
    """Return an aggregate expression that checksums all values in `df`."""
    null_flags = [df[name].isNull() for name in df.columns]
    return F.sum(F.xxhash64(*df.columns, *null_flags).cast("decimal(28)")).alias(
        "checksum"
    )


def content_digest(df: DataFrame) -> str:
    """Return a `count:checksum` string that is equal for tables with the same rows."""
    return "{}:{}".format(*df.agg(F.count("*"), checksum(df)).first())


def day_digests(df: DataFrame) -> dict[Day, Digest]:
    """Compute a digest per `date` with a full scan. Collects one row per date to the driver."""
    return _merge_digests(df.groupBy("date").agg(*_digest_aggregates(df)))


class FileManifest:
    """Stores per-file digests so that a table's digests can be updated incrementally.

    A file is new if its path, size or modification time does not match the manifest. All files
    modified at or after the earliest new file are scanned.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = ReplaceTable(spark, path, _MANIFEST_SCHEMA)

    def day_digests(self, df: DataFrame) -> dict[Day, Digest]:
        """Update the manifest and return a digest per `date`. `df` must be the unfiltered table.

        Falls back to a full scan if `df` is not read directly from files.
        """
        if not _has_input_files(df):
            return day_digests(df)
        files_df = _list_files(df)
        manifest = self.table.read()
        min_new_mtime = (
            files_df.join(manifest, _FILE_METADATA_COLUMNS, "anti")
            .agg(F.min(_modification_time_micros()))
            .first()[0]
        )
        needs_scan = (
            F.lit(False)
            if min_new_mtime is None
            else _modification_time_micros() >= min_new_mtime
        )
        file_digests = (
            _with_file_metadata(df)
            .filter(needs_scan)
            .groupBy(*_FILE_METADATA_COLUMNS, "date")
            .agg(*_digest_aggregates(df))
        )
        # Record empty files too, or they would always be treated as new. Defer this if the file
        # counts differ: a seemingly empty file may have arrived after `df`'s files were listed.
        join_type = "left" if files_df.count() == len(df.inputFiles()) else "inner"
        new_entries = files_df.filter(needs_scan).join(
            file_digests, _FILE_METADATA_COLUMNS, join_type
        )
        updated_manifest = (
            manifest.filter(~needs_scan)
            .join(files_df, _FILE_METADATA_COLUMNS, "semi")
            .unionByName(new_entries)
        )
        self.table.write(self.table.next_revision(), updated_manifest)
        return _merge_digests(self.table.read().filter("rows > 0"))

    def rows_of(self, df: DataFrame, dates: Collection[Day]) -> DataFrame:
        """Filter `df` to `dates`, using the latest manifest to prune files.

        Files are selected by path and modification time ranges per group of dates, rather than
        listed individually.
        """
        if _has_input_files(df):
            ranges = (
                self.table.read()
                .filter(is_in_dates("date", dates))
                .groupBy(F.expr(f"pmod(unix_date(date) div 7, {_MAX_RANGES})"))
                .agg(
                    *(
                        agg(col)
                        for col in ("file_path", _modification_time_micros())
                        for agg in (F.min, F.max)
                    )
                )
            )
            file_filters = (
                F.col("file_path").between(min_path, max_path)
                & _modification_time_micros().between(min_mtime, max_mtime)
                for _, min_path, max_path, min_mtime, max_mtime in ranges.collect()
            )
            df = (
                _with_file_metadata(df)
                .filter(reduce(or_, file_filters, F.lit(False)))
                .drop(*_FILE_METADATA_COLUMNS)
            )
        return df.filter(is_in_dates("date", dates))


def _digest_aggregates(df: DataFrame) -> list[Column]:
    loaded_at = F.col("loaded_at") if "loaded_at" in df.columns else F.lit(None)
    last_arrival = F.max(loaded_at.cast("timestamp_ntz")).alias("last_arrival")
    return [F.count("*").alias("rows"), checksum(df), last_arrival]


def _merge_digests(digests: DataFrame) -> dict[Day, Digest]:
    daily_df = digests.groupBy("date").agg(
        F.sum("rows"), F.sum("checksum"), F.max("last_arrival")
    )
    return {
        date: Digest(
            row_count, int(hash_sum), last_arrival and last_arrival.isoformat()
        )
        for date, row_count, hash_sum, last_arrival in daily_df.collect()
    }


def _has_input_files(df: DataFrame) -> bool:
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return bool(df.inputFiles())


def _modification_time_micros() -> Column:
    return F.unix_micros("file_modification_time")


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Add file metadata columns. Filters on them let Spark prune files without opening them."""
    return df.select("*", *(f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS))


def _list_files(df: DataFrame) -> DataFrame:
    """List file metadata for the directories that contain the input files of `df`.

    If a directory has just one input file, only that file is listed, as others may be unrelated.
    """
    files_by_dir = defaultdict(list)
    for uri in df.inputFiles():
        files_by_dir[uri.rpartition("/")[0]].append(uri)
    roots = (
        directory if len(uris) > 1 else uris[0]
        for directory, uris in files_by_dir.items()
    )
    # The reader takes glob patterns, not URIs.
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in roots]
    files_df = df.sparkSession.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return _with_file_metadata(files_df).select(*_FILE_METADATA_COLUMNS)
