"""Read Parquet table metadata from partition directories and footers without scanning rows."""

import datetime as dt
from collections import defaultdict
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from screenledger.sources.locations import Location

# Aggregate pushdown to Parquet footers requires the DataSource V2 reader.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.files.ignoreCorruptFiles": "false",
}
_NON_DATE_TYPES = (LongType, StringType, TimestampNTZType, TimestampType)
_EFFECTIVE_DATE_METADATA = {"described_day": True}


def list_date_partitions(table: Location) -> dict[dt.date, list[str]]:
    """Map each date to its `date=` directories, which may be nested under other partitions.

    Returns an empty dict if the table has no date partitions.
    """
    parent_glob = ""
    while not (paths := table.matching(f"{parent_glob}date=*")):
        if not table.matching(f"{parent_glob}[!_.]*=*"):
            return {}
        parent_glob += "[!_.]*=*/"
    partitions = defaultdict(list)
    for path in paths:
        with suppress(ValueError):
            partitions[dt.date.fromisoformat(path.rpartition("=")[2])].append(path)
    return dict(partitions)


def read_table_schema(
    table: Location, partitions: dict[dt.date, list[str]]
) -> StructType:
    """Infer the schema from the latest readable partition, to avoid opening older ones.

    `partitions` is the result of `list_date_partitions`.
    """
    for date in sorted(partitions, reverse=True):
        with suppress(AnalysisException):
            return (
                table.spark.read.option("basePath", table.path)
                .parquet(*partitions[date])
                .schema
            )
    return table.spark.read.parquet(table.path).schema


def first_stored_day(table: Location) -> dt.date | None:
    """Return the earliest `date` from partitions, falling back to footers, or None if unknown."""
    if partitions := list_date_partitions(table):
        # A partition may be empty, so check the row counts in its footers.
        reader = table.spark.read.schema("unread int")
        return next(
            (
                date
                for date in sorted(partitions)
                if reader.parquet(*partitions[date]).count()
            ),
            None,
        )
    return _min_date_from_footers(table)


def mark_partitioned_by_effective_date(history: DataFrame) -> DataFrame:
    """Tag the history's `date` column as its effective date and partition column."""
    return history.withMetadata("date", _EFFECTIVE_DATE_METADATA)


def is_partitioned_by_effective_date(history: DataFrame) -> bool:
    """Return whether `date` is tagged for partition pruning. The name alone is not sufficient."""
    return any(
        field.name == "date" and field.metadata == _EFFECTIVE_DATE_METADATA
        for field in history.schema
    )


def _min_date_from_footers(table: Location) -> dt.date | None:
    """The footers are read by tasks, which fail on a file that has no statistics for the dates."""
    session = table.spark.newSession()
    for key, value in _AGGREGATE_PUSHDOWN_CONF.items():
        session.conf.set(key, value)
    with suppress(PySparkException, Py4JJavaError, ValueError, OverflowError):
        df = session.read.parquet(table.path, mergeSchema=True)
        # Statistics are looked up by column position. If column order differs between files, the
        # query must fail rather than return the minimum of another column.
        other_types = (
            field.dataType for field in df.schema if field.name.lower() != "date"
        )
        if all(isinstance(data_type, _NON_DATE_TYPES) for data_type in other_types):
            return df.agg(F.min("date")).first()[0]
    return None
