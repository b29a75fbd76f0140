"""Register Parquet directories as catalog tables, and write bucketed, sorted tables.

Spark reads bucketing metadata only from the catalog. The bucket spec is therefore also saved in the
table directory, so a later application can restore the catalog entry without rewriting the data.

Appends are written in full to a hidden staging directory before their files are moved into the
table. An interrupted append can therefore be resumed without writing duplicates.
"""

import datetime as dt
import json
import uuid
import warnings
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenledger.operators.portions import repartition_by_group_size
from screenledger.sources.locations import Location
from screenledger.sources.metadata import list_date_partitions
from screenledger.sources.outputs import staged, write_partitioned_by_date

_BUCKETS_FILE = "_buckets.json"
_BUCKET_SKEW_MARKER = "_overfull"
_APPEND_STAGING_DIR = "_additions"
# A bucket is skewed if its row count exceeds twice the mean bucket size plus this tolerance.
_SKEW_TOLERANCE_ROWS = 1000


class BucketSpec(NamedTuple):
    """Bucket layout: `count` files per date partition, bucketed and sorted by `key`.

    Within a partition, a bucket too large for one task to sort is split across several files.
    """

    key: str
    count: int

    def number(self) -> Column:
        """Return the bucket ID that Spark assigns to the row."""
        return F.pmod(F.hash(self.key), F.lit(self.count))


def write_bucketed(
    df: DataFrame, target: Location, spec: BucketSpec, database: str
) -> None:
    """Write `df` to the new directory `target`, partitioned by `date` and bucketed per `spec`.

    A bucketed scan reads each bucket in one task, which would reintroduce skew from a hot key.
    Skewed data is therefore only partitioned by date, with a warning. The write creates a
    temporary catalog entry in `database`.
    """
    with staged(target) as staging:
        if skew_message := _detect_bucket_skew(df, spec):
            warnings.warn(
                f"{target.path} gets no buckets: {skew_message}", stacklevel=2
            )
            write_partitioned_by_date(df, staging, spec.key)
            return
        if df.isEmpty():
            write_partitioned_by_date(df, staging)
        else:
            _write_bucket_files(
                repartition_by_group_size(df, "date", spec.number()),
                staging,
                spec,
                database,
            )
        (staging / _BUCKETS_FILE).write_text(json.dumps(spec._asdict()))


def append_rows(df: DataFrame, table: Location, database: str) -> None:
    """Append `df` to a table from `write_bucketed`, matching its layout without rewriting files.

    If the append causes bucket skew, rows are still written to their buckets, using multiple
    tasks, but a warning is issued and the table is registered as unbucketed from then on.
    """
    if df.isEmpty():
        return
    spec = _read_bucket_spec(table)
    skew_marker = table / _BUCKET_SKEW_MARKER
    if spec and not skew_marker.exists():
        new_keys = df.select(spec.key)
        existing_keys = (
            table.spark.read.schema(new_keys.schema)
            .parquet(table.path)
            .select(spec.key)
        )
        if skew_message := _detect_bucket_skew(existing_keys.union(new_keys), spec):
            warnings.warn(
                f"{table.path} loses its buckets: {skew_message}", stacklevel=2
            )
            skew_marker.write_text(skew_message)
    with staged(table / _APPEND_STAGING_DIR / uuid.uuid4().hex) as staging:
        if not spec:
            write_partitioned_by_date(df, staging)
        elif skew_marker.exists():
            _write_bucket_files(
                repartition_by_group_size(df, "date"), staging, spec, database
            )
        else:
            _write_bucket_files(
                repartition_by_group_size(df, "date", spec.number()),
                staging,
                spec,
                database,
            )
    commit_staged_appends(table)


def commit_staged_appends(table: Location) -> None:
    """Move the files of every fully staged append into the table."""
    for path in (table / _APPEND_STAGING_DIR).matching("[!_]*/date=*"):
        staged_dir = Location(table.spark, path)
        partition_dir = table / path.rpartition("/")[2]
        for name in staged_dir.children():
            partition_dir.make_folder()
            (staged_dir / name).move_to(partition_dir / name)


def register_table(table: Location, name: str, schema: StructType) -> None:
    """Register a Parquet file or directory as table `name`, with its partitions and buckets."""
    spark = table.spark
    spec = _read_bucket_spec(table)
    if spec and not (table / _BUCKET_SKEW_MARKER).exists():
        key, num_buckets = spec
        spark.sql(
            f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet PARTITIONED BY (date)
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION ?""",
            [table.absolute_path],
        )
    else:
        spark.catalog.createTable(name, table.absolute_path, "parquet", schema)
    if partition_columns(spark, name):
        spark.catalog.recoverPartitions(name)


def is_registered_as(table: Location, name: str) -> bool:
    """Return whether `name` is an external table at this location, so dropping it loses no data."""
    if not table.spark.catalog.tableExists(name):
        return False
    details = _describe_table(table.spark, name)
    if details.get("Type") != "EXTERNAL":
        return False
    return (
        Location(table.spark, details["Location"]).absolute_path == table.absolute_path
    )


def refresh_catalog_entry(table: Location, name: str) -> None:
    """Refresh `name` to pick up new files, and remove its bucketing if it is marked as skewed.

    Does nothing unless `name` is an external table at this location.
    """
    spark = table.spark
    if not is_registered_as(table, name):
        return
    if (table / _BUCKET_SKEW_MARKER).exists() and "Num Buckets" in _describe_table(
        spark, name
    ):
        schema = spark.table(name).schema
        spark.sql(f"DROP TABLE {name}")
        register_table(table, name, schema)
    elif partition_columns(spark, name):
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.refreshTable(name)


def is_partitioned_by_date(spark: SparkSession, name: str) -> bool:
    """Return whether a table is partitioned by `date`, in the catalog or its directory layout."""
    if dict(spark.table(name).dtypes).get("date") != "date":
        return False
    return (
        "date" in partition_columns(spark, name)
        or first_partition_date(spark, name) is not None
    )


def first_partition_date(spark: SparkSession, name: str) -> dt.date | None:
    """Return the date of a catalog table's earliest `date=` directory, or None if it has none."""
    path = _describe_table(spark, name).get("Location")
    return (
        min(list_date_partitions(Location(spark, path)), default=None) if path else None
    )


def partition_columns(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a catalog table's partition columns, mapped to their data types."""
    return {
        col.name: col.dataType
        for col in spark.catalog.listColumns(name)
        if col.isPartition
    }


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {row.col_name: row.data_type for row in rows}


def _read_bucket_spec(table: Location) -> BucketSpec | None:
    spec_file = table / _BUCKETS_FILE
    return (
        BucketSpec(**json.loads(spec_file.read_text())) if spec_file.exists() else None
    )


def _detect_bucket_skew(df: DataFrame, spec: BucketSpec) -> str | None:
    """Return a message describing the bucket skew, or None if it is within tolerance."""
    bucket_sizes = df.groupBy(spec.number()).count()
    max_size, total = bucket_sizes.agg(F.max("count"), F.sum("count")).first()
    if total and max_size > 2 * total / spec.count + _SKEW_TOLERANCE_ROWS:
        return f"one would hold {max_size} of {total} rows"
    return None


def _write_bucket_files(
    df: DataFrame, target: Location, spec: BucketSpec, database: str
) -> None:
    temp_table = f"{database}.draft_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(spec.count, spec.key).sortBy(spec.key)
    writer.saveAsTable(
        temp_table, "parquet", partitionBy="date", path=target.absolute_path
    )
    df.sparkSession.sql(f"DROP TABLE {temp_table}")
