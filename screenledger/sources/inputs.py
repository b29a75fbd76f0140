"""Readers for the input tables.

`data_dir` is either a directory with one `<table>.parquet` per table, or `catalog:<database>` to
read tables of the same names from the session catalog.
"""

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.operators.calendars import live_first_date
from screenledger.sources import metadata
from screenledger.sources.catalog import first_partition_date, is_partitioned_by_date
from screenledger.sources.locations import Location
from screenledger.sources.schemas import (
    SCHEMAS,
    validate_schema,
    conform_to_schema,
    required_columns,
)

CATALOG_PREFIX = "catalog:"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    needs: Collection[str] = (),
    keep_extra: bool = False,
) -> DataFrame:
    """Read a table with its declared schema, after validating the stored schema against it.

    `needs` lists the optional columns the caller requires. Extra columns are allowed, and are
    returned if `keep_extra` is set. A history table partitioned by `date`, which must be the
    effective date, keeps that column so reports can use it for partition pruning.
    """
    source = str(data_dir)
    is_history = table == "assets_history"
    if source.startswith(CATALOG_PREFIX):
        name = f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
        raw_df = spark.table(name)
        keep_date = is_history and is_partitioned_by_date(spark, name)
    else:
        location = Location(spark, f"{source}/{table}.parquet")
        if not location.exists():
            raise FileNotFoundError(f"input table {table} is missing: {location.path}")
        partitions = metadata.list_date_partitions(location)
        schema = validate_schema(
            metadata.read_table_schema(location, partitions), table, needs
        )
        raw_df = spark.read.schema(schema).parquet(location.path)
        keep_date = is_history and bool(partitions)
    df = conform_to_schema(raw_df, table, needs)
    columns = [*required_columns(table, needs), *(["date"] if keep_date else [])]
    df = df.selectExpr(
        *columns, *([f"* EXCEPT ({', '.join(columns)})"] if keep_extra else [])
    )
    return metadata.mark_partitioned_by_effective_date(df) if keep_date else df


def read_feed(
    spark: SparkSession,
    data_dir: str,
    *other_tables: str,
    needs: Collection[str] = (),
    keep_extra: bool = False,
) -> tuple[list[DataFrame], Column | None]:
    """Read the issue feed and `other_tables`, and get the feed's earliest date from its metadata.

    If unavailable, the date is None and reports compute it from the data. For a catalog table it
    is a subquery over the earliest partitions, so a view of the table reflects later changes.
    """
    calls = [(read_table, spark, data_dir, "issue_daily", needs, keep_extra)]
    calls += [(read_table, spark, data_dir, table, needs) for table in other_tables]
    if str(data_dir).startswith(CATALOG_PREFIX):
        dfs = _run_concurrently(spark, calls)
        partition_date = first_partition_date(
            spark, f"{data_dir.removeprefix(CATALOG_PREFIX)}.issue_daily"
        )
        return dfs, live_first_date(dfs[0], partition_date) if partition_date else None
    feed_location = Location(spark, f"{data_dir}/issue_daily.parquet")
    *dfs, first_day = _run_concurrently(
        spark, [*calls, (metadata.first_stored_day, feed_location)]
    )
    return dfs, F.lit(first_day) if first_day else None


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str, needs: Collection[str] = ()
) -> list[DataFrame]:
    """Read several tables with `read_table`, listing files and validating schemas concurrently."""
    return _run_concurrently(
        spark, [(read_table, spark, data_dir, table, needs) for table in tables]
    )


def read_stream(
    spark: SparkSession, landing_dir: str, table: str, **options: str
) -> DataFrame:
    """Stream Parquet files from `landing_dir` and its subdirectories, using the declared schema.

    `options` are passed to the file source, for example `maxBytesPerTrigger`.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(recursiveFileLookup="true", **options).parquet(landing_dir)


def _run_concurrently(spark: SparkSession, calls: list[tuple]) -> list:
    """Run each `(func, *args)` call in a thread pool and return the results in order."""
    with ThreadPoolExecutor(len(calls)) as pool:
        inherit_context = inheritable_thread_target(spark)
        futures = [pool.submit(inherit_context(func), *args) for func, *args in calls]
        return [future.result() for future in futures]
