"""Partition and bucket the two large input tables to speed up report queries.

Partitioning by date enables partition pruning. Bucketing by device colocates each device's rows in
one task, so case flags and day bitmasks need no shuffle. A single shuffle at write time therefore
replaces one or more in every downstream report, and subsequent runs shuffle only newly arrived
rows.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.jobs.catalog_deployment import register_inputs
from screenledger.jobs.publishing import INPUTS
from screenledger.operators.day_masks import pack_days, unpack_days
from screenledger.reports.screen_days import with_effective_date
from screenledger.sources import catalog
from screenledger.sources.digests import ChangedInputError, content_digest
from screenledger.sources.inputs import read_table, read_tables
from screenledger.sources.locations import Location

# Device ID column for each table, used as the bucket key.
DEVICE_KEYS = {"issue_daily": "asset_id", "assets_history": "ams_id"}
# Arrival time column for each table. Falls back to `date` if the feed lacks this column.
ARRIVAL_COLUMNS = {"issue_daily": "loaded_at", "assets_history": "export_date"}
ROWS_PER_BUCKET = 50_000_000


def arrange_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    database: str,
    buckets: int | None = None,
) -> None:
    """Write bucketed feed and history tables to `output_dir` and register all inputs in `database`.

    Plans can then read them via `catalog:<database>`. The default is one bucket per core, or more
    for large tables. Existing copies are reused and updated incrementally, including late-arriving
    rows for past dates. Raises `ChangedInputError` if previously loaded rows differ from the
    source, and `FileExistsError` if `database` has a conflicting table with the same name.
    """
    read_tables(spark, data_dir, *INPUTS)
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    for table, key in DEVICE_KEYS.items():
        df = read_table(spark, data_dir, table, keep_extra=True)
        df = with_effective_date(df) if table == "assets_history" else df
        target = Location(spark, f"{output_dir}/{table}.parquet")
        full_name = f"{database}.{table}"
        if spark.catalog.tableExists(full_name) and not catalog.is_registered_as(
            target, full_name
        ):
            raise FileExistsError(f"{database} already has a table {table}")
        if target.exists():
            catalog.commit_staged_appends(target)
            catalog.append_rows(
                _get_incremental_rows(df, target, ARRIVAL_COLUMNS[table]),
                target,
                database,
            )
            catalog.refresh_catalog_entry(target, full_name)
        else:
            bucket_spec = catalog.BucketSpec(key, buckets or _bucket_count(df))
            catalog.write_bucketed(df, target, bucket_spec, database)
    register_inputs(spark, output_dir, database, list(DEVICE_KEYS))
    register_inputs(spark, data_dir, database)


def get_daily_counts(spark: SparkSession, database: str) -> DataFrame:
    """Return daily row counts and distinct device counts for each bucketed table."""
    count_dfs = (
        _get_table_daily_counts(spark.table(f"{database}.{table}"), table, key)
        for table, key in DEVICE_KEYS.items()
    )
    return reduce(DataFrame.union, count_dfs)


def _get_table_daily_counts(df: DataFrame, table: str, key: str) -> DataFrame:
    """Count rows and distinct devices per date for one table.

    Uses day bitmasks so that a bucket's task does not hold every device-day pair in memory.
    """
    device_days_df = unpack_days(pack_days(df.filter(not_null(key)), [key]))
    return (
        df.selectExpr("date", "true AS is_row")
        .union(device_days_df.selectExpr("date", "false AS is_row"))
        .groupBy(F.lit(table).alias("table_name"), "date")
        .agg(
            F.expr("count_if(is_row) AS row_count"),
            F.expr("count_if(NOT is_row) AS devices"),
        )
    )


def _get_incremental_rows(
    df: DataFrame, target: Location, arrival_col: str
) -> DataFrame:
    """Return source rows newer than the target's watermark. All other rows must match the target."""
    arrival_col = arrival_col if arrival_col in df.columns else "date"
    target_df = (
        df.sparkSession.read.schema(df.schema).parquet(target.path).to(df.schema)
    )
    row_count, watermark = target_df.agg(
        F.count("*"), F.max(arrival_col).cast("string")
    ).first()
    if not row_count:
        return df
    is_new = F.col(arrival_col).isNotNull()
    if watermark is not None:
        is_new &= F.col(arrival_col) > F.lit(watermark).cast(
            df.schema[arrival_col].dataType
        )
    if content_digest(target_df) != content_digest(df.filter(~is_new)):
        raise ChangedInputError(f"{target.path} holds other rows than its source")
    return df.filter(is_new)


def _bucket_count(df: DataFrame) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(df.count() / ROWS_PER_BUCKET), parallelism)
