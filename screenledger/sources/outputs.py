"""Publish results as temporary views or as atomically written tables.

A table is written to a hidden staging directory and renamed when complete, so the file system must
support atomic directory renames, as Spark's streaming checkpoints also require.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from screenledger.operators.portions import repartition_by_group_size
from screenledger.sources.locations import Location


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of `df` and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@contextmanager
def staged(target: Location) -> Iterator[Location]:
    """Yield a hidden staging directory that is renamed to `target` if the block succeeds."""
    if target.exists():
        raise FileExistsError(f"refusing to overwrite {target.path}")
    staging = target.parent / f"_staging-{uuid.uuid4().hex}"
    yield staging
    staging.move_to(target)


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and return a DataFrame that reads from it.

    Raises `FileExistsError` if `path` already exists.
    """
    spark = df.sparkSession
    target = Location(spark, path)
    with staged(target) as staging:
        df.write.parquet(staging.path)
    return spark.read.schema(df.schema).parquet(target.path)


def ensure_table(df: DataFrame, path: str) -> DataFrame:
    """Like `create_table`, but reuse the table if a previous job attempt already wrote it."""
    spark = df.sparkSession
    if Location(spark, path).exists():
        return spark.read.schema(df.schema).parquet(str(path))
    return create_table(df, path)


def write_partitioned_by_date(
    df: DataFrame, target: Location, *sort_columns: str
) -> None:
    """Write `df` partitioned by `date`, with each file sorted by `sort_columns`.

    An empty DataFrame is written unpartitioned, so that there is still a file holding the schema.
    """
    if df.isEmpty():
        df.write.parquet(target.path)
    else:
        sorted_df = repartition_by_group_size(df, "date").sortWithinPartitions(
            "date", *sort_columns
        )
        sorted_df.write.parquet(target.path, partitionBy="date")
