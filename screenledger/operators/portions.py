"""Repartitioning that bounds the number of rows per write task.

A task that writes to several partitions or buckets sorts all its rows first. File and shuffle sizes
are poor estimates of the memory this needs, as the inputs compress to a few bytes per row, so
write tasks are sized by row count.
"""

import math
import re
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def repartition_by_group_size(
    rows: DataFrame, *group_keys: Column | str, counted: DataFrame | None = None
) -> DataFrame:
    """Repartition `rows` to about `ROWS_PER_TASK` rows per task, and at most about twice that.

    `group_keys` identify the rows that belong in one file. A group stays in one task unless it
    exceeds the target size, in which case it is split as few times as possible. One count per group
    is collected, which takes an extra scan unless `counted` supplies the grouping columns and their
    `count`. The counts only affect partitioning, so stale counts never cause data loss.
    """
    spark = rows.sparkSession
    hashed = rows.withColumn("_group", F.xxhash64(*group_keys))
    if counted is None:
        counts = hashed.groupBy("_group").count()
    else:
        counts = counted.groupBy(F.xxhash64(*group_keys)).sum("count")
    sizes = dict(sorted(counts.collect()))
    if not sizes:
        return rows
    *offsets, total_rows = accumulate(sizes.values(), initial=0)
    group_ranges = spark.createDataFrame(
        list(zip(sizes, offsets, sizes.values())),
        "_group bigint, _start bigint, _size bigint",
    )
    num_partitions = max(
        math.ceil(total_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    num_splits = F.ceil(group_ranges["_size"] / ROWS_PER_TASK)
    position = group_ranges["_start"] + group_ranges["_size"] / num_splits * F.pmod(
        _row_salt(rows), num_splits
    )
    return (
        hashed.join(F.broadcast(group_ranges.coalesce(1)), "_group", "left")
        .withColumn(
            "_task",
            F.coalesce(position * num_partitions / total_rows, F.lit(0)).cast("int"),
        )
        .repartitionById(num_partitions, "_task")
        .drop(*group_ranges.columns, "_task")
    )


def _row_salt(rows: DataFrame) -> Column:
    """Hash each row with its partition id, so heavily duplicated rows are also distributed."""
    hashable_cols = (
        name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
    )
    return F.xxhash64(
        F.spark_partition_id(),
        *(f"`{name.replace('`', '``')}`" for name in hashable_cols),
    )
