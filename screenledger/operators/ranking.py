"""Ranks, row numbers and percentiles that avoid sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.sources.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    weight: Column,
) -> DataFrame:
    """Return the top `limit` rows of each group, with their rank (`place`) and `group_total`.

    `group_total` sums `weight` over the whole group, before the limit. Spark also applies a `limit`
    of up to `spark.sql.optimizer.windowGroupLimitThreshold` before the shuffle, so each task
    shuffles only its top rows and one subtotal per group.
    """
    materialized = materialize(df.withColumn("_group", F.struct(*keys)))
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy(*order_by))
    totals = materialized.groupBy("_group").agg(F.sum(weight).alias("group_total"))
    top_rows = materialized.withColumn("place", row_number).filter(
        F.col("place") <= limit
    )
    return top_rows.join(totals, "_group").drop("_group")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by `order_by`.

    Each range partition is numbered independently, then offset by the row counts of the preceding
    partitions. The sorted rows are materialized first, as sampled range bounds differ between runs.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition is collected.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.max("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    running_count = 0
    for partition_id, row_count, max_serial in partition_stats:
        running_count += row_count
        offsets[partition_id] = running_count - max_serial
    row_number = F.expr(f"_serial + array({', '.join(map(str, offsets))})[_range]")
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def describe_durations(
    df: DataFrame, keys: Sequence[str], duration: Column, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the `count`, `mean`, `max` and exact percentiles of an integer duration per group.

    `percentiles` maps output column names to percentages. Each result is the smallest duration
    whose cumulative share of rows reaches that percentage (nearest rank). The statistics come from
    a histogram, so a group needs one row per distinct duration regardless of its size.
    """
    group_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, duration.alias("duration"))
        .count()
        .withColumn("reached", F.sum("count").over(group_window.orderBy("duration")))
        .withColumn("total", F.sum("count").over(group_window))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            F.expr("sum(duration * count) / sum(count)").alias("mean"),
            F.max("duration").alias("max"),
            *(
                F.expr(
                    f"min(if(reached * 100 >= total * {percent}, duration, NULL))"
                ).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )
