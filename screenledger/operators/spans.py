"""Operations on date spans: inclusive intervals from `start_date` to `end_date`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.operators.day_masks import pack_days, unpack_runs


def group_spans(
    spans: DataFrame, keys: Sequence[str], should_merge: Column, *aggregates: Column
) -> DataFrame:
    """Merge each span with the previous one within `keys` where `should_merge` is true.

    All spans of a key share one window partition, so pre-aggregate them to a count bounded by the
    date range. In `aggregates`, `start_date` and `end_date` refer to the unmerged spans.
    """
    running_window = Window.partitionBy(*keys).orderBy("start_date")
    return (
        spans.withColumn(
            "_opening", F.when(should_merge, None).otherwise(F.col("start_date"))
        )
        .withColumn("_start", F.max("_opening").over(running_window))
        .groupBy(*keys, "_start")
        .agg(F.max("end_date").alias("end_date"), *aggregates)
        .withColumnRenamed("_start", "start_date")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans within `keys`. See `group_spans`."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contiguous = (
        F.datediff("start_date", F.max("end_date").over(preceding_window)) <= 1
    )
    return group_spans(spans, keys, is_contiguous, *aggregates)


def consecutive_days(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximal runs of consecutive `date` values within `keys`, ignoring duplicates."""
    return merge_spans(unpack_runs(pack_days(df, keys)), keys)


def span_days() -> Column:
    """Return the span length in days, including both the start and end dates."""
    return F.expr("datediff(end_date, start_date) + 1")
