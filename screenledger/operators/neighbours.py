"""Row-level lag and lead of a date, without shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import deterministic_salt

_STRIPES_PER_PARTITION = 8


def with_adjacent_dates(
    df: DataFrame, key: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add `prev_date` and `next_date` per `key`, ordered by `date` then `tiebreakers`, nulls last.

    Equivalent to a single window partitioned by `key`, but each key and date is first split into
    salt buckets (`_stripe`). An interior row of a bucket has the same date as both its neighbours.
    Only the first and last rows of each bucket enter the per-key window, which bounds its rows per
    day regardless of how many rows the key has.

    Each input partition contributes a few buckets, so the bucket count scales with the input and
    even exact duplicates are distributed.
    """
    salt = deterministic_salt(
        F.spark_partition_id(),
        deterministic_salt(*tiebreakers) % _STRIPES_PER_PARTITION,
    )
    order_by = [F.asc_nulls_last(name) for name in tiebreakers]
    salted_window = Window.partitionBy(key, "date", "_stripe").orderBy(*order_by)
    is_interior = (
        F.lag("_stripe").over(salted_window) + F.lead("_stripe").over(salted_window)
    ).isNotNull()

    key_window = Window.partitionBy(key, "_aside").orderBy(
        F.asc_nulls_last("date"), *order_by
    )
    interior_date = F.when(F.col("_aside").isNotNull(), F.col("date"))
    return (
        df.withColumn("_stripe", salt)
        .withColumn("_aside", F.when(is_interior, F.xxhash64("date", "_stripe")))
        .withColumns(
            {
                "prev_date": interior_date.otherwise(F.lag("date").over(key_window)),
                "next_date": interior_date.otherwise(F.lead("date").over(key_window)),
            }
        )
        .drop("_stripe", "_aside")
    )
