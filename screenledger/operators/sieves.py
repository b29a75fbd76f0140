"""Bloom filtering that drops non-matching rows before a join's shuffle.

Spark only injects a runtime filter when the other side has a selective predicate. It adds none when
that side is simply much smaller but still too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of filter rows (two longs each), regardless of the key count. The false positive
# rate is about 1 in 65 at ten million keys and increases beyond that.
MAX_CELLS = 1 << 21


def sieve(
    rows: DataFrame, key: Column | str, build_side: DataFrame, build_key: Column | str
) -> DataFrame:
    """Return all `rows` whose `key` matches a `build_key`, plus a few false positives.

    Both keys must have the same type. The `build_side` keys are aggregated into a blocked Bloom
    filter, where each sets three bits of one 64-bit block. The filter is broadcast, so rows are
    filtered in the task that reads them.
    """
    block_index = F.expr(f"_hash & {MAX_CELLS - 1}")
    mask = F.expr(
        " | ".join(f"1L << int(_hash >> {shift} & 63)" for shift in (32, 40, 48))
    )
    bloom_filter = (
        build_side.select(F.xxhash64(build_key).alias("_hash"))
        .groupBy(block_index.alias("_cell"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (block_index == F.col("_cell")) & (
        F.bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return (
        rows.withColumn("_hash", F.xxhash64(key))
        .join(F.broadcast(bloom_filter), might_contain)
        .drop("_hash", "_cell", "_bits")
    )
