"""Operators for packing daily rows into bitmasks.

The feed and the inventory history contain near-identical daily rows for each device. Packing
replaces them with one row per 56-day block: `block` is the block's start date, and bit `i` of
`days` represents `block + i`. It is a plain hash aggregate, so duplicates and hot keys collapse
before the shuffle, and downstream joins and windows process up to 56 times fewer rows.

Rows with a null date pack into a null block and unpack back to a null date.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import deterministic_salt

# Must be below 63, so that shifting or incrementing a mask cannot overflow into the sign bit.
BLOCK_DAYS = 56

_FULL_BLOCK_MASK = (1 << BLOCK_DAYS) - 1
_DAY_OFFSET_SQL = f"coalesce(pmod(unix_date(date), {BLOCK_DAYS}), 0)"
_EXPLODE_OFFSETS_SQL = f"explode(sequence(0, {BLOCK_DAYS - 1})) AS _offset"


def block_of_date() -> Column:
    """Return the start date of the block containing the row's `date`."""
    return F.expr(f"date_sub(date, {_DAY_OFFSET_SQL})")


def has_date(mask: str) -> Column:
    """Check whether the row's `date` is set in `mask`, which must belong to that date's block."""
    return F.expr(f"bit_get({mask}, {_DAY_OFFSET_SQL}) = 1")


def earliest_day() -> Column:
    """Return the earliest date set in the row's `days` mask."""
    return F.expr("date_add(block, bit_count(~days & (days - 1)))")


def total_days(mask: str) -> Column:
    """Return an aggregate that counts the days set in a mask column or expression."""
    return F.expr(f"sum(bit_count({mask}))")


def pack_days(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Pack `date` values into a `days` mask per `keys` and `block`, with any extra aggregates."""
    return df.groupBy(*keys, block_of_date().alias("block")).agg(
        F.expr(f"bit_or(1L << {_DAY_OFFSET_SQL}) AS days"), *aggregates
    )


def unpack_days(masks: DataFrame, *flags: str) -> DataFrame:
    """Explode `days` into one row per `date`, converting the `flags` masks to daily booleans."""
    passthrough_columns = [
        name for name in masks.columns if name not in ("block", "days", *flags)
    ]
    return (
        masks.selectExpr("*", _EXPLODE_OFFSETS_SQL)
        .filter("bit_get(days, _offset) = 1")
        .selectExpr(
            *passthrough_columns,
            "date_add(block, _offset) AS date",
            *(f"bit_get({flag}, _offset) = 1 AS {flag}" for flag in flags),
        )
    )


def unpack_runs(masks: DataFrame) -> DataFrame:
    """Return one row per run of consecutive days in a block, with `start_date` and `end_date`."""
    passthrough_columns = [
        name for name in masks.columns if name not in ("block", "days")
    ]
    # Adding one clears the trailing ones, so `x & ~(x + 1)` isolates the run's bits.
    run_length = "bit_count((days >> _offset) & ~((days >> _offset) + 1))"
    return (
        masks.selectExpr("*", _EXPLODE_OFFSETS_SQL)
        .filter("bit_get(days & ~(days << 1), _offset) = 1")
        .selectExpr(
            *passthrough_columns,
            "date_add(block, _offset) AS start_date",
            f"date_add(block, _offset + {run_length} - 1) AS end_date",
        )
    )


def unpack_ordinals(masks: DataFrame, key: str, subset: str) -> DataFrame:
    """Return one row per day in the `subset` mask, with its `ordinal` among all `days` of the key.

    Ordinals start at 1 and continue across blocks. Rows with an empty subset are kept with a null
    ordinal. Requires one row per `key` and block.
    """
    cumulative_window = Window.partitionBy(key).orderBy("block")
    return (
        masks.withColumn("_through", total_days("days").over(cumulative_window))
        .selectExpr("*", _EXPLODE_OFFSETS_SQL)
        .filter(f"bit_get({subset}, _offset) = 1 OR ({subset} = 0 AND _offset = 0)")
        .selectExpr(
            *masks.columns,
            f"if({subset} = 0, NULL, _through - bit_count(days >> _offset) + 1) AS ordinal",
        )
    )


def split_by_month(masks: DataFrame) -> DataFrame:
    """Split each row by calendar month, adding `month_start` and masking `days` to that month."""

    def mask_before_sql(day: str) -> str:
        return f"((1L << greatest(least(datediff({day}, block), {BLOCK_DAYS}), 0)) - 1)"

    month_mask = f"{mask_before_sql('add_months(month_start, 1)')} & ~{mask_before_sql('month_start')}"
    # A block spans at most three calendar months.
    return (
        masks.withColumn("_month", F.expr("explode(array(0, 1, 2))"))
        .withColumn("month_start", F.add_months(F.trunc("block", "month"), "_month"))
        .withColumn("days", F.expr(f"days & {month_mask}"))
        .filter("days != 0")
        .drop("_month")
    )


def aggregate_per_day(
    masks: DataFrame,
    keys: Sequence[str],
    value: str,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Apply `agg_func` to `value` per `keys` and `date`, over rows whose mask includes the date.

    Uses one aggregate expression per day of the block to avoid unpacking first. This benefits
    sketch aggregates, for which Spark would otherwise sort all the unpacked rows.
    """
    daily_values = (
        F.expr(f"if(bit_get(days, {n}) = 1, {value}, NULL)") for n in range(BLOCK_DAYS)
    )
    return (
        masks.groupBy(*keys, "block")
        .agg(
            F.bit_or("days").alias("days"),
            F.array(*map(agg_func, daily_values)).alias("daily"),
        )
        .selectExpr(*keys, "block", "days", "posexplode(daily) AS (_offset, aggregate)")
        .filter("bit_get(days, _offset) = 1")
        .selectExpr("date_add(block, _offset) AS date", *keys, "aggregate")
    )


def keep_greatest_per_day(
    masks: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Deduplicate days per `key`, keeping each in the greatest row by `order` (nulls lowest).

    A salted first pass leaves at most one row per day and salt bucket, which bounds the second
    pass even for a skewed placeholder key with many distinct values.
    """
    for salt_columns in ([deterministic_salt(*masks.columns)], []):
        preceding_window = (
            Window.partitionBy(key, "block", *salt_columns)
            .orderBy(*map(F.desc_nulls_last, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        masks = (
            masks.withColumn("_taken", F.bit_or("days").over(preceding_window))
            .withColumn("days", F.expr("days & ~coalesce(_taken, 0)"))
            .filter("days != 0")
            .drop("_taken")
        )
    return masks


def previous_day_mask(mask: str, key: str) -> Column:
    """Shift `mask` one day later, carrying across blocks. Requires one row per `key` and block."""
    window_sql = f"OVER (PARTITION BY {key} ORDER BY block)"
    is_adjacent = f"datediff(block, lag(block) {window_sql}) = {BLOCK_DAYS}"
    carry_bit = f"if({is_adjacent}, lag({mask}) {window_sql} >> {BLOCK_DAYS - 1}, 0)"
    return F.expr(f"(({mask} << 1) & {_FULL_BLOCK_MASK}) | {carry_bit}")
