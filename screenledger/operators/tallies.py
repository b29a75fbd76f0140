"""Daily row counts with adjacent-day flags, computed with one full shuffle.

Rows are counted per key, date and category. Each 14-day period is packed into one row and its days
are compared as bitmasks, so windows process one row per period and category however many rows a key
has. Joins are cheapest between `pack_daily_counts` and `unpack_daily_counts`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_FORTNIGHT_DAYS = 14


def pack_daily_counts(
    df: DataFrame, key: str, category_col: str, *aggregates: Column
) -> DataFrame:
    """Pack counts by `date` into one row per key, category and 14-day period, with `aggregates`."""
    counts_sql = ", ".join(
        f"count_if(offset = {offset})" for offset in range(_FORTNIGHT_DAYS)
    )
    packed_counts = (
        df.withColumn(
            "offset", F.expr(f"coalesce(pmod(unix_date(date), {_FORTNIGHT_DAYS}), 0)")
        )
        .groupBy(key, category_col, F.expr("unix_date(date) - offset AS _start"))
        .agg(
            F.expr("bit_or(1 << offset) AS _days"),
            F.expr(f"array({counts_sql}) AS _counts"),
            *aggregates,
        )
    )

    def merge_masks(frame: WindowSpec) -> Column:
        return F.coalesce(F.bit_or("_days").over(frame), F.lit(0))

    period_window = Window.partitionBy(key, "_start").orderBy(
        F.asc_nulls_last(category_col)
    )
    key_window = Window.partitionBy(key).orderBy("_start")
    category_window = Window.partitionBy(key, category_col).orderBy("_start")
    return packed_counts.withColumns(
        {
            "_earlier_kinds": merge_masks(
                period_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_later_kinds": merge_masks(
                period_window.rowsBetween(1, Window.unboundedFollowing)
            ),
            "_before": merge_masks(
                key_window.rangeBetween(-_FORTNIGHT_DAYS, -_FORTNIGHT_DAYS)
            ),
            "_after": merge_masks(
                key_window.rangeBetween(_FORTNIGHT_DAYS, _FORTNIGHT_DAYS)
            ),
            "_last_start": F.max("_start").over(
                key_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "_own_before": merge_masks(
                category_window.rangeBetween(-_FORTNIGHT_DAYS, -_FORTNIGHT_DAYS)
            ),
        }
    )


def unpack_daily_counts(packed_counts: DataFrame) -> DataFrame:
    """Explode packed counts to one row per key, category and `date`, with the count in `copies`.

    With each key's rows ordered by date and then category, nulls last, these flags apply to rows
    with a non-null date:

    * `follows_on`: the previous row is dated the previous day.
    * `goes_on`: the next row is dated the same or the next day.
    * `is_last`: no later row has a non-null date.
    * `kind_on_eve`: the key has the same category on the previous day.
    """
    presence_mask = "(_earlier_kinds | _days | _later_kinds)"
    masks = {
        "follows_on": f"({presence_mask} << 1 | _before >> {_FORTNIGHT_DAYS - 1}) & ~_earlier_kinds",
        "goes_on": f"{presence_mask} >> 1 | _after << {_FORTNIGHT_DAYS - 1} | _later_kinds",
        "kind_on_eve": f"_days << 1 | _own_before >> {_FORTNIGHT_DAYS - 1}",
    }
    return (
        packed_counts.selectExpr("*", "posexplode(_counts) AS (offset, copies)")
        .filter("copies > 0")
        .selectExpr(
            *(name for name in packed_counts.columns if not name.startswith("_")),
            "date_from_unix_date(_start + offset) AS date",
            "copies",
            *(f"bit_get({mask}, offset) = 1 AS {name}" for name, mask in masks.items()),
            f"_start = _last_start AND ({presence_mask} >> 1 | _later_kinds) >> offset = 0 AS is_last",
        )
    )
