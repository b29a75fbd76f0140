"""Fill missing ids, tags and sites in the feed using point-in-time inventory lookups.

Each row is matched against exports up to the morning after its date, with no lookback limit.
A value is filled only if the latest of those exports to list the device has exactly one candidate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null, unique_value_or_null
from screenledger.functions.text import normalize_tag
from screenledger.operators.day_masks import pack_days, unpack_days
from screenledger.operators.joins import lookup
from screenledger.operators.ranking import with_global_row_number
from screenledger.reports.screen_days import exports
from screenledger.sources.workspace import materialize

_KEYS = ("ams_id", "asset_id", "cmh_id")


class PackedHistory(NamedTuple):
    """Bitmasks of the exports containing each id, site and tag, indexed by `calendar`."""

    masks: DataFrame
    calendar: DataFrame


def pack_history(
    history: DataFrame, export_dates: DataFrame | None = None
) -> PackedHistory:
    """Materialize the history as bitmasks, in a single pass if all its `export_dates` are given."""
    dated_exports = exports(history if export_dates is None else export_dates)
    calendar = materialize(
        with_global_row_number(
            dated_exports, [F.asc("export_date")], "number"
        ).selectExpr(
            "export_date",
            "date AS valid_from",
            "date_from_unix_date(int(number)) AS date",
        )
    )
    # Give each export a synthetic date so that same-day exports use separate bits in the masks.
    indexed_history = lookup(history.drop("date"), calendar, "export_date", "inner")
    masks = pack_days(indexed_history, ["ams_id", "cmh_id", "asset_tag"])
    return PackedHistory(
        materialize(masks.withColumn("tag", normalize_tag("asset_tag"))), calendar
    )


def repair_issue_feed(
    feed: DataFrame, history: DataFrame, packed: PackedHistory | None = None
) -> DataFrame:
    """Fill missing keys and add an `outcome` to every row: `complete`, `repaired` or `incomplete`.

    The inventory id is looked up first by normalized tag, then the tag and site are looked up by
    id. Complete rows pass through without a shuffle. If `packed` is given, `history` is not read.
    """
    masks, calendar = packed or pack_history(
        history.filter(not_null("ams_id")), history
    )
    masks = masks.filter(not_null("ams_id"))
    incomplete_rows = feed.filter(~not_null(*_KEYS)).withColumn(
        "tag", F.when(F.isnull("ams_id"), normalize_tag("asset_id"))
    )
    id_filled_rows = materialize(
        _with_last_known_values(incomplete_rows, masks, calendar, "tag", ["ams_id"])
        .withColumn("ams_id", F.coalesce("ams_id", "evidence.ams_id"))
        .select(feed.columns)
    )
    filled_rows = (
        _with_last_known_values(
            id_filled_rows, masks, calendar, "ams_id", ["tag", "cmh_id"]
        )
        .withColumn("asset_id", F.coalesce("asset_id", "evidence.tag"))
        .withColumn("cmh_id", F.coalesce("cmh_id", "evidence.cmh_id"))
        .select(feed.columns)
        .withColumn(
            "outcome", F.when(not_null(*_KEYS), "repaired").otherwise("incomplete")
        )
    )
    return (
        feed.filter(not_null(*_KEYS))
        .withColumn("outcome", F.lit("complete"))
        .union(filled_rows)
    )


def _with_last_known_values(
    df: DataFrame,
    masks: DataFrame,
    calendar: DataFrame,
    key: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an `evidence` struct of `value_cols` using an as-of join on `key`.

    Values come from the latest export containing the key as of the row's date, and are null if
    ambiguous.
    """
    key_window = Window.partitionBy(key).orderBy("date")
    periods = (
        unpack_days(lookup(masks, df.select(key).distinct(), key, "semi"))
        .groupBy(key, "date")
        .agg(
            F.struct(
                *(unique_value_or_null(name).alias(name) for name in value_cols)
            ).alias("evidence")
        )
        .withColumn("before", F.lag("evidence").over(key_window))
        .filter("evidence IS DISTINCT FROM before")
        .transform(lookup, calendar, "date", "inner")
        .withColumn("valid_to", F.lead("valid_from").over(key_window))
        .select(key, "evidence", "valid_from", "valid_to")
    )
    as_of_condition = F.expr(
        "valid_from <= date AND (valid_to IS NULL OR date < valid_to)"
    )
    return lookup(df, periods, key, where=as_of_condition)
