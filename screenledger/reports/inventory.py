"""Fleet change history derived from the daily inventory exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.operators.calendars import observed_days
from screenledger.operators.day_masks import (
    keep_greatest_per_day,
    pack_days,
    unpack_runs,
)
from screenledger.operators.spans import group_spans, span_days
from screenledger.reports.dimensions import is_installed
from screenledger.reports.screen_days import (
    exports,
    get_latest_export,
    screens_by_site,
    with_effective_date,
)
from screenledger.vocabulary import INSTALLED

# Tracked device attributes, in the order used to break ties between a device's rows in an export.
STATE_COLUMNS = ("cmh_id", "asset_tag", "status", "product")


def state_periods(
    history: DataFrame, state_cols: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per device and period of unchanged `state_cols`.

    Each day's state comes from the device's latest export, with ties resolved by maximum value.
    Days without a row do not end a period. `valid_to` is exclusive, and null for the current row.
    """
    # One row per calendar day, so this is small enough to broadcast.
    first_exports = (
        exports(history).groupBy("date").agg(F.min("export_date").alias("first_export"))
    )
    # Only same-day reruns keep their timestamp, so regular exports of a state share one bitmask.
    snapshots = (
        with_effective_date(history.filter(not_null("ams_id")))
        .join(F.broadcast(first_exports), "date")
        .withColumn("rerun_at", F.nullif("export_date", "first_export"))
    )
    precedence = ["rerun_at", *state_cols]
    masks = keep_greatest_per_day(
        pack_days(snapshots, ["ams_id", *precedence]), "ams_id", precedence
    )

    device_window = Window.partitionBy("ams_id").orderBy("start_date")
    periods = group_spans(
        unpack_runs(masks).withColumn("state", F.struct(*state_cols)),
        ["ams_id"],
        F.col("state").eqNullSafe(F.lag("state").over(device_window)),
        F.sum(span_days()).alias("days_seen"),
        F.any_value("state").alias("state"),
    )
    return periods.select(
        "ams_id",
        F.col("start_date").alias("valid_from"),
        F.lead("start_date").over(device_window).alias("valid_to"),
        F.col("end_date").alias("last_seen"),
        "days_seen",
        "state.*",
    )


def installed_fleet_ledger(history: DataFrame) -> DataFrame:
    """Count screens added, removed and moved between consecutive export days."""
    export_days = observed_days(exports(history))
    day_index = F.broadcast(export_days)
    device_window = Window.partitionBy("ams_id").orderBy("first_no")
    adjacent_to_prev = (
        F.lag("last_no").over(device_window).eqNullSafe(F.col("first_no") - 1)
    )
    site_changed = adjacent_to_prev & ~F.col("cmh_id").eqNullSafe(
        F.lag("cmh_id").over(device_window)
    )
    adjacent_to_next = (
        F.lead("first_no").over(device_window).eqNullSafe(F.col("last_no") + 1)
    )
    span_counts = (
        unpack_runs(screens_by_site(history))
        .join(
            day_index.selectExpr("date AS start_date", "day_no AS first_no"),
            "start_date",
        )
        .join(day_index.selectExpr("date AS end_date", "day_no AS last_no"), "end_date")
        .withColumns(
            {
                "stayed": adjacent_to_prev,
                "moved": site_changed,
                "stays_on": adjacent_to_next,
            }
        )
        .groupBy("first_no", "last_no", "stayed", "moved", "stays_on")
        .count()
    )
    measures = {
        "added": "day_no = first_no AND NOT stayed",
        "removed": "day_no > last_no AND NOT stays_on",
        "moved": "day_no = first_no AND moved",
        "ending_screens": "day_no <= last_no",
    }
    daily_counts = (
        span_counts.withColumn(
            "day_no", F.expr("explode(sequence(first_no, last_no + 1))")
        )
        .groupBy("day_no")
        .agg(
            *(
                F.expr(f"sum(if({cond}, count, 0)) AS {name}")
                for name, cond in measures.items()
            )
        )
    )
    return (
        export_days.filter(not_null("previous_date"))
        .join(daily_counts, "day_no", "left")
        .fillna(0)
        .withColumn("starting_screens", F.expr("ending_screens - added + removed"))
        .select("date", "previous_date", "starting_screens", *measures)
    )


def inventory_status_drift(assets: DataFrame, history: DataFrame) -> DataFrame:
    """Find devices whose presence or status differs between current inventory and latest export."""
    latest_export = get_latest_export(history)
    mismatch_type = (
        F.when(F.isnull("in_export"), "only_current")
        .when(F.isnull("in_current"), "only_export")
        .when(F.expr("current_status IS DISTINCT FROM export_status"), "status_differs")
    )
    return (
        _resolve_device_status(assets, "current")
        .join(_resolve_device_status(latest_export, "export"), "ams_id", "full")
        .select(
            "ams_id", mismatch_type.alias("finding"), "current_status", "export_status"
        )
        .filter(not_null("finding"))
    )


def _resolve_device_status(df: DataFrame, source_name: str) -> DataFrame:
    """Return one status per device.

    Installed takes precedence, since one installed row is enough to include a device in reports.
    """
    status = F.when(F.max(is_installed()), INSTALLED).otherwise(F.max("status"))
    return (
        df.filter(not_null("ams_id"))
        .groupBy("ams_id")
        .agg(
            status.alias(f"{source_name}_status"),
            F.lit(True).alias(f"in_{source_name}"),
        )
    )
