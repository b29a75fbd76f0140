"""Change data capture for device status and site, from a stream of full inventory exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.operators.joins import lookup
from screenledger.sources.revisions import AppendTable, MergeOnReadTable
from screenledger.sources.workspace import ScratchTables
from screenledger.streaming.job import StreamJob

_STATE_TYPE = "struct<status: string, cmh_id: bigint>"


class InventoryChanges(StreamJob):
    """Appends a change record whenever a device's exported state differs from its previous state.

    Exports must arrive complete and in order; the job fails if one is not newer than a logged change
    for one of its devices. Each batch is compared with `states`, one row per device, without reading
    the log's history. Initial states are logged too, but excluded from the result.
    """

    inputs = ("assets_history",)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.log = AppendTable(
            spark,
            f"{output_dir}/changes",
            f"ams_id bigint, export_date timestamp_ntz, old {_STATE_TYPE}, new {_STATE_TYPE}",
        )
        self.states = MergeOnReadTable(
            spark,
            f"{output_dir}/states",
            f"ams_id bigint, export_date timestamp_ntz, new {_STATE_TYPE}",
            _get_latest_states,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_states = self.states.read(before=batch_id).withColumn(
            "in_batch", F.lit(False)
        )
        device_window = Window.partitionBy("ams_id").orderBy(
            "export_date", F.desc("in_batch")
        )
        is_change = F.expr("in_batch AND old IS DISTINCT FROM new")
        out_of_order_error = F.raise_error(
            "an export has arrived after a later state of one of its devices"
        )
        with ScratchTables() as scratch:
            batch_states = _extract_device_states(batch_df, scratch).withColumn(
                "in_batch", F.lit(True)
            )
            changes = (
                previous_states.unionByName(batch_states)
                .withColumn("old", F.lag("new").over(device_window))
                .withColumn(
                    "overtaken",
                    F.lead("in_batch").over(device_window).eqNullSafe(False),
                )
                .filter(
                    F.when(F.col("overtaken"), out_of_order_error).otherwise(is_change)
                )
            )
            self.log.write(batch_id, changes)
        self.states.upsert(batch_id, self.log.read_revision(batch_id))

    def result(self) -> DataFrame:
        return (
            self.log.read()
            .filter(not_null("old"))
            .selectExpr(
                "ams_id",
                "export_date",
                "old.status AS old_status",
                "new.status AS new_status",
                "old.cmh_id AS old_cmh_id",
                "new.cmh_id AS new_cmh_id",
            )
        )


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest_state = F.max(F.struct("export_date", "new")).alias("newest")
    return states.groupBy("ams_id").agg(latest_state).select("ams_id", "newest.*")


def _extract_device_states(exports: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return each device's state, as `new`, for every export in which it may have changed.

    For most devices only the first export of each state is needed. The exports are scanned a
    second time only if a device's state intervals overlap, to fetch all of that device's rows.
    """
    valid_df = exports.filter(not_null("ams_id")).select(
        "ams_id", "status", "cmh_id", "export_date"
    )
    intervals = scratch.store(
        valid_df.groupBy("ams_id", "status", "cmh_id").agg(
            F.min("export_date").alias("export_date"),
            F.max("export_date").alias("last_export"),
        )
    )
    interval_starts = intervals.groupBy("ams_id", "export_date").agg(
        F.count("*").alias("states"), F.max("last_export").alias("last_export")
    )
    next_start = F.lead("export_date").over(
        Window.partitionBy("ams_id").orderBy("export_date")
    )
    has_overlap = (F.col("states") > 1) | (next_start <= F.col("last_export"))
    devices_with_overlaps = scratch.store(
        interval_starts.withColumn("tangled", has_overlap)
        .filter("tangled")
        .select("ams_id")
        .distinct()
    )
    candidates = intervals.drop("last_export")
    if not devices_with_overlaps.isEmpty():
        candidates = candidates.unionByName(
            lookup(valid_df, devices_with_overlaps, "ams_id", "semi")
        )
    max_state = F.max(F.struct("status", "cmh_id"))
    return candidates.groupBy("ams_id", "export_date").agg(max_state.alias("new"))
