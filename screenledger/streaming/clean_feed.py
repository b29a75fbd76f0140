"""Deduplicate the raw feed stream into a table with one row per device and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.dates import week_start
from screenledger.sources.revisions import AppendTable, MergeOnReadTable
from screenledger.sources.schemas import SCHEMAS
from screenledger.streaming.job import StreamJob

_KEY_COLUMNS = ("asset_id", "date")
_DETAIL_COLUMNS = ("ams_id", "cmh_id", "device_type")
_SCHEMA = (
    "asset_id string, date date, ams_id bigint, cmh_id bigint, device_type string, "
    "first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz, deliveries bigint, week date"
)


class CleanFeed(StreamJob):
    """Upserts each batch, keeping the latest row per key and quarantining rows with null keys."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = MergeOnReadTable(
            spark, f"{output_dir}/feed", _SCHEMA, _merge_duplicates, partition_by="week"
        )
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", SCHEMAS["issue_daily"].toDDL()
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(batch_id, batch_df.filter(~not_null(*_KEY_COLUMNS)))
        updates = batch_df.filter(not_null(*_KEY_COLUMNS)).select(
            *_KEY_COLUMNS,
            *_DETAIL_COLUMNS,
            F.col("loaded_at").alias("first_loaded_at"),
            F.col("loaded_at").alias("last_loaded_at"),
            F.lit(1).alias("deliveries"),
            week_start("date").alias("week"),
        )
        self.table.upsert(batch_id, updates)

    def result(self) -> DataFrame:
        return self.table.read().drop("week")


def _merge_duplicates(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*_KEY_COLUMNS, "week")
        .agg(
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.sum("deliveries").alias("deliveries"),
            F.max(F.struct("last_loaded_at", *_DETAIL_COLUMNS)).alias("latest"),
        )
        .select("*", "latest.*")
    )
