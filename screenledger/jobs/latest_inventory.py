"""Maintain a current-state inventory table from the daily exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.reports.inventory import STATE_COLUMNS
from screenledger.sources.revisions import ReplaceTable

_SCHEMA = (
    "ams_id bigint, cmh_id bigint, asset_tag string, status string, product string, "
    "first_export timestamp_ntz, last_export timestamp_ntz"
)


class LatestInventory:
    """Stores the latest state of each device. Devices missing from later exports are retained."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ReplaceTable(spark, path, _SCHEMA)

    def upsert(self, exports_df: DataFrame) -> None:
        """Upsert history rows idempotently. The result does not depend on how rows are batched."""
        # Deduplicate states with a hash aggregate first, leaving fewer rows to sort for the latest.
        states_df = (
            exports_df.filter(not_null("ams_id"))
            .groupBy("ams_id", *STATE_COLUMNS)
            .agg(
                F.min("export_date").alias("first_export"),
                F.max("export_date").alias("last_export"),
            )
        )
        merged_df = (
            states_df.unionByName(self.table.read())
            .groupBy("ams_id")
            .agg(
                F.min("first_export").alias("first_export"),
                F.max(F.struct("last_export", *STATE_COLUMNS)).alias("newest"),
            )
            .select("ams_id", "first_export", "newest.*")
        )
        self.table.write(self.table.next_revision(), merged_df)

    def read(self) -> DataFrame:
        """Return each device's current state with its first and last export timestamps."""
        return self.table.read()
