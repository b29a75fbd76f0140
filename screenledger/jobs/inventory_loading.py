"""Load inventory exports into a date-partitioned history table, quarantining incomplete exports.

An export missing part of the fleet would understate every metric for that date. Each export is
therefore compared with earlier ones and written in full to either the history or quarantine table.
"""

import datetime as dt
from statistics import median_low
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.operators.portions import repartition_by_group_size
from screenledger.reports.screen_days import with_effective_date
from screenledger.sources.digests import ChangedInputError, checksum
from screenledger.sources.metadata import mark_partitioned_by_effective_date
from screenledger.sources.revisions import AppendTable
from screenledger.sources.schemas import SCHEMAS, conform_to_schema

PUBLISHED, HELD = "published", "held"
MIN_COMPLETENESS_RATIO = 0.9
BASELINE_EXPORTS = 7

_EXPORT_COUNTS_SCHEMA = "export_date timestamp_ntz, count bigint"


class _ValidationResult(NamedTuple):
    export_date: dt.datetime
    devices: int
    content: str
    baseline: int | None = None
    outcome: str | None = None


class _DailyHistory(AppendTable):
    def read(self, *args, **kwargs) -> DataFrame:
        return mark_partitioned_by_effective_date(super().read(*args, **kwargs))


class InventoryHistory:
    """Manages the inventory history, quarantine and export validation result tables."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        required_share: float = MIN_COMPLETENESS_RATIO,
    ):
        schema_ddl = f"{SCHEMAS['assets_history'].toDDL()}, date date"
        self.required_share = required_share
        self.history = _DailyHistory(
            spark, f"{output_dir}/history", schema_ddl, partition_by="date"
        )
        self.quarantine = AppendTable(spark, f"{output_dir}/quarantine", schema_ddl)
        self.verdicts = AppendTable(
            spark,
            f"{output_dir}/verdicts",
            "export_date timestamp_ntz, devices bigint, content string, baseline bigint, "
            "outcome string",
        )

    def load(self, batch_df: DataFrame) -> None:
        """Validate each export in `batch_df` as a whole before writing its rows unchanged.

        An export is quarantined if its distinct device count is below `required_share` of the low
        median of the previous seven exports. Stored exports are skipped, so a retry only completes
        unfinished writes. Raises `ChangedInputError` if a previously seen export has changed.
        """
        df = conform_to_schema(batch_df, "assets_history").select(
            SCHEMAS["assets_history"].names
        )
        stats = _compute_export_stats(df).collect()
        row_counts = [(row.export_date, row.rows) for row in stats]
        results = self._judge(
            sorted(
                _ValidationResult(row.export_date, row.devices, row.content)
                for row in stats
            )
        )
        for table, outcome in [(self.history, PUBLISHED), (self.quarantine, HELD)]:
            expected = {
                res.export_date.isoformat() for res in results if res.outcome == outcome
            }
            stored = (table.note(revision)["exports"] for revision in table.revisions())
            if missing := sorted(expected.difference(*stored)):
                timestamps = (F.lit(ts).cast("timestamp_ntz") for ts in missing)
                is_missing = F.col("export_date").isin(*timestamps)
                exports_df = with_effective_date(df.filter(is_missing))
                if table.partition_by:
                    counts_df = table.spark.createDataFrame(
                        row_counts, _EXPORT_COUNTS_SCHEMA
                    ).coalesce(1)
                    counts_df = with_effective_date(counts_df.filter(is_missing))
                    exports_df = repartition_by_group_size(
                        exports_df, table.partition_by, counted=counts_df
                    )
                table.write(
                    table.next_revision(), exports_df, note={"exports": missing}
                )

    def published_exports(self) -> DataFrame:
        """Return the `export_date` of each export that passed validation."""
        return (
            self.verdicts.read()
            .filter(F.col("outcome") == PUBLISHED)
            .select("export_date")
        )

    def summary(self) -> DataFrame:
        """Return each export's validation result with its history and quarantine row counts."""
        summary_df = with_effective_date(self.verdicts.read()).select(
            "export_date", "date", "devices", "baseline", "outcome"
        )
        for table, count_col in [
            (self.history, "stored_rows"),
            (self.quarantine, "held_rows"),
        ]:
            counts_df = (
                table.read().groupBy("export_date").agg(F.count("*").alias(count_col))
            )
            summary_df = summary_df.join(counts_df, "export_date", "left").fillna(
                {count_col: 0}
            )
        return summary_df

    def _judge(self, exports: list[_ValidationResult]) -> list[_ValidationResult]:
        """Validate chronologically sorted `exports`, then persist and return the results.

        Collects one row per export to the driver.
        """
        results = {
            row.export_date: _ValidationResult(*row)
            for row in self.verdicts.read().collect()
        }
        new_exports = [
            export for export in exports if export.export_date not in results
        ]
        for export in exports:
            if results.get(export.export_date, export).content != export.content:
                raise ChangedInputError(
                    f"the export of {export.export_date} has other rows now"
                )
        for export in new_exports:
            prior_counts = [
                results[ts].devices for ts in sorted(results) if ts < export.export_date
            ]
            baseline = (
                median_low(prior_counts[-BASELINE_EXPORTS:]) if prior_counts else None
            )
            is_incomplete = baseline and export.devices / baseline < self.required_share
            outcome = HELD if is_incomplete else PUBLISHED
            results[export.export_date] = export._replace(
                baseline=baseline, outcome=outcome
            )
        if new_exports:
            new_results = [results[export.export_date] for export in new_exports]
            results_df = self.verdicts.spark.createDataFrame(
                new_results, self.verdicts.schema
            )
            self.verdicts.write(self.verdicts.next_revision(), results_df)
        return [results[export.export_date] for export in exports]


def _compute_export_stats(df: DataFrame) -> DataFrame:
    """Compute the distinct device count, content checksum and row count for each export.

    Adjacent IDs are packed into 64-bit bitmasks to reduce shuffle size for the distinct count.
    """
    return (
        df.groupBy("export_date", F.expr("ams_id >> 6"))
        .agg(
            F.expr("bit_or(1L << int(ams_id & 63)) AS ids"),
            checksum(df),
            F.count("*").alias("rows"),
        )
        .groupBy("export_date")
        .agg(
            F.expr("coalesce(sum(bit_count(ids)), 0) AS devices"),
            F.sum("checksum").cast("string").alias("content"),
            F.sum("rows").alias("rows"),
        )
    )
