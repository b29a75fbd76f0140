"""Daily open case counts that are finalized a few days after their event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.dates import is_in_dates
from screenledger.operators.calendars import collect_distinct_days
from screenledger.sources.revisions import AppendTable, ReplaceTable
from screenledger.sources.schemas import SCHEMAS
from screenledger.streaming.job import StreamJob

FREEZE_AFTER_DAYS = 3

# Maps each measure to the `timing` value of the rows it counts.
_MEASURES = {"open_cases": "timely", "late_rows": "late", "early_rows": "early"}


class TimelyCounts(StreamJob):
    """Counts distinct devices in on-time rows and quarantines early and late rows.

    Each day's devices are kept in Spark's state store until the watermark passes that day. Only
    on-time rows advance the watermark, so a far-future date cannot finalize other days, and no
    on-time row falls behind it as long as the stream is in `loaded_at` order. If an on-time row's
    file does arrive after its day is finalized, the row is quarantined as late.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        freeze_after_days: int = FREEZE_AFTER_DAYS,
    ):
        super().__init__(spark, output_dir)
        self.freeze_after_days = freeze_after_days
        self.set_aside = AppendTable(
            spark,
            f"{output_dir}/set_aside",
            f"{SCHEMAS['issue_daily'].toDDL()}, timing string",
        )
        self.counts = ReplaceTable(
            spark,
            f"{output_dir}/counts",
            "date date, device_type string, open_cases bigint, late_rows bigint, early_rows bigint",
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Label rows with `timing` and add an `is_new` row per on-time device and open day."""
        (feed_df,) = streams
        delay_days = F.datediff("loaded_at", "date")
        timing = (
            F.when(delay_days < 0, "early")
            .when(delay_days > self.freeze_after_days, "late")
            .otherwise("timely")
        )
        labeled_df = feed_df.filter(not_null("asset_id", "date")).withColumn(
            "timing", timing
        )
        # The watermark starts at the epoch, so event times must be later than that.
        event_time = F.expr("timestamp_seconds(greatest(unix_date(date), 1) * 86400L)")
        # Unlike `dropDuplicates`, an aggregation combines duplicates map-side before the shuffle.
        # A device is new when all its rows have the same batch timestamp.
        device_days_df = (
            labeled_df.filter("timing = 'timely'")
            .withColumn("day", event_time)
            .withColumn("batch_time", F.current_timestamp())
            .withWatermark("day", f"{self.freeze_after_days + 1} days")
            .groupBy("day", "date", "device_type", "asset_id", "timing")
            .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
            .drop("day")
        )
        return labeled_df.unionByName(device_days_df, allowMissingColumns=True)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                device_days_df = batch_df.filter(not_null("is_new"))
                is_finalized = ~is_in_dates(
                    "date", collect_distinct_days(device_days_df, "date")
                )
                quarantined_df = (
                    batch_df.filter("is_new IS NULL")
                    .filter((F.col("timing") != "timely") | is_finalized)
                    .replace("timely", "late", "timing")
                )
                updates_df = quarantined_df.union(device_days_df.filter("is_new"))
                self.set_aside.write(batch_id, quarantined_df)
                self.counts.write(
                    batch_id,
                    _accumulate_counts(self.counts.read(before=batch_id), updates_df),
                )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.counts.read()


def _accumulate_counts(counts_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    increments_df = batch_df.selectExpr(
        "date",
        "device_type",
        *(
            f"bigint(timing = '{timing}') AS {name}"
            for name, timing in _MEASURES.items()
        ),
    )
    sum_exprs = (F.sum(name).alias(name) for name in _MEASURES)
    return (
        counts_df.unionByName(increments_df)
        .groupBy("date", "device_type")
        .agg(*sum_exprs)
    )
