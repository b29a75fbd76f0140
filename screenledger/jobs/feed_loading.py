"""Load issue feed batches into a date-partitioned table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.text import is_blank
from screenledger.sources.digests import ChangedInputError, checksum
from screenledger.sources.revisions import AppendTable
from screenledger.sources.schemas import SCHEMAS, conform_to_schema

STORED = "stored"


class FeedStore:
    """Manages the feed and quarantine tables. Duplicates are kept because they affect reports."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema_ddl = SCHEMAS["issue_daily"].toDDL()
        self.feed = AppendTable(
            spark, f"{output_dir}/feed", schema_ddl, partition_by="date"
        )
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", f"{schema_ddl}, outcome string"
        )

    def load(
        self, batch_id: int, batch_df: DataFrame, metadata: dict | None = None
    ) -> None:
        """Append a batch idempotently. Reloading a `batch_id` only completes unfinished writes.

        Raises `ChangedInputError` if `batch_id` was already loaded with different rows. Pass
        `metadata` to reuse load metadata computed in an earlier scan of the batch.
        """
        df = _conform_feed(batch_df)
        if metadata is None:
            _, metadata = _compute_load_metadata(df, [])
        if batch_id in self.feed.revisions() and self.feed.note(batch_id) != metadata:
            raise ChangedInputError(
                f"delivery {batch_id} was already loaded with other rows"
            )
        outcome = (
            F.when(F.isnull("date"), "no_date")
            .when(is_blank("asset_id"), "no_asset")
            .when(F.col("date") > F.to_date("loaded_at"), "future")
            .otherwise(STORED)
        )
        df = df.withColumn("outcome", outcome)
        # Rebalance to split large date partitions across tasks and write small ones as one file.
        valid_df = df.filter(df.outcome == STORED).hint("rebalance", "date")
        self.feed.write(batch_id, valid_df, note=metadata)
        self.quarantine.write(
            batch_id, df.filter(df.outcome != STORED).hint("rebalance")
        )

    def catch_up(self, feed_df: DataFrame) -> None:
        """Load rows from the full feed that arrived after the stored watermark as a single batch.

        Raises `ChangedInputError` if rows up to the watermark differ from those already loaded.
        """
        df = _conform_feed(feed_df)
        prior_loads = [self.feed.note(rev) for rev in self.feed.revisions()]
        loaded_stats, new_stats = _compute_load_metadata(df, prior_loads)
        if any(
            loaded_stats[key] != sum(load[key] for load in prior_loads)
            for key in ("rows", "checksum")
        ):
            raise ChangedInputError(
                "the feed's earlier rows are not those that were loaded"
            )
        if self.quarantine.next_revision() < self.feed.next_revision():
            retry_df = df.filter(
                _is_within_watermark(prior_loads)
                & ~_is_within_watermark(prior_loads[:-1])
            )
            self.load(self.feed.revisions()[-1], retry_df)
        if new_stats["rows"]:
            self.load(
                self.feed.next_revision(),
                df.filter(~_is_within_watermark(prior_loads)),
                new_stats,
            )

    def summary(self) -> DataFrame:
        """Return the row count and latest arrival time per date and outcome."""
        return (
            self.feed.read()
            .withColumn("outcome", F.lit(STORED))
            .unionByName(self.quarantine.read())
            .groupBy("date", "outcome")
            .agg(
                F.count("*").alias("row_count"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )


def _conform_feed(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, "issue_daily", needs=["loaded_at"]).select(
        SCHEMAS["issue_daily"].names
    )


def _compute_load_metadata(df: DataFrame, prior_loads: list[dict]) -> tuple[dict, dict]:
    """Compute metadata for rows within the `prior_loads` watermark and for new rows, in one pass."""
    stats_df = df.groupBy(_is_within_watermark(prior_loads).alias("is_known")).agg(
        F.count("*"), checksum(df), F.max("loaded_at")
    )
    stats = {
        is_known: {
            "rows": count,
            "checksum": int(digest),
            "through": max_ts and max_ts.isoformat(),
        }
        for is_known, count, digest, max_ts in stats_df.collect()
    }
    empty_stats = {"rows": 0, "checksum": 0, "through": None}
    return stats.get(True, empty_stats), stats.get(False, empty_stats)


def _is_within_watermark(prior_loads: list[dict]) -> Column:
    """Check whether `loaded_at` is at or before the latest watermark in `prior_loads`."""
    watermark = max(
        filter(None, (load["through"] for load in prior_loads)), default=None
    )
    return (
        F.col("loaded_at") <= F.lit(watermark).cast("timestamp_ntz")
        if watermark
        else F.lit(False)
    )
