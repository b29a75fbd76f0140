"""Daily pipeline that loads raw batches and publishes reports.

Each stage reads the persisted output of earlier stages and writes its own result atomically, so an
interrupted run can be resumed by rerunning it. The next day's run, with the same output directory
and a later `now`, loads only newly arrived data.
"""

import datetime as dt
import json
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.dates import midnight
from screenledger.jobs.feed_loading import FeedStore
from screenledger.jobs.inventory_loading import InventoryHistory
from screenledger.jobs.publishing import (
    INPUTS,
    RECONCILIATION,
    Report,
    ReportingRun,
    run_folder,
)
from screenledger.jobs.ticket_exports import ClosedTickets
from screenledger.reports.feed_repair import pack_history, repair_issue_feed
from screenledger.reports.reconciliation import CLOSURE_COLUMNS
from screenledger.sources.digests import ChangedInputError, content_digest
from screenledger.sources.locations import Location
from screenledger.sources.metadata import list_date_partitions
from screenledger.sources.outputs import staged
from screenledger.sources.revisions import AppendTable, ReplaceTable
from screenledger.sources.schemas import SCHEMAS
from screenledger.sources.workspace import intermediates

RAW_INPUT_TABLES = (*INPUTS, "export_lines")


class DailyPipeline:
    """Runs the daily pipeline stages and manages their tables under `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.location = Location(spark, output_dir)
        self.deliveries = FeedStore(spark, f"{output_dir}/issue_feed")
        self.inventory = InventoryHistory(spark, f"{output_dir}/inventory")
        self.tickets = ClosedTickets(spark, f"{output_dir}/closed_tickets")
        schema_ddl = f"{SCHEMAS['issue_daily'].toDDL()}, outcome string"
        self.repaired = ReplaceTable(
            spark, f"{output_dir}/repaired_feed", schema_ddl, "date"
        )

    def run(
        self,
        raw_tables: Mapping[str, DataFrame],
        now: dt.datetime,
        since: dt.date,
        second_delivery: dt.date,
        sites: Collection[int] | None = None,
    ) -> list[Report]:
        """Run all stages on the validated `RAW_INPUT_TABLES` and return the ten archived reports.

        The initial run loads rows that arrived before `second_delivery` as a separate batch, so a
        later interruption does not lose most of the work. Raises `ChangedInputError` if previously
        loaded rows have changed, or if new rows arrived after reporting for `now` had started.
        """
        self._load(
            raw_tables["issue_daily"],
            raw_tables["assets_history"],
            midnight(second_delivery),
        )
        with intermediates():
            history_masks = self._repair()
            self._merge_tickets(raw_tables, now)
            tables = {
                **raw_tables,
                "issue_daily": self.repaired.read().drop("outcome"),
                "assets_history": self.inventory.history.read(),
                "closed_case_export": self.tickets.table.read().select(
                    *CLOSURE_COLUMNS
                ),
            }
            first_day = F.lit(min(self.repaired.partitions(), default=None)).cast(
                "date"
            )
            reports_dir = (self.location / "reports").path
            return ReportingRun(
                tables, reports_dir, now, since, sites, first_day, history_masks
            ).archive()

    def control_totals(self, reports: list[Report]) -> DataFrame:
        """Return each table's row count alongside the reported totals for every stored date."""
        report_dfs = {report.name: report.rows for report in reports}
        row_count = F.count("*")
        is_repaired = F.col("outcome") == "repaired"

        def agg_by_date(
            df: DataFrame, date_col: str, **aggregations: Column
        ) -> DataFrame:
            agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
            return df.groupBy(F.col(date_col).alias("date")).agg(*agg_exprs)

        def sum_by_date(report: str, *columns: str) -> DataFrame:
            return agg_by_date(
                report_dfs[report], "date", **{col: F.sum(col) for col in columns}
            )

        count_dfs = [
            agg_by_date(self.deliveries.feed.read(), "date", feed_rows=row_count),
            agg_by_date(
                self.repaired.read(), "date", repaired_rows=F.count_if(is_repaired)
            ),
            agg_by_date(self.inventory.history.read(), "date", history_rows=row_count),
            agg_by_date(
                self.tickets.table.read(), "completed_date", ticket_rows=row_count
            ),
        ]
        reconciled_df = agg_by_date(
            report_dfs[RECONCILIATION], "completed_date", reconciled_rows=row_count
        )
        return (
            reduce(lambda left, right: left.join(right, "date", "full"), count_dfs)
            .filter("date IS NOT NULL")
            .join(reconciled_df, "date", "left")
            .fillna(0)
            .join(sum_by_date("case_ledger", "net_cases"), "date", "left")
            .join(
                sum_by_date("fleet_coverage", "total_wrs", "total_disconnectd"),
                "date",
                "left",
            )
        )

    def _load(self, feed_df: DataFrame, history_df: DataFrame, cutoff: Column) -> None:
        if not self.deliveries.feed.revisions():
            self.deliveries.catch_up(feed_df.filter(F.col("loaded_at") < cutoff))
        self.deliveries.catch_up(feed_df)
        if not self.inventory.history.revisions():
            self.inventory.load(history_df.filter(F.col("export_date") < cutoff))
            history_df = history_df.filter(F.col("export_date") >= cutoff)
        self.inventory.load(history_df)

    def _repair(self) -> DataFrame | None:
        """Repair feed partitions that have new rows or may be affected by a new inventory export.

        Returns the day bitmasks of history IDs, sites and tags built for the repair, or None if
        the sources are unchanged.
        """
        feed = self.deliveries.feed
        history = self.inventory.history
        source_revisions = {
            "feed": feed.next_revision(),
            "history": history.next_revision(),
        }
        checkpoint = self.repaired.last_note() or dict.fromkeys(source_revisions, 0)
        if source_revisions == checkpoint:
            return None
        reprocess_from = min(
            _get_dates_since_revision(history, checkpoint["history"]),
            default=dt.date.max,
        )
        dates = _get_dates_since_revision(feed, checkpoint["feed"])
        dates |= {day for day in feed.partitions() if day >= reprocess_from}
        history_df = history.read()
        packed = pack_history(history_df, self.inventory.published_exports())
        with intermediates():
            repaired_df = repair_issue_feed(feed.read(dates), history_df, packed).hint(
                "rebalance", "date"
            )
            self.repaired.write(
                self.repaired.next_revision(), repaired_df, note=source_revisions
            )
        return packed.masks

    def _merge_tickets(
        self, raw_tables: Mapping[str, DataFrame], now: dt.datetime
    ) -> None:
        """Merge the ticket exports once per `now` and record a fingerprint of the run's inputs."""
        self.tickets.create(raw_tables["closed_case_export"])
        fingerprint = [
            self.repaired.next_revision(),
            content_digest(raw_tables["export_lines"]),
        ]
        run_dir = self.location / "runs" / run_folder(now)
        if not run_dir.exists():
            self.tickets.merge(raw_tables["export_lines"])
            with staged(run_dir) as staging_dir:
                (staging_dir / "sources.json").write_text(json.dumps(fingerprint))
        elif json.loads((run_dir / "sources.json").read_text()) != fingerprint:
            raise ChangedInputError(
                f"the run as of {now} had other input; give a later time"
            )


def _get_dates_since_revision(table: AppendTable, first_revision: int) -> set[dt.date]:
    """Return the partition dates written in `first_revision` or any later revision."""
    revisions = (rev for rev in table.revisions() if rev >= first_revision)
    return {
        day
        for rev in revisions
        for day in list_date_partitions(table.location / f"revision={rev}")
    }
