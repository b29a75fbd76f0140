"""Jobs that publish reports and load or update stored tables.

Each job can be rerun with the same `output_dir` after an interruption. Input that has changed
since it was loaded is rejected.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger import clock
from screenledger.functions.dates import ONE_DAY, midnight
from screenledger.jobs import (
    arranged_inputs,
    catalog_deployment,
    publishing,
    ticket_exports,
)
from screenledger.jobs.daily_cycle import RAW_INPUT_TABLES, DailyPipeline
from screenledger.jobs.feed_loading import FeedStore
from screenledger.jobs.inventory_loading import MIN_COMPLETENESS_RATIO, InventoryHistory
from screenledger.jobs.latest_inventory import LatestInventory
from screenledger.jobs.snapshot_history import SnapshotHistory
from screenledger.jobs.summary_refresh import StoredCaseSummary
from screenledger.plans.defaults import REPORTED_SINCE, output_path, start_of_last_month
from screenledger.reports import feed_repair
from screenledger.sources.digests import FileManifest
from screenledger.sources.inputs import (
    CATALOG_PREFIX,
    read_feed,
    read_table,
    read_tables,
)
from screenledger.sources.outputs import create_table
from screenledger.sources.workspace import intermediates


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: dt.datetime | None = None,
    since: dt.date = REPORTED_SINCE,
    sites: list[int] | None = None,
    archive: bool = False,
) -> DataFrame:
    """Validate all inputs, publish the ten reports and return their row counts.

    `sites` limits the device audit. With `archive`, the views and audits are also stored as tables.
    """
    now = now or clock.now()
    other_table_names = [name for name in publishing.INPUTS if name != "issue_daily"]
    input_dfs, first_day = read_feed(spark, data_dir, *other_table_names)
    tables = dict(zip(["issue_daily", *other_table_names], input_dfs))
    path = output_path(spark, output_dir, "reports")
    run = publishing.ReportingRun(tables, path, now, since, sites, first_day)
    return publishing.get_row_counts(run.archive() if archive else run.publish())


def run_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: dt.datetime | None = None,
    since: dt.date = REPORTED_SINCE,
    sites: list[int] | None = None,
) -> DataFrame:
    """Load, repair and merge the raw batches, publish the reports, and return control totals.

    Run daily with the same `output_dir` to load new data incrementally.
    """
    now = now or clock.now()
    raw_tables = dict(
        zip(
            RAW_INPUT_TABLES,
            read_tables(spark, data_dir, *RAW_INPUT_TABLES, needs=["loaded_at"]),
        )
    )
    pipeline = DailyPipeline(spark, output_path(spark, output_dir, "daily_cycle"))
    reports = pipeline.run(
        raw_tables, now, since, start_of_last_month(now.date()), sites
    )
    return pipeline.control_totals(reports)


def arrange_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the feed and history partitioned by day and bucketed by device; return daily counts.

    All inputs are registered in `database`, for other plans to read as `catalog:<database>`. If it
    is omitted, a new database is created, which is useful for trial runs. Rerunning with the same
    `output_dir` appends only new rows.
    """
    database = database or f"arranged_{uuid.uuid4().hex}"
    path = output_path(spark, output_dir, "arranged_inputs")
    arranged_inputs.arrange_inputs(spark, data_dir, path, database, buckets)
    return arranged_inputs.get_daily_counts(spark, database)


def deploy_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = "screenledger",
    now: dt.datetime | None = None,
    since: dt.date = REPORTED_SINCE,
    sites: list[int] | None = None,
) -> DataFrame:
    """Publish the reports to a catalog database as live views, and return their row counts.

    Without `now`, views use the UTC clock at query time. With `sites`, those sites are audited too.
    """
    catalog_deployment.register_inputs(spark, data_dir, database)
    reports = catalog_deployment.deploy_reports(spark, database, now, since, sites)
    return publishing.get_row_counts(reports)


def withdraw_reports(
    spark: SparkSession, data_dir: str, *, views: list[str] | None = None
) -> DataFrame:
    """Drop deployed report views and their dependents, and list the remaining catalog objects.

    `data_dir` must be `catalog:<database>`. If `views` is omitted, all seven are dropped.
    """
    if not data_dir.startswith(CATALOG_PREFIX):
        raise FileNotFoundError(
            f"reports are deployed to {CATALOG_PREFIX}<database>, not to {data_dir}"
        )
    database = data_dir.removeprefix(CATALOG_PREFIX)
    views = catalog_deployment.VIEWS if views is None else views
    catalog_deployment.withdraw_reports(spark, database, views)
    return catalog_deployment.catalog_contents(spark, database)


def load_issue_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    second_delivery: dt.date | None = None,
) -> DataFrame:
    """Load the feed in two batches, and return the counts of stored and quarantined rows."""
    second_delivery = second_delivery or start_of_last_month()
    feed_df = read_table(spark, data_dir, "issue_daily", needs=["loaded_at"])
    store = FeedStore(spark, output_path(spark, output_dir, "issue_feed"))
    for batch_id, batch_df in enumerate(
        _split_by_arrival(feed_df, "loaded_at", second_delivery)
    ):
        store.load(batch_id, batch_df)
    return store.summary()


def load_inventory_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    second_delivery: dt.date | None = None,
    required_share: float = MIN_COMPLETENESS_RATIO,
) -> DataFrame:
    """Load inventory exports into a daily history, quarantining any that appear incomplete."""
    second_delivery = second_delivery or start_of_last_month()
    history_df = read_table(spark, data_dir, "assets_history")
    store = InventoryHistory(
        spark, output_path(spark, output_dir, "inventory"), required_share
    )
    for batch_df in _split_by_arrival(history_df, "export_date", second_delivery):
        store.load(batch_df)
    return store.summary()


def repair_issue_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fill missing ids, tags and sites in the feed, and write it to a new `issue_daily` table."""
    tables = read_tables(
        spark, data_dir, "issue_daily", "assets_history", needs=["loaded_at"]
    )
    path = output_path(spark, output_dir, "issue_daily.parquet")
    with intermediates():
        return create_table(feed_repair.repair_issue_feed(*tables), path)


def load_ticket_exports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the help desk's CSV lines into a typed table, quarantining invalid rows."""
    lines_df = read_table(spark, data_dir, "export_lines")
    path = output_path(spark, output_dir, "ticket_exports")
    return ticket_exports.load_ticket_exports(lines_df, path)


def merge_ticket_exports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the later CSV exports into the closed-ticket table, and return the changes."""
    closures_df, lines_df = read_tables(
        spark, data_dir, "closed_case_export", "export_lines"
    )
    tickets = ticket_exports.ClosedTickets(
        spark, output_path(spark, output_dir, "closed_tickets")
    )
    tickets.create(closures_df)
    tickets.merge(lines_df)
    return tickets.changes_since(0)


def upsert_latest_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    second_delivery: dt.date | None = None,
) -> DataFrame:
    """Build the current-state inventory from the earlier exports, then upsert the later ones."""
    second_delivery = second_delivery or start_of_last_month()
    history_df = read_table(spark, data_dir, "assets_history")
    inventory = LatestInventory(
        spark, output_path(spark, output_dir, "latest_inventory")
    )
    for batch_df in _split_by_arrival(history_df, "export_date", second_delivery):
        inventory.upsert(batch_df)
    return inventory.read()


def refresh_case_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    today: dt.date | None = None,
    recount: bool = False,
) -> DataFrame:
    """Refresh the stored case summary, and flag the rows changed by the latest refresh.

    If no summary exists, yesterday's is written first. Change detection scans only new feed
    files; `recount` forces a full scan, in case an existing file was modified undetected.
    """
    today = today or clock.today()
    feed_df = read_table(spark, data_dir, "issue_daily", needs=["loaded_at"])
    summary = StoredCaseSummary(spark, output_path(spark, output_dir, "case_summary"))
    if not summary.table.revisions():
        summary.refresh(
            feed_df.filter(F.col("loaded_at") < midnight(today)), today - ONE_DAY
        )
    manifest = FileManifest(spark, output_path(spark, output_dir, "feed_census"))
    summary.refresh(feed_df, today, None if recount else manifest.day_digests(feed_df))
    return summary.changes_since(summary.table.revisions()[-1] - 1)


def backfill_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_dates: list[dt.date] | None = None,
) -> DataFrame:
    """Backfill point-in-time counts per ranking for each past day, or for `run_dates` only."""
    tables, first_day = read_feed(
        spark, data_dir, "assets", "accounts", needs=["loaded_at"]
    )
    snapshots = SnapshotHistory(
        spark, output_path(spark, output_dir, "snapshot_history")
    )
    snapshots.backfill(*tables, run_dates, first_day)
    return snapshots.read()


def _split_by_arrival(
    rows: DataFrame, arrival_col: str, day: dt.date
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col(arrival_col) < midnight(day)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)
