"""Tests that batch jobs produce the same tables when interrupted, split into batches or rerun."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from screenledger.jobs.latest_inventory import LatestInventory
from screenledger.jobs.snapshot_history import SnapshotHistory
from screenledger.jobs.summary_refresh import StoredCaseSummary
from screenledger.jobs.ticket_exports import ClosedTickets
from screenledger.plans import audits, maintenance
from screenledger.plans.registry import PLANS
from screenledger.reports.ledger import daily_case_summary
from screenledger.sources.inputs import read_table
from screenledger.sources.schemas import InputSchemaError
from tests.support import (
    SQL,
    assert_matches_sql,
    assert_rows,
    at,
    frame,
    october,
    write_inputs,
)


def issue(tag, day, load_day):
    return (day and october(day), tag, 1, 10, "LMP", at(october(load_day)))


@pytest.mark.parametrize(
    ("name", "unfinished"),
    [
        ("publish_reports", "reconcile_closed_cases/as_of="),
        ("load_issue_feed", "quarantine/revision=1"),
        ("load_inventory_exports", "history/revision=1"),
        ("load_ticket_exports", "quarantine/revision=0"),
        ("merge_ticket_exports", "closed_tickets/revision=1"),
        ("upsert_latest_inventory", "latest_inventory/revision=1"),
        ("refresh_case_summary", "case_summary/revision=1"),
    ],
)
def test_interrupted_job_resumes_and_is_idempotent(
    spark, messy_dir, tmp_path, stop_before, name, unfinished
):
    with stop_before(unfinished):
        PLANS[name](spark, messy_dir, output_dir=str(tmp_path))
    assert not [path for path in tmp_path.rglob("*") if unfinished in str(path)]
    for _ in range(2):
        result_df = PLANS[name](spark, messy_dir, output_dir=str(tmp_path))
        assert_matches_sql(result_df, messy_dir, SQL[name])


def test_archived_reports_are_readable_as_plain_parquet(spark, messy_dir, tmp_path):
    counts_df = maintenance.publish_reports(
        spark, messy_dir, output_dir=str(tmp_path), archive=True
    )
    assert_matches_sql(counts_df, messy_dir, SQL["publish_reports"])
    for report, _, row_count in counts_df.collect():
        assert pq.read_table(tmp_path / "reports" / report).num_rows == row_count


def test_nothing_is_published_if_any_input_schema_is_invalid(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "inputs")
    devices_path = Path(input_dir) / "devices.parquet"
    pq.write_table(pq.read_table(devices_path).drop_columns("type"), devices_path)
    session = spark.newSession()
    with pytest.raises(InputSchemaError, match="devices.type"):
        maintenance.publish_reports(
            session, input_dir, output_dir=str(tmp_path / "out")
        )
    assert not session.catalog.listTables()
    assert not (tmp_path / "out").exists()


def test_reconciliation_fails_if_output_exists(spark, messy_dir, tmp_path):
    audits.reconcile_closed_cases(spark, messy_dir, output_dir=str(tmp_path))
    with pytest.raises(FileExistsError):
        audits.reconcile_closed_cases(spark, messy_dir, output_dir=str(tmp_path))


def test_older_exports_do_not_overwrite_newer_state(spark, messy_dir, tmp_path):
    history_df = read_table(spark, messy_dir, "assets_history")
    inventory = LatestInventory(spark, str(tmp_path / "inventory"))
    for months in ("12", "10, 11", "10"):
        inventory.upsert(history_df.filter(f"month(export_date) IN ({months})"))
    assert_matches_sql(inventory.read(), messy_dir, SQL["upsert_latest_inventory"])


def test_replayed_ticket_export_does_not_revert_correction(spark, tmp_path):
    tickets = ClosedTickets(spark, str(tmp_path / "tickets"))
    tickets.create(
        frame(spark, "closed_case_export", [("A", october(9), 1), ("B", None, 2)])
    )
    tickets.merge(
        frame(spark, "export_lines", [("new.csv", 2, october(12), "A,10/7/2020,1")])
    )
    tickets.merge(
        frame(spark, "export_lines", [("old.csv", 2, october(11), "A,10/8/2020,1")])
    )
    expected = [(1, "A", october(7), "updated"), (2, "B", None, "unchanged")]
    assert_rows(tickets.changes_since(0), expected)


def test_refresh_overwrites_only_affected_dates(spark, tmp_path):
    steps = [
        (
            "the first load",
            [issue("A", day, day) for day in range(5, 21)],
            20,
            range(4, 22),
        ),
        ("nothing new", [], 20, []),
        ("a day on", [issue("A", 21, 21)], 21, [20, 21, 22]),
        (
            "late and undated",
            [issue("B", 10, 22), issue("B", None, 22)],
            21,
            [9, 10, 11, None],
        ),
        ("far ahead, closing today's case", [issue("A", 30, 23)], 21, [21, 29, 30, 31]),
        ("before the first day", [issue("C", 2, 24)], 21, [1, 2, 3, 5]),
        ("stamped before the last refresh", [issue("D", 15, 15)], 21, [14, 15, 16]),
        ("only the clock", [], 30, [21, 30]),
    ]
    rows = []
    for description, new_rows, today, affected_days in steps:
        rows += new_rows
        feed_df = frame(spark, "issue_daily", rows)
        summary = StoredCaseSummary(spark, str(tmp_path / "summary"))
        expected = {day and october(day) for day in affected_days}
        assert summary.refresh(feed_df, october(today)) == expected, description
        assert_rows(
            summary.read(), daily_case_summary(feed_df, october(today)).collect()
        )


def test_refresh_handles_expired_feed_dates(spark, tmp_path):
    feed_df = frame(spark, "issue_daily", [issue("A", day, day) for day in (1, 5, 9)])
    recent_df = feed_df.filter("day(date) > 1")
    summary = StoredCaseSummary(spark, str(tmp_path / "summary"))
    summary.refresh(feed_df, october(9))
    assert october(9) not in summary.refresh(recent_df, october(9))
    assert_rows(summary.read(), daily_case_summary(recent_df, october(9)).collect())
    assert summary.progress().loaded_through == "2020-10-09T06:00:00"


def test_snapshot_rerun_overwrites_only_requested_date(spark, tmp_path):
    feed_df = frame(spark, "issue_daily", [issue("A", day, day) for day in (1, 2, 3)])
    assets_df = frame(spark, "assets", [(1, "Installed")])
    accounts_df, reranked_df = (
        frame(spark, "accounts", [(10, ranking)]) for ranking in (4, 9)
    )
    snapshots = SnapshotHistory(spark, str(tmp_path / "snapshots"))
    snapshots.backfill(feed_df, assets_df, accounts_df)
    snapshots.backfill(feed_df, assets_df, reranked_df, [october(2)])
    snapshots.backfill(feed_df, assets_df.limit(0), accounts_df, [october(3)])
    assert_rows(snapshots.read(), [(october(1), 4, 1, 0, 0), (october(2), 9, 1, 0, 0)])
