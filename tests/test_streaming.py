"""Tests for micro-batch processing and failure recovery in the streaming jobs."""

import datetime as dt
import itertools

import pyarrow.parquet as pq
import pytest

from screenledger.plans.registry import PLANS
from screenledger.reports.ledger import case_ledger
from screenledger.sources.inputs import read_stream
from screenledger.sources.schemas import SCHEMAS
from screenledger.streaming.alerts import SiteAlerts, TicketRecurrence
from screenledger.streaming.clean_feed import CleanFeed
from screenledger.streaming.inventory_changes import InventoryChanges
from screenledger.streaming.live_cases import LiveOutageCases
from screenledger.streaming.live_counts import LiveCaseLedger
from screenledger.streaming.timely_counts import TimelyCounts
from tests.support import (
    SQL,
    arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    frame,
    october,
)


def issue(tag, day, loaded_day=None, site=10):
    return (october(day), tag, 1, site, "LMP", at(october(loaded_day or day)))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per job input and runs the job from its checkpoint."""
    file_counter = itertools.count()

    def write_and_run(job, *input_batches):
        for table, rows in zip(job.inputs, input_batches):
            (tmp_path / table).mkdir(exist_ok=True)
            file_path = tmp_path / table / f"{next(file_counter)}.parquet"
            pq.write_table(arrow_table(SCHEMAS[table], rows), file_path)
        query = job.start(
            *(read_stream(spark, str(tmp_path / table), table) for table in job.inputs)
        )
        query.awaitTermination()
        return query

    return write_and_run


@pytest.mark.parametrize(
    ("name", "unfinished"),
    [
        ("stream_issue_upsert", "/feed/revision=1"),
        ("stream_disconnects_by_rank", "/counts/revision=1"),
        ("stream_case_ledger", "/ledger/revision=1"),
        ("stream_outage_cases", "/cases/revision=1"),
        ("stream_timely_counts", "/counts/revision=2"),
        ("stream_site_alerts", "/alerts/revision=1"),
        ("stream_ticket_recurrence", "/matches/revision=1"),
        ("stream_inventory_changes", "/states/revision=1"),
    ],
)
def test_restart_recovers_from_mid_batch_failure(
    spark, messy_dir, output_dir, stop_before, name, unfinished
):
    with stop_before(unfinished):
        PLANS[name](spark, messy_dir, output_dir=output_dir, batches=2)
    result_df = PLANS[name](spark, messy_dir, output_dir=output_dir, batches=2)
    assert_matches_sql(result_df, messy_dir, SQL[name])


def test_batch_replay_is_idempotent(spark, output_dir):
    job = CleanFeed(spark, output_dir)
    job.apply_batch(frame(spark, "issue_daily", [issue("A", 1, site=99)]), 0)
    for _ in range(2):
        job.apply_batch(
            frame(spark, "issue_daily", [issue("A", 1, 20), issue(None, 20)]), 1
        )
    assert_rows(
        job.result(),
        [("A", october(1), 1, 10, "LMP", at(october(1)), at(october(20)), 2)],
    )
    assert_rows(job.quarantine.read(), [issue(None, 20)])


def test_rejects_existing_tables_without_checkpoint(spark, deliver, output_dir):
    job = CleanFeed(spark, output_dir)
    job.apply_batch(frame(spark, "issue_daily", [issue("A", 1)]), 0)
    with pytest.raises(FileExistsError, match="without their checkpoint"):
        deliver(job, [issue("B", 2)])


def test_ledger_matches_batch_report_when_start_and_current_dates_change(
    spark, deliver, output_dir
):
    batches = [
        (11, [issue("A", 10), issue("A", 11), issue("B", 10)]),
        (12, [issue("C", 3, 12), issue("B", 11, 12), issue("A", 11, 12)]),
        (13, []),
    ]
    all_rows = []
    for today, batch_rows in batches:
        all_rows += batch_rows
        job = LiveCaseLedger(spark, output_dir, october(today))
        deliver(job, batch_rows)
        expected_df = case_ledger(frame(spark, "issue_daily", all_rows), october(today))
        assert job.result().collect() == expected_df.collect()


def test_late_row_merges_two_cases(spark, deliver, output_dir):
    job = LiveOutageCases(spark, output_dir, october(13))
    # The 11th is a Sunday, so the merge leaves that week with no cases.
    deliver(job, [issue("A", 2), issue("A", 11), issue("A", 13)])
    assert job.result().count() == 3
    deliver(job, [issue("A", 12, 14)])
    expected = [
        ("A", october(2), october(2), 1, False, at(october(2))),
        ("A", october(11), october(13), 3, True, at(october(14))),
    ]
    assert_rows(job.result(), expected)
    assert job.cases.read_revision(1).filter("sign > 0").count() == 1


def test_finalized_days_keep_counts_and_evict_device_state(spark, deliver, output_dir):
    job = TimelyCounts(spark, output_dir)
    deliver(
        job, [issue("A", 1), issue("B", 1), issue("A", 4), issue("far ahead", 300, 4)]
    )
    deliver(job, [issue("A", 1, 4), issue("C", 1, 4), issue("D", 1, 5)])
    query = deliver(job, [issue("A", 20)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    expected_counts = [(1, 3, 1, 0), (4, 1, 0, 0), (20, 1, 0, 0), (300, 0, 0, 1)]
    assert_rows(
        job.result(), [(october(day), "LMP", *rest) for day, *rest in expected_counts]
    )
    expected_quarantined = [
        (*issue("far ahead", 300, 4), "early"),
        (*issue("D", 1, 5), "late"),
    ]
    assert_rows(job.set_aside.read(), expected_quarantined)


def test_on_time_row_arriving_behind_watermark_is_quarantined(
    spark, deliver, output_dir
):
    job = TimelyCounts(spark, output_dir)
    deliver(job, [issue("A", 1), issue("A", 20)])
    deliver(job, [issue("B", 1), issue("A", 20)])
    assert_rows(
        job.result(), [(october(1), "LMP", 1, 1, 0), (october(20), "LMP", 1, 0, 0)]
    )
    assert_rows(job.set_aside.read(), [(*issue("B", 1), "late")])


def test_alert_fires_once_on_third_distinct_device(spark, deliver, output_dir):
    job = SiteAlerts(spark, output_dir)
    deliver(job, [issue("A", 1), issue("A", 1), issue("B", 1), issue("C", 1, site=11)])
    assert_rows(job.result(), [])
    for tag, loaded_day in [("C", 40), ("D", 41)]:
        deliver(job, [issue("A", 1, loaded_day), issue(tag, 1, loaded_day)])
        assert_rows(job.result(), [(10, october(1), at(october(40)))])


def test_recurrence_join_matches_regardless_of_arrival_order(
    spark, deliver, output_dir
):
    job = TicketRecurrence(spark, output_dir)
    closure_a = ("A", october(1), 900)
    closure_b = ("B", october(1), 901)
    deliver(job, [closure_a], [issue("B", day) for day in (1, 8, 9)])
    deliver(job, [closure_a, closure_b], [issue("A", 2, 90), issue("B", 8, 90)])
    deliver(job, [closure_b], [issue("A", 2, 91)])
    expected = [
        (900, "A", october(1), october(2), 1),
        (901, "B", october(1), october(8), 7),
    ]
    assert_rows(job.result(), expected)


def test_row_dated_at_unix_epoch_is_counted(spark, deliver, output_dir):
    job = TimelyCounts(spark, output_dir)
    epoch = dt.date(1970, 1, 1)
    deliver(job, [(epoch, "A", 1, 10, "LMP", at(epoch))])
    assert_rows(job.result(), [(epoch, "LMP", 1, 0, 0)])


def test_closure_on_max_date_has_no_matches(spark, deliver, output_dir):
    job = TicketRecurrence(spark, output_dir)
    deliver(job, [("A", dt.date.max, 900)], [issue("A", 1)])
    assert_rows(job.result(), [])


def test_change_is_logged_when_device_is_missing_from_intermediate_export(
    spark, deliver, output_dir
):
    job = InventoryChanges(spark, output_dir)
    first_ts, second_ts, third_ts = (at(october(day), 2) for day in (1, 2, 3))
    deliver(job, [(first_ts, 1, None, "A", None), (first_ts, 2, 10, "B", "Installed")])
    deliver(
        job,
        [(second_ts, 2, 10, "B2", "Installed"), (second_ts, 2, 11, "B2", "In Stock")],
    )
    deliver(
        job, [(third_ts, 1, 10, "A", "Installed"), (third_ts, 3, 10, "C", "Installed")]
    )
    assert_rows(job.result(), [(1, third_ts, None, "Installed", None, 10)])
