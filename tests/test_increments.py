"""Tests that new input is applied or rejected, never ignored, at a cost proportional to its size."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from screenledger.jobs.inventory_loading import InventoryHistory
from screenledger.jobs.stored_sketches import FleetSketches, WeeklyDeviceSketches
from screenledger.jobs.ticket_exports import ClosedTickets, load_ticket_exports
from screenledger.plans import maintenance
from screenledger.plans.registry import PLANS
from screenledger.reports.sketches import approx_fleet_counts, approx_weekly_overlap
from screenledger.sources.digests import ChangedInputError, FileManifest
from screenledger.sources.inputs import read_table
from screenledger.sources.revisions import MergeOnReadTable
from screenledger.sources.schemas import SCHEMAS
from screenledger.sources.workspace import (
    ScratchTables,
    intermediates,
    keeps_only_result,
    materialize,
)
from screenledger.streaming.clean_feed import CleanFeed
from screenledger.streaming.inventory_changes import InventoryChanges
from screenledger.streaming.live_cases import LiveOutageCases
from tests.rows import day, down, listed
from tests.support import (
    arrow_table,
    assert_rows,
    at,
    frame,
    corrupt_files,
    write_inputs,
)

LONG_FEED = [row for tag in range(20) for row in down(f"T{tag}", *range(1, 90, 2))]


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that adds a Parquet file to an input table and rereads the table."""

    def add_input_file(table_name, file_name, rows):
        table_dir = tmp_path / "in put" / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(SCHEMAS[table_name], rows), table_dir / f"{file_name}.parquet"
        )
        return read_table(spark, str(table_dir.parent), table_name)

    return add_input_file


def test_ticket_export_load_appends_new_lines_and_rejects_changed_lines(
    spark, tmp_path
):
    first_batch = [("a.csv", 2, day(1), "A,10/1/2020,1"), ("a.csv", 3, day(1), "")]
    second_batch = [("b.csv", 2, day(2), "B,10/2/2020,2")]
    for lines in (first_batch, second_batch, first_batch + second_batch):
        loaded_df = load_ticket_exports(
            frame(spark, "export_lines", lines), str(tmp_path)
        )
    expected = [("a.csv", 2, "ok"), ("a.csv", 3, "blank"), ("b.csv", 2, "ok")]
    assert_rows(loaded_df.select("file_name", "line_no", "outcome"), expected)
    with pytest.raises(ChangedInputError, match="line 2 of a.csv"):
        load_ticket_exports(
            frame(spark, "export_lines", [("a.csv", 2, day(1), "")]), str(tmp_path)
        )


@pytest.mark.parametrize("name", ["load_issue_feed", "stream_issue_upsert"])
def test_rerun_with_changed_input_is_rejected(spark, tmp_path, name):
    def run_plan(feed_rows):
        input_dir = write_inputs(tmp_path / "in", issue_daily=feed_rows)
        PLANS[name](spark, input_dir, output_dir=str(tmp_path / "out"))

    run_plan(down("A", 1, ams=None, site=5))
    with pytest.raises(ChangedInputError):
        run_plan(down("A", 1, ams=5, site=None))


def test_redelivered_inventory_export_with_changed_rows_is_rejected(spark, tmp_path):
    store = InventoryHistory(spark, str(tmp_path))
    store.load(frame(spark, "assets_history", listed(1, 1)))
    with pytest.raises(ChangedInputError, match="2020-10-02 02:00"):
        store.load(frame(spark, "assets_history", listed(1, 1, 2, site=11)))
    assert store.history.partitions() == {day(1)}


def test_late_feed_row_writes_one_row_without_reading_existing_data(spark, tmp_path):
    job = CleanFeed(spark, str(tmp_path))
    job.apply_batch(frame(spark, "issue_daily", LONG_FEED), 0)
    job.apply_batch(frame(spark, "issue_daily", down("T1", 3, site=11, loaded=95)), 1)
    assert job.table.read_revision(1).count() == 1
    assert job.result().count() == len(LONG_FEED)
    changed_df = job.result().filter("deliveries > 1")
    assert_rows(changed_df, [("T1", day(3), 1, 11, "LMP", at(day(3)), at(day(95)), 2)])
    corrupt_files(tmp_path, "*.parquet")
    job.apply_batch(frame(spark, "issue_daily", down("T2", 3)), 2)


def test_late_feed_row_rewrites_only_merged_cases(spark, tmp_path):
    job = LiveOutageCases(spark, str(tmp_path), day(95))
    job.apply_batch(frame(spark, "issue_daily", LONG_FEED), 0)
    job.apply_batch(frame(spark, "issue_daily", down("T1", 4) + down("T2", 41)), 1)
    written_df = job.cases.read_revision(1).select("start_date", "end_date", "sign")
    assert_rows(
        written_df, [(day(3), day(3), -1), (day(5), day(5), -1), (day(3), day(5), 1)]
    )
    assert job.result().count() == len(LONG_FEED) - 1
    corrupt_files(tmp_path, "end_week=2020-1[01]-*/*.parquet")
    job.apply_batch(frame(spark, "issue_daily", down("T1", 80)), 2)
    assert job.cases.read_revision(2).count() == 3


def test_export_is_compared_with_latest_state_without_reading_change_log(
    spark, tmp_path
):
    job = InventoryChanges(spark, str(tmp_path))
    history = (
        listed(1, *range(0, 60, 2))
        + listed(1, *range(1, 60, 2), site=11)
        + listed(2, 0, 59)
    )
    job.apply_batch(frame(spark, "assets_history", history), 0)
    assert (job.log.read().count(), job.states.pieces().count()) == (61, 2)
    corrupt_files(tmp_path / "changes", "*.parquet")
    job.apply_batch(frame(spark, "assets_history", listed(1, 60) + listed(2, 60)), 1)
    changes_df = job.log.read_revision(1).select("ams_id", "old.cmh_id", "new.cmh_id")
    assert_rows(changes_df, [(1, 11, 10)])
    assert job.states.read_revision(1).count() == 1
    with pytest.raises(Exception, match="arrived after a later state"):
        job.apply_batch(frame(spark, "assets_history", listed(1, 30)), 2)


def test_merge_writes_only_tickets_in_export(spark, tmp_path):
    tickets = ClosedTickets(spark, str(tmp_path))
    closures = [("A", day(1), n * 9000) for n in range(500)]
    tickets.create(frame(spark, "closed_case_export", closures))
    tickets.merge(
        frame(spark, "export_lines", [("a.csv", 2, day(9), "A,10/7/2020,9000")])
    )
    assert tickets.table.read_revision(1).count() == 1
    changed_df = tickets.changes_since(0).filter("action != 'unchanged'")
    assert_rows(changed_df, [(9000, "A", day(7), "updated")])
    with pytest.raises(ChangedInputError, match="another report"):
        tickets.create(frame(spark, "closed_case_export", closures[1:]))


def test_correction_with_same_row_count_updates_summary(spark, tmp_path):
    for feed_rows in (down("A", 1), down("A", 1, kind="AMP")):
        input_dir = write_inputs(tmp_path / "in", issue_daily=feed_rows)
        summary_df = maintenance.refresh_case_summary(
            spark, input_dir, output_dir=str(tmp_path)
        )
    assert_rows(summary_df, [("AMP", day(1), 1, 0, 1, 1, "inserted")])


def test_manifest_reads_only_new_files(spark, tmp_path, land):
    manifest = FileManifest(spark, str(tmp_path / "census"))
    old_digests = manifest.day_digests(
        land("issue_daily", "old [1]", down("A", 1, 2, None))
    )
    corrupt_files(tmp_path, "old*.parquet")
    new_digests = manifest.day_digests(land("issue_daily", "new", down("B", 2, 3)))
    assert {date for date, _ in old_digests.items() ^ new_digests.items()} == {
        day(2),
        day(3),
    }
    assert new_digests[day(2)].rows == 2


def test_fleet_sketches_are_built_for_new_days_and_new_rankings_only(
    spark, tmp_path, land
):
    sketches = FleetSketches(spark, str(tmp_path / "sketches"))
    history_df = land("assets_history", "old", listed(1, 1, 2))
    rank1_df, rank2_df, rank3_df = (
        frame(spark, "accounts", [(10, ranking)]) for ranking in (1, 2, 3)
    )
    assert (
        sketches.refresh(history_df, rank1_df)
        == sketches.refresh(history_df, rank2_df)
        == {day(1), day(2)}
    )
    corrupt_files(tmp_path, "old.parquet")
    history_df = land("assets_history", "new", listed(2, 3))
    assert sketches.refresh(history_df, rank2_df) == {day(3)}
    assert sketches.refresh(history_df, rank3_df, restate=False) == set()
    monthly_df = approx_fleet_counts(sketches.read()).filter("grain = 'month'")
    assert_rows(monthly_df, [("month", day(1), 2, 2)])


def test_ranking_change_rebuilds_only_dates_of_affected_site(
    spark, tmp_path, land, stop_before
):
    def refresh(accounts, **kwargs):
        sketches = FleetSketches(spark, str(tmp_path / "fleet"))
        return sketches.refresh(
            history_df, frame(spark, "accounts", accounts), **kwargs
        )

    land("assets_history", "a", listed(1, 1, 2))
    land("assets_history", "b", [])
    history_df = land(
        "assets_history", "c", listed(2, 20, 21, site=11) + listed(3, 25, site=12)
    )
    assert len(refresh([(10, 1), (11, 1)])) == 5
    corrupt_files(tmp_path, "[ab].parquet")
    assert refresh([(10, 1), (10, None), (11, 1), (11, 1), (99, 7)]) == set()
    assert refresh([(10, 1), (11, 2)], restate=False) == set()
    with stop_before("sketches/revision=1"):
        refresh([(10, 1), (11, 2)])
    assert refresh([(10, 1), (11, 2)]) == {day(20), day(21)}
    assert refresh([(10, 1), (11, 2), (12, 3)]) == {day(25)}
    assert refresh([(10, 1), (12, 3)]) == {day(20), day(21)}
    counts_df = approx_fleet_counts(
        FleetSketches(spark, str(tmp_path / "fleet")).read()
    )
    assert_rows(
        counts_df.filter("grain = 'month'"),
        [("month", day(1), 1, 1), ("month", day(1), 3, 1)],
    )


def test_file_added_during_manifest_scan_is_counted_in_next_scan(spark, tmp_path, land):
    manifest = FileManifest(spark, str(tmp_path / "census"))
    land("issue_daily", "a", down("A", 1))
    earlier_df, later_df = (land("issue_daily", name, down("A", 1)) for name in "bc")
    assert [manifest.day_digests(df)[day(1)].rows for df in (earlier_df, later_df)] == [
        2,
        3,
    ]


def test_weekly_sketches_refresh_on_late_rows_and_new_run_date(spark, tmp_path, land):
    sketches = WeeklyDeviceSketches(spark, str(tmp_path / "sketches"))
    feed_df = land("issue_daily", "old", down("A", 5, 13) + down("B", 12))
    assert sketches.refresh(feed_df, day(12)) == {day(5), day(12)}
    assert sketches.refresh(feed_df, day(13)) == {day(12)}
    assert sketches.refresh(land("issue_daily", "late", down("B", 6)), day(13)) == {
        day(5)
    }
    assert_rows(approx_weekly_overlap(sketches.read()), [(day(5), day(12), 2, 2)])


def test_merge_on_read_table_compacts_and_deletes_only_its_own_writes(spark, tmp_path):
    def open_table():
        def sum_amounts(df):
            return df.groupBy("part").agg(F.sum("amount").alias("amount"))

        return MergeOnReadTable(
            spark, str(tmp_path), "part int, amount long", sum_amounts, "part", 2
        )

    open_table().upsert(0, frame(spark, "part int, amount long", [(0, 1), (1, 5)]))
    table = open_table()
    for revision in (1, 2, 2, 3):
        table.upsert(revision, frame(spark, "part int, amount long", [(0, 1)]))
    assert_rows(table.pieces(), [(0, 3), (0, 1), (1, 5)])
    table.clear_superseded()
    assert table.superseded_folders() == [f"{tmp_path}/revision=0/part=0"]
    assert_rows(open_table().read(), [(0, 4), (1, 5)])


def exists(df):
    return os.path.exists(df.inputFiles()[0].removeprefix("file://"))


def test_query_deletes_intermediates_and_keeps_result(spark):
    external_df = materialize(spark.range(4))
    intermediate_dfs = []

    @keeps_only_result
    def run_query():
        intermediate_dfs.extend(
            [materialize(external_df), ScratchTables().advance(external_df)]
        )
        return intermediate_dfs[-1].filter("id > 1")

    with intermediates():
        result_df = run_query()
        assert [exists(df) for df in (*intermediate_dfs, result_df)] == [
            False,
            False,
            True,
        ]
        assert_rows(result_df, [(2,), (3,)])
    assert exists(external_df) and not exists(result_df)


def test_scratch_tables_are_deleted_on_advance_and_exit(spark):
    with ScratchTables() as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.advance(first_df.filter("id > 0"))
        assert (exists(first_df), exists(second_df), second_df.count()) == (
            False,
            True,
            2,
        )
    assert not exists(second_df)
