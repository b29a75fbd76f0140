"""Tests for the daily pipeline: reporting on loaded data, failure recovery and incremental runs."""

import pytest
from pyspark.sql import DataFrameWriter

from screenledger.jobs.daily_cycle import DailyPipeline
from screenledger.jobs.feed_loading import FeedStore
from screenledger.plans import maintenance
from screenledger.sources.digests import ChangedInputError
from tests.messy_inputs import generate_messy_tables
from tests.rows import day, down, listed
from tests.support import (
    SQL,
    assert_matches_sql,
    assert_rows,
    at,
    frame,
    physical_plan,
    rows_of,
    corrupt_files,
    write_inputs,
)

FAILURE_POINTS = [
    "issue_feed/quarantine/revision=0",
    "inventory/history/revision=0",
    "repaired_feed/revision=0",
    "closed_tickets/revision=1",
    "runs/as_of=",
    "reports/case_ledger/",
    "reports/rank_band_rate/",
]


def test_pipeline_recovers_from_failure_at_every_stage(spark, tmp_path, stop_before):
    input_dir = write_inputs(tmp_path / "in", **generate_messy_tables(seed=5, days=12))
    original_inputs = {file: file.read_bytes() for file in (tmp_path / "in").iterdir()}
    session = spark.newSession()
    for failure_point in FAILURE_POINTS:
        with stop_before(failure_point):
            maintenance.run_daily_cycle(session, input_dir, output_dir=str(tmp_path))
        assert not [
            table for table in session.catalog.listTables() if table.isTemporary
        ]
    for _ in range(2):
        totals_df = maintenance.run_daily_cycle(
            session, input_dir, output_dir=str(tmp_path)
        )
        assert_matches_sql(totals_df, input_dir, SQL["run_daily_cycle"])
    assert (
        len([table for table in session.catalog.listTables() if table.isTemporary]) == 7
    )
    assert original_inputs == {
        file: file.read_bytes() for file in (tmp_path / "in").iterdir()
    }


def test_daily_runs_load_incrementally(spark, tmp_path):
    tables = {
        "issue_daily": down("T", 10) + down("T", 11, ams=None) + down(" ", 11),
        "assets_history": listed(1, 10, 11) + listed(2, 10, tag="U"),
        "assets": [(1, "Installed")],
        "accounts": [(10, 3)],
        "cases": [(5, 10, at(day(10)))],
        "closed_case_export": [("T", day(10), 5)],
    }

    def run_pipeline(today):
        input_dir = write_inputs(tmp_path / "in", **tables)
        return maintenance.run_daily_cycle(
            spark, input_dir, output_dir=tmp_path, now=at(day(today))
        )

    # The row with a blank tag and the export missing half the fleet are quarantined.
    expected = [
        (day(10), 1, 0, 2, 1, 1, 1, 2, 1),
        (day(11), 1, 1, 0, 0, 0, 0, None, None),
    ]
    assert_rows(run_pipeline(12), expected)

    tables["issue_daily"] += down("T", 12)
    tables["assets_history"] += listed(1, 12) + listed(2, 12, tag="U")
    tables["export_lines"] = [("a.csv", 2, day(13), "T,10/12/2020,5")]
    with pytest.raises(ChangedInputError, match="give a later time"):
        run_pipeline(12)
    expected = [
        (day(10), 1, 0, 2, 0, 0, 1, 2, 1),
        (day(11), 1, 1, 0, 0, 0, 1, None, None),
        (day(12), 1, 0, 2, 1, 1, 0, 2, 1),
    ]
    assert_rows(run_pipeline(13), expected)
    pipeline = DailyPipeline(spark, str(tmp_path / "daily_cycle"))
    assert pipeline.deliveries.feed.read_revision(1).count() == 1
    assert pipeline.inventory.history.read_revision(1).count() == 2
    assert_rows(pipeline.repaired.read_revision(1).select("date"), [(day(12),)])
    assert [
        store.quarantine.read().count()
        for store in (pipeline.deliveries, pipeline.inventory)
    ] == [1, 1]

    del tables["issue_daily"][0]
    with pytest.raises(ChangedInputError, match="earlier rows"):
        run_pipeline(14)


def test_late_export_repairs_subsequent_feed_dates(spark, tmp_path):
    tables = {
        "issue_daily": down("T", 10, 12, 14, ams=None),
        "assets_history": listed(1, 9),
    }
    for today, late_export in [(15, []), (16, listed(2, 11))]:
        tables["assets_history"] += late_export
        input_dir = write_inputs(tmp_path / "in", **tables)
        maintenance.run_daily_cycle(
            spark, input_dir, output_dir=tmp_path, now=at(day(today))
        )
    repaired_table = DailyPipeline(spark, str(tmp_path / "daily_cycle")).repaired
    assert_rows(
        repaired_table.read()["date", "ams_id"],
        [(day(10), 1), (day(12), 2), (day(14), 2)],
    )
    assert repaired_table.read_revision(1).count() == 2


def test_stages_share_feed_and_history_scans(spark, tmp_path, monkeypatch):
    scans = []

    def spy_on(cls, name):
        action = getattr(cls, name)

        def wrapper(instance, *args, **kwargs):
            df = instance._df if cls is DataFrameWriter else instance
            scans.append(" ".join(df.inputFiles()))
            return action(instance, *args, **kwargs)

        monkeypatch.setattr(cls, name, wrapper)

    # Shared scans must preserve both duplicate rows and ticket matches with a null inventory ID.
    input_dir = write_inputs(
        tmp_path / "in",
        issue_daily=down("T", 10, 40, 40, ams=None) + down(None, 10) + down("T", None),
        assets_history=listed(1, 10, 40, 40) + listed(None, 10, 40, tag="U"),
        cases=[(5, 10, at(day(10))), (6, 10, at(day(10)))],
        closed_case_export=[("T", day(10), 5), ("U", day(10), 6)],
    )
    spy_on(DataFrameWriter, "parquet")
    for name in ("collect", "isEmpty"):
        spy_on(type(spark.range(0)), name)
    totals_df = maintenance.run_daily_cycle(
        spark.newSession(), input_dir, output_dir=tmp_path
    )
    assert_matches_sql(totals_df, input_dir, SQL["run_daily_cycle"])
    tables = ("in/issue_daily", "in/assets_history", "inventory/history")
    assert [sum(table in files for files in scans) for table in tables] == [6, 4, 3]


def test_catch_up_adds_no_revision_without_newer_rows(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    rows_without_load_time = [(day(11), "T")]
    store.catch_up(frame(spark, "issue_daily", []))
    assert store.feed.revisions() == []
    for extra_rows in ([], rows_without_load_time):
        store.catch_up(frame(spark, "issue_daily", down("T", 10, 10) + extra_rows))
    assert store.feed.revisions() == [0]
    assert_rows(store.feed.read(), down("T", 10, 10))


def test_archiving_computes_feed_flags_once_and_does_not_reread_reports(
    spark, messy_dir, tmp_path, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    session = spark.newSession()
    counts_df = maintenance.publish_reports(
        session, messy_dir, output_dir=tmp_path, archive=True
    )
    assert sum("posexplode(_counts" in plan for plan in plans) == 1
    assert sum("field_services_tag" in plan for plan in plans) == 1
    for view in session.catalog.listTables():
        if view.isTemporary:
            assert_matches_sql(session.table(view.name), messy_dir, SQL[view.name])
    dates = [
        date for (date,) in rows_of(session.table("case_ledger_by_rank").select("date"))
    ]
    assert dates == sorted(dates, reverse=True)
    corrupt_files(tmp_path, "*.parquet")
    assert_matches_sql(counts_df, messy_dir, SQL["publish_reports"])
