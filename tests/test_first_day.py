"""Tests that a partitioned feed's earliest date stays current without scanning later partitions."""

import shutil

import pytest

from screenledger.jobs.catalog_deployment import (
    deploy_reports,
    read_report,
    register_inputs,
)
from screenledger.plans.defaults import REPORTED_SINCE
from screenledger.plans.registry import PLANS
from screenledger.sources.inputs import read_feed
from tests.rows import day, down
from tests.support import (
    SQL,
    assert_matches_sql,
    assert_rows,
    at,
    frame,
    corrupt_files,
    write_inputs,
)

# One installed device. No rows arrive on day 6; on day 8, only a late row for day 3 arrives.
ARRIVALS = {1: 1, 2: 2, 3: 8, 4: 4, 5: 5, 7: 7, 9: 9}
FEED = [
    (day(n), "A", 1, 10, "LMP", at(day(load_day))) for n, load_day in ARRIVALS.items()
]


@pytest.fixture
def source(tmp_path):
    return write_inputs(
        tmp_path / "source", issue_daily=FEED, assets=[(1, "Installed")]
    )


@pytest.fixture
def by_day(spark, source, tmp_path):
    """Return a copy of the source directory with the feed partitioned by date."""
    input_dir = tmp_path / "by_day"
    shutil.copytree(source, input_dir, ignore=shutil.ignore_patterns("issue_daily.*"))
    feed_df = frame(spark, "issue_daily", FEED)
    feed_df.write.parquet(str(input_dir / "issue_daily.parquet"), partitionBy="date")
    return input_dir


def test_catalog_scans_only_earliest_and_reported_partitions(spark, by_day):
    register_inputs(spark, str(by_day), "first_days")
    deploy_reports(spark, "first_days", None, REPORTED_SINCE)
    corrupt_files(by_day, "date=2020-10-0[2-59]/*.parquet")
    _, first_day = read_feed(spark, "catalog:first_days")
    assert_rows(spark.range(1).select(first_day), [(day(1),)])
    for today, new_cases in [(day(1), 0), (day(7), 1)]:
        snapshot_df = read_report(spark, "first_days", "current_snapshot", today)
        assert_rows(
            snapshot_df.select("total_disconnects", "new_cases"), [(1, new_cases)]
        )


def test_views_track_earliest_date_when_partitions_are_added_or_dropped(spark, source):
    spark.sql("CREATE DATABASE moving")
    feed_df = frame(spark, "issue_daily", down("A", 3) + down("B", 4) + down("C", 5))
    feed_df.write.saveAsTable("moving.issue_daily", partitionBy="date")
    register_inputs(spark, source, "moving")
    deploy_reports(spark, "moving", None, REPORTED_SINCE)
    PLANS["daily_case_summary"](spark, "catalog:moving")

    def assert_baseline_day(expected):
        for view in ("daily_case_summary", "moving.daily_case_summary"):
            assert_rows(
                spark.table(view).filter("new_cases = 0").select("date"),
                [(day(expected),)],
            )

    assert_baseline_day(3)
    earlier_df = frame(spark, "issue_daily", down("D", 1))
    earlier_df.select(spark.table("moving.issue_daily").columns).write.insertInto(
        "moving.issue_daily"
    )
    assert_baseline_day(1)
    for expired_day in (1, 3):
        spark.sql(
            f"ALTER TABLE moving.issue_daily DROP PARTITION (date = '{day(expired_day)}')"
        )
    assert_baseline_day(4)


@pytest.mark.parametrize(
    ("run_days", "unread"),
    [([1, 5], "date=2020-10-0[237]/*.parquet"), ([5, 6, 8], None)],
)
def test_backfill_scans_other_partitions_only_for_late_rows(
    spark, source, by_day, run_days, unread
):
    if unread:
        corrupt_files(by_day, unread)
    result_df = PLANS["backfill_snapshots"](
        spark, str(by_day), run_dates=[day(n) for n in run_days]
    )
    assert result_df.count() == 2
    expected_sql = (
        f"FROM ({SQL['backfill_snapshots']}) WHERE day(run_date) IN {tuple(run_days)}"
    )
    assert_matches_sql(result_df, source, expected_sql)
