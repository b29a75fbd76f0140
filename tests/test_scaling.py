"""Test partition and column pruning, predicate pushdown and data skew handling."""

import inspect
import re

import pytest

from screenledger.operators.joins import salted_join
from screenledger.plans.registry import PLANS
from screenledger.reports.dimensions import with_ranking
from screenledger.reports.flags import case_flags
from screenledger.reports.screen_days import installed_screens
from screenledger.sources.inputs import read_table
from screenledger.streaming.alerts import get_earliest_reports
from screenledger.vocabulary import INSTALLED, SCREEN_PRODUCT
from tests.support import (
    at,
    frame,
    max_partition_fraction,
    october,
    physical_plan,
    sample_dir,
    settings,
)

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def find_file_scans(spark, plan_name, table):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(PLANS[plan_name](spark, sample_dir("sf0.001")))
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


@pytest.mark.parametrize("ams_id", ["id", "0L"], ids=["one tag", "exact copies"])
def test_case_flags_distributes_skewed_device_day_across_partitions(spark, ams_id):
    feed = spark.range(0, 30_000, numPartitions=32).selectExpr(
        f"DATE '{october(1)}' AS date",
        "if(id % 3 = 0, NULL, string(id)) AS asset_id",
        f"{ams_id} AS ams_id",
        "1L AS cmh_id",
        "'LMP' AS device_type",
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        assert max_partition_fraction(case_flags(feed, october(2))) < 0.12


def test_salted_join_distributes_skewed_site_across_partitions(spark):
    tickets = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, id) AS site", "id AS ticket"
    )
    players = tickets.withColumnRenamed("ticket", "player")
    with settings(spark, CLUSTER_LIKE_CONF):
        assert max_partition_fraction(salted_join(tickets, players, ["site"])) < 0.15


def test_non_broadcast_lookup_splits_skewed_partition(spark):
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS cmh_id", "id"
    )
    accounts = spark.range(1000).selectExpr("id div 2 AS cmh_id", "int(id) AS ranking")
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, CLUSTER_LIKE_CONF | skew_join_conf):
        assert max_partition_fraction(with_ranking(facts, accounts)) < 0.1


def test_site_alerts_apply_group_limit_before_shuffle(spark):
    reports = frame(spark, "issue_daily", [(october(1), "A"), (october(1), "B")] * 3)
    assert re.search(
        r"WindowGroupLimit.*Partial", physical_plan(get_earliest_reports(reports, 3))
    )


@pytest.mark.parametrize("name", ["worst_sites_by_rank", "sample_cases_for_audit"])
def test_top_n_plans_apply_group_limit_before_shuffle(spark, name):
    plan = physical_plan(inspect.unwrap(PLANS[name])(spark, sample_dir("sf0.001")))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_inner_lookup_pushes_down_not_null_filter(spark):
    (scan,) = find_file_scans(spark, "disconnects_by_rank", "issue_daily")
    assert "PushedFilters: [IsNotNull(ams_id)]" in scan


def test_coverage_pushes_down_filters_to_history_scan(spark):
    (scan,) = find_file_scans(spark, "fleet_coverage", "assets_history")
    assert "GreaterThanOrEqual(export_date,2020-10-09T00:00)" in scan
    assert "(product,Waiting Room Screen)" in scan
    assert "(status,Installed)" in scan


def test_history_partitioned_by_export_date_is_pruned(spark, tmp_path):
    rows = [
        (at(october(day), 2), 1, 10, "A", INSTALLED, SCREEN_PRODUCT)
        for day in (1, 2, 3)
    ]
    path = str(tmp_path / "assets_history.parquet")
    frame(spark, "assets_history", rows).write.parquet(path, partitionBy="export_date")
    recent_screens = installed_screens(
        read_table(spark, str(tmp_path), "assets_history"), october(2)
    )
    assert [row.date for row in recent_screens.collect()] == [october(2)]
    assert re.search(
        r"PartitionFilters: .*export_date#\d+ >= 2020-10-03",
        physical_plan(recent_screens),
    )


def test_rank_band_rate_does_not_scan_asset_registry(spark):
    assert not find_file_scans(spark, "rank_band_rate", "asset_registry")


@pytest.mark.parametrize(
    ("name", "first_day"),
    [("current_snapshot", "2020-12-05"), ("recent_closed_cases", "2020-12-01")],
)
def test_recent_reports_push_down_date_filter_and_prune_columns(spark, name, first_day):
    (scan,) = [
        line
        for line in find_file_scans(spark, name, "issue_daily")
        if "asset_id" in line
    ]
    assert f"GreaterThanOrEqual(date,{first_day})" in scan
    assert "loaded_at" not in scan


def test_ledger_reads_three_columns_in_single_scan(spark):
    (scan,) = [
        line
        for line in find_file_scans(spark, "case_ledger", "issue_daily")
        if "asset_id" in line
    ]
    assert "struct<date:date,asset_id:string,device_type:string>" in scan
