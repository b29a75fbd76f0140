"""Tests for skew handling without AQE, join prefilters with no false negatives, and sorted joins."""

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from screenledger.operators import joins, sieves
from screenledger.operators.joins import hot_keys, lookup, sorted_join
from screenledger.plans.registry import PLANS
from screenledger.reports.dimensions import with_ranking
from screenledger.reports.reconciliation import reconcile_closed_cases
from screenledger.sources.inputs import read_tables
from tests.support import (
    SQL,
    assert_matches_sql,
    assert_rows,
    frame,
    max_partition_fraction,
    physical_plan,
    rows_of,
    sample_dir,
    settings,
)

STATIC_PLANS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}
CHAIN_SITE = 100_000


@pytest.fixture
def static(spark):
    with settings(spark, STATIC_PLANS):
        yield spark


def make_skewed_facts(spark):
    """Build fact rows where a third are exact duplicates on one key and a sixth have a null key."""
    return spark.range(0, 6000, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 500 END AS site",
        "if(id % 3 = 0, 0, id) AS amount",
    )


def test_hot_keys_returns_only_frequent_keys(static):
    assert [key[1:] for key in hot_keys(make_skewed_facts(static), ["site"])] == [
        (2004, False),
        (1000, False),
    ]
    assert (
        hot_keys(static.range(1000), ["id"]) == hot_keys(static.range(0), ["id"]) == []
    )


@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_aware_lookup_matches_plain_join(static, monkeypatch, how, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    facts_df = make_skewed_facts(static)
    condition = F.expr("amount % 4 != grade")
    lookup_df = static.range(900).selectExpr(
        "int(nullif(id div 3, 1)) AS site", "id % 3 AS grade"
    )
    expected_df = facts_df.join(
        lookup_df.toDF("other", "grade"), F.expr("site = other") & condition, how
    )
    actual_df = lookup(facts_df, lookup_df, "site", how, condition)
    assert_rows(actual_df, rows_of(expected_df.drop("other")))
    assert physical_plan(actual_df).count("BroadcastExchange") == bool(limit)
    if how == "left":
        assert max_partition_fraction(actual_df) < 0.2


def test_chained_lookups_scan_fact_table_only_twice(static):
    actual_df = expected_df = make_skewed_facts(static)
    for i in range(4):
        key = f"key_{i}"
        lookup_df = static.range(400).selectExpr(
            f"id AS {key}", f"id * id AS value_{i}"
        )
        actual_df = lookup(actual_df.withColumn(key, F.col("site") + i), lookup_df, key)
        expected_df = expected_df.withColumn(key, F.col("site") + i).join(
            lookup_df, key, "left"
        )
    assert physical_plan(actual_df).count("Range (0, 6000") == 2
    assert_rows(actual_df, rows_of(expected_df.select(actual_df.columns)))
    assert max_partition_fraction(actual_df) < 0.25


def test_skewed_site_is_spread_across_partitions_without_aqe(static):
    history_df, accounts_df = read_tables(
        static, sample_dir("sf0.01"), "assets_history", "accounts"
    )
    ranked_df = with_ranking(history_df, accounts_df).withColumn(
        "task", F.spark_partition_id()
    )
    sizes = (
        ranked_df.filter(F.col("cmh_id") == CHAIN_SITE)
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 0.2 * sum(size for _, size in sizes)


def test_auto_broadcast_lookup_skips_hot_key_detection(spark, monkeypatch):
    monkeypatch.delattr(joins, "hot_keys")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            lookup(
                make_skewed_facts(spark), spark.range(9).toDF("site"), "site"
            ).count()
            == 6000
        )


@pytest.mark.parametrize(
    "name", ["fleet_coverage", "current_snapshot", "case_ledger_by_rank"]
)
def test_reports_match_sql_without_aqe(static, messy_dir, name):
    result_df = PLANS[name](static, messy_dir)
    assert "BroadcastExchange" in physical_plan(result_df)
    assert_matches_sql(result_df, messy_dir, SQL[name])


@pytest.mark.parametrize(
    ("cells", "most"), [(sieves.MAX_CELLS, 5010), (1024, 6500), (1, 50_000)]
)
def test_prefilter_keeps_every_matching_row_exactly_once(
    spark, monkeypatch, cells, most
):
    monkeypatch.setattr(sieves, "MAX_CELLS", cells)
    keys_df = spark.range(20_000).selectExpr("id % 5000 * 10 AS wanted")
    retained_keys = [
        key
        for (key,) in sieves.sieve(
            spark.range(50_000), "id", keys_df, "wanted"
        ).collect()
    ]
    assert set(retained_keys) >= set(range(0, 50_000, 10))
    assert len(set(retained_keys)) == len(retained_keys) <= most


def test_history_without_matching_ticket_is_filtered_before_shuffle(spark, monkeypatch):
    filtered_dfs, observation = [], Observation()

    def observe_prefilter(*args):
        filtered_dfs.append(sieves.sieve(*args))
        return filtered_dfs[0].observe(observation, F.count("*").alias("rows"))

    monkeypatch.setattr("screenledger.reports.reconciliation.sieve", observe_prefilter)
    input_dir = sample_dir("sf0.01")
    name = "reconcile_closed_cases"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(PLANS[name](spark, input_dir), input_dir, SQL[name])
        assert (
            "- Exchange "
            not in physical_plan(filtered_dfs[0]).partition("BroadcastExchange")[0]
        )
    history_df, closures_df = read_tables(
        spark, input_dir, "assets_history", "closed_case_export"
    )
    matched_count = history_df.join(
        closures_df, F.expr("asset_tag <=> asset_name"), "semi"
    ).count()
    assert observation.get["rows"] <= matched_count < 0.6 * history_df.count()


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_closures_are_broadcast_only_within_threshold(spark, messy_dir, threshold):
    tables = read_tables(
        spark, messy_dir, "closed_case_export", "cases", "assets_history"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        matches_df = reconcile_closed_cases(*tables)
        plan = physical_plan(matches_df)
        assert (
            ("LeftSemi, BuildRight" in plan)
            == ("_salt" not in plan)
            == (threshold == "10m")
        )
        assert_matches_sql(matches_df, messy_dir, SQL["reconcile_closed_cases"])


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_sorted_join_output_is_ordered_and_evenly_partitioned(spark, threshold):
    rng = random.Random(1)
    tickets = [(rng.randrange(40), name) for name in range(60)] + [
        (None, 1),
        (0, None),
        (50, 7),
    ]
    players = [(rng.randrange(45), n) for n in range(1500)] + [
        (3, -(2**63)),
        (3, 2**63 - 1),
    ]
    players += [(50, 2**62 + 1000 * n) for n in range(9000)]
    left_df = frame(spark, "site long, name int", tickets)
    right_df = frame(spark, "site long, id long", players)
    pairs = [
        (site, name, n)
        for site, name in tickets
        for player_site, n in players
        if site == player_site
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual_df = sorted_join(
            left_df, right_df, "site", [F.asc_nulls_last("name"), F.desc("site")], "id"
        )
        expected = sorted(
            pairs, key=lambda row: (row[1] is None, row[1], -row[0], row[2])
        )
        assert rows_of(actual_df) == expected
        assert max_partition_fraction(actual_df) < 0.2


def test_audit_is_range_partitioned_before_join(spark):
    audit_df = PLANS["case_device_audit"](spark, sample_dir("sf0.01"))
    downstream_plan, _, upstream_plan = physical_plan(audit_df).partition(
        "rangepartitioning"
    )
    assert "Join" in downstream_plan and "rangepartitioning" not in upstream_plan
    sort_keys = [
        [(value is None, value) for value in row[:5]] for row in audit_df.collect()
    ]
    assert sort_keys == sorted(sort_keys)
