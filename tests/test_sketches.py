"""Tests that sketch estimates stay within their error bounds of the exact results."""

import itertools

import pytest

from screenledger.plans import sketches, sketches_sql
from screenledger.reports import sketches as estimates
from tests.support import october, sample_dir, fetch_sql_rows


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_dir):
    return sample_dir("sf0.1") if request.param == "sample" else messy_dir


def test_approx_fleet_counts(spark, folder):
    exact = {
        row[:3]: row[3]
        for row in fetch_sql_rows(folder, sketches_sql.EXACT_FLEET_COUNTS)
    }
    estimated = {
        row[:3]: row[3] for row in sketches.approx_fleet_counts(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=1)


def test_approx_duration_quantiles(spark, folder):
    durations = dict(fetch_sql_rows(folder, sketches_sql.SORTED_CASE_LENGTHS))
    rows = sketches.approx_duration_quantiles(spark, folder).collect()
    assert {row[:2] for row in rows} == set(
        itertools.product(durations, (50, 75, 90, 99))
    )
    for device_type, percentile, count, days in rows:
        assert count == len(durations[device_type])
        ranks = (
            rank
            for rank, duration in enumerate(durations[device_type], 1)
            if duration == days
        )
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.005 * count + 1
        )


def test_approx_heavy_sites(spark, folder):
    exact = dict(fetch_sql_rows(folder, sketches_sql.ROWS_PER_SITE))
    total = sum(exact.values())
    rows = sketches.approx_heavy_sites(spark, folder).collect()
    assert {site for site in exact if exact[site] >= 0.002 * total} <= {
        row.cmh_id for row in rows
    }
    for site, issue_rows, total_rows in rows:
        assert total_rows == total
        assert abs(issue_rows - exact[site]) <= 0.001 * total <= exact[site]


def test_approx_heavy_sites_when_cardinality_far_exceeds_sketch_capacity(spark):
    feed_df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS cmh_id"
    )
    ((site, issue_rows, _),) = estimates.approx_heavy_sites(feed_df).collect()
    assert site == -1
    assert abs(issue_rows - 1000) <= 500


def test_approx_weekly_overlap(spark, folder):
    tags_by_week = {
        week: set(tags)
        for week, tags in fetch_sql_rows(folder, sketches_sql.DEVICES_PER_WEEK)
    }
    rows = sketches.approx_weekly_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(
        itertools.combinations(sorted(tags_by_week), 2)
    )
    for row in rows:
        first_tags = tags_by_week[row.first_week]
        later_tags = tags_by_week[row.later_week]
        assert row.first_assets == pytest.approx(len(first_tags), rel=0.05)
        assert abs(row.shared_assets - len(first_tags & later_tags)) <= 0.05 * len(
            first_tags | later_tags
        )


def test_weekly_sketches_stay_small_for_a_large_fleet(spark):
    feed_df = spark.range(600_000).selectExpr(
        "string(id % 500000) AS asset_id",
        f"DATE '{october(5)}' + int(id div 300000) * 7 AS date",
    )
    weekly_sketches_df = estimates.weekly_device_sketches(feed_df, october(30))
    assert all(len(row.sketch) < 300_000 for row in weekly_sketches_df.collect())
    (overlap,) = estimates.approx_weekly_overlap(weekly_sketches_df).collect()
    assert overlap[2:] == pytest.approx((300_000, 100_000), rel=0.05)
