"""Tests for trends in affected devices over time and across sites."""

from tests.rows import day, down
from tests.support import assert_rows


def test_weekly_issue_rollup(run):
    feed = down("A", 4, 4, 5, 11) + down("A", 5, site=None, kind=None) + down(None, 5)
    expected = [
        ("ranking", day(-2), "LMP", 3, 1, 1, 1),
        ("ranking", day(5), "LMP", 3, 1, 1, 1),
        ("ranking", day(5), None, None, 1, 0, 1),
        ("type", day(-2), "LMP", None, 1, 1, 1),
        ("type", day(5), "LMP", None, 1, 1, 1),
        ("type", day(5), None, None, 1, 0, 1),
        ("week", day(-2), None, None, 1, 1, 1),
        ("week", day(5), None, None, 1, 1, 1),
        ("all", None, None, None, 1, 1, 2),
    ]
    result = run(
        "weekly_issue_rollup", issue_daily=feed, accounts=[(10, 3)], today=day(10)
    )
    assert_rows(result, expected)


def test_dense_site_ledger(run):
    feed = (
        down("A", 1, 1)
        + down("A", 2, site=11)
        + down("B", 4, 5)
        + down("C", 0, site=None)
    )
    expected = [
        (10, day(1), 1, 0, 1, 0),
        (10, day(2), 0, 0, 0, 0),
        (10, day(3), 0, 1, 0, 1),
        (11, day(1), 0, 1, 0, 1),
        (11, day(2), 1, 0, 1, 0),
        (11, day(3), 0, 0, 0, 0),
    ]
    assert_rows(run("dense_site_ledger", issue_daily=feed, today=day(4)), expected)


def test_rolling_affected_devices(run):
    feed = down("A", 1, 1, 3) + down("B", 2) + down("A", 31, 32, kind=None)
    days_by_counts = {
        (1, 1, 1): [1],
        (1, 2, 2): [2, 3],
        (0, 2, 2): range(4, 9),
        (0, 1, 2): [9],
        (0, 0, 2): range(10, 30),
        (0, 0, 1): [30],
        (0, 0, 0): [31],
    }
    expected = [
        ("LMP", day(n), *counts)
        for counts, days in days_by_counts.items()
        for n in days
    ]
    expected += [(None, day(n), 0, 0, 0) for n in range(1, 31)] + [
        (None, day(31), 1, 1, 1)
    ]
    assert_rows(
        run("rolling_affected_devices", issue_daily=feed, today=day(31)), expected
    )


def test_outage_spike_days(run):
    # The feed has no rows for day 9.
    new_cases_by_day = dict.fromkeys(range(2, 9), 1) | {10: 2, 11: 3}
    feed = down("always down", 1, *new_cases_by_day)
    for n, count in new_cases_by_day.items():
        feed += [row for i in range(count) for row in down(f"{n}/{i}", n, n)]
    expected = [("LMP", day(n), 1, None, False) for n in range(2, 9)]
    expected += [("LMP", day(10), 2, 1, False), ("LMP", day(11), 3, 1, True)]
    assert_rows(run("outage_spike_days", issue_daily=feed, today=day(20)), expected)


def test_worst_sites_by_rank(run):
    feed = down("A", 2, 3, 3, 4) + down("B", 5, site=11) + down("C", 5, site=11)
    feed += (
        down("D", 5, 6, 30, 31, site=12)
        + down("E", 5, site=13)
        + down("F", 5, site=None)
    )
    accounts = [(10, 3), (11, 3), (12, 3), (12, 1)]
    expected = [
        (3, 1, 12, 3, 1, 3 / 7),
        (3, 2, 10, 2, 1, 2 / 7),
        (None, 1, 13, 1, 1, 1.0),
    ]
    result = run(
        "worst_sites_by_rank",
        issue_daily=feed,
        accounts=accounts,
        today=day(30),
        limit=2,
    )
    assert_rows(result, expected)
