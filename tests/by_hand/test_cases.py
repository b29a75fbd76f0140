"""Tests for individual outage cases and their duration and recurrence statistics."""

import hashlib

from tests.rows import day, down, listed
from tests.support import assert_rows, at


def test_outage_cases(run):
    feed = down("A", 1, 2, 2, 9, 10, 11, None) + down("A", 5, site=12, kind="AMP")
    feed += down("A", 5, site=11) + down("B", 3, site=None, kind=None) + down("B", 4)
    feed += down("a", 3) + down(None, 0)
    expected = [
        ("A", day(1), day(2), 2, 1, None, False, True, "LMP", 10),
        ("A", day(5), day(5), 1, 2, 2, False, False, "LMP", 12),
        ("A", day(9), day(10), 2, 3, 3, True, False, "LMP", 10),
        ("B", day(3), day(4), 2, 1, None, False, False, None, None),
        ("a", day(3), day(3), 1, 1, None, False, False, "LMP", 10),
    ]
    assert_rows(run("outage_cases", issue_daily=feed, today=day(10)), expected)


def test_bridged_outage_cases(run):
    feed = down("A", 1, 1, 3, 6, 12) + down("B", 2, 4, 5, 9) + down(None, 10)
    expected = [
        ("A", day(1), day(3), 2, 2),
        ("A", day(6), day(12), 2, 2),
        ("B", day(2), day(9), 4, 3),
    ]
    assert_rows(run("bridged_outage_cases", issue_daily=feed, today=day(20)), expected)


def test_open_case_worklist(run):
    feed = (
        down("A", 8, 9, site=99)
        + down("A", 10)
        + down("A", 10, site=11)
        + down("C", 10)
    )
    feed += down("B", 10, 10) + down("D", 9, 10) + down("E", 7, 8, 9, 10, site=None)
    feed += down("closed", 9, 11)
    ts = at(day(1))
    tickets = [(1, 10, ts), (2, 10, ts), (3, 10, ts, ts), (4, None, ts)]
    tables = {
        "issue_daily": feed,
        "accounts": [(10, 2), (10, 3), (11, 5)],
        "cases": tickets,
    }
    expected = [
        ("D", day(9), 2, 10, 3, 2, 1),
        ("B", day(10), 1, 10, 3, 2, 2),
        ("C", day(10), 1, 10, 3, 2, 3),
        ("A", day(8), 3, 11, 5, 0, 4),
        ("E", day(7), 4, None, None, 0, 5),
    ]
    assert_rows(run("open_case_worklist", **tables, today=day(10)), expected)


def test_case_closure_reasons(run):
    expected = [
        ("old tag", day(2), 2, "relabelled"),
        ("new tag", day(3), 2, "feed_gap"),
        ("no id", day(2), None, "unknown"),
        ("listed too late", day(2), 4, "unknown"),
        ("listed both ways", day(2), 5, "recovered"),
        ("gone by the afternoon", day(2), 6, "uninstalled"),
        ("listed long ago", day(2), 7, "recovered"),
    ]
    feed = [(date, tag, ams) for tag, date, ams, _ in expected] + down("open", 10)
    history = (
        listed(4, 4) + listed(5, 3) + listed(5, 3, 4, status="Removed") + listed(7, -20)
    )
    history += listed(6, 3) + listed(6, 3, status="Removed", hour=15)
    result = run(
        "case_closure_reasons", issue_daily=feed, assets_history=history, today=day(10)
    )
    assert_rows(result, expected)


def test_sample_cases_for_audit(run):
    feed = (
        down("A", 1, 1)
        + down("B", 1)
        + down("C", 1)
        + down("D", 1, site=None)
        + down("E", 10)
    )
    tags_by_hash = sorted(
        "ABC", key=lambda tag: hashlib.sha256(f"{tag}|2020-10-01".encode()).digest()
    )
    expected = [(tag, day(1), day(1), 10, 3, 3) for tag in tags_by_hash[:2]]
    result = run(
        "sample_cases_for_audit",
        issue_daily=feed,
        accounts=[(10, 3)],
        today=day(10),
        size=2,
    )
    assert_rows(result, [*expected, ("D", day(1), day(1), None, None, 1)])


def test_case_duration_stats(run):
    feed = (
        down("A", 2, 2)
        + down("B", 2, 3)
        + down("C", 2, 3, 4)
        + down("D", *range(2, 12))
    )
    feed += (
        down("opening stock", 1)
        + down("open", 19, 20)
        + down("E", 5, site=None, kind=None)
    )
    result = run(
        "case_duration_stats",
        issue_daily=feed,
        accounts=[(10, 1), (10, 3)],
        today=day(20),
    )
    assert_rows(result, [("LMP", 3, 4, 4.0, 2, 10, 10), (None, None, 1, 1.0, 1, 1, 1)])


def test_case_reopen_rates(run):
    feed = down("A", 4, 4) + down("A", 11, kind="AMP") + down("B", 4, 12)
    feed += down("just known", 13, kind=None) + down("too recent", 14)
    expected = [
        ("LMP", day(-2), 2, 1, 0.5),
        ("AMP", day(5), 1, 0, 0.0),
        ("LMP", day(12), 1, 0, 0.0),
        (None, day(12), 1, 0, 0.0),
    ]
    assert_rows(run("case_reopen_rates", issue_daily=feed, today=day(20)), expected)


def test_case_survival_curve(run):
    feed = (
        down("opening stock", 1) + down("A", 2, 2) + down("B", 2, 3) + down("C", 4, 5)
    )
    feed += (
        down("open two days", 9, 10)
        + down("open three", 8, 9, 10)
        + down("D", 2, kind=None)
    )
    expected = [("LMP", 1, 5, 1, 0.8), ("LMP", 2, 3, 2, 0.8 / 3), (None, 1, 1, 1, 0.0)]
    assert_rows(run("case_survival_curve", issue_daily=feed, today=day(10)), expected)
