"""Tests for availability and outage rates measured in screen-days."""

from tests.rows import day, down, listed
from tests.support import assert_rows


def test_point_in_time_outage_rate(run):
    history = (
        listed(1, 1, 2, 2, 3) + listed(2, 2) + listed(2, 2, site=11) + listed(3, 2)
    )
    history += (
        listed(None, 2) + listed(4, 2, status="installed") + listed(5, 2, site=12)
    )
    result = run(
        "point_in_time_outage_rate",
        assets_history=history,
        issue_daily=down(None, 2, 2, ams=1, site=99) + down("D", 2, ams=4),
        accounts=[(10, 3), (10, 4), (11, 7)],
        since=day(2),
    )
    assert_rows(
        result,
        [(day(2), 4, 2, 1, 50.0), (day(2), 7, 1, 0, 0.0), (day(3), 4, 1, 0, 0.0)],
    )


def test_device_reliability(run):
    history = listed(1, 1, 2, 3, 5, 6, 7) + listed(2, 1, 1) + listed(None, 1)
    result = run(
        "device_reliability",
        assets_history=history,
        issue_daily=down("A", 1, 3, 4, 5, 7),
    )
    assert_rows(result, [(1, 6, 4, 2, 2, 2 / 6, 1.0), (2, 1, 0, 0, 0, 1.0, None)])


def test_site_monthly_availability(run):
    history = listed(1, 0, 1, 31, 62) + listed(2, 31, 31) + listed(3, 1, site=None)
    expected = [
        (10, day(-29), 1, 1, 0, 1.0, None),
        (10, day(1), 2, 3, 1, 2 / 3, 1.0),
        (10, day(62), 1, 1, 0, 1.0, None),
    ]
    result = run(
        "site_monthly_availability", assets_history=history, issue_daily=down("A", 1, 2)
    )
    assert_rows(result, expected)


def test_site_wide_outages(run):
    history = listed(1, 1, 2, 4, 5) + listed(2, 1, 2, 4, 5) + listed(3, 2)
    history += (
        listed(4, 2, 2, site=11) + listed(5, 2, site=None) + listed(6, 2, site=None)
    )
    feed = down("A", 5) + [
        row for ams in range(1, 7) for row in down("A", 1, 2, 3, 4, ams=ams)
    ]
    result = run("site_wide_outages", assets_history=history, issue_daily=feed)
    assert_rows(result, [(10, day(1), day(2), 2, 3), (10, day(4), day(4), 1, 2)])


def test_sku_outage_rates(run):
    result = run(
        "sku_outage_rates",
        assets_history=listed(1, 1, 2, tag="a")
        + listed(1, 2, tag="B")
        + listed(2, 1, tag=" A"),
        issue_daily=down("A", 1, 1),
        asset_registry=[("A", 1), ("a", 2), ("b", 3)],
        sku=[(1, 1), (2, 1), (3, 9)],
        sku_type=[(1, "TABLET")],
    )
    expected = [
        (2, "TABLET", 1, 1, 1, 1.0),
        (3, None, 1, 1, 0, 0.0),
        (None, None, 1, 1, 0, 0.0),
    ]
    assert_rows(result, expected)


def test_install_cohort_failures(run):
    history = listed(1, 1, 5) + listed(2, 5, 11, 12) + listed(3, 11, 11) + listed(4, 12)
    feed = down("B", 4, 5, 11, ams=2)
    expected = [
        (day(5), 0, 2, 1, 2 / 3),
        (day(5), 1, 1, 0, 0.0),
        (day(12), 0, 1, 0, 0.0),
    ]
    assert_rows(
        run("install_cohort_failures", assets_history=history, issue_daily=feed),
        expected,
    )
