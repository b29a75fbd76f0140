"""Tests for intermediate outage rate and snapshot steps, with duplicate and missing lookup keys."""

from tests.rows import day, down, listed
from tests.support import assert_rows

TABLES = {
    "assets_history": listed(1, 8, 8, tag="a")
    + listed(2, 8, site=11, tag="b")
    + listed(None, 9, site=11)
    + listed(3, 8, site=12)
    + listed(4, 8, product="Guest Router"),
    "issue_daily": down("A", 8)
    + down("A", 8, kind="AMP")
    + down("B", 8, ams=2, site=11, kind="lmp")
    + down("C", None, ams=3, site=99)
    + down("D", 7, ams=4),
    "accounts": [(10, 3), (10, 4), (11, 4), (11, 4), (12, None)],
    "assets": [(ams, "Installed") for ams in (1, 2, 2, 3)] + [(4, "Removed")],
    "asset_registry": [("A", 1), ("A", 2), ("b ", 1)],
    "sku": [(1, 1), (2, 2)],
    "sku_type": [(1, "LINUX_MEDIA_PLAYER"), (2, "ANDROID_MEDIA_PLAYER")],
}


def test_installed_fleet_by_rank(run):
    expected = [(day(8), 3, 1, 1, 1), (day(8), 4, 2, 1, 1), (day(9), 4, 0, 0, 0)]
    assert_rows(run("installed_fleet_by_rank", **TABLES), expected)


def test_disconnects_by_rank(run):
    expected = [(day(8), 3, 1, 1, 1), (day(8), 4, 2, 1, 1), (None, None, 1, 0, 1)]
    assert_rows(run("disconnects_by_rank", **TABLES), expected)


def test_daily_total_joinback(run):
    expected = [(day(8), 3, 1, 1, 3), (day(8), 4, 2, 2, 3), (day(9), 4, 0, None, None)]
    assert_rows(run("daily_total_joinback", **TABLES), expected)


def test_installed_case_flags(run):
    expected = [
        (day(8), 3, "AMP", 1, 1, 0, 1),
        (day(8), 4, "AMP", 1, 1, 0, 1),
        (day(8), 3, "LMP", 1, 1, 0, 1),
        (day(8), 4, "LMP", 1, 1, 1, 1),
        (day(8), 4, "lmp", 2, 4, 1, 4),
        (None, None, "LMP", 3, 0, 0, 1),
    ]
    assert_rows(run("installed_case_flags", **TABLES, today=day(9)), expected)


def test_daily_rank_summary(run):
    expected = [
        (day(8), 3, *(1, 0, 2, 0), *(1, 0, 1, 0), *(1, 0, 1, 0)),
        (day(8), 4, *(2, 0, 6, 2), *(1, 0, 1, 1), *(1, 0, 1, 0)),
        (None, None, *(1, 1, 0, 0), *(1, 1, 0, 0), *(0, 0, None, None)),
    ]
    assert_rows(run("daily_rank_summary", **TABLES, today=day(9)), expected)


def test_audit_outage_rate(run):
    history = (
        listed(1, 7, 8, 8)
        + listed(3, 8, product="Guest Router")
        + listed(5, 8, site=11)
    )
    history += (
        listed(4, 8, status="Removed") + listed(4, 8, product=None) + listed(6, 8)
    )
    feed = [
        row for ams in (None, *range(1, 7)) for row in down("A", 7, 8, 8, 9, ams=ams)
    ]
    result = run(
        "audit_outage_rate",
        assets_history=history + listed(7, 8) + listed(None, 8),
        issue_daily=feed + down("A", 8, ams=1, site=12),
        assets=[(ams, "Installed") for ams in (1, 2, 3, 4, 5, 5, 7)] + [(6, "Removed")],
        accounts=[(10, 3), (10, 3), (11, 4), (12, 5)],
    )
    expected = [
        (day(8), 3, 2, 1, "not_exported"),
        (day(8), 3, 3, 1, "other_product"),
        (day(8), 3, 4, 1, "not_installed"),
        (day(8), 3, 5, 1, "other_ranking"),
        (day(8), 4, 5, -1, "other_ranking"),
        (day(8), 3, 6, -1, "not_current"),
    ]
    assert_rows(result, expected)
