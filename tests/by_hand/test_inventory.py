"""Tests for inventory change tracking and cross-system identity resolution."""

from tests.rows import day, down, listed
from tests.support import assert_rows


def test_inventory_periods(run):
    history = (
        listed(1, 1, 1, 3, 5, site=None) + listed(1, 4, site=11) + listed(1, 4, hour=15)
    )
    history += listed(2, 1, site=None) + listed(2, 1) + listed(None, 1)
    periods = [
        (1, day(1), day(4), day(3), 2, None),
        (1, day(4), day(5), day(4), 1, 10),
        (1, day(5), None, day(5), 1, None),
        (2, day(1), None, day(1), 1, 10),
    ]
    expected = [
        (*period, "T", "Installed", "Waiting Room Screen") for period in periods
    ]
    assert_rows(run("inventory_periods", assets_history=history), expected)


def test_installed_fleet_ledger(run):
    history = (
        listed(1, 1, 3)
        + listed(1, 3, site=11)
        + listed(2, 1, 3, site=None)
        + listed(4, 1)
    )
    history += (
        listed(3, 1, site=None) + listed(3, 3) + listed(5, 3, 3) + listed(None, 3)
    )
    history += listed(1, 4, status="Removed")
    expected = [(day(3), day(1), 4, 1, 1, 2, 4), (day(4), day(3), 4, 0, 4, 0, 0)]
    assert_rows(run("installed_fleet_ledger", assets_history=history), expected)


def test_inventory_status_drift(run):
    exported = [
        (2, "Installed"),
        (2, "Removed"),
        (3, None),
        (4, None),
        (5, "Installed"),
    ]
    exported += [(6, "Removed"), (6, "In Stock")]
    history = listed(1, 1) + [
        row for ams, status in exported for row in listed(ams, 2, status=status)
    ]
    assets = [
        (1, "Installed"),
        (2, "Installed"),
        (2, "Shipped"),
        (3, None),
        (4, "Removed"),
    ]
    assets += [(6, "In Stock"), (None, "Installed")]
    expected = [
        (1, "only_current", "Installed", None),
        (4, "status_differs", "Removed", None),
        (5, "only_export", None, "Installed"),
        (6, "status_differs", "In Stock", "Removed"),
    ]
    assert_rows(
        run("inventory_status_drift", assets=assets, assets_history=history), expected
    )


def test_device_type_conflicts(run):
    feed = (
        down("a", 1)
        + down("A", None, kind="AMP")
        + down("B", 1, 1)
        + down("C", 1, kind="lmp")
    )
    feed += down("", 1) + down("", 1, kind="AMP") + down("D ", 1)
    result = run(
        "device_type_conflicts",
        issue_daily=feed,
        asset_registry=[(tag, 1) for tag in "bCDE"],
        sku=[(1, 1)],
        sku_type=[(1, "ANDROID_MEDIA_PLAYER")],
        devices=[(1, "hw", "e", "LinuxMediaPlayer")],
    )
    expected = [
        ("A", "BOTH", None, None),
        ("B", "LMP", "AMP", None),
        ("E", None, "AMP", "LMP"),
    ]
    assert_rows(result, expected)


def test_tag_system_coverage(run):
    result = run(
        "tag_system_coverage",
        issue_daily=[(None, tag) for tag in ("a", "A", "Z", "b ", "", None)],
        assets_history=listed(1, 1, tag="A") + listed(None, 1, tag="B"),
        asset_registry=[("a",)],
        devices=[(1, "hw", "A")],
    )
    expected = [
        (True, True, True, True, 1, "A"),
        (True, False, False, False, 2, "B "),
        (False, True, False, False, 1, "B"),
    ]
    assert_rows(result, expected)


def test_device_identity_groups(run):
    feed = [
        (None, " a", 3),
        (None, "b", 2),
        (None, "C", None),
        (None, "b", None),
        (None, " ", 4),
    ]
    tags = {2: "A", 1: "B", 5: "", 6: "C"}
    history = [row for ams, tag in tags.items() for row in listed(ams, 1, 2, tag=tag)]
    expected = [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 0),
        (5, 5, 1, 0),
        (6, 6, 1, 1),
    ]
    assert_rows(
        run("device_identity_groups", issue_daily=feed, assets_history=history),
        expected,
    )


def test_account_group_outages(run):
    parents = [(1, 2), (2, 3), (3, 1), (4, 1), (4, 2), (5, 5), (6, 99), (None, 1)]
    result = run(
        "account_group_outages",
        accounts=[(site, None, parent) for site, parent in parents],
        issue_daily=down("A", 1, 1, 10, 11, site=4)
        + down("B", 1, site=3)
        + down(None, 1, site=3),
        today=day(10),
    )
    expected = [
        (1, 1, 0, 0, 4, 3),
        (3, 1, 1, 1, 3, 3),
        (2, 1, 2, 0, 2, 2),
        (4, 1, 3, 2, 1, 2),
        (5, 5, 0, 0, 1, 0),
        (6, 6, 0, 0, 1, 0),
    ]
    assert_rows(result, expected)
