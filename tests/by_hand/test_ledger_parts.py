"""Tests for intermediate ledger steps, with duplicates, a device type change and a null date."""

from tests.rows import day, down
from tests.support import assert_rows

FEED = (
    down("A", 1, 2, 2, None)
    + down("A", 3, ams=2, site=9, kind="AMP")
    + down("B", 5)
    + down(None, 2, ams=None, site=None)
)
TODAY = day(5)
ROWS = [(day(n), "A") for n in (1, 2, 2, 3, None)] + [(day(5), "B"), (day(2), None)]


def test_flag_new_case(run):
    result = run("flag_new_case", issue_daily=FEED).select(
        "date", "asset_id", "new_case"
    )
    assert_rows(
        result, [(*row, flag) for row, flag in zip(ROWS, [0, 0, 1, 0, 0, 1, 1])]
    )


def test_flag_closed_case(run):
    result = run("flag_closed_case", issue_daily=FEED, today=TODAY)
    expected = [(*row, flag) for row, flag in zip(ROWS, [0, 0, 0, 1, 0, 0, 1])]
    assert_rows(result.select("date", "asset_id", "closed_case"), expected)


def test_hourly_gap_flags(run):
    gaps = [
        (None, None, 1, day(2), 1, 0),
        (day(1), -1, 0, day(2), 0, 1),
        (day(2), 0, 1, day(3), 1, 0),
        (day(2), -1, 0, None, None, 1),
        (day(3), None, 1, None, None, 1),
        (None, None, 1, None, None, 1),
        (None, None, 1, None, None, 1),
    ]
    result = run("hourly_gap_flags", issue_daily=FEED).drop(
        "ams_id", "cmh_id", "device_type"
    )
    assert_rows(result, [row + gap for row, gap in zip(ROWS, gaps)])


def test_ledger_entries(run):
    expected = [
        *((1, "A", 10, day(n), "LMP", 0, 0) for n in (0, 1, 2, None)),
        (1, "A", 10, day(1), "LMP", 1, 0),
        (2, "A", 9, day(2), "AMP", 0, 0),
        (2, "A", 9, day(3), "AMP", 0, 1),
        (1, "B", 10, day(4), "LMP", 1, 0),
        (1, "B", 10, day(5), "LMP", 0, 0),
        (None, None, None, day(1), "LMP", 1, 0),
        (None, None, None, day(2), "LMP", 0, 1),
    ]
    assert_rows(run("ledger_entries", issue_daily=FEED, today=TODAY), expected)


def test_asset_site_map(run):
    expected = [("A", 2, 10), ("B", 1, 10), (None, None, None)]
    assert_rows(run("asset_site_map", issue_daily=FEED), expected)


def test_closing_counts(run):
    expected = [("LMP", day(1), 1, 0), ("LMP", day(2), 1, 0), ("AMP", day(3), 1, 1)]
    expected += [("LMP", day(5), 0, 0), ("LMP", None, 1, 0)]
    assert_rows(run("closing_counts", issue_daily=FEED, today=TODAY), expected)


def test_opening_counts(run):
    expected = [("LMP", day(0), 1, 0), ("LMP", day(1), 1, 1), ("AMP", day(2), 1, 0)]
    expected += [("LMP", day(4), 0, 1), ("LMP", None, 1, 0)]
    assert_rows(run("opening_counts", issue_daily=FEED), expected)


def test_ledger_balance_check(run):
    expected = [
        ("LMP", day(0), 1, 1, 0),
        ("LMP", day(1), 2, 1, 1),
        ("LMP", day(2), 1, 0, 1),
    ]
    expected += [("AMP", day(2), 1, 1, 0), ("AMP", day(3), 0, 0, 0)]
    assert_rows(run("ledger_balance_check", issue_daily=FEED, today=TODAY), expected)
