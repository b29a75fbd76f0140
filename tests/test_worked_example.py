"""Tests for the ten published reports against hand-calculated results for six devices.

Day numbers refer to October 2020. The feed starts on the 8th; the as-of time is 09:00 on the 12th.
"""

from types import SimpleNamespace

import pytest

from screenledger.reports import (
    audits,
    coverage,
    flags,
    ledger,
    reconciliation,
    snapshot,
)
from tests.support import assert_rows, at, frame, october, rows_of

TODAY = october(12)
SINCE = october(8)
SCREEN = "Waiting Room Screen"

# Asset tag, inventory ID, site, device type, status, and days with an issue.
DEVICES = [
    ("A", 1, 10, "LMP", "Installed", [8, 9, 11, 12]),
    ("B", 2, 10, "LMP", "Installed", [9, 10]),
    ("C", 3, 20, "AMP", "Installed", [8, 11]),
    ("D", 4, 20, "AMP", "Installed", [12]),
    ("E", 5, 30, "LMP", "Removed", [10, 11]),
    ("F", 6, 40, None, "Installed", []),
]
FEED = [
    (october(day), tag, ams_id, site, device_type)
    for tag, ams_id, site, device_type, _, days in DEVICES
    for day in days
]
ASSETS = [(ams_id, status) for _, ams_id, _, _, status, _ in DEVICES]
HISTORY = [
    (at(october(day), 2), ams_id, site, tag, status, SCREEN)
    for tag, ams_id, site, _, status, _ in DEVICES
    for day in range(8, 14)
]


@pytest.fixture
def given(spark):
    players = [
        (1, "k1", "A", "LinuxMediaPlayer", 100),
        (2, "k2", "B", "LinuxMediaPlayer", 100),
        (3, "k3", "C", "AndroidMediaPlayer", 200),
        (7, "k7", "T", "Tablet", 100),
    ]
    closures = [
        ("A", october(10), 900),
        ("c", october(9), 901),
        ("B", october(11), 999),
    ]
    return SimpleNamespace(
        feed=frame(spark, "issue_daily", FEED),
        assets=frame(spark, "assets", ASSETS),
        accounts=frame(spark, "accounts", [(10, 3), (20, 5), (40, 8)]),
        history=frame(spark, "assets_history", HISTORY),
        registry=frame(
            spark, "asset_registry", [("a", 1), ("b", 1), ("c", 2), ("d", 2)]
        ),
        sku=frame(spark, "sku", [(1, 1), (2, 2)]),
        sku_type=frame(
            spark, "sku_type", [(1, "LINUX_MEDIA_PLAYER"), (2, "ANDROID_MEDIA_PLAYER")]
        ),
        closures=frame(spark, "closed_case_export", closures),
        tickets=frame(spark, "cases", [(900, 10), (901, 20)]),
        clinics=frame(spark, "clinics", [(100, 10), (200, 20)]),
        devices=frame(spark, "devices", players),
    )


def convert_days_to_dates(*rows):
    """Convert the second value of each row from a day number to an October date."""
    return [(first, october(day), *rest) for first, day, *rest in rows]


def make_daily_rows(days, *values):
    return [(october(day), *values) for day in days]


def compute_coverage(inputs):
    hardware_tables = (inputs.registry, inputs.sku, inputs.sku_type)
    return coverage.fleet_coverage(
        inputs.history,
        inputs.accounts,
        *hardware_tables,
        inputs.feed,
        inputs.assets,
        SINCE,
    )


def flagged_days(feed_df, flag_col, today=TODAY):
    rows = flags.case_flags(feed_df, today).filter(f"{flag_col} = 1").collect()
    return sorted(f"{row.asset_id}{row.date.day}" for row in rows)


def test_flags_mark_the_first_and_last_day_of_each_case(given):
    assert flagged_days(given.feed, "new_case") == ["A11", "B9", "C11", "D12", "E10"]
    assert flagged_days(given.feed, "closed_case") == ["A9", "B10", "C11", "C8", "E11"]


def test_last_row_stays_open_only_if_dated_today(given):
    closed_days = flagged_days(given.feed, "closed_case", today=october(11))
    assert closed_days == ["A12", "A9", "B10", "C8", "D12"]


def test_flags_preserve_extra_columns_of_any_type(given):
    feed_df = given.feed.selectExpr("*", "map('tag', asset_id) AS `some notes`")
    rows = flags.case_flags(feed_df, TODAY).collect()
    assert sorted(row["some notes"]["tag"] for row in rows) == sorted(
        row[1] for row in FEED
    )


def test_flags_preserve_extra_columns_with_any_name(given):
    feed_df = given.feed.selectExpr("*", "7 AS is_last", "'soon' AS next_date")
    flagged_df = flags.case_flags(feed_df, TODAY)
    assert_rows(flagged_df.drop("new_case", "closed_case"), rows_of(feed_df))
    assert flagged_days(feed_df, "closed_case") == flagged_days(
        given.feed, "closed_case"
    )


def test_daily_case_summary(given):
    expected = convert_days_to_dates(
        ("AMP", 8, 1, 0, 1, 1),
        ("AMP", 11, 1, 1, 0, 1),
        ("AMP", 12, 1, 1, 0, 0),
        ("LMP", 8, 1, 0, 1, 0),
        ("LMP", 9, 2, 1, 1, 1),
        ("LMP", 10, 2, 1, 1, 1),
        ("LMP", 11, 2, 1, 1, 1),
        ("LMP", 12, 1, 0, 1, 0),
    )
    assert_rows(ledger.daily_case_summary(given.feed, TODAY), expected)


def test_duplicate_row_counts_as_new_and_null_date_as_neither_new_nor_closed(spark):
    feed_df = frame(
        spark, "issue_daily", [*FEED, (october(10), "B", 2, 10, "LMP"), (None, "A")]
    )
    summary_df = ledger.daily_case_summary(feed_df, TODAY).filter(
        "date IS NULL OR day(date) = 10"
    )
    assert_rows(
        summary_df, [("LMP", october(10), 2, 2, 1, 1), (None, None, 1, 0, 1, 0)]
    )


def test_lead_case_ledger_values_and_sort_order(given):
    assert rows_of(ledger.lead_case_ledger(given.feed, TODAY)) == convert_days_to_dates(
        ("AMP", 11, 1, 0, 1, 0),
        ("AMP", 8, 1, 0, 1, 0),
        ("LMP", 11, 0, 1, 1, 0),
        ("LMP", 10, 1, 1, 1, 1),
        ("LMP", 9, 1, 1, 1, 1),
        ("LMP", 8, 1, 1, 0, 2),
    )


def test_case_ledger_values_and_sort_order(given):
    assert rows_of(ledger.case_ledger(given.feed, TODAY)) == convert_days_to_dates(
        ("AMP", 11, 1, 1, 1, 1),
        ("AMP", 10, 0, 1, 0, 1),
        ("AMP", 8, 1, 0, 1, 0),
        ("AMP", 7, 1, 0, 0, 1),
        ("LMP", 11, 2, 0, 1, 1),
        ("LMP", 10, 2, 1, 1, 2),
        ("LMP", 9, 2, 1, 1, 2),
        ("LMP", 8, 1, 1, 0, 2),
        ("LMP", 7, 1, 0, 0, 1),
    )


def test_device_type_change_adds_to_new_type_balance_without_opening_case(spark):
    rows = [(*row[:4], "AMP") if row[:2] == (october(10), "B") else row for row in FEED]
    result_df = ledger.case_ledger(frame(spark, "issue_daily", rows), TODAY)
    assert ("AMP", october(9), 1, 0, 0, 1) in rows_of(result_df)


@pytest.mark.parametrize("latest_site_of_c", [20, 10])
def test_case_ledger_by_rank_uses_max_site_id(spark, given, latest_site_of_c):
    updated_row = (october(11), "C", 3, latest_site_of_c, "AMP")
    feed_df = frame(
        spark,
        "issue_daily",
        [updated_row if row[:2] == updated_row[:2] else row for row in FEED],
    )
    assert rows_of(
        ledger.case_ledger_by_rank(feed_df, given.accounts, TODAY)
    ) == convert_days_to_dates(
        ("AMP", 11, "5", 1, 1, 1, 1),
        ("LMP", 11, "3", 1, 0, 0, 1),
        ("LMP", 11, None, 1, 0, 1, 0),
        ("AMP", 10, "5", 0, 1, 0, 1),
        ("LMP", 10, "3", 1, 1, 1, 1),
        ("LMP", 10, None, 1, 0, 0, 1),
        ("LMP", 9, "3", 2, 0, 1, 1),
        ("LMP", 9, None, 0, 1, 0, 1),
        ("AMP", 8, "5", 1, 0, 1, 0),
        ("LMP", 8, "3", 1, 1, 0, 2),
        ("AMP", 7, "5", 1, 0, 0, 1),
        ("LMP", 7, "3", 1, 0, 0, 1),
    )


def test_fleet_coverage(given):
    expected = [
        *make_daily_rows([8, 10, 11, 12], 3, 2, 2, 0, 1, 0, 1),
        *make_daily_rows([9], 3, 2, 2, 0, 2, 0, 2),
        *make_daily_rows([8, 11, 12], 5, 2, 0, 2, 1, 1, 0),
        *make_daily_rows([9, 10], 5, 2, 0, 2, None, None, None),
        *make_daily_rows([8, 9, 10, 11, 12], 8, 1, 0, 0, None, None, None),
    ]
    assert_rows(compute_coverage(given), expected)


def test_rank_band_rate_puts_ranking_five_in_the_upper_band(given):
    expected = [
        *make_daily_rows([8, 10, 11, 12], "1-5", 1, 2, 50.0),
        *make_daily_rows([9], "1-5", 2, 2, 100.0),
        *make_daily_rows([8, 11, 12], "6-10", 1, 3, 100 / 3),
        *make_daily_rows([9, 10], "6-10", None, 3, None),
    ]
    expected_with_labels = [(day, f"OCT-20-{day:%d}", *rest) for day, *rest in expected]
    assert_rows(coverage.rank_band_rate(compute_coverage(given)), expected_with_labels)


def test_rate_exceeds_100_when_disconnected_device_is_not_in_screen_inventory(given):
    given.history = given.history.filter("asset_tag != 'B'")
    rates_df = coverage.rank_band_rate(compute_coverage(given))
    assert (october(9), "OCT-20-09", "1-5", 2, 1, 200.0) in rows_of(rates_df)


def test_rate_is_null_when_all_inventory_ids_are_null(spark, given):
    given.history = frame(
        spark, "assets_history", [(at(october(10)), None, 10, "A", "Installed", SCREEN)]
    )
    rates_df = coverage.rank_band_rate(compute_coverage(given))
    assert_rows(rates_df, [(october(9), "OCT-20-09", "1-5", 2, 0, None)])


def test_current_snapshot_values_and_sort_order(given):
    assert rows_of(
        snapshot.current_snapshot(given.feed, given.assets, given.accounts, TODAY)
    ) == [
        (3, 1, 1, 0, 1, 0, 1, 0, 0, None, 0, 0, None),
        (5, 1, 0, 1, 0, None, 0, 1, 0, 1, 1, None, 1),
    ]


def test_snapshot_counts_duplicate_inventory_row_as_new_case(spark, given):
    assets_df = frame(spark, "assets", [*ASSETS, (1, "Installed")])
    result_df = snapshot.current_snapshot(given.feed, assets_df, given.accounts, TODAY)
    assert result_df.first().new_cases == 1


def test_snapshot_has_no_new_cases_on_first_feed_day(given):
    result_df = snapshot.current_snapshot(
        given.feed, given.assets, given.accounts, october(8)
    )
    assert [row[:4] for row in rows_of(result_df)] == [(3, 1, 1, 0), (5, 1, 1, 0)]


def test_snapshot_has_only_closures_before_daily_feed_is_loaded(given):
    result_df = snapshot.current_snapshot(
        given.feed, given.assets, given.accounts, october(13)
    )
    assert rows_of(result_df) == [
        (3, *[None] * 9, 1, 1, None),
        (5, *[None] * 9, 1, None, 1),
    ]


def test_case_device_audit_filters_by_site(given):
    tables = (given.closures, given.tickets, given.clinics, given.devices)
    assert rows_of(
        audits.case_device_audit(*tables, sites=[10])
    ) == convert_days_to_dates(
        ("A", 10, 10, 10, 1, "k1", "A", "LinuxMediaPlayer"),
        ("A", 10, 10, 10, 2, "k2", "B", "LinuxMediaPlayer"),
    )
    assert audits.case_device_audit(*tables, sites=[]).isEmpty()


def test_reconciliation_matches_exact_names_and_reports_unmatched_reasons(given):
    tables = (given.closures, given.tickets, given.history)
    assert_rows(
        reconciliation.reconcile_closed_cases(*tables),
        convert_days_to_dates(("A", 10, 900, 10, 1, "A")),
    )
    assert_rows(
        reconciliation.unreconciled_tickets(*tables),
        convert_days_to_dates(
            ("c", 9, 901, 20, "spelling"), ("B", 11, 999, None, "no_ticket")
        ),
    )


@pytest.mark.parametrize(
    ("now", "options", "expected"),
    [
        (at(TODAY, 9), {}, "A9 B10 E11"),
        (at(october(15), 9), {}, "A12 B10 E11"),
        (at(october(15), 0), {}, "A12 A9 B10 E11"),
        (at(TODAY, 9), {"device_type": "AMP", "lookback_days": 2}, "C11"),
        (at(TODAY, 9), {"closed_only": False}, "A11 A12 A8 A9 B10 B9 E10 E11"),
    ],
)
def test_recent_closed_cases(given, now, options, expected):
    rows = audits.recent_closed_cases(given.feed, now, **options).collect()
    assert sorted(f"{row.asset_id}{row.date.day}" for row in rows) == expected.split()
