"""Tests for input data quality checks and repairs."""

from tests.rows import day, down, listed
from tests.support import assert_rows, at


def test_validate_inputs(run):
    feed = down("A", 1, 1, 1) + down(None, 1, 1, kind=None) + down("B", 11, kind="lmp")
    result = run(
        "validate_inputs",
        issue_daily=feed + down("C", 10, kind="AMP"),
        assets_history=listed(1, 1) + listed(1, 1, hour=15) + listed(None, 1, 1),
        assets=[(1,), (1,), (None,), (None,)],
        accounts=[(10, 1), (10, 10), (11, 0), (12, 11), (None, None)],
        asset_registry=[("a",), ("A",), ("A ",), (None,)],
        closed_case_export=[("A", None, 1), (None, day(1), 1), ("A", day(1), None)],
        today=day(10),
    )
    expected = [
        ("feed_null_key", 7, 2),
        ("feed_future", 7, 1),
        ("feed_type", 7, 3),
        ("feed_repeat", 7, 2),
        ("history_null_id", 4, 2),
        ("history_repeat", 4, 1),
        ("asset_repeat", 4, 1),
        ("account_repeat", 5, 1),
        ("ranking_range", 5, 3),
        ("tag_repeat", 4, 1),
        ("export_null_key", 3, 2),
    ]
    assert_rows(result, expected)


def test_check_join_keys(run):
    result = run(
        "check_join_keys",
        issue_daily=down("A", 1, 1) + down("B", 1, ams=None, site=11),
        assets=[(1,), (1,), (None,)],
        accounts=[(10,)],
        assets_history=listed(1, 1, site=None, tag="a") + listed(1, 1, tag="a "),
        asset_registry=[("A", 1)],
        sku=[(1, None)],
        closed_case_export=[("A", day(1), 7)],
        cases=[(7, 10, at(day(1)))],
        clinics=[(1, 10), (2, 10), (3, 10)],
    )
    expected = [
        ("issue_daily.ams_id", 1, 0, 0, 2, 4),
        ("issue_daily.cmh_id", 0, 1, 2, 0, 2),
        ("assets_history.cmh_id", 1, 0, 1, 0, 1),
        ("assets_history.asset_tag", 0, 1, 1, 0, 1),
        ("asset_registry.sku_id", 0, 0, 1, 0, 1),
        ("sku.sku_type_id", 1, 0, 0, 0, 0),
        ("closed_case_export.case_number", 0, 0, 1, 0, 1),
        ("cases.cmh_id", 0, 0, 0, 1, 3),
        ("devices.clinic_table_id", 0, 0, 0, 0, 0),
    ]
    assert_rows(result, expected)


def test_feed_calendar_health(run):
    result = run(
        "feed_calendar_health",
        issue_daily=down("A", 1, None)
        + down("A", 1, loaded=2)
        + down(None, 1)
        + down("B", 3, 4),
        assets_history=listed(1, 0, 1, 2) + listed(2, 1) + listed(1, 1, hour=15),
        today=day(3),
    )
    expected = [
        (day(1), 3, 1, 1, 1, 3, 2),
        (day(2), 0, 0, 0, 0, 1, 1),
        (day(3), 1, 1, 0, 0, 0, 0),
    ]
    assert_rows(result, expected)


def test_feed_arrival_delays(run):
    arrivals = [("A", 5), ("A", 9), ("B", 4), ("C", 8), ("D", 8), (None, 5)]
    feed = [
        row
        for tag, load_day in arrivals
        for row in down(tag, 5, 11, None, loaded=load_day)
    ]
    expected = [
        (day(5), -1, 1, 1, 0.25),
        (day(5), 0, 1, 2, 0.5),
        (day(5), 3, 2, 4, 1.0),
    ]
    assert_rows(run("feed_arrival_delays", issue_daily=feed, today=day(10)), expected)


def test_repair_issue_feed(run):
    history = listed(1, 1, 1, 2, tag=" a") + listed(2, 2, tag="A", site=11, hour=15)
    history += (
        listed(3, 1, tag="B") + listed(4, 1, tag="b") + listed(4, 1, tag=" ", site=11)
    )
    history += listed(3, 5, tag=None, site=None) + listed(None, 4, tag="A")
    test_cases = [
        ((1, "", 9, 9), ("", 9, 9, "complete")),
        ((1, "a ", None, None), ("a ", 1, 10, "repaired")),
        ((1, "a ", None, None), ("a ", 1, 10, "repaired")),
        ((2, "A", None, 99), ("A", 2, 99, "repaired")),
        ((90, "A", None, None), ("A", 2, 11, "repaired")),
        ((4, None, 3, None), ("B", 3, 10, "repaired")),
        ((5, None, 3, None), (None, 3, None, "incomplete")),
        ((1, None, 4, None), ("B", 4, None, "incomplete")),
        ((1, "B", None, 10), ("B", None, 10, "incomplete")),
        ((0, "A", None, 10), ("A", None, 10, "incomplete")),
        ((None, "A", None, 10), ("A", None, 10, "incomplete")),
    ]
    feed = [(day(day_number), *keys) for (day_number, *keys), _ in test_cases]
    result = run("repair_issue_feed", issue_daily=feed, assets_history=history)
    expected = [(day(input_row[0]), *repaired) for input_row, repaired in test_cases]
    assert_rows(result.drop("device_type", "loaded_at"), expected)


def test_load_inventory_exports(run):
    sizes = [10, 9, 8, 20, 20, 20, 20, 17, 18]
    history = [
        row
        for n, size in enumerate(sizes)
        for ams in range(size)
        for row in listed(ams, n)
    ]
    history += listed(1, 0) + listed(None, 0) + listed(None, 8, hour=15)
    expected = [
        (day(0), 10, None, "published", 12, 0),
        (day(1), 9, 10, "published", 9, 0),
        (day(2), 8, 9, "held", 0, 8),
        (day(3), 20, 9, "published", 20, 0),
        (day(4), 20, 9, "published", 20, 0),
        (day(5), 20, 10, "published", 20, 0),
        (day(6), 20, 10, "published", 20, 0),
        (day(7), 17, 20, "held", 0, 17),
        (day(8), 18, 20, "published", 18, 0),
        (day(8), 0, 20, "held", 0, 1),
    ]
    result = run(
        "load_inventory_exports", assets_history=history, second_delivery=day(3)
    )
    assert_rows(result.drop("export_date"), expected)
