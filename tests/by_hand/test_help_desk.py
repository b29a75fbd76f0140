"""Tests for support ticket metrics and reconciliation against the feed and inventory."""

from tests.rows import day, down, listed
from tests.support import assert_rows, at


def ticket(case_number, site, opened_day, closed_day):
    return (
        case_number,
        site,
        at(day(opened_day), 23),
        closed_day and at(day(closed_day), 0),
    )


def test_ticket_case_match(run):
    unmatched = (None, None, None, "no_case")
    expected = [
        ("A", day(1), 1, *unmatched),
        ("A", day(3), 2, day(2), day(3), 0, "resolved"),
        ("A", day(5), 3, day(2), day(3), 2, "resolved"),
        ("A", day(6), 4, day(6), day(7), -1, "premature"),
        ("A", None, 5, *unmatched),
        ("a", day(3), 6, *unmatched),
        (None, day(3), None, *unmatched),
    ]
    result = run(
        "ticket_case_match",
        closed_case_export=[row[:3] for row in expected] * 2,
        issue_daily=down("A", 2, 3, 6, 7, 8) + down(None, 3),
        today=day(7),
    )
    assert_rows(result, expected)


def test_case_ticket_coverage(run):
    intervals = [
        (10, 1, 3),
        (10, 1, 4),
        (10, 2, None),
        (10, 6, 2),
        (10, 7, 8),
        (None, 4, None),
    ]
    result = run(
        "case_ticket_coverage",
        cases=[
            ticket(case_number, *interval)
            for case_number, interval in enumerate(intervals)
        ],
        issue_daily=down("A", 4, 4, 5, 6) + down("B", 4, site=None) + down("C", 9),
        today=day(10),
    )
    expected = [
        ("A", day(4), day(6), 10, 3, 2),
        ("B", day(4), day(4), None, 0, None),
        ("C", day(9), day(9), 10, 1, None),
    ]
    assert_rows(result, expected)


def test_closure_count_comparison(run):
    closures = [("A", 2), ("A", 2), ("b", 2), ("D", 5), (None, 2), ("C", None)]
    result = run(
        "closure_count_comparison",
        closed_case_export=[(tag, day(n), i) for i, (tag, n) in enumerate(closures)],
        issue_daily=down("A", 1, 2, 2) + down("B", 2) + down("C", 4) + down("D", 5),
        today=day(5),
    )
    assert_rows(result, [(day(2), 1, 1, 1), (day(4), 0, 1, 0), (day(5), 0, 0, 1)])


def test_ticket_backlog(run):
    intervals = [(10, 1, 3), (10, 1, -5), (None, 3, 9), (11, 4, None)]
    tickets = [
        ticket(case_number, *interval) for case_number, interval in enumerate(intervals)
    ]
    expected = [(3, day(1), 2, 1, 1), (3, day(2), 0, 0, 1), (3, day(3), 0, 1, 0)]
    expected += [
        (None, day(1), 0, 0, 0),
        (None, day(2), 0, 0, 0),
        (None, day(3), 1, 0, 1),
    ]
    result = run(
        "ticket_backlog",
        cases=tickets,
        accounts=[(10, 2), (10, 3), (11, 5)],
        today=day(3),
    )
    assert_rows(result, expected)


def test_ticket_turnaround(run):
    nine_am = at(day(1), 9)
    intervals = [
        (at(day(1), 9, 59), at(day(1), 10, 1)),
        (at(day(1), 9, 1), at(day(1), 9, 59)),
        (nine_am, at(day(1), 13)),
        (nine_am, at(day(3), 8)),
        (nine_am, at(day(1), 8)),
        (nine_am, None),
    ]
    tickets = [
        (i, 10, *interval, None, "power") for i, interval in enumerate(intervals)
    ]
    result = run(
        "ticket_turnaround",
        cases=[*tickets, (9, None, nine_am, nine_am)],
        accounts=[(10, 3)] * 2,
    )
    assert_rows(result, [("power", 3, 4, 13.0, 1, 1), (None, None, 1, 0.0, 0, 0)])


def test_players_with_issues(run):
    players = [
        (1, "hw", "A", "LinuxMediaPlayer", 5),
        (2, None, "A", "MediaPlayer", None),
    ]
    excluded = [
        ("a", "MediaPlayer"),
        (None, "MediaPlayer"),
        ("A", "MediaPlayer "),
        ("A", None),
    ]
    devices = players + [
        (i, "hw", *fields) for i, fields in enumerate(excluded, start=3)
    ]
    feed = down("A", None, None) + down(None, 1)
    assert_rows(run("players_with_issues", devices=devices, issue_daily=feed), players)


def test_suggest_ticket_tags(run):
    tags = [("t-12 ", 10), ("T-12", 10), ("T-13", 10), ("T-99", 11)]
    expected = [
        (1, "t-1", 10, 2, "T-12"),
        (1, "T-1😀3", 10, 1, "T-13"),
        (1, "T–12", 10, 1, "T-12"),
        (1, "T-21", 10, 0, None),
        (1, "T-99", 10, 0, None),
    ]
    ticket_tags = [tag for _, tag, *_ in expected] * 2 + [" t-12", " ", None]
    result = run(
        "suggest_ticket_tags",
        closed_case_export=[(tag, day(1), i) for tag in ticket_tags for i in (1, 2, 3)],
        cases=[ticket(1, 10, 1, 2), ticket(2, None, 1, 2)],
        assets_history=[
            row for tag, site in tags for row in listed(1, 1, tag=tag, site=site)
        ],
    )
    assert_rows(result, expected)
