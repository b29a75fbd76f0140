"""Property-based tests of ledger invariants for feeds without duplicates or device type changes."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from screenledger.reports import ledger
from tests.support import assert_rows, frame, october

LAST_DAY = 20
TODAY = october(LAST_DAY)
TYPES = ("LMP", "AMP")

device_days = st.sets(
    st.tuples(st.integers(0, 5), st.integers(9, LAST_DAY)), min_size=8
)
property_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def make_feed(spark, pairs):
    rows = [(october(day), f"T{n}", n, n % 3, TYPES[n % 2]) for n, day in pairs]
    return frame(spark, "issue_daily", rows)


@property_settings
@given(device_days)
def test_ledger_matches_day_over_day_changes(spark, pairs):
    def get_down_devices(device_type, day):
        return {
            n
            for n, report_day in pairs
            if report_day == day and TYPES[n % 2] == device_type
        }

    first_day = min(day for _, day in pairs)
    expected = []
    for device_type in TYPES:
        for day in range(first_day - 1, LAST_DAY):
            start = get_down_devices(device_type, max(day, first_day))
            end = get_down_devices(device_type, day + 1)
            if start or end:
                counts = map(len, (start, end - start, start - end, end))
                expected.append((device_type, october(day), *counts))
    assert_rows(ledger.case_ledger(make_feed(spark, pairs), TODAY), expected)


@property_settings
@given(device_days)
def test_open_cases_equal_new_plus_previously_opened(spark, pairs):
    summary = ledger.daily_case_summary(make_feed(spark, pairs), TODAY).collect()
    assert sum(row.open_cases for row in summary) == len(pairs)
    assert all(
        row.open_cases == row.new_cases + row.previously_opened_cases for row in summary
    )


@property_settings
@given(device_days)
def test_ledger_by_rank_sums_to_overall_ledger(spark, pairs):
    def sum_measures(df):
        totals = Counter()
        for row in df.collect():
            for measure in (
                "starting_balance",
                "new_cases",
                "closed_cases",
                "net_cases",
            ):
                totals[row.device_type, row.date, measure] += row[measure]
        return totals

    feed = make_feed(spark, pairs)
    accounts = frame(spark, "accounts", [(0, 1), (1, 7)])
    by_rank = ledger.case_ledger_by_rank(feed, accounts, TODAY)
    assert sum_measures(by_rank) == sum_measures(ledger.case_ledger(feed, TODAY))
