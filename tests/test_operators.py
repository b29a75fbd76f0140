"""Test the generic operators against brute-force reference implementations."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from screenledger.functions import dates
from screenledger.operators import day_masks, graphs
from screenledger.operators.calendars import daily_balance
from screenledger.operators.joins import lookup, salted_join
from screenledger.operators.near_matches import one_edit_pairs
from screenledger.operators.neighbours import with_adjacent_dates
from screenledger.operators.ranking import (
    describe_durations,
    top_n_per_group,
    with_global_row_number,
)
from screenledger.operators.spans import consecutive_days, merge_spans
from screenledger.operators.tallies import pack_daily_counts, unpack_daily_counts
from tests.support import assert_rows, at, frame, october, rows_of, settings

DAILY_SCHEMA = "key int, date date, value int"


@pytest.fixture(scope="module")
def daily_rows():
    """Return rows with duplicates and nulls, spanning several bitmask blocks around the epoch."""
    rng = random.Random(5)
    days = [dt.date(1969, 11, 1) + dt.timedelta(days=n) for n in range(130)]
    return [
        (
            rng.choice([1, 2, None]),
            rng.choice([*days, None]),
            rng.choice([1, 2, 3, None]),
        )
        for _ in range(700)
    ]


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


def test_pack_unpack_round_trip_returns_distinct_rows(spark, daily_rows):
    masks = day_masks.pack_days(
        frame(spark, DAILY_SCHEMA, daily_rows), ["key", "value"]
    )
    assert_rows(
        day_masks.unpack_days(masks).select("key", "date", "value"), set(daily_rows)
    )


def test_split_by_month_preserves_all_days_across_years(spark):
    days = spark.range(-400, 3000).selectExpr("date_from_unix_date(int(id)) AS date")
    months = day_masks.unpack_days(
        day_masks.split_by_month(day_masks.pack_days(days, []))
    )
    assert_rows(months, [(day.replace(day=1), day) for (day,) in rows_of(days)])


def test_aggregate_per_day_matches_row_level_aggregation(spark, daily_rows):
    df = frame(spark, DAILY_SCHEMA, daily_rows)
    masks = day_masks.pack_days(df, ["key", "value"])
    expected = rows_of(df.distinct().groupBy("date", "key").sum("value"))
    assert_rows(day_masks.aggregate_per_day(masks, ["key"], "value", F.sum), expected)


def test_keep_greatest_per_day_matches_group_by_max(spark, daily_rows):
    df = frame(spark, DAILY_SCHEMA, daily_rows)
    masks = day_masks.pack_days(df, ["key", "value"])
    result = day_masks.unpack_days(
        day_masks.keep_greatest_per_day(masks, "key", ["value"])
    )
    expected = rows_of(df.groupBy("key", "date").max("value"))
    assert_rows(result.select("key", "date", "value"), expected)


def test_previous_day_mask_carries_only_between_adjacent_blocks(spark):
    epoch = dt.date(1970, 1, 1)
    size = day_masks.BLOCK_DAYS
    days = [
        epoch + dt.timedelta(days=n) for n in (size - 1, size, 2 * size - 1, 3 * size)
    ]
    masks = day_masks.pack_days(
        frame(spark, DAILY_SCHEMA, [(1, day) for day in days]), ["key"]
    )
    flagged = masks.withColumn("follows", day_masks.previous_day_mask("days", "key"))
    assert_rows(
        day_masks.unpack_days(flagged, "follows"), [(1, d, d == days[1]) for d in days]
    )


def test_consecutive_days_span_multiple_blocks(spark):
    days = [*range(-100, 100), 101, *range(103, 113), 113, 113]
    runs = consecutive_days(
        frame(spark, DAILY_SCHEMA, [(1, october(day)) for day in days]), ["key"]
    )
    expected = [(-100, 99), (101, 101), (103, 113)]
    assert_rows(runs, [(1, october(first), october(last)) for first, last in expected])


def test_merges_nested_and_adjacent_spans(spark):
    spans = [
        (1, october(a), october(b))
        for a, b in [(1, 9), (1, 2), (3, 4), (10, 10), (12, 13)]
    ]
    merged = merge_spans(
        frame(spark, "key int, start_date date, end_date date", spans), ["key"]
    )
    assert_rows(merged, [(1, october(1), october(10)), (1, october(12), october(13))])


def test_unpacked_daily_counts_include_adjacency_flags(spark, daily_rows):
    dated_rows = [row for row in daily_rows if row[1]]
    expected = []
    for key in (1, 2, None):
        key_rows = sorted(
            {row for row in dated_rows if row[0] == key},
            key=lambda row: nulls_last_key(*row),
        )
        for prev_row, current_row, next_row in zip(
            [None, *key_rows], key_rows, [*key_rows[1:], None]
        ):
            _, day, value = current_row
            continues_prev = bool(prev_row) and (day - prev_row[1]).days == 1
            continues_next = bool(next_row) and (next_row[1] - day).days <= 1
            seen_prev_day = (key, day - dates.ONE_DAY, value) in key_rows
            adjacency_flags = (
                continues_prev,
                continues_next,
                seen_prev_day,
                next_row is None,
            )
            expected.append(
                (key, value, day, dated_rows.count(current_row), *adjacency_flags)
            )
    result = unpack_daily_counts(
        pack_daily_counts(frame(spark, DAILY_SCHEMA, daily_rows), "key", "value")
    )
    assert_rows(result.filter("date IS NOT NULL"), expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_adjacent_dates_match_window_lag_and_lead(spark, daily_rows, partitions):
    skewed_rows = daily_rows + daily_rows[:10] * 30 + [(1, None, 1)] * 9
    df = frame(spark, DAILY_SCHEMA, skewed_rows).repartition(partitions)
    window = Window.partitionBy("key").orderBy(
        F.asc_nulls_last("date"), F.asc_nulls_last("value")
    )
    expected = df.select("*", F.lag("date").over(window), F.lead("date").over(window))
    assert_rows(with_adjacent_dates(df, "key", ["value"]), rows_of(expected))


def test_daily_balance_fills_date_gaps_and_includes_prior_movements(spark):
    rows = [
        ("a", 1, 5, 0),
        ("a", 4, 1, 2),
        ("a", 9, 0, 1),
        (None, 4, 1, 0),
        ("late", 9, 1, 0),
    ]
    movements = frame(
        spark,
        "key string, date date, opened int, closed int",
        [(key, october(day), *amounts) for key, day, *amounts in rows],
    )
    result = daily_balance(movements, ["key"], F.lit(october(3)), F.lit(october(5)))
    balances = defaultdict(list)
    for row in result.orderBy("date").collect():
        balances[row.key].append((row.opened, row.closed, row.balance))
    assert balances == {
        "a": [(0, 0, 5), (1, 2, 4), (0, 0, 4)],
        None: [(0, 0, 0), (1, 0, 1), (0, 0, 1)],
        "late": [(0, 0, 0)] * 3,
    }


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(spark, how):
    facts = frame(spark, "key int, fact int", [(0, 1), (0, 1), (None, 2), (7, 3)])
    dimension = frame(spark, "key int, detail int", [(0, 10), (0, 11), (None, 12)])
    assert_rows(
        lookup(facts, dimension, "key", how), rows_of(facts.join(dimension, "key", how))
    )


def test_salted_join_matches_plain_join(spark):
    left = frame(spark, "key int, a int", [(n % 3 or None, n % 50) for n in range(200)])
    right = frame(spark, "key int, b int", [(n % 2 or None, n % 8) for n in range(20)])
    assert_rows(salted_join(left, right, ["key"]), rows_of(left.join(right, "key")))


def test_top_n_per_group_includes_full_group_total(spark):
    df = spark.range(5000).selectExpr("if(id < 2, NULL, id % 2) AS key", "id")
    result = top_n_per_group(df, ["key"], [F.desc("id")], 3, F.lit(2))
    expected = [
        (key, 4998 + key - 2 * n, n + 1, 4998) for key in (0, 1) for n in range(3)
    ]
    assert_rows(result, [*expected, (None, 1, 1, 4), (None, 0, 2, 4)])


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr("id * 7 % 3000 AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = with_global_row_number(df, [F.desc("value")], "position")
    assert_rows(numbered, [(value, 3000 - value) for value in range(3000)])


def test_percentiles_are_not_interpolated(spark):
    df = frame(spark, "key int, days int", [(None, days) for days in range(1, 11)])
    stats = describe_durations(
        df, ["key"], F.col("days"), {"p50": 50, "p90": 90, "p91": 91}
    )
    assert_rows(stats, [(None, 10, 5.5, 10, 5, 9, 10)])


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    texts = [
        "".join(chars)
        for size in range(1, 5)
        for chars in itertools.product("aé😀", repeat=size)
    ]
    texts += ["n" * 900 + "x", "n" * 900 + "y", "n" * 900, "x" + "n" * 899 + "y"]
    names = frame(
        spark, "site int, name string", [(1, text) for text in texts] + [(2, "a")]
    )
    tags = frame(
        spark, "site int, tag string", [(1, text) for text in texts] + [(3, "b")]
    )
    expected = [(1, a, b) for a in texts for b in texts if is_one_edit(a, b)]
    assert_rows(one_edit_pairs(names, tags, ["site"]), expected)


def test_one_edit_is_found_at_any_position_in_long_string(spark):
    tag = "".join(random.Random(3).choices("abcé", k=1024))
    variants = {
        tag[:i] + inserted + tag[i + num_deleted :]
        for i in (0, 255, 256, 257, 512, 1023, 1024)
        for inserted, num_deleted in [("#", 0), ("#", 1), ("", 1)]
    } - {tag}
    names = frame(
        spark, "name string", [(name,) for name in (*variants, tag, f"#{tag}#")]
    )
    pairs = one_edit_pairs(names, frame(spark, "tag string", [(tag,)]))
    assert_rows(pairs, [(name, tag) for name in variants])


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    chain = random.Random(1).sample(range(100, 250), 150)
    edges = [*itertools.pairwise(chain), *((999, leaf) for leaf in range(300, 400))]
    edges += [(1, 2), (2, 3), (3, 1), (1, 2), (7, 7)]
    expected = [(node, 100) for node in range(101, 250)] + [(2, 1), (3, 1)]
    expected += [(node, 300) for node in (*range(301, 400), 999)]
    assert_rows(
        graphs.connected_components(frame(spark, "source int, target int", edges)),
        expected,
    )


def test_subtree_sums_with_deep_chains_and_cycles(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 200)
    parents = dict(itertools.pairwise([*nodes[:70], None]))
    parents |= dict(itertools.pairwise([*nodes[70:107], nodes[70]]))
    parents |= {nodes[107]: nodes[107]} | {
        node: rng.choice(nodes) for node in nodes[108:]
    }
    rows = [(node, parent, node % 7) for node, parent in parents.items()]
    forest = graphs.break_cycles(
        frame(spark, "node int, parent int, weight bigint", rows)
    )

    def get_ancestors(node):
        ancestors = []
        while (node := parents[node]) is not None and node not in ancestors:
            ancestors.append(node)
        return ancestors

    parents |= {
        node: None for node in nodes if min(get_ancestors(node), default=None) == node
    }
    paths = {node: [node, *get_ancestors(node)] for node in nodes}
    expected = [
        (
            node,
            path[-1],
            len(path) - 1,
            sum(other % 7 for other in nodes if node in paths[other]),
        )
        for node, path in paths.items()
    ]
    assert_rows(graphs.aggregate_subtrees(forest, ["weight"]), expected)


def test_hour_boundaries_ignore_daylight_saving(spark):
    dst_end = dt.date(2020, 11, 1)
    pairs = [
        (at(dst_end, 0, 59), at(dst_end, 3, 1)),
        (at(dst_end, 9, 1), at(dst_end, 9, 59)),
        (at(dst_end, 23), at(october(31), 0)),
    ]
    hours = dates.hour_boundaries_between("a", "b")
    with settings(spark, {"spark.sql.session.timeZone": "America/Chicago"}):
        df = frame(spark, "a timestamp_ntz, b timestamp_ntz", pairs)
        assert rows_of(df.select(hours, dates.hours_to_days(hours))) == [
            (3, 0),
            (0, 0),
            (-47, -1),
        ]


def test_shift_dates_does_not_overflow_max_date():
    assert dates.shift_dates([dt.date.max, None], 0, 1) == {dt.date.max, None}
