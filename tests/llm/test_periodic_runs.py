"""Test online periodic run detection against a brute-force search over all starts and periods."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from screenledger.llm import plans, square_catching
from screenledger.llm.periodic_runs import find_periodic_runs, most_repeated_run
from screenledger.llm.square_catching import Run, PeriodicRunDetector
from tests.llm.brute_force import collapsed, every_run, split_words
from tests.llm.support import documents, make_edge_case_rows, read_sample_rows
from tests.support import assert_rows, physical_plan, sample_dir


def detect_sorted_runs(words, min_words=6, min_repeats=4):
    detector = PeriodicRunDetector(min_words, min_repeats)
    runs = detector.extend(words) + detector.finish()
    return sorted(runs, key=lambda run: (run.start, run.period))


def generate_nested_repeats(rng, depth):
    if not depth:
        return [rng.randrange(3) for _ in range(rng.randint(1, 4))]
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[
        : rng.randint(len(unit), 6 * len(unit))
    ] + generate_nested_repeats(rng, 0)


@pytest.mark.parametrize("limits", [(6, 4), (2, 2)])
def test_all_short_binary_sequences_match_brute_force(limits):
    for words in itertools.product([0, 1], repeat=13):
        assert detect_sorted_runs(words, *limits) == every_run(words, *limits)


@pytest.mark.parametrize("limits", [(6, 4), (1, 2), (5, 3), (40, 2), (3, 7)])
def test_nested_and_overlapping_runs_match_brute_force(limits):
    rng = random.Random(1)
    for _ in range(150):
        words = generate_nested_repeats(rng, 1) + generate_nested_repeats(rng, 3)[:600]
        assert detect_sorted_runs(words, *limits) == every_run(words, *limits)


def test_detects_shortest_run_of_each_period_at_every_offset():
    for period, start in itertools.product(range(2, 45), range(66)):
        words = [*range(1000, 1000 + start), *list(range(period)) * 4]
        assert detect_sorted_runs(words) == [(start, 4 * period, period)]
        assert detect_sorted_runs(words[:-1]) == []


def test_emits_run_at_first_mismatching_word():
    detector = PeriodicRunDetector(6, 4)
    emitted = [detector.extend([word]) for word in [9, *[1, 2] * 5, 3, *[4] * 6]]
    assert {pos: runs for pos, runs in enumerate(emitted) if runs} == {
        11: [Run(1, 10, 2)]
    }
    assert detector.finish() == [Run(12, 6, 1)]
    assert detector.extend([4] * 5) + detector.finish() == []


def test_detects_long_runs_and_long_periods():
    assert detect_sorted_runs([0] * 70_000 + [1] + [0] * 70_000) == [
        (0, 70_000, 1),
        (70_001, 70_000, 1),
    ]
    assert detect_sorted_runs([7, *list(range(50_001)) * 4]) == [(1, 200_004, 50_001)]


@pytest.mark.parametrize("limits", [(6, 4), (2, 2)])
def test_separated_runs_of_unequal_length_match_brute_force(limits):
    rng = random.Random(2)
    for _ in range(150):
        unit = generate_nested_repeats(rng, rng.randrange(2))
        segments = [
            [*(unit * 70)[rng.randrange(3) : rng.randint(30, 70)], 9] for _ in range(2)
        ]
        words = [
            word for segment in rng.choices(segments, [5, 1], k=9) for word in segment
        ]
        assert detect_sorted_runs(words, *limits) == every_run(words, *limits)


@pytest.mark.parametrize("unit", [[0], [0, 0, 1], [0] * 20 + [1]])
def test_resumed_run_avoids_redundant_comparisons(monkeypatch, unit):
    original_func = square_catching._agreeing
    comparison_counts = []

    def record_comparisons(text, period, limit, settled=0):
        match_length = original_func(text, period, limit, settled)
        comparison_counts.append(match_length - settled)
        return match_length

    monkeypatch.setattr(square_catching, "_agreeing", record_comparisons)
    segment = unit * (21_000 // len(unit))
    assert (21_001, 21_000, len(unit)) in detect_sorted_runs([*segment, 2, *segment])
    assert sum(comparison_counts) < 30 * len(segment)


def test_collapses_nested_runs_and_breaks_ties_by_earliest_run(spark):
    nested_repeats = "ha ha ha ha ha ha ho\n" * 4
    rows = [(1, f"so\t{nested_repeats}end"), (2, "a b " * 4 + "c d " * 4), (3, "")]
    runs_df = find_periodic_runs(documents(spark, rows))
    assert_rows(
        runs_df.select(
            "doc_id", F.size("runs"), most_repeated_run(F.col("runs")), "collapsed"
        ),
        [
            (1, 5, (1, 6, 1), "so ha ho end"),
            (2, 2, (0, 8, 2), "a b c d"),
            (3, 0, None, ""),
        ],
    )
    assert "Exchange" not in physical_plan(runs_df)


def described(doc_id, text):
    words = split_words(text)
    runs = every_run(words)
    remaining_words = collapsed(words, runs)
    return (
        doc_id,
        len(words),
        len(words) - len(remaining_words),
        runs,
        " ".join(remaining_words),
    )


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, "a\xa0a " * 6), (2, "x " * 5)]
    assert_rows(
        find_periodic_runs(documents(spark, rows)), [described(*row) for row in rows]
    )


def test_sample_matches_brute_force(spark):
    expected = [
        described(row["doc_id"], row["text"]) for row in read_sample_rows("documents")
    ]
    assert any(runs for *_, runs, _ in expected)
    assert_rows(plans.periodic_runs(spark, sample_dir("sf0.01")), expected)


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert_rows(find_periodic_runs(documents(spark, [])), [])
    with pytest.raises(ValueError, match="at least twice"):
        find_periodic_runs(documents(spark, []), min_repeats=1)
