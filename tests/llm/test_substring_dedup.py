"""Test the count-min sketch for false negatives and substring deduplication against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from screenledger.llm import plans, plans_sql
from screenledger.llm.count_min import CountMinSketch
from screenledger.llm.substring_dedup import remove_repeated_windows
from tests.llm.brute_force import without_repeated_windows
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    map_in_parallel,
    fetch_sql_rows,
)
from tests.support import assert_rows, assert_same_rows, rows_of, sample_dir


def test_merged_sketches_have_no_false_negatives_and_few_false_positives(spark):
    rng = np.random.default_rng(1)
    items = rng.integers(0, 1 << 64, 40_000, np.uint64)
    partitions = np.split(
        rng.permutation([*items, *items[:2000], *[items[0]] * 18_000]), 6
    )
    sketch = CountMinSketch(16 * len(items), shard_counters=50_000)
    partial_sketches = pa.Table.from_batches(
        [sketch.sketch(*partition) for partition in enumerate(partitions)]
    )
    merged = sketch.merge(spark.createDataFrame(partial_sketches)).toArrow()
    for partition_id, hashes in enumerate(partitions):
        is_candidate = sketch.may_repeat(
            hashes, merged.filter(merged["part"].to_numpy() == partition_id)
        )
        is_repeated = np.isin(hashes, items[:2000])
        assert is_candidate[is_repeated].all()
        assert 0 < is_candidate[~is_repeated].mean() < 0.01


def test_returns_removed_spans_and_remaining_words(spark):
    rows = [
        (2, "x a\tb  c y b c d\nz"),
        (1, "a b c d"),
        (3, "p q p q p q p"),
        (4, "a b"),
        (5, "c"),
    ]
    assert_rows(
        remove_repeated_windows(documents(spark, rows).coalesce(1), window=3),
        [
            (1, 4, 0, [], "a b c d"),
            (2, 9, 6, [(1, 3), (5, 3)], "x y z"),
            (3, 7, 5, [(2, 5)], "p q"),
            (4, 2, 0, [], "a b"),
            (5, 1, 0, [], "c"),
        ],
    )


def test_matches_brute_force_across_configurations(spark):
    rng = random.Random(1)
    shared_text = generate_prose("shared", 30)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 150)]
    texts = [" ".join(rng.choices("abc", k=rng.randrange(150))) for _ in ids]
    rows = [
        (doc_id, f"{text} {shared_text * (doc_id % 3 == 0)}")
        for doc_id, text in zip(ids, texts)
    ]
    configs = [
        {"window": 8},
        {"window": 1},
        {"window": 8, "counters_per_window": 0, "depth": 1},
        {"window": 8, "counters_per_window": 1, "depth": 4, "part_bytes": 500},
        {"window": 20, "crowd_limit": 2},
    ]

    def run_dedup(options):
        return rows_of(
            remove_repeated_windows(documents(spark, rows), **options).drop("spans")
        )

    for options, actual in zip(configs, map_in_parallel(run_dedup, configs)):
        assert_same_rows(actual, without_repeated_windows(rows, options["window"]))


def test_hash_collisions_are_resolved_by_comparing_words(spark, monkeypatch):
    monkeypatch.setattr("screenledger.llm.substring_dedup._MULTIPLIER", 1)
    rows = [(1, "a b c"), (2, "c b a"), (3, "b a c"), (4, "c b a")]
    deduplicated_df = remove_repeated_windows(documents(spark, rows), window=3)
    assert_rows(
        deduplicated_df.select("doc_id", "n_removed"), [(1, 0), (2, 0), (3, 0), (4, 3)]
    )


def test_edge_cases_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "x " * 100_000),
        (2**63 - 1, generate_prose("no id")),
        (3, generate_prose("long", 500)),
    ]
    deduplicated_df = remove_repeated_windows(documents(spark, rows))
    assert_rows(deduplicated_df.drop("spans"), without_repeated_windows(rows))


def test_sample_matches_sql_reference(spark):
    data_dir = sample_dir("sf0.01")
    expected = fetch_sql_rows(data_dir, "documents", plans_sql.REPEATED_WINDOWS)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_rows(plans.repeated_windows(spark, data_dir), expected)


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert_rows(remove_repeated_windows(documents(spark, [])), [])
    with pytest.raises(ValueError, match="at least one word"):
        remove_repeated_windows(documents(spark, []), window=0)
