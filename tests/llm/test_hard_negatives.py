"""Test hard negative mining against a brute-force reference that scores and sorts all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from screenledger.llm import plans
from screenledger.llm.hard_negatives import mine_hard_negatives
from tests.llm.brute_force import mine_hard_negative_triples
from tests.llm.support import read_sample_rows, map_in_parallel, with_clashing_columns
from tests.support import assert_rows, assert_same_rows, frame, rows_of, sample_dir


def embeddings(spark, rows):
    df = frame(spark, "vec_id long, embedding array<double>, label int", rows)
    extra_columns = {
        name: F.lit("own") for name in ("vector", "row_no", "is_anchor", "positives")
    }
    return with_clashing_columns(df).withColumns(extra_columns)


def test_score_range_includes_both_bounds_and_ties_with_lower_ids(spark):
    scores = {1: 100, 2: 101, 4: 100, 5: 80, 6: 79}
    rows = [
        (0, [1 / 256], 0),
        (3, [100 / 256], 0),
        (7, [-5 / 256], 0),
        (8, [-5 / 256], 1),
    ]
    rows += [(vec_id, [score / 256], 1) for vec_id, score in scores.items()]
    assert_rows(
        mine_hard_negatives(embeddings(spark, rows), F.col("vec_id") == 0),
        [(0, 3, 1, 1, 100, 100), (0, 3, 2, 4, 100, 100), (0, 3, 3, 5, 100, 80)],
    )


def test_ties_and_skewed_vectors_match_brute_force_across_block_sizes(spark):
    rng = random.Random(1)

    def make_vector(vec_id):
        return (
            [rng.randint(-2, 3) / 256 for _ in range(3)]
            if vec_id % 3
            else [2 / 256] * 3
        )

    rows = [
        (n, make_vector(n), rng.choice([0, 0, 0, 1, 2, n // 4]))
        for n in range(-100, 140)
    ]
    configs = [{}, {}, {"positives": 2, "negatives": 30, "min_percent": 10}]

    def run_case(case):
        config, block_values = case
        df = embeddings(spark, rows)
        is_anchor = F.col("vec_id") % 4 == 0
        return rows_of(
            mine_hard_negatives(df, is_anchor, block_values=block_values, **config)
        )

    for config, actual in zip(
        configs, map_in_parallel(run_case, zip(configs, [1 << 21, 1500, 3000]))
    ):
        assert_same_rows(
            actual, mine_hard_negative_triples(rows, lambda n: n % 4 == 0, **config)
        )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [-math.inf]]
    rows = [(n, vector, n % 2) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (None, [1.0, 1.0], 1),
        (10, [1.0, 1.0], None),
        (11, [], 0),
        (12, [0.0] * 5000, 1),
    ]
    rows += (
        [(13, [1.0, 1.0], 0)] * 2 + [(14, [1.9], 1)] * 2 + [(13, [0.9, 0.9, 7.0], 1)]
    )
    expected = mine_hard_negative_triples(rows, lambda _: True)
    assert expected.count((13, 13, 1, 14, 131072, 124416)) == 2
    overflow_rows = [(15, [1e30, 0.0], 0), (16, [1e308, 1e308], 1)]
    assert_rows(
        mine_hard_negatives(embeddings(spark, rows + overflow_rows), F.lit(True)),
        expected,
    )


def test_scores_stay_exact_beyond_double_precision(spark):
    rows = [(n, [2.0**22, n / 256], n % 2) for n in range(1, 9)]
    expected = mine_hard_negative_triples(rows, lambda n: n == 1)
    assert (1, 7, 1, 6, 2**60 + 7, 2**60 + 6) in expected
    assert_rows(
        mine_hard_negatives(embeddings(spark, rows), F.col("vec_id") == 1), expected
    )


def test_sample_matches_brute_force(spark):
    rows = [tuple(row.values()) for row in read_sample_rows("embeddings", "sf0.1")]
    expected = mine_hard_negative_triples(rows, lambda vec_id: vec_id % 100 == 0)
    assert expected
    assert_rows(plans.hard_negatives(spark, sample_dir("sf0.1")), expected)


def test_handles_empty_input_or_no_anchors_and_rejects_invalid_quota(spark):
    assert_rows(mine_hard_negatives(embeddings(spark, []), F.lit(True)), [])
    assert_rows(
        mine_hard_negatives(embeddings(spark, [(1, [1.0], 0)]), F.lit(False)), []
    )
    with pytest.raises(ValueError, match="quotas"):
        mine_hard_negatives(embeddings(spark, []), F.lit(True), negatives=0)
