"""Test repeated-passage removal against brute force and its radix sort against `sorted`."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from screenledger.llm import plans, suffix_dedup
from screenledger.llm.suffix_dedup import remove_repeated_passages
from screenledger.llm.suffix_sort import (
    find_anchored_runs,
    sort_suffixes,
    expand_group_indices,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import assert_rows, assert_same_rows, sample_dir, settings

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"abababababa"])
).map(b"".join)


def brute_force(rows, threshold):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - threshold + 1):
            window = data[start : start + threshold]
            if window in seen:
                removal_mask[start : start + threshold] = b"\x01" * threshold
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def found(spark, rows, **options):
    result = remove_repeated_passages(documents(spark, rows), **options).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result
    ]


def test_sample_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force(rows, 100)
    ]
    assert_rows(plans.repeated_passages(spark, sample_dir("sf0.01")), expected)


def test_returns_removed_spans_and_remaining_bytes(spark):
    rows = [
        (2, "..abcd-bcde"),
        (1, "abcde"),
        (3, "ab"),
        (4, "cd"),
        (5, "xxxxxx"),
        (6, "abcdbcde"),
    ]
    expected = [
        (1, 5, [], b"abcde"),
        (2, 11, [(2, 6), (7, 11)], b"..-"),
        (3, 2, [], b"ab"),
        (4, 2, [], b"cd"),
        (5, 6, [(1, 6)], b"x"),
        (6, 8, [(0, 8)], b""),
    ]
    assert_same_rows(found(spark, rows, threshold=4), expected)


def test_edge_cases_and_passages_near_threshold_match_brute_force(spark):
    passage = generate_prose("shared")
    rows = [
        *make_edge_case_rows(),
        (1, passage),
        (2, f"<{passage[:99]}>"),
        (3, f"[{passage[7:107]}]"),
    ]
    rows += [(4, "z" * 30_000), (999, generate_prose("long", 60_000)[100_000:200_000])]
    assert_same_rows(found(spark, rows), list(brute_force(rows, 100)))


@pytest.mark.parametrize(
    ("threshold", "crowd_limit"), [(1, 1000), (13, 5), (40, 100_000)]
)
def test_result_is_independent_of_block_size_batch_size_and_anchor_skew(
    spark, threshold, crowd_limit
):
    rng = random.Random(threshold)
    fragments = [generate_prose(n, rng.randint(1, 8)) for n in range(30)] + [
        "é",
        "ab" * 30,
    ]
    ids = rng.sample(range(-100, 1000), 200)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for doc_id in ids
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        result = found(
            spark, rows, threshold=threshold, block_bytes=900, crowd_limit=crowd_limit
        )
    assert_same_rows(result, list(brute_force(rows, threshold)))


def test_passage_repeated_in_every_block_does_not_cause_skew(spark, monkeypatch):
    sort_across_blocks = suffix_dedup._sort_across_blocks
    max_group_sizes = []

    def sort_across_blocks_spy(runs_df, threshold):
        max_group_sizes.append(
            runs_df.groupBy("anchor").count().agg({"count": "max"}).first()[0]
        )
        return sort_across_blocks(runs_df, threshold)

    monkeypatch.setattr(suffix_dedup, "_sort_across_blocks", sort_across_blocks_spy)
    rows = [
        (
            n,
            f"{generate_prose(n, 5)} {generate_prose('shared', 25)} {generate_prose(-n, 5)}",
        )
        for n in range(900)
    ]
    result = found(spark, rows, block_bytes=1, crowd_limit=30)
    assert_same_rows(result, list(brute_force(rows, 100)))
    assert len(max_group_sizes) == 2 and max(max_group_sizes) <= 60


def test_splits_large_batch_of_runs_into_single_windows():
    texts = [b"%05d" % n for n in range(10_000)]
    run = {"anchor": 0, "start": 0, "windows": 2, "lead": 1}
    runs = pa.RecordBatch.from_pylist([run | {"text": text} for text in texts])
    single_windows = pa.concat_batches(
        suffix_dedup._split_into_single_windows(4, [runs])
    )
    assert single_windows["text"].to_pylist() == [
        text[n : n + 4] for text in texts for n in (0, 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert found(spark, []) == []


@given(REPETITIVE_BYTES, st.integers(1, 20))
def test_radix_sort_is_stable_and_groups_equal_windows(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    positions = np.arange(len(windows))
    order, is_group_start = sort_suffixes(
        data, positions, np.zeros_like(positions), depth
    )
    assert order.tolist() == sorted(positions, key=windows.__getitem__)
    assert is_group_start.tolist() == [
        a != b for a, b in itertools.pairwise([None, *sorted(windows)])
    ]


@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=4), st.integers(1, 20))
def test_runs_cover_each_window_once_and_equal_windows_share_their_anchor(texts, width):
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    runs = find_anchored_runs(data, lengths, width)
    run_indices, offsets = expand_group_indices(runs["windows"])
    starts = (runs["start"][run_indices] + offsets).tolist()
    bounds = itertools.pairwise([0, *np.cumsum(lengths)])
    assert starts == [
        start
        for doc_start, doc_end in bounds
        for start in range(doc_start, doc_end - width + 1)
    ]
    windows = [data[start : start + width] for start in starts]
    anchored_windows = zip(
        windows, runs["anchor"][run_indices], runs["lead"][run_indices] - offsets
    )
    assert len(set(anchored_windows)) == len(set(windows))
