"""Test SimHash fingerprints and the pigeonring search against a brute-force reference."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from screenledger.llm import plans
from screenledger.llm.pigeonring import (
    ALL_BITS,
    hamming_components,
    segment_masks,
    find_viable_chains,
)
from screenledger.llm.simhash import find_near_duplicates
from screenledger.operators.graphs import connected_components
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import assert_rows, frame, sample_dir


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64(b" ".join(words[n : n + 3]), seed=42).intdigest() for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def find_connected_components(values, max_distance):
    """Map each distinct unsigned value to its connected component by pairwise Hamming distance."""
    components = {value: {value} for value in values}
    for left, right in itertools.combinations(list(components), 2):
        if (left ^ right).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components([value for _, value in fingerprints], 2)
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other in rows_with_id
                    if other in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_sample_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.001")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force(rows)
    ]
    assert_rows(plans.simhash_near_dedup(spark, sample_dir("sf0.001")), expected)


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    original = generate_prose("original", 3000)
    rows = [
        *make_edge_case_rows(),
        (1, "Two WORDS"),
        (2, "two\n\twords"),
        (3, "É"),
        (4, "é"),
    ]
    rows += [(100 + n, f"{original} {generate_prose(n, n % 4)}") for n in range(12)]
    components_df = find_near_duplicates(documents(spark, rows))
    expected = [
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in brute_force(rows)
    ]
    assert (
        len({value for _, value, component_id in expected if component_id == 100}) > 1
    )
    assert_rows(components_df.select("doc_id", "fingerprint", "component_id"), expected)
    assert_rows(components_df.filter("represents != (doc_id <=> component_id)"), [])


@pytest.mark.parametrize(
    ("distance", "limits"),
    [(0, {}), (2, {"bucket_limit": 40, "links_per_task": 300}), (5, {})],
    ids=["equal only", "crowded buckets", "wide"],
)
def test_components_match_brute_force_for_dense_clusters_and_chains(
    spark, distance, limits
):
    rng = random.Random(distance)

    def flip_random_bits(value, bits, num_flips):
        return value ^ sum(1 << bit for bit in rng.sample(bits, num_flips))

    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 22)
    values = [
        flip_random_bits(centre, variable_bits, rng.randint(0, 6)) for _ in range(500)
    ]
    for _ in range(300):
        values.append(
            flip_random_bits(values[-1], range(64), rng.randint(1, distance + 1))
        )
    components_df = hamming_components(
        frame(spark, "fingerprint long", [(signed(value),) for value in set(values)]),
        distance,
        **limits,
    )
    expected_components = find_connected_components(values, distance)
    component_ids = {
        signed(value): min(map(signed, members))
        for value, members in expected_components.items()
    }
    assert_rows(
        components_df, [pair for pair in component_ids.items() if pair[0] != pair[1]]
    )


def test_small_edge_set_uses_default_parallelism_and_merges_across_partitions(
    spark, monkeypatch
):
    partition_counts = []

    def connected_components_spy(edges_df):
        partition_counts.append(edges_df.rdd.getNumPartitions())
        return connected_components(edges_df)

    monkeypatch.setattr(
        "screenledger.llm.pigeonring.connected_components", connected_components_spy
    )
    chain = [(1 << bits) - 1 for bits in range(20)]
    components_df = hamming_components(
        frame(spark, "fingerprint long", [(value,) for value in chain]), 1
    )
    assert_rows(components_df, [(value, 0) for value in chain[1:]])
    assert partition_counts == [spark.sparkContext.defaultParallelism]


def test_chain_filter_keeps_close_pairs_and_prunes_single_segment_matches():
    masks = segment_masks(ALL_BITS, 2)
    close_diffs = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(a + 1)], np.uint64
    )
    viable_indices = [
        find_viable_chains(close_diffs, np.roll(masks, -start), 2) for start in range(3)
    ]
    assert set(np.concatenate(viable_indices)) == set(range(len(close_diffs)))
    candidates = (
        np.random.default_rng(1).integers(0, 1 << 64, 10_000, np.uint64) & ~masks[0]
    )
    assert len(find_viable_chains(candidates, masks, 2)) < 5


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicates(documents(spark, [])), [])
