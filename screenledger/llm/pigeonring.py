"""Hamming-distance clustering of 64-bit fingerprints using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most t bits,
there is a starting segment from which every chain of l consecutive segments differs in at most
l * t / m bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search",
2018). With m = t + 1 the chain's first segment must match exactly, which provides a shuffle key.
Longer chains then prune each bucket's candidate pairs before the full distance is computed.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.llm.batches import Batches
from screenledger.operators.graphs import connected_components
from screenledger.operators.joins import lookup
from screenledger.sources.workspace import ScratchTables

ALL_BITS = -1

# Fingerprints in a bucket match on all bits outside the ring and on the segment at `start`.
_BUCKET_KEY = ["ring", "start", "agreed"]
_MEMBER_SCHEMA = "ring long, start int, agreed long, free long, fingerprint long"
_EDGE_SCHEMA = "source long, target long"
_BUCKETS_PER_CHUNK = 1000


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    bucket_limit: int = 1024,
    links_per_task: int = 1_000_000,
) -> DataFrame:
    """Map each distinct `fingerprint` to `component`, the minimum of its connected component.

    The minimum fingerprints themselves are omitted. Neither limit drops edges: buckets larger than
    `bucket_limit` are split again, and `links_per_task` only sizes the path compression tasks that
    run before the distributed passes. There is at least one such task per core.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    with ScratchTables() as scratch:
        buckets = _build_bounded_buckets(
            fingerprints, max_distance, bucket_limit, scratch
        )
        edges = scratch.store(
            buckets.mapInArrow(partial(_build_bucket_edges, max_distance), _EDGE_SCHEMA)
        )
        num_cores = edges.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(math.ceil(edges.count() / links_per_task), num_cores)
        components = connected_components(
            edges.repartition(num_tasks).mapInArrow(_compress_paths, _EDGE_SCHEMA)
        )
    return components.withColumnRenamed("node", "fingerprint")


def segment_masks(ring: int, max_distance: int) -> np.ndarray:
    """Split the set bits of `ring` into nearly equal segments and return their bitmasks."""
    bits = np.array([1 << bit for bit in range(64) if ring >> bit & 1], np.uint64)
    segments = np.array_split(bits, max_distance + 1)
    return np.array([segment.sum() for segment in segments], np.uint64)


def find_viable_chains(
    differences: np.ndarray, chain: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indexes of the XOR `differences` that meet the distance bound on every proper
    prefix of `chain`, which lists a ring's segment masks in order from the starting segment.
    """
    viable = np.arange(len(differences))
    distances = np.zeros(len(differences), np.uint8)
    for length, mask in enumerate(chain[:-1], start=1):
        distances += np.bitwise_count(differences[viable] & mask)
        within_bound = distances <= length * max_distance // len(chain)
        viable = viable[within_bound]
        distances = distances[within_bound]
    return viable


def _build_bounded_buckets(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_limit: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Build buckets of two or more `members`, splitting oversized buckets recursively.

    Every pair within `max_distance` shares a bucket with a viable chain. Members of an oversized
    bucket differ only in its free bits, so the pigeonring principle applies again to a ring of
    those bits. Each level fixes more bits, until no bucket is oversized or too few bits remain.
    """
    levels = []
    pending = fingerprints.select(
        "fingerprint", F.lit(ALL_BITS).cast("long").alias("ring")
    )
    while True:
        assignments = pending.mapInArrow(
            partial(_assign_buckets, max_distance), _MEMBER_SCHEMA
        )
        oversized_buckets = scratch.store(
            assignments.filter(F.bit_count("free") > max_distance)
            .groupBy(_BUCKET_KEY)
            .agg(F.count("*").alias("crowd"))
            .filter(F.col("crowd") > bucket_limit)
        )
        if oversized_buckets.isEmpty():
            levels.append(assignments)
            break
        flagged = scratch.store(lookup(assignments, oversized_buckets, _BUCKET_KEY))
        levels.append(flagged.filter("crowd IS NULL").drop("crowd"))
        pending = flagged.filter("crowd IS NOT NULL").selectExpr(
            "fingerprint", "free AS ring"
        )
    return (
        reduce(DataFrame.unionByName, levels)
        .repartition(*_BUCKET_KEY)
        .groupBy(_BUCKET_KEY)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )


def _assign_buckets(max_distance: int, batches: Batches) -> Batches:
    """Assign each fingerprint to one bucket per segment of its ring."""
    for batch in batches:
        rings = batch["ring"].to_numpy()
        for ring in np.unique(rings).tolist():
            members = batch["fingerprint"].to_numpy()[rings == ring]
            for start, mask in enumerate(
                segment_masks(ring, max_distance).view(np.int64)
            ):
                free_bits = ring & ~mask
                yield pa.record_batch(
                    {
                        "ring": np.full_like(members, ring),
                        "start": np.full(len(members), start, np.int32),
                        "agreed": members & ~free_bits,
                        "free": np.full_like(members, free_bits),
                        "fingerprint": members,
                    }
                )


def _build_bucket_edges(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        rings = batch["ring"].to_numpy()
        starts = batch["start"].to_numpy()
        for ring, start in set(zip(rings.tolist(), starts.tolist())):
            chain = np.roll(segment_masks(ring, max_distance), -start)
            buckets = batch["members"].filter((rings == ring) & (starts == start))
            for offset in range(0, len(buckets), _BUCKETS_PER_CHUNK):
                yield _build_spanning_edges(
                    buckets.slice(offset, _BUCKETS_PER_CHUNK), chain, max_distance
                )


def _build_spanning_edges(
    buckets: pa.ListArray, chain: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matching pairs, with at most one edge per member."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(members))
    left = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_end[left]]
        differences = (members[left] ^ members[left + offset]).view(np.uint64)
        viable = find_viable_chains(differences, chain, max_distance)
        matches = left[viable[np.bitwise_count(differences[viable]) <= max_distance]]
        roots = _union_sets(roots, matches, matches + offset)
    return _edges_to_roots(members, roots)


def _compress_paths(batches: Batches) -> Batches:
    """Replace a partition's edges with direct edges to the minimum reachable fingerprint."""
    endpoints = [np.stack([batch["source"], batch["target"]]) for batch in batches]
    if endpoints:
        nodes, (left, right) = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        yield _edges_to_roots(nodes, _union_sets(np.arange(len(nodes)), left, right))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each index pair. `roots` maps each index to the minimum of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def _edges_to_roots(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
    )
