"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with its input.

Distinguishing unique items from duplicates takes several counters per item, so the sketch of a
large corpus does not fit on one machine. Its counters are therefore split into bounded-size shards.
Each input partition (`part`) builds a sparse local sketch of its nonzero counters. These are
shuffled by shard and summed, and each partition gets back one bit for each of its counters.
Counters saturate at two, and nothing is broadcast or collected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SKETCH_SHARD_SCHEMA = "part long, shard long, counters binary"


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions: `depth` rows of `width` counters, in shards of size `shard_counters`."""

    width: int
    depth: int = 2
    shard_counters: int = 1 << 25

    def sketch(self, part_id: int, hashes: np.ndarray) -> pa.RecordBatch:
        """Sketch a partition's 64-bit item `hashes` as one `SKETCH_SHARD_SCHEMA` row per shard."""
        cells, counts = np.unique(self._cells(hashes), return_counts=True)
        shards, offsets = np.divmod(cells, self.shard_counters)
        shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
        chunks = zip(
            np.split(offsets, shard_starts)[1:], np.split(counts > 1, shard_starts)[1:]
        )
        return pa.record_batch(
            {
                "part": np.full(len(shard_starts), part_id),
                "shard": shards[shard_starts],
                "counters": pa.array(
                    [_encode_counters(*chunk) for chunk in chunks], pa.binary()
                ),
            }
        )

    def merge(self, partial_sketches: DataFrame) -> DataFrame:
        """Sum the sketches into a `reach_two` bitmap of saturated counters per `part` and `shard`.

        An item adds one entry per partition to a shard, regardless of its frequency there.
        """

        def merge_shard(shard: pa.Table) -> pa.Table:
            sketches = [
                _decode_counters(encoded.as_py()) for encoded in shard["counters"]
            ]
            merged = np.zeros(
                min(self.shard_counters, self.width * self.depth), np.uint8
            )
            for offsets, counts in sketches:
                merged[offsets] = np.minimum(merged[offsets] + counts, 2)
            bitmaps = [
                np.packbits(merged[offsets] == 2).tobytes() for offsets, _ in sketches
            ]
            return shard.select(["part", "shard"]).append_column(
                "reach_two", pa.array(bitmaps)
            )

        num_shards = math.ceil(self.width * self.depth / self.shard_counters)
        num_partitions = max(
            num_shards // 4,
            partial_sketches.sparkSession.sparkContext.defaultParallelism,
        )
        return (
            partial_sketches.repartition(num_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(merge_shard, "part long, shard long, reach_two binary")
        )

    def may_repeat(self, hashes: np.ndarray, merged: pa.Table) -> np.ndarray:
        """Flag a partition's `hashes` whose estimated count exceeds one, given its `merged` rows.

        The estimate is the minimum of the item's counters, so there are no false negatives.
        """
        cells, inverse = np.unique(self._cells(hashes), return_inverse=True)
        _, sizes = np.unique(cells // self.shard_counters, return_counts=True)
        bitmaps = zip(
            merged.sort_by("shard")["reach_two"].to_pylist(), sizes, strict=True
        )
        bits = [
            np.unpackbits(np.frombuffer(buf, np.uint8), count=size)
            for buf, size in bitmaps
        ]
        is_saturated = np.concatenate([np.empty(0, np.uint8), *bits])
        return is_saturated[inverse].reshape(self.depth, len(hashes)).all(axis=0)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return the flattened counter index of each hash in each sketch row."""
        indices = (
            _splitmix64(hashes + row) % self.width + row * self.width
            for row in range(self.depth)
        )
        return np.concatenate(list(indices)).view(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _encode_counters(offsets: np.ndarray, is_saturated: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress sparse counters.

    Offset deltas are small, so their high bytes compress well when stored together.
    """
    entries = (np.diff(offsets, prepend=0) << 1 | is_saturated).astype("<u4")
    return zstandard.compress(entries.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decode_counters(encoded: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(encoded), np.uint8).reshape(4, -1)
    entries = byte_planes.T.copy().view("<u4").ravel()
    return np.cumsum(entries >> 1, dtype=np.uint32), (entries & 1).astype(np.uint8) + 1
