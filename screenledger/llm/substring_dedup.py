"""Exact substring deduplication: remove word windows that occur earlier in the corpus.

The corpus is stored in parts of a few megabytes, and every word gets a serial number. The first
pass builds a count-min sketch of each part's windows and merges the sketches (see `count_min`).
The second pass keeps only windows with an estimated count above one, which includes all duplicates.
Spark groups these candidates by their words, so hash collisions never affect what is removed.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from screenledger.llm.batches import Batches, batch_by_size, iter_rows
from screenledger.llm.corpus import select_texts
from screenledger.llm.count_min import SKETCH_SHARD_SCHEMA, CountMinSketch
from screenledger.operators.joins import lookup
from screenledger.sources.workspace import ScratchTables, materialize

# Word serial numbers in each input partition start at a multiple of this value.
_WORDS_PER_PARTITION = 1 << 36
_WINDOWS_PER_TASK = 3_000_000
_ANCHOR_WORDS = 4
_MULTIPLIER = 0x9E3779B97F4A7C15
# A corpus position packs (doc_id, serial) into one number with the same sort order. Spark can use
# hash aggregation for min() over a number, but falls back to sort aggregation for a struct.
_SERIAL_RANGE = 10**19
_NULL_ID = 2**63

_PART_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "n_windows": pa.int64(),
        "words": pa.binary(),
    }
)
_CANDIDATE_SPAN_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "doc_id": pa.int64(),
        "serial": pa.int64(),
        "n_windows": pa.int32(),
        "anchor": pa.int64(),
        "text": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_windows(
    documents: DataFrame,
    *,
    window: int = 20,
    counters_per_window: float = 16,
    depth: int = 2,
    part_bytes: int = 4 << 20,
    crowd_limit: int = 4096,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start position. Words are split on ASCII
    whitespace and compared exactly. Windows are matched against the original input and never cross
    documents. Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the removed `spans`
    (`start` and `length` in words) and the `kept` words joined by single spaces.

    The sketch has `depth` rows, each with `counters_per_window` counters per corpus window. The
    defaults give a false positive rate of about 1 in 270 unique windows. These two parameters,
    `part_bytes` and `crowd_limit` affect performance only, never the result.

    Null, empty and blank texts have no words. Texts shorter than a window are kept, and long texts
    are not truncated. Null ids sort last and ties on id are broken by input order, so only the
    first of a set of duplicate rows keeps its words. Other columns are ignored, and empty input
    returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    parts = materialize(
        select_texts(documents)
        .select("doc_id", F.col("text").cast("binary"))
        .mapInArrow(
            partial(_pack_parts, window, part_bytes), from_arrow_schema(_PART_SCHEMA)
        )
    )
    n_windows = parts.agg(F.sum("n_windows")).first()[0] or 0
    sketch = CountMinSketch(max(math.ceil(n_windows * counters_per_window), 1), depth)
    n_partitions = max(
        n_windows // _WINDOWS_PER_TASK,
        parts.sparkSession.sparkContext.defaultParallelism,
    )

    def cogroup_by_part(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
        def apply(part: pa.Table, part_rows: pa.Table) -> pa.Table:
            return func(_Part(window, part), part_rows)

        left, right = (
            side.repartition(n_partitions, "part").groupBy("part")
            for side in (parts, df)
        )
        return left.cogroup(right).applyInArrow(apply, from_arrow_schema(schema))

    with ScratchTables() as scratch:
        sketch_shards = parts.mapInArrow(
            partial(_sketch_parts, window, sketch), SKETCH_SHARD_SCHEMA
        )
        merged = scratch.store(sketch.merge(sketch_shards))
        candidates = scratch.advance(
            cogroup_by_part(
                merged, partial(_find_candidate_spans, sketch), _CANDIDATE_SPAN_SCHEMA
            )
        )
        distinct_spans = candidates.where("text IS NOT NULL")
        skewed_anchors = scratch.store(
            distinct_spans.groupBy("anchor")
            .count()
            .where(F.col("count") > crowd_limit)
            .drop("count")
        )
        # Equal windows share an anchor, so spans can be shuffled whole and exploded afterwards.
        # Spans with a skewed anchor are aggregated first, then shuffled by individual window.
        regular_spans = lookup(
            distinct_spans, skewed_anchors, "anchor", "anti"
        ).repartition(n_partitions, "anchor")
        skewed_spans = lookup(distinct_spans, skewed_anchors, "anchor", "semi")
        first_occurrences = _find_first_occurrences(regular_spans, window).union(
            _find_first_occurrences(skewed_spans, window)
        )
        duplicate_masks = materialize(
            _build_duplicate_masks(candidates, first_occurrences)
        )
    return cogroup_by_part(duplicate_masks, _cut, _RESULT_SCHEMA).withColumn(
        "kept", F.col("kept").cast("string")
    )


def _find_first_occurrences(candidates: DataFrame, window: int) -> DataFrame:
    """Return the `serial` of the first occurrence of each distinct window in the candidate spans."""
    position_expr = (
        f"coalesce(CAST(doc_id AS decimal(19)), {_NULL_ID}) * {_SERIAL_RANGE} + serial"
    )
    window_text_expr = f"substring_index(substring_index(string(text), ' ', step + {window}), ' ', -{window})"
    return (
        candidates.groupBy("anchor", "text", "n_windows")
        .agg(F.expr(f"min({position_expr}) AS place"))
        .withColumn("step", F.expr("explode(sequence(0, n_windows - 1))"))
        .groupBy("anchor", F.expr(window_text_expr))
        .agg(F.expr("min(place + step) AS place"))
        .selectExpr(f"bigint(pmod(place, {_SERIAL_RANGE})) AS serial")
    )


def _build_duplicate_masks(
    candidates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Flag candidate windows other than first occurrences in a bit `mask` per 64-serial `cell`."""
    windows = candidates.select("part", "serial", "n_windows")
    return (
        windows.union(first_occurrences.selectExpr("NULL", "serial", "1"))
        .selectExpr("*", "-1L >>> (64 - n_windows) AS ones", "int(serial & 63) AS lead")
        .withColumn(
            "cell",
            F.expr("explode(sequence(serial >> 6, (serial + n_windows - 1) >> 6))"),
        )
        .groupBy("cell")
        .agg(
            F.max("part").alias("part"),
            F.expr(
                "bit_xor(if(cell = serial >> 6, ones << lead, ones >>> (64 - lead))) AS mask"
            ),
        )
        .where("mask != 0")
    )


class _Part:
    """A decompressed part: its documents' words concatenated, each followed by a space."""

    def __init__(self, window: int, packed: pa.Table | pa.RecordBatch):
        (row,) = packed.to_pylist()
        self.window = window
        self.first_serial = row["part"]
        self.doc_ids = row["doc_ids"]
        self.edges = np.cumsum([0, *row["lengths"]])
        self.text = zstandard.decompress(row["words"])

    def word_hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.text.split()), np.uint64)

    def byte_offsets(self) -> np.ndarray:
        """Return the byte offset of each word, followed by the end offset of the text."""
        return np.append(
            0, np.flatnonzero(np.frombuffer(self.text, np.uint8) == ord(" ")) + 1
        )

    def window_starts(self) -> np.ndarray:
        """Return the start index of every window that fits within a single document."""
        doc_ends = np.repeat(self.edges[1:], np.diff(self.edges))
        return np.flatnonzero(np.arange(len(doc_ends)) + self.window <= doc_ends)


def _pack_parts(window: int, part_bytes: int, batches: Batches) -> Batches:
    """Pack documents into compressed parts, each keyed by its first serial (a multiple of 64)."""
    serial = TaskContext.get().partitionId() * _WORDS_PER_PARTITION
    for rows in batch_by_size(
        iter_rows(batches), lambda row: len(row["text"]) + 64, part_bytes
    ):
        normalized_texts = [b" ".join([*row["text"].split(), b""]) for row in rows]
        lengths = [text.count(b" ") for text in normalized_texts]
        part = {
            "part": serial,
            "doc_ids": [row["doc_id"] for row in rows],
            "lengths": lengths,
            "n_windows": sum(max(length - window + 1, 0) for length in lengths),
            "words": zstandard.compress(b"".join(normalized_texts), 3),
        }
        yield pa.RecordBatch.from_pylist([part], _PART_SCHEMA)
        serial += (sum(lengths) // 64 + 1) * 64


def _sketch_parts(window: int, sketch: CountMinSketch, batches: Batches) -> Batches:
    for batch in batches:
        for index in range(batch.num_rows):
            part = _Part(window, batch.slice(index, 1))
            hashes = _rolling_hashes(part.word_hashes(), window)[part.window_starts()]
            yield sketch.sketch(part.first_serial, hashes)


def _rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every `width` consecutive word hashes."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= _MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def _find_candidate_spans(
    sketch: CountMinSketch, part: _Part, merged: pa.Table
) -> pa.Table:
    """Group possible duplicates into spans of up to 64 consecutive windows sharing an anchor.

    A window's anchor is its minimizer (minimum n-gram hash), which adjacent windows usually share.
    A span that repeats an earlier one in the same part is a known duplicate, so its `text` is null.
    """
    word_hashes = part.word_hashes()
    starts = part.window_starts()
    starts = starts[
        sketch.may_repeat(_rolling_hashes(word_hashes, part.window)[starts], merged)
    ]
    if not len(starts):
        return _CANDIDATE_SPAN_SCHEMA.empty_table()
    ngram_size = min(_ANCHOR_WORDS, part.window)
    ngram_hashes = sliding_window_view(
        _rolling_hashes(word_hashes, ngram_size), part.window - ngram_size + 1
    )
    anchors = ngram_hashes.min(axis=1)[starts].view(np.int64)
    is_run_start = np.append(
        True, (np.diff(starts) > 1) | (anchors[1:] != anchors[:-1])
    )
    span_indices = np.flatnonzero(
        (starts - np.maximum.accumulate(starts * is_run_start)) % 64 == 0
    )
    span_starts = starts[span_indices]
    span_sizes = np.diff(span_indices, append=len(starts))
    offsets = part.byte_offsets()
    byte_ranges = zip(
        offsets[span_starts].tolist(),
        offsets[span_starts + span_sizes + part.window - 1].tolist(),
    )
    doc_indices = np.searchsorted(part.edges, span_starts, "right") - 1
    doc_ids = pa.array(part.doc_ids, pa.int64()).take(doc_indices)
    columns = {
        "part": np.full(len(span_indices), part.first_serial),
        "doc_id": doc_ids,
        "serial": part.first_serial + span_starts,
        "n_windows": span_sizes,
        "anchor": anchors[span_indices],
        "text": _null_duplicate_passages(
            [part.text[start : end - 1] for start, end in byte_ranges], doc_ids
        ),
    }
    return pa.table(columns, _CANDIDATE_SPAN_SCHEMA)


def _null_duplicate_passages(
    passages: list[bytes], doc_ids: pa.Array
) -> list[bytes | None]:
    first_index: dict[bytes, int] = {}
    for index in pc.array_sort_indices(doc_ids).to_pylist():
        first_index.setdefault(passages[index], index)
    return [
        text if first_index[text] == index else None
        for index, text in enumerate(passages)
    ]


def _cut(part: _Part, repeats: pa.Table) -> pa.Table:
    """Remove the words covered by duplicate windows from each document in the part."""
    bits = np.unpackbits(repeats["mask"].to_numpy().view(np.uint8), bitorder="little")
    row_indices, bit_offsets = np.nonzero(bits.reshape(-1, 64))
    starts = (
        repeats["cell"].to_numpy()[row_indices] * 64 + bit_offsets - part.first_serial
    )
    coverage_deltas = np.zeros(part.edges[-1] + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + part.window] -= 1
    is_removed = np.cumsum(coverage_deltas) > 0
    offsets = part.byte_offsets()
    results = []
    for doc_id, doc_start, doc_end in zip(
        part.doc_ids, part.edges.tolist(), part.edges[1:].tolist()
    ):
        removed, boundaries = is_removed[doc_start:doc_end], []
        if removed.any():
            boundaries = np.flatnonzero(
                np.diff(removed, prepend=False, append=False)
            ).tolist()
        spans = [
            (start, stop - start)
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        byte_bounds = offsets[
            [doc_start, *(doc_start + boundary for boundary in boundaries), doc_end]
        ].tolist()
        kept_text = b"".join(
            part.text[start:stop]
            for start, stop in zip(byte_bounds[::2], byte_bounds[1::2])
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_words": doc_end - doc_start,
                "n_removed": sum(length for _, length in spans),
                "spans": spans,
                "kept": kept_text[:-1],
            }
        )
    return pa.Table.from_pylist(results, _RESULT_SCHEMA)
