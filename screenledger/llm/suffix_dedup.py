"""Remove repeated passages using a suffix sort limited to `threshold` bytes.

Sorting suffixes by their first `threshold` bytes groups identical windows together. The primary
sort key is each window's anchor, which is the same for identical windows (see
`suffix_sort.find_anchored_runs`). Spark shuffles on that key, with adjacent suffixes stored as a
single run; each task then sorts by the window bytes.

1. Pack the texts into compressed blocks.
2. Count runs per anchor. A run with a unique anchor has no duplicates and is skipped, so most of
   the corpus text is never sorted.
3. Sort the remaining candidate runs, first within each block and then across the corpus, keeping
   only the first occurrence of each window.
4. Salt skewed anchors for that sort, then repartition the remaining windows by their own hash and
   sort them again, so neither a frequent anchor nor a frequent window overloads a single task.
5. Remove the candidate windows that are not first occurrences from each block.

Hashes are only used to group suffixes. Equality is always determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from screenledger.llm.batches import Batches, batch_by_size, iter_rows
from screenledger.llm.corpus import select_texts
from screenledger.llm.suffix_sort import (
    find_anchored_runs,
    changes,
    sort_suffixes,
    expand_group_indices,
)
from screenledger.operators.joins import lookup
from screenledger.sources.workspace import ScratchTables, materialize

_BLOCK = "doc_ids array<long>, lengths array<long>, data binary"
_RUN = "anchor long, start int, windows int, lead int, block long"
_RUN_WITH_TEXT = f"crowded boolean, {_RUN}, doc_id long, text binary"
_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)
_EARLIEST_FIRST = [(name, "ascending") for name in ("doc_id", "block", "start")]
_RUNS_AT_ONCE = 4096
# Blocks are compressed once but stored and shuffled three times, so a higher level is worth the cost.
_ZSTD_LEVEL = 6
# Per-row overhead in a block: the document id and the text length.
_ROW_BYTES = 16


class _Block(NamedTuple):
    """A decompressed block. Positions are byte offsets into `data`."""

    number: int
    doc_ids: pa.Array
    lengths: np.ndarray
    data: bytes

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.cumsum(self.lengths), positions, side="right")


def remove_repeated_passages(
    documents: DataFrame,
    *,
    threshold: int = 100,
    block_bytes: int = 1 << 20,
    crowd_limit: int = 1 << 12,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `threshold`-byte substring that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a lower id, or at a lower offset in the
    same document. Substrings are matched against the original input, may overlap, and never cross
    document boundaries. Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed
    `spans` (`start` and exclusive `end`) and the `kept` bytes, which may contain partial
    characters. An anchor with more than `crowd_limit` runs is salted into groups of about that
    size; neither `crowd_limit` nor `block_bytes` affects the result.

    Null texts are treated as empty, texts shorter than the threshold are unchanged, and long texts
    are read in full. Null ids sort last. Rows with the same id are treated as separate documents
    in storage order, so the text of a duplicate row is removed from the second copy. Other columns
    are ignored, and empty input returns no rows.
    """
    if not 1 <= threshold <= 1 << 20:
        raise ValueError("threshold must be between 1 and 2**20 bytes")
    blocks = materialize(
        select_texts(documents)
        .select("doc_id", F.col("text").cast("binary"))
        .mapInArrow(partial(_pack_blocks, block_bytes), _BLOCK)
        .withColumn("block", F.monotonically_increasing_id())
    )
    candidates = _find_candidate_runs(blocks, threshold, crowd_limit)
    first_occurrences = _find_first_occurrences_per_block(
        blocks.join(candidates, "block"), threshold
    )
    return (
        blocks.join(candidates, "block", "left")
        .join(first_occurrences, "block", "left")
        .mapInArrow(
            partial(_remove_spans_from_blocks, threshold), from_arrow_schema(_RESULT)
        )
    )


def _find_candidate_runs(
    blocks: DataFrame, threshold: int, crowd_limit: int
) -> DataFrame:
    """Collect each block's runs whose anchor occurs more than once into a `contested` column.

    Runs with a skewed anchor are flagged as `crowded`, and their anchor is salted by block.
    """
    with ScratchTables() as scratch:
        runs = scratch.store(blocks.mapInArrow(partial(_find_runs, threshold), _RUN))
        repeated_anchors = scratch.store(
            runs.groupBy("anchor")
            .count()
            .where("count > 1")
            .select("anchor", F.ceil(F.col("count") / crowd_limit).alias("salts"))
        )
        run_struct = F.struct("crowded", "anchor", "start", "windows", "lead")
        return materialize(
            lookup(runs, repeated_anchors, "anchor", "inner")
            .withColumn("crowded", F.col("salts") > 1)
            .withColumn("anchor", F.expr("anchor ^ pmod(xxhash64(block), salts)"))
            .groupBy("block")
            .agg(F.collect_list(run_struct).alias("contested"))
        )


def _find_first_occurrences_per_block(
    candidate_blocks: DataFrame, threshold: int
) -> DataFrame:
    """Collect each block's runs of candidate windows with no earlier occurrence into `firsts`."""
    runs = candidate_blocks.mapInArrow(
        partial(_deduplicate_within_blocks, threshold), _RUN_WITH_TEXT
    )
    second_pass_columns = {
        name: F.when(F.col("crowded"), F.col(name)) for name in ("anchor", "text")
    }
    with ScratchTables() as scratch:
        deduplicated = scratch.store(
            _sort_across_blocks(runs, threshold).withColumns(second_pass_columns)
        )
        single_windows = deduplicated.where("crowded").mapInArrow(
            partial(_split_into_single_windows, threshold), _RUN_WITH_TEXT
        )
        return materialize(
            deduplicated.where("NOT crowded")
            .union(_sort_across_blocks(single_windows, threshold))
            .groupBy("block")
            .agg(F.collect_list(F.struct("start", "windows")).alias("firsts"))
        )


def _sort_across_blocks(runs: DataFrame, threshold: int) -> DataFrame:
    by_anchor = runs.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        partial(_find_first_occurrences, threshold), _RUN_WITH_TEXT
    )


def _pack_blocks(block_bytes: int, batches: Batches) -> Batches:
    for rows in batch_by_size(
        iter_rows(batches), lambda row: len(row["text"]) + _ROW_BYTES, block_bytes
    ):
        yield pa.record_batch(
            {
                "doc_ids": pa.array(
                    [[row["doc_id"] for row in rows]], pa.list_(pa.int64())
                ),
                "lengths": [[len(row["text"]) for row in rows]],
                "data": [
                    zstandard.compress(
                        b"".join(row["text"] for row in rows), _ZSTD_LEVEL
                    )
                ],
            }
        )


def _unpack_blocks(batches: Batches, *run_columns: str) -> Iterator[tuple]:
    """Yield each decompressed block with one batch of runs for each column in `run_columns`."""
    for batch in batches:
        for index in range(batch.num_rows):
            row = batch.slice(index, 1)
            block = _Block(
                row["block"][0].as_py(),
                row["doc_ids"].flatten(),
                row["lengths"].flatten().to_numpy(),
                zstandard.decompress(row["data"][0].as_py()),
            )
            yield block, *(
                pa.RecordBatch.from_struct_array(row[name].flatten())
                for name in run_columns
            )


def _find_runs(threshold: int, batches: Batches) -> Batches:
    for (block,) in _unpack_blocks(batches):
        runs = find_anchored_runs(block.data, block.lengths, threshold)
        yield pa.record_batch(
            runs | {"block": np.full_like(runs["anchor"], block.number)}
        )


def _deduplicate_within_blocks(threshold: int, batches: Batches) -> Batches:
    """Emit each distinct candidate window at most once per block."""
    for block, candidates in _unpack_blocks(batches, "contested"):
        yield from _find_first_occurrences(
            threshold, _with_text(block, candidates, threshold)
        )


def _with_text(block: _Block, runs: pa.RecordBatch, threshold: int) -> Batches:
    """Yield the runs sorted by anchor, adding their block, document id and the bytes they cover."""
    for batch in _slice_batches([runs.sort_by("anchor")]):
        start, stop = _window_ranges(batch)
        yield (
            batch.append_column("block", pa.repeat(block.number, batch.num_rows))
            .append_column("doc_id", block.doc_ids.take(block.text_at(start)))
            .append_column("text", _slices(block.data, start, stop + threshold - 1))
        )


def _find_first_occurrences(threshold: int, batches: Batches) -> Batches:
    """Trim runs to the first occurrence of each window. The input must be sorted by anchor.

    A batch's last anchor may continue in the next batch, so its remaining runs are carried over
    and sorted again with that batch.
    """
    carryover = []
    for batch in batches:
        first_occurrences = _trim_to_first_occurrences(
            pa.concat_batches([*carryover, batch]), threshold
        )
        is_last_anchor = pc.equal(first_occurrences["anchor"], batch["anchor"][-1])
        carryover = [first_occurrences.filter(is_last_anchor)]
        yield first_occurrences.filter(pc.invert(is_last_anchor))
    yield from carryover


def _trim_to_first_occurrences(runs: pa.RecordBatch, threshold: int) -> pa.RecordBatch:
    runs = runs.sort_by(_EARLIEST_FIRST)
    run_index, window_offset = expand_group_indices(runs["windows"].to_numpy())
    data, text_start = _concat_run_bytes(runs)
    anchor_index = np.unique(runs["anchor"].to_numpy(), return_inverse=True)[1]
    group_key = (anchor_index * threshold + runs["lead"].to_numpy())[
        run_index
    ] - window_offset
    order, is_group_start = sort_suffixes(
        data, text_start[run_index] + window_offset, group_key, threshold
    )
    is_first = np.zeros(len(run_index), bool)
    is_first[order[is_group_start]] = True
    starts = np.flatnonzero(changes(is_first) | (window_offset == 0))
    sizes = np.diff(starts, append=len(run_index))
    keep = is_first[starts]
    return _slice_runs(
        runs,
        run_index[starts[keep]],
        window_offset[starts[keep]],
        sizes[keep],
        threshold,
    )


def _split_into_single_windows(threshold: int, batches: Batches) -> Batches:
    """Split runs into single-window runs, using the hash of each window's bytes as its anchor."""
    for runs in _slice_batches(batches):
        run_index, window_offset = expand_group_indices(runs["windows"].to_numpy())
        single_windows = _slice_runs(
            runs, run_index, window_offset, np.ones_like(run_index), threshold
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, single_windows["text"].to_pylist()), np.uint64
        )
        yield _replace(
            single_windows, anchor=hashes.view(np.int64), lead=np.zeros_like(run_index)
        )


def _slice_batches(batches: Batches) -> Batches:
    for runs in batches:
        for offset in range(0, runs.num_rows, _RUNS_AT_ONCE):
            yield runs.slice(offset, _RUNS_AT_ONCE)


def _slice_runs(
    runs: pa.RecordBatch,
    run_index: np.ndarray,
    offset: np.ndarray,
    windows: np.ndarray,
    threshold: int,
) -> pa.RecordBatch:
    """Return a slice of each run in `run_index`, starting at `offset` with length `windows`."""
    data, text_start = _concat_run_bytes(runs)
    start = text_start[run_index] + offset
    selected_runs = runs.drop_columns("text").take(run_index)
    return _replace(
        selected_runs.append_column(
            "text", _slices(data, start, start + windows + threshold - 1)
        ),
        start=selected_runs["start"].to_numpy() + offset,
        lead=selected_runs["lead"].to_numpy() - offset,
        windows=windows,
    )


def _remove_spans_from_blocks(threshold: int, batches: Batches) -> Batches:
    for block, candidates, first_occurrences in _unpack_blocks(
        batches, "contested", "firsts"
    ):
        spans = [[] for _ in block.lengths]
        start, end = _find_duplicate_spans(
            block, candidates, first_occurrences, threshold
        )
        for text_index, span in zip(
            block.text_at(start), zip(start.tolist(), end.tolist())
        ):
            spans[text_index].append(span)
        text_ends = np.cumsum(block.lengths).tolist()
        rows = zip(block.doc_ids.to_pylist(), [0, *text_ends], text_ends, spans)
        yield pa.RecordBatch.from_pylist(
            [_remove_spans_from_text(block.data, *row) for row in rows], _RESULT
        )


def _find_duplicate_spans(
    block: _Block,
    candidates: pa.RecordBatch,
    first_occurrences: pa.RecordBatch,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged byte ranges of candidate windows that are not first occurrences."""
    candidate_start, candidate_stop = _window_ranges(candidates)
    first_start, first_stop = _window_ranges(first_occurrences)
    # First occurrences lie within the candidate ranges, so pairing the sorted boundaries gives the gaps.
    start = np.sort(np.concatenate([candidate_start, first_stop]))
    stop = np.sort(np.concatenate([first_start, candidate_stop]))
    start, end = start[start < stop], stop[start < stop] + threshold - 1
    is_span_start = changes(block.text_at(start)) | (start > np.roll(end, 1))
    return start[is_span_start], end[np.roll(is_span_start, -1)]


def _remove_spans_from_text(
    data: bytes,
    doc_id: int | None,
    text_start: int,
    text_end: int,
    spans: list[tuple[int, int]],
) -> dict:
    boundaries = [
        text_start,
        *(boundary for span in spans for boundary in span),
        text_end,
    ]
    return {
        "doc_id": doc_id,
        "n_bytes": text_end - text_start,
        "spans": [(start - text_start, end - text_start) for start, end in spans],
        "kept": b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
    }


def _window_ranges(runs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    start = runs["start"].to_numpy()
    return start, start + runs["windows"].to_numpy()


def _concat_run_bytes(runs: pa.RecordBatch) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the runs and the start offset of each run."""
    text = runs["text"].cast(pa.large_binary())
    _, offsets, data = text.buffers()
    return data.to_pybytes(), np.frombuffer(offsets, np.int64)[text.offset :]


def _slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    ranges = zip(starts.tolist(), ends.tolist())
    return pa.array([data[start:end] for start, end in ranges], pa.binary())


def _replace(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    arrays = [columns.get(name, batch[name]) for name in batch.schema.names]
    return pa.record_batch(arrays, schema=batch.schema)
