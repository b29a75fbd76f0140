"""Mine hard negatives: rows with a different label that score just below an anchor's top positives.

Anchors are scored against all rows in tiles of one anchor block by one row block, so neither side
is broadcast or has to fit in one task. Scored pairs are encoded as keys ordered by anchor,
descending score and id, then shuffled with a secondary sort. Each partition is streamed once: a
positive opens a score window, and subsequent negatives fill the open windows. An anchor's pairs are
never buffered in full.

A first pass over the tiles finds each anchor's positives, scoring only rows with the same label.
Given those scores, each tile emits only its local top-k negatives per positive, since lower-ranked
negatives could never be selected.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from screenledger.sources.workspace import materialize

# Sort key fields: anchor row number, anchor id, negated score and candidate id. Values are offset
# to unsigned and encoded big-endian, so lexicographic byte order matches numeric order.
_KEY_FORMAT = ">4Q"
_ANCHOR_BYTES = 16
_UNSIGNED_OFFSET = 1 << 63
# Inner products cannot overflow 64 bits when both squared norms are below this limit.
_MAX_SQUARED_NORM = 9.2e18
_SCORES_PER_CHUNK = 1 << 21
_PAIRS_PER_TASK = 1_000_000
_POSITIVE_SCHEMA = pa.schema(
    dict.fromkeys(("row_no", "score", "positive_id"), pa.int64())
)
_PAIR_SCHEMA = pa.schema({"key": pa.binary(), "is_positive": pa.bool_()})


@dataclass(frozen=True)
class _MiningConfig:
    positives: int
    negatives: int
    min_percent: int

    def floor(self, positive_score: int) -> int:
        """Return the minimum score a negative needs to be paired with this positive."""
        return -(-self.min_percent * positive_score // 100)


@dataclass
class _OpenWindow:
    positive_id: int
    score: int
    taken: int = 0


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    scale: int = 256,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Build training triples for the anchor rows of `embeddings` (`vec_id`, `embedding`, `label`).

    Each component x is quantised to floor(`scale` * x), and a row's score is its exact inner
    product with the anchor. Rows are ranked by descending score, then ascending id. An anchor's
    positives are the top `positives` other rows with the same label. Each is paired with the top
    `negatives` rows with a different label that score from `min_percent` to 100 percent of its
    score, so a positive scoring below zero gets none. Returns `anchor_id`, `positive_id`, `rank`
    (1-based), `negative_id`, `positive_score` and `negative_score`. `block_values` sets the
    approximate number of components per row block and does not affect the result.

    A row is skipped if its id, label, vector or any component is null, if a component is not
    finite, or if its squared norm exceeds 9.2e18, the range of a long. Shorter vectors are
    zero-padded. Duplicate rows count separately, both as anchors and as each other's positives.
    Other columns are only used by `is_anchor`. The result is empty if there are no rows or anchors.
    """
    if min(positives, negatives) < 1 or not 0 <= min_percent < 100:
        raise ValueError("quotas must be positive, and min_percent from 0 to 99")
    spark = embeddings.sparkSession
    quota = _MiningConfig(positives, negatives, min_percent)
    rows = materialize(_quantise_embeddings(embeddings, is_anchor, scale))
    n_rows, n_anchors, width = rows.selectExpr(
        "count(*)", "count_if(is_anchor)", "greatest(max(size(vector)), 1)"
    ).first()
    parallelism = spark.sparkContext.defaultParallelism
    rows_per_block = block_values / max(width, 32)
    n_anchor_blocks = max(math.ceil(2 * n_anchors / rows_per_block), 1)
    n_row_blocks = math.ceil(
        max(n_rows / rows_per_block, parallelism / n_anchor_blocks)
    )

    def map_tiles(
        anchors: DataFrame, tile_fn: Callable, schema: pa.Schema
    ) -> DataFrame:
        def process_tile(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
            records = tile_fn(quota, tile_anchors, tile_rows.sort_by("vec_id"), width)
            return pa.Table.from_struct_array(pa.array(records, pa.struct(schema)))

        tiled_inputs = (
            _assign_tiles(
                anchors, "anchor_block", n_anchor_blocks, "row_block", n_row_blocks
            ),
            _assign_tiles(
                rows.alias("rows"),
                "row_block",
                n_row_blocks,
                "anchor_block",
                n_anchor_blocks,
            ),
        )
        tile_key = ("anchor_block", "row_block")
        n_partitions = n_anchor_blocks * n_row_blocks
        left, right = (
            df.repartition(n_partitions, *tile_key).groupBy(*tile_key)
            for df in tiled_inputs
        )
        return left.cogroup(right).applyInArrow(process_tile, from_arrow_schema(schema))

    anchors = rows.where("is_anchor")
    rank_window = Window.partitionBy("row_no").orderBy(F.desc("score"), "positive_id")
    anchors_with_positives = materialize(
        map_tiles(anchors, _find_top_positives, _POSITIVE_SCHEMA)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= positives)
        .groupBy("row_no")
        .agg(F.collect_list(F.struct("score", "positive_id")).alias("positives"))
        .join(anchors, "row_no")
    )
    max_pairs = n_anchors * positives * (n_row_blocks * negatives + 1)
    triples = (
        map_tiles(anchors_with_positives, _score_pairs, _PAIR_SCHEMA)
        .rdd.map(tuple)
        .repartitionAndSortWithinPartitions(
            max(max_pairs // _PAIRS_PER_TASK, parallelism), _anchor_hash
        )
        .mapPartitions(partial(_generate_triples, quota))
    )
    return spark.createDataFrame(
        triples,
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
        "negative_score long",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Quantise and number the valid rows. Null, infinite or NaN components fail the norm check."""
    scaled = F.transform("embedding", lambda value: value.cast("double") * scale)
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + value * value
    )
    return (
        embeddings.select(
            F.col("vec_id").cast("long"),
            F.col("label").cast("string"),
            scaled.alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        .where(
            F.expr("vec_id IS NOT NULL AND label IS NOT NULL")
            & (squared_norm <= _MAX_SQUARED_NORM)
        )
        .withColumn("vector", F.transform("vector", lambda value: F.floor(value)))
        .withColumn("row_no", F.monotonically_increasing_id())
    )


def _assign_tiles(
    rows: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each row to a block in `block_col` and replicate it to every tile of that block."""
    return rows.select(
        *(F.col(name).alias(name) for name in rows.columns if name != "is_anchor"),
        F.pmod(F.xxhash64("row_no"), F.lit(n_blocks)).cast("int").alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))).alias(
            other_block_col
        ),
    )


def _to_matrix(rows: pa.Table, width: int) -> np.ndarray:
    matrix = np.zeros((rows.num_rows, width), np.int64)
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix


def _score_tile(
    anchors: pa.Table, rows: pa.Table, width: int
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each anchor with its scores against all `rows` and a mask of rows sharing its label."""
    left = _to_matrix(anchors, width)
    right = _to_matrix(rows, width).T
    if width * int(abs(left).max(initial=0)) * int(abs(right).max(initial=0)) < 1 << 53:
        # Below this bound every partial sum is exact in float64, where matmul is much faster.
        left = left.astype(float)
        right = right.astype(float)
    labels = rows["label"].combine_chunks().dictionary_encode()
    label_codes = {
        label: code for code, label in enumerate(labels.dictionary.to_pylist())
    }
    row_codes = labels.indices.to_numpy()
    chunk_size = _SCORES_PER_CHUNK // (rows.num_rows + 1) + 1
    for start in range(0, anchors.num_rows, chunk_size):
        anchor_chunk = (
            anchors.slice(start, chunk_size).drop_columns("vector").to_pylist()
        )
        for anchor, scores in zip(
            anchor_chunk, (left[start : start + chunk_size] @ right).astype(np.int64)
        ):
            yield anchor, scores, row_codes == label_codes.get(anchor["label"], -1)


def _top_k_indices(scores: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` highest-scoring indices in `candidates`, breaking ties by lower index."""
    if len(candidates) > k:
        candidates = candidates[
            scores[candidates] >= np.partition(scores[candidates], -k)[-k]
        ]
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _group_indices_by_label(rows: pa.Table) -> dict[str, np.ndarray]:
    """Map each label to its row indices in ascending order."""
    indexed_labels = pa.table(
        {"label": rows["label"], "place": np.arange(rows.num_rows)}
    )
    groups = indexed_labels.group_by("label", use_threads=False).aggregate(
        [("place", "list")]
    )
    return dict(zip(groups["label"].to_pylist(), groups["place_list"].to_numpy()))


def _find_top_positives(
    quota: _MiningConfig, anchors: pa.Table, rows: pa.Table, width: int
) -> Iterator:
    """Yield each anchor's top-scoring same-label rows in this tile, excluding the anchor itself."""
    anchors = anchors.combine_chunks()
    row_indices_by_label = _group_indices_by_label(rows)
    for label, anchor_indices in _group_indices_by_label(anchors).items():
        if label not in row_indices_by_label:
            continue
        same_label_rows = rows.take(row_indices_by_label[label])
        ids = same_label_rows["vec_id"].to_numpy()
        row_numbers = same_label_rows["row_no"].to_numpy()
        for anchor, scores, _ in _score_tile(
            anchors.take(anchor_indices), same_label_rows, width
        ):
            candidates = np.flatnonzero(row_numbers != anchor["row_no"])
            for index in _top_k_indices(scores, candidates, quota.positives):
                yield anchor["row_no"], scores[index], ids[index]


def _score_pairs(
    quota: _MiningConfig, anchors: pa.Table, rows: pa.Table, width: int
) -> Iterator:
    """Yield sort keys for this tile's top negatives per positive, and (once) for the positives."""
    ids = rows["vec_id"].to_numpy()
    for anchor, scores, is_same_label in _score_tile(anchors, rows, width):
        positive_scores = {positive["score"] for positive in anchor["positives"]}
        candidates = np.flatnonzero(
            ~is_same_label & (scores >= quota.floor(min(positive_scores)))
        )
        top_negatives = (
            _top_k_indices(
                scores, candidates[scores[candidates] <= max_score], quota.negatives
            )
            for max_score in positive_scores
        )
        for index in set().union(*top_negatives):
            yield _encode_sort_key(anchor, int(scores[index]), int(ids[index])), False
        if anchor["row_block"] == 0:
            for positive in anchor["positives"]:
                yield _encode_sort_key(
                    anchor, positive["score"], positive["positive_id"]
                ), True


def _encode_sort_key(anchor: dict, score: int, vec_id: int) -> bytes:
    fields = anchor["row_no"], anchor["vec_id"], -score, vec_id
    return struct.pack(_KEY_FORMAT, *(field + _UNSIGNED_OFFSET for field in fields))


def _decode_sort_key(key: bytes) -> tuple[int, int, int]:
    _, anchor_id, negated_score, vec_id = (
        field - _UNSIGNED_OFFSET for field in struct.unpack(_KEY_FORMAT, key)
    )
    return anchor_id, -negated_score, vec_id


def _anchor_hash(key: bytes) -> int:
    return zlib.crc32(key[:_ANCHOR_BYTES])


def _generate_triples(
    quota: _MiningConfig, pairs: Iterable[tuple[bytes, bool]]
) -> Iterator[tuple]:
    """Stream triples from sorted pairs, buffering only open windows and a few tied negatives."""
    for _, anchor_pairs in groupby(pairs, lambda pair: pair[0][:_ANCHOR_BYTES]):
        windows, tied_ids, tied_score = [], [], None
        for key, is_positive in anchor_pairs:
            anchor_id, score, vec_id = _decode_sort_key(key)
            if score != tied_score:
                tied_ids, tied_score = [], score
                windows = [
                    window for window in windows if score >= quota.floor(window.score)
                ]
            if is_positive:
                # Tied negatives with smaller ids sort before this positive but belong in its window.
                windows.append(_OpenWindow(vec_id, score))
                assignments = [(windows[-1], tied_id) for tied_id in tied_ids]
            else:
                tied_ids = [*tied_ids, vec_id][: quota.negatives]
                assignments = [(window, vec_id) for window in windows]
            for window, negative_id in assignments:
                window.taken += 1
                yield anchor_id, window.positive_id, window.taken, negative_id, window.score, score
            windows = [window for window in windows if window.taken < quota.negatives]
