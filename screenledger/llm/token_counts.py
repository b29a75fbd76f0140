"""Write flat token files and count the tokens per document without an index.

A flat file contains only little-endian token ids, with an end-of-document id after each document.
Files are scanned in fixed-size blocks, so one large file parallelizes as well as many small ones.
"""

import base64
import heapq
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenledger.llm.batches import Batches, iter_rows
from screenledger.llm.corpus import select_texts
from screenledger.llm.shards import list_shards, open_shard, write_shards
from screenledger.sources.workspace import materialize

SUFFIX = ".tokens"

# Pre-tokenization pattern that byte-level BPE uses to split text before merging.
_BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Unicode whitespace, and the piece that pre-tokenization produces from a long run of it. These are
# split out first, since a million-character run would overflow the tokenizer's regex stack.
_WHITESPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"({_WHITESPACE}(?<!{_WHITESPACE}{{2}}){_WHITESPACE}{{4096,}}(?={_WHITESPACE}|\Z))"
)
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class TokenFormat:
    """The layout of a flat token file: its end-of-document id and the bytes per token id."""

    separator: int
    token_bytes: int = 2

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of the token ids in the file."""
        return np.dtype(f"<u{self.token_bytes}")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: the token ranks and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = _BYTE_BPE_PATTERN

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Read a rank file, which has one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def format(self) -> TokenFormat:
        """The most compact layout, with the next unused id as the separator."""
        separator = max(self.ranks.values()) + 1
        return TokenFormat(separator, 2 if separator < 1 << 16 else 4)


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    *,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Tokenize documents into flat files of about `file_bytes` in a new directory, `output_dir`.

    Returns a manifest with each row's `file`, `ordinal` and `doc_id`. Lengths and offsets are not
    stored.

    A null or empty text is written as just a separator. Documents are never split across files, and
    no text can encode to the separator. Null ids and duplicate rows are written like any others.
    Other columns are ignored, and empty input produces no files.
    """
    return write_shards(
        select_texts(documents).select("doc_id", "text"),
        output_dir,
        partial(_tokenize, vocabulary),
        suffix=SUFFIX,
        shard_bytes=file_bytes,
        manifest_columns=["file", "ordinal", "id AS doc_id"],
    )


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    layout: TokenFormat,
    *,
    suffix: str = SUFFIX,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count the tokens of each document in the flat token files in `input_dir`.

    Returns one row per document: its `file`, its `ordinal` in that file, the position of its
    `first_token`, `n_tokens` excluding the separator, and whether it was `terminated` by one. Each
    block is scanned for separators. A prefix scan over one row per block then gives the number of
    preceding documents and the position of the previous separator, even if it is many blocks back.

    Adjacent separators delimit an empty document, and tokens after a file's last separator form
    an unterminated one. Empty files and directories return no rows. A file with a truncated final
    token id fails the job.
    """
    block_bytes = block_tokens * layout.token_bytes
    offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))
    files = list_shards(spark, input_dir, suffix).filter("length > 0")
    blocks = files.withColumn("offset", F.explode(offsets))
    n_partitions = max(
        math.ceil(blocks.count() / _BLOCKS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    scanned = materialize(
        blocks.repartition(n_partitions).mapInArrow(
            partial(_scan_blocks, layout, block_bytes),
            "file string, offset long, file_tokens long, ends array<long>",
        )
    )
    file_window = Window.partitionBy("file").orderBy("offset")
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    summaries = scanned.selectExpr(
        "file", "offset", "size(ends) AS n", "array_max(ends) AS last"
    )
    prefix_stats = summaries.select(
        "file",
        "offset",
        F.coalesce(F.sum("n").over(preceding_blocks), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_blocks), F.lit(-1)).alias("end_before"),
    )
    return (
        scanned.join(prefix_stats, ["file", "offset"])
        .select("*", F.posexplode("ends").alias("place", "end"))
        .withColumn(
            "first_token", F.expr("if(place = 0, end_before, ends[place - 1]) + 1")
        )
        .selectExpr(
            "file",
            "documents_before + place AS ordinal",
            "first_token",
            "end - first_token AS n_tokens",
            "end < file_tokens AS terminated",
        )
    )


def _tokenize(
    vocabulary: Vocabulary, rows: Iterable[dict]
) -> Iterator[tuple[int | None, bytes]]:
    layout = vocabulary.format
    separator = np.array(layout.separator, layout.dtype).tobytes()
    encoding = tiktoken.Encoding(
        "corpus",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encode = partial(encoding.encode_to_numpy, disallowed_special=())
    is_byte_bpe = vocabulary.pattern == _BYTE_BPE_PATTERN
    for row in rows:
        segments = (
            _LONG_WHITESPACE_PATTERN.split(row["text"])
            if is_byte_bpe
            else [row["text"]]
        )
        encoded_segments = (
            (
                _bpe_encode_piece(vocabulary.ranks, segment.encode())
                if index % 2
                else encode(segment)
            )
            for index, segment in enumerate(segments)
        )
        content = b"".join(
            np.asarray(tokens, layout.dtype).tobytes() for tokens in encoded_segments
        )
        yield row["doc_id"], content + separator


def _bpe_encode_piece(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    """BPE-encode a long piece by repeatedly merging the lowest-ranked pair, leftmost on ties."""
    # Linked list of tokens, indexed by start offset: each token's end (0 once merged into its
    # predecessor) and the start of the previous token.
    ends = list(range(1, len(piece) + 1))
    prev_starts = list(range(-1, len(piece)))

    def enqueue_merge(start: int) -> None:
        if start >= 0 and ends[start] < len(piece):
            end = ends[ends[start]]
            if piece[start:end] in ranks:
                heapq.heappush(merge_heap, (ranks[piece[start:end]], start, end))

    merge_heap: list[tuple[int, int, int]] = []
    for start in range(len(piece)):
        enqueue_merge(start)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if start < middle < end == ends[middle]:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            enqueue_merge(prev_starts[start])
            enqueue_merge(start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _scan_blocks(layout: TokenFormat, block_bytes: int, batches: Batches) -> Batches:
    """Yield the document end positions in each block, as token offsets into the file."""
    for block in iter_rows(batches):
        file_tokens, trailing_bytes = divmod(block["length"], layout.token_bytes)
        if trailing_bytes:
            raise ValueError(f"{block['uri']} ends inside a token id")
        with open_shard(block["uri"]) as file:
            size = min(block_bytes, block["length"] - block["offset"])
            tokens = np.frombuffer(file.read_at(size, block["offset"]), layout.dtype)
        token_offset = block["offset"] // layout.token_bytes
        ends = np.flatnonzero(tokens == layout.separator) + token_offset
        if token_offset + len(tokens) == file_tokens and tokens[-1] != layout.separator:
            ends = np.append(ends, file_tokens)
        yield pa.record_batch(
            {
                "file": [block["file"]],
                "offset": [block["offset"]],
                "file_tokens": [file_tokens],
                "ends": pa.array([ends], pa.list_(pa.int64())),
            }
        )
