"""Near-duplicate detection with 64-bit SimHash fingerprints of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.llm.corpus import (
    DOCUMENT_KEY,
    deduplicate_by_verdicts,
    min_id_sort_key,
    select_texts,
)
from screenledger.llm.pigeonring import hamming_components
from screenledger.operators.joins import lookup
from screenledger.sources.workspace import materialize

_SEED = 42


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the `doc_id`, `text_hash` and `fingerprint` (as a signed long) of every row.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half the shingles, including duplicates. A text shorter than
    `shingle_words` is treated as one shingle, and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = simhash(F.col("text").cast("binary")).alias("fingerprint")
    return select_texts(documents).select(*DOCUMENT_KEY, fingerprint)


def find_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint`, `component_id` (the
    group's minimum id) and `represents`, which flags the document with that id. Fingerprints are
    deduplicated before the search.

    Null and empty texts are matched like any others, and long texts are not truncated. Null ids
    sort last, so `component_id` is null only if every id in the group is null. If different texts
    share the minimum id, one of them represents the group; duplicate rows get identical results.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    sort_key = min_id_sort_key(*DOCUMENT_KEY)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = nodes.join(
        hamming_components(nodes, max_distance), "fingerprint", "left"
    )
    components = materialize(
        components.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments = lookup(components, representatives, "component").select(
        "fingerprint", "leader"
    )
    return lookup(fingerprints, assignments, "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("represents"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group found by `find_near_duplicates`, preserving all columns."""
    groups = find_near_duplicates(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return deduplicate_by_verdicts(documents, groups, "represents")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
