"""Skew-tolerant exact deduplication, for corpora where one text may account for many of the rows.

Identical texts are aggregated in three stages: within each batch before any shuffle, then by
digest and salt, then across the canonical rows of all salts. Every stage groups by the full content
as well as its digest, so a hash collision can never merge different texts.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.llm.batches import Batches
from screenledger.llm.corpus import DOCUMENT_KEY, deduplicate_by_verdicts, select_texts
from screenledger.sources.workspace import ScratchTables, materialize

# Single spaces are already normalised, and skipping them avoids most replacements.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_LOCAL_GROUP_SCHEMA = (
    "digest string, content string, doc_ids array<long>, text_hashes array<long>"
)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    documents: DataFrame,
    *,
    salts: int = 1024,
    digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: `doc_id`, `text_hash`, `keep_id` (the group's smallest id),
    `group_size`, `kept` and the normalised text's `digest`. Each group is spread over up to `salts`
    tasks and reduced to one row per salt before the final aggregation.

    Exactly one row per group is marked `kept`, even if its id or the entire row is duplicated. Null
    texts are treated as empty, null ids sort last, and long texts are compared in full. Other
    columns are ignored, and empty input returns no rows.
    """
    content = F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
        "content"
    )
    local_groups = (
        select_texts(documents)
        .select(*DOCUMENT_KEY, content)
        .withColumn("digest", digest(F.col("content")))
        .mapInArrow(_combine_locally, _LOCAL_GROUP_SCHEMA)
    )
    with ScratchTables() as scratch:
        salted_groups = scratch.store(_combine_within_salts(local_groups, salts))
        resolved_groups = salted_groups.join(
            _combine_across_salts(salted_groups), ["digest", "salt", "variant"]
        )
        return materialize(_explode_to_documents(resolved_groups))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows marked `kept` by `find_exact_duplicates`, preserving all columns."""
    return deduplicate_by_verdicts(documents, find_exact_duplicates(documents), "kept")


def _combine_locally(batches: Batches) -> Batches:
    """Pre-aggregate each batch to one row per distinct content, with documents sorted by id."""
    for batch in batches:
        sorted_rows = pa.table(batch).sort_by(
            [(name, "ascending") for name in DOCUMENT_KEY]
        )
        groups = sorted_rows.group_by(
            ["digest", "content"], use_threads=False
        ).aggregate([(name, "list") for name in DOCUMENT_KEY])
        column_mapping = {"doc_id_list": "doc_ids", "text_hash_list": "text_hashes"}
        yield from groups.rename_columns(column_mapping).to_batches()


def _canonical_sort_order() -> list[Column]:
    return [
        F.col("doc_ids")[0].asc_nulls_last(),
        F.col("text_hashes")[0],
        F.col("salt"),
    ]


def _combine_within_salts(local_groups: DataFrame, salts: int) -> DataFrame:
    """Flag the canonical row for each content and salt, and null out `content` on the other rows.

    `variant` distinguishes contents with the same digest and salt, so the other rows can be joined
    back to their canonical row without the content.
    """
    digest_window = Window.partitionBy("digest", "salt")
    content_window = Window.partitionBy("digest", "salt", "content")
    return (
        local_groups.withColumn("salt", F.spark_partition_id() % salts)
        .repartition("digest", "salt")
        .withColumn(
            "wins_salt",
            F.row_number().over(content_window.orderBy(*_canonical_sort_order())) == 1,
        )
        .withColumn("salt_size", F.sum(F.size("doc_ids")).over(content_window))
        .withColumn("variant", F.dense_rank().over(digest_window.orderBy("content")))
        .withColumn("content", F.when(F.col("wins_salt"), F.col("content")))
    )


def _combine_across_salts(salted_groups: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("digest", "content").orderBy(
        *_canonical_sort_order()
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return salted_groups.filter("wins_salt").select(
        "digest",
        "salt",
        "variant",
        F.min(F.col("doc_ids")[0]).over(group_window).alias("keep_id"),
        F.sum("salt_size").over(group_window).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("wins_group"),
    )


def _explode_to_documents(local_groups: DataFrame) -> DataFrame:
    members = F.posexplode(F.arrays_zip("doc_ids", "text_hashes")).alias(
        "place", "member"
    )
    return local_groups.select("*", members).selectExpr(
        "member.doc_ids AS doc_id",
        "member.text_hashes AS text_hash",
        "keep_id",
        "group_size",
        "wins_group AND wins_salt AND place = 0 AS kept",
        "digest",
    )
