"""Corpus pipeline that turns raw documents into a cleaned, domain-weighted training set.

Each stage takes the previous stage's output and preserves its columns. All stages require `doc_id`
and `text`, process long texts without truncation, pass through extra columns regardless of name,
and return an empty result for empty input.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from screenledger.llm import (
    decontamination,
    exact_dedup,
    mixing,
    policy,
    simhash,
    toxicity,
)
from screenledger.llm.corpus import read_corpus_table
from screenledger.sources.workspace import ScratchTables

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold, using a model trained on `labels.toxic`.

    Null and empty texts are kept. Rows with a null ID are scored but excluded from training, and
    duplicate rows are kept or dropped together. Falls back to the grammar alone unless the labels
    include both classes.
    """
    labels = policy.training_labels(read_corpus_table(spark, sf_dir, "labels"))
    with _limit_arrow_batch_size(spark):
        return toxicity.fit_toxicity_model(docs, labels).drop_toxic(
            docs, policy.TOXICITY_THRESHOLD
        )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the lowest ID in each group.

    Null and empty texts compare equal, null IDs sort last, and identical rows collapse to one.
    """
    with _limit_arrow_batch_size(spark):
        return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of similar SimHash fingerprints.

    Null, empty and blank texts form one cluster, null IDs sort last, and identical rows collapse
    to one.
    """
    with _limit_arrow_batch_size(spark):
        return simhash.drop_near_duplicates(
            docs,
            shingle_words=policy.SHINGLE_WORDS,
            max_distance=policy.MAX_BIT_DISTANCE,
        )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are kept, and null or empty benchmark items never match. Filtering depends
    only on text, so rows with shared or null IDs are evaluated independently, and duplicate rows
    are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each domain's target token share.

    Domains are learned from `labels.quality` and `lang`, so this stage also requires `lang`.
    Rows with a null ID, language or label are sampled but excluded from training. Null and empty
    texts use the sampling rate of an average document, and each duplicate row gets its own copies.
    """
    labels = policy.build_domain_labels(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return mixing.apply_mixture(
        docs, mixing.build_mixture_plan(docs, labels, policy.DOMAIN_WEIGHTS)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    Only the final result is retained in the working directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_tables = ScratchTables()
    with _limit_arrow_batch_size(spark):
        for _, stage in STAGES:
            docs = scratch_tables.advance_to(stage, spark, docs, sf_dir)
    return docs


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 4 MB, unless the session already sets a limit.

    Python workers retain the memory allocated for their largest batch across all later stages.
    """
    if spark.conf.get(_BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES)
