"""Ready-to-run corpus queries. Each takes a session and a directory of `<table>.parquet` inputs.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label).
Queries remove everything but their result from the work directory, so archives and token files
are retained only if `output_dir` is set.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.llm import (
    decontamination,
    exact_dedup,
    mixing,
    policy,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_counts,
    toxicity,
    url_filter,
    warc,
)
from screenledger.llm.corpus import read_corpus_table
from screenledger.llm.hard_negatives import mine_hard_negatives
from screenledger.llm.periodic_runs import find_periodic_runs
from screenledger.sources.workspace import keeps_only_result, new_scoped_work_dir


@keeps_only_result
def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        shingle_words=policy.SHINGLE_WORDS,
        max_distance=policy.MAX_BIT_DISTANCE,
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


@keeps_only_result
def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies in the target mixture."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = policy.build_domain_labels(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    plan = mixing.build_mixture_plan(documents, labels, policy.DOMAIN_WEIGHTS)
    posteriors = [
        F.col("posterior")[index].alias(f"p_{domain}")
        for index, domain in enumerate(policy.DOMAIN_WEIGHTS)
    ]
    return plan.select("doc_id", "n_rows", "n_tokens", *posteriors, "rate", "copies")


@keeps_only_result
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return url_filter.apply_url_rules(pages, policy.url_rules(spark))


@keeps_only_result
def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    groups = exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


@keeps_only_result
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on weak labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = quality.fit_quality_model(documents).score(documents)
    return scores.withColumn("kept", F.col("score") >= policy.QUALITY_THRESHOLD)


@keeps_only_result
def archive_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to dictionary-compressed WARC files and return the records read back."""
    archive_dir = _resolve_output_folder(spark, output_dir, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


@keeps_only_result
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate-passage statistics and a hash of the remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    deduplicated = suffix_dedup.remove_repeated_passages(
        documents, threshold=policy.PASSAGE_BYTES
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


@keeps_only_result
def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the corpus as flat token files, and count each document's tokens in those files.

    `vocabulary_file` defaults to the multilingual rank file in `$TOKENIZER_DIR`.
    """
    path = (
        vocabulary_file
        or Path(os.environ.get("TOKENIZER_DIR", "")) / policy.VOCABULARY_FILE
    )
    vocabulary = token_counts.Vocabulary.from_file(path)
    token_dir = _resolve_output_folder(spark, output_dir, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    manifest = token_counts.write_token_files(documents, token_dir, vocabulary)
    counts = token_counts.count_tokens(spark, token_dir, vocabulary.format)
    return manifest.join(counts, ["file", "ordinal"]).select("doc_id", "n_tokens")


@keeps_only_result
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items in each document, verbatim or with altered numbers and names."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    matches = decontamination.find_benchmark_matches(documents, benchmark)
    return decontamination.contamination_report(documents, matches)


@keeps_only_result
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Training excludes the held-out third of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = policy.training_labels(read_corpus_table(spark, data_dir, "labels"))
    return (
        toxicity.fit_toxicity_model(documents, labels)
        .score(documents)
        .select(
            "doc_id",
            policy.is_held_out().alias("held_out"),
            "score",
            (F.col("score") >= policy.TOXICITY_THRESHOLD)
            .cast("int")
            .alias("predicted"),
            "n_clauses",
        )
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with each run collapsed to one period."""
    return find_periodic_runs(read_corpus_table(spark, data_dir, "documents"))


@keeps_only_result
def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen windows and hash the remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    deduplicated = substring_dedup.remove_repeated_windows(
        documents, window=policy.WINDOW_WORDS
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


@keeps_only_result
def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine hard negatives for every hundredth embedding.

    Hard negatives have a different label and score just below the anchor's positives.
    """
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings"), policy.is_anchor()
    )


def _resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    return f"{output_dir}/{name}" if output_dir else new_scoped_work_dir(spark, name)
