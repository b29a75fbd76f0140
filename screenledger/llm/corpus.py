"""Shared helpers for reading, sampling, filtering and replicating corpus documents.

A document table has `doc_id` and `text` columns. Operators read only those, so other columns may
have any name. Null text is treated as empty. Ids may be null or duplicated, so per-document
decisions use the composite key (`doc_id`, `text_hash`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.operators.joins import lookup
from screenledger.sources.workspace import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")

_WORD = r"[^\x20\x09-\x0D]+"
# Broadcast up to this many decision rows (under 100 bytes each) to avoid shuffling document text.
BROADCAST_DECISIONS = 500_000
# Maximum number of copies of a row that one task generates in one step.
FAN_OUT = 64
_COPIES_PER_TASK = 250_000


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text` for every row."""
    return documents.select(*_key_columns(), text_or_empty().alias("text"))


def words(text: Column | str) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def min_id_sort_key(id_column: str, *tiebreakers: str) -> Column:
    """Build a struct that sorts by ascending id with nulls last, then by `tiebreakers`."""
    return F.struct(
        F.col(id_column).isNull().alias("lacks_id"), id_column, *tiebreakers
    )


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Return a materialized uniform sample of up to `limit` distinct rows.

    Rows are sampled by hash, so the result is independent of order, partitioning and duplicates.
    The bottom-k threshold is computed from the hashes alone, and only matching rows are fetched.
    """
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    hashed = rows.select(row_hash.alias("draw"), F.struct("*").alias("row"))
    bottom_k = hashed.select("draw").distinct().orderBy("draw").limit(limit)
    sampled = hashed.filter(
        F.col("draw") <= F.lit(bottom_k.agg(F.max("draw")).first()[0])
    )
    return materialize(sampled.dropDuplicates(["draw"]).select("row.*"))


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, limit: int
) -> DataFrame:
    """Sample up to `limit` (`text`, `label`) pairs from documents joined to `labels` on `doc_id`.

    Null labels are dropped, and duplicate pairs count once.
    """
    dedup_key = ["text_hash", label]
    valid_labels = labels.select("doc_id", label).dropna().distinct()
    sampled_keys = materialize(
        lookup(select_texts(documents).drop("text"), valid_labels, "doc_id", "inner")
        .groupBy(dedup_key)
        .agg(F.min("doc_id").alias("doc_id"))
        .orderBy(F.xxhash64(*dedup_key))
        .limit(limit)
    )
    sampled_texts = select_texts(documents).join(
        F.broadcast(sampled_keys), list(DOCUMENT_KEY)
    )
    return materialize(sampled_texts.dropDuplicates(dedup_key).select("text", label))


def deduplicate_by_verdicts(
    documents: DataFrame, verdicts: DataFrame, kept: str
) -> DataFrame:
    """Return one row per document whose `kept` column is true in any of its verdicts.

    `verdicts` must have one row per row of `documents`.
    """
    dropped_or_duplicated = materialize(
        verdicts.groupBy(*DOCUMENT_KEY)
        .agg(F.max(kept).alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    unique_docs = drop_listed_documents(documents, dropped_or_duplicated)
    duplicate_keys = dropped_or_duplicated.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = _with_join_key(documents).join(
        _prepare_decision_lookup(duplicate_keys), "key", "left_semi"
    )
    return unique_docs.union(duplicates.dropDuplicates(["key"]).select("row.*"))


def drop_listed_documents(documents: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """Anti-join `documents` against the materialized `drop_keys` table."""
    return (
        _with_join_key(documents)
        .join(_prepare_decision_lookup(drop_keys), "key", "left_anti")
        .select("row.*")
    )


def replicate_documents(
    documents: DataFrame, copy_counts: DataFrame, times: str
) -> DataFrame:
    """Replicate each row of `documents` according to the `times` column of `copy_counts`.

    `copy_counts` must be materialized and unique by document key. Up to `FAN_OUT` copies are made
    within the partition. Only rows that need more are shuffled, using `replicate_rows`.
    """
    copy_counts = copy_counts.select(
        *DOCUMENT_KEY, F.col(times).cast("long").alias("times")
    )
    exceeds_fan_out = F.col("times") > FAN_OUT
    copies = (
        _with_join_key(documents)
        .join(
            _prepare_decision_lookup(copy_counts.filter("times != 1"), "times"),
            "key",
            "left",
        )
        .fillna({"times": 1})
        .filter(~exceeds_fan_out)
        .select("row", F.expr("explode(array_repeat(0, int(times)))"))
        .select("row.*")
    )
    max_copies, total = (
        copy_counts.filter(exceeds_fan_out).agg(F.max("times"), F.sum("times")).first()
    )
    if max_copies is None:
        return copies
    high_fan_out = _with_join_key(documents).join(
        _prepare_decision_lookup(copy_counts.filter(exceeds_fan_out), "times"), "key"
    )
    return copies.union(
        replicate_rows(high_fan_out, "key", max_copies, total).select("row.*")
    )


def replicate_rows(rows: DataFrame, key: str, max_copies: int, total: int) -> DataFrame:
    """Replicate each row by its `times` value (1 to `max_copies`), adding a 0-based `copy` index.

    Each step explodes a row into at most `FAN_OUT` index ranges, which are repartitioned before the
    next step. This spreads the `total` copies across tasks, even if they all come from one row.
    """
    num_partitions = max(
        total // _COPIES_PER_TASK, rows.sparkSession.sparkContext.defaultParallelism
    )
    rows = rows.withColumn("copy", F.lit(0).cast("long"))
    stride = FAN_OUT
    while stride < max_copies:
        stride *= FAN_OUT
    while stride > 1:
        last_index = F.least(F.col("copy") + stride, "times") - 1
        stride = stride // FAN_OUT
        rows = rows.withColumn(
            "copy", F.explode(F.sequence("copy", last_index, F.lit(stride)))
        )
        rows = rows.repartition(num_partitions, key, "copy") if stride > 1 else rows
    return rows


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _with_join_key(documents: DataFrame) -> DataFrame:
    """Wrap the key and row in structs to make joins null-safe and avoid column name collisions."""
    return documents.select(
        F.struct(*_key_columns()).alias("key"), F.struct("*").alias("row")
    )


def _prepare_decision_lookup(decisions: DataFrame, *columns: str) -> DataFrame:
    keyed = decisions.select(F.struct(*DOCUMENT_KEY).alias("key"), *columns)
    return F.broadcast(keyed) if decisions.count() <= BROADCAST_DECISIONS else keyed
