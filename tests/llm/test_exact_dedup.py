"""Test exact deduplication against SQL and hand-computed results, and with hash collisions."""

import hashlib

import pytest
from pyspark.sql import functions as F

from screenledger.llm import plans, plans_sql
from screenledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.support import documents, fetch_sql_rows
from tests.support import assert_rows, sample_dir, settings

LONG_TEXT = "word " * 200_000
ROWS = [
    (7, "a  b\t\r\nc"),
    (3, "a b c"),
    (None, "a\x0bb\x0cc"),
    (4, " a b c"),
    (5, "A b c"),
    (6, "a\u00a0b c"),
    (9, None),
    (8, ""),
    (10, "twice"),
    (10, "twice"),
    (11, LONG_TEXT + "x"),
    (11, LONG_TEXT + "y"),
    (None, "no id"),
]
EXPECTED_GROUPS = [
    (3, 3, 3, True),
    (7, 3, 3, False),
    (None, 3, 3, False),
    *((doc_id, doc_id, 1, True) for doc_id in (4, 5, 6, 11, 11, None)),
    (8, 8, 2, True),
    (9, 8, 2, False),
    (10, 10, 2, True),
    (10, 10, 2, False),
]
RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_sample_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = fetch_sql_rows(data_dir, "documents", plans_sql.EXACT_DUPLICATES)
    assert_rows(plans.exact_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize(
    "digest", [sha256, lambda _: F.lit("same")], ids=["sha256", "colliding"]
)
@pytest.mark.parametrize("partitions", [1, 5])
def test_groups_edge_case_rows_by_content(spark, digest, partitions):
    df = documents(spark, ROWS).repartition(partitions)
    assert_rows(
        find_exact_duplicates(df, salts=2, digest=digest).select(RESULT_COLUMNS),
        EXPECTED_GROUPS,
    )


def test_digest_is_computed_from_normalised_text(spark):
    (row,) = find_exact_duplicates(documents(spark, [(1, "é\n\n b ")])).collect()
    assert row.digest == hashlib.sha256("é b ".encode()).hexdigest()


def test_keeps_one_row_for_a_heavily_skewed_key(spark):
    df = spark.range(0, 9000, numPartitions=12).selectExpr(
        "9000 - id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        groups = find_exact_duplicates(df, salts=4).filter("group_size > 1")
        expected = [(3, 3000, True, 1), (3, 3000, False, 2999)]
        assert_rows(groups.groupBy(RESULT_COLUMNS[1:]).count(), expected)


def test_dropping_duplicates_preserves_all_columns(spark):
    df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    expected = [ROWS[index] for index in (1, 3, 4, 5, 7, 8, 10, 11, 12)]
    assert_rows(
        deduped_df.select("doc_id", "text", "key"),
        [(*row, "own key") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])
