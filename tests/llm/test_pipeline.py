"""Test that each pipeline stage removes only the rows it is meant to filter out."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from screenledger.llm import corpus, mixing, policy
from screenledger.sources.workspace import intermediates, materialize
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    map_in_parallel,
    write_tables,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    frame,
    physical_plan,
    rows_of,
    sample_dir,
    settings,
)


def inputs(spark, data_dir, rows):
    return write_tables(
        data_dir,
        documents=documents(spark, rows).withColumn(
            "lang", F.expr("if(doc_id < 5, 'en', NULL)")
        ),
        labels=frame(
            spark, "doc_id long, quality int, toxic int", [(1, 1, 0), (2, None, None)]
        ),
        benchmark=frame(
            spark,
            "item_id long, text string",
            [(1, generate_prose("item", 20)), (2, None)],
        ),
    )


@pytest.mark.filterwarnings("ignore:the mixture misses")
def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = generate_prose("original", 8000)
    # The insult is synthetic test data.
    injected_rows = [
        (10, "You are a worthless idiot."),
        (11, generate_prose(1).replace(" ", "\n")),
        (12, original),
        (13, f"{original} Postscript"),
        (14, f"{generate_prose(14)} {generate_prose('item', 20)}"),
        (906, generate_prose("item", 20)),
    ]
    data_dir = inputs(
        spark,
        tmp_path,
        [(n, generate_prose(n)) for n in range(10)]
        + injected_rows
        + make_edge_case_rows(),
    )
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_removed_ids = {
        "toxicity": [10],
        "exact_dedup": [11, 901, None, 905],
        "simhash_near_dedup": [13, 902],
        "decontamination": [14, 906],
    }
    for name, stage in corpus_pipeline.STAGES:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes
        if name in expected_removed_ids:
            removed_df = previous_df.select("doc_id", "text").exceptAll(
                docs_df.select("doc_id", "text")
            )
            assert_rows(
                removed_df.select("doc_id"),
                [(doc_id,) for doc_id in expected_removed_ids[name]],
            )
    labels_df = policy.build_domain_labels(
        previous_df, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    plan = mixing.build_mixture_plan(
        previous_df, labels_df, policy.DOMAIN_WEIGHTS
    ).collect()
    copy_counts = {(row.doc_id, row.text_hash): row.copies for row in plan}
    hashed_rows = previous_df.select(
        F.struct("*"), F.xxhash64(corpus.text_or_empty())
    ).collect()
    assert set(copy_counts.values()) == {0, 1}
    assert_rows(
        docs_df,
        [
            row
            for row, text_hash in hashed_rows
            for _ in range(copy_counts[row.doc_id, text_hash])
        ],
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_every_stage_handles_empty_input(spark, tmp_path):
    data_dir = inputs(spark, tmp_path, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    assert (
        map_in_parallel(lambda stage: rows_of(stage(spark, docs_df, data_dir)), stages)
        == [[]] * 5
    )


def test_full_pipeline_deduplicates_and_resamples_documents(spark):
    data_dir = sample_dir("sf0.01")
    with intermediates() as tables:
        output_rows = corpus_pipeline.run(spark, data_dir).collect()
        assert sum(table.exists() for table in tables) == 1
    source_rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    assert set(output_rows) < set(source_rows)
    assert (
        len({row.text for row in output_rows})
        == len(set(output_rows))
        < len(output_rows)
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(0, "SortMergeJoin"), (10, "BroadcastHashJoin")]
)
def test_decisions_are_broadcast_only_within_row_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(corpus, "BROADCAST_DECISIONS", limit)
    docs_df = documents(
        spark, [(1, "kept"), (1, "dropped"), (None, "twice"), (None, "twice")]
    )
    verdicts_df = corpus.select_texts(docs_df).withColumn(
        "stays", F.col("text") != "dropped"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = corpus.deduplicate_by_verdicts(
            docs_df, verdicts_df, "stays"
        ).select("doc_id", "text")
        assert_rows(deduplicated_df, [(1, "kept"), (None, "twice")])
    assert join in physical_plan(deduplicated_df)


def test_sample_is_bounded_uniform_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS value")
    first, second = (
        rows_of(corpus.bounded_sample(df.repartition(n), 300)) for n in (1, 7)
    )
    assert_same_rows(first, second)
    assert len(set(first)) == len(first) == 300
    assert 0.4 < sum(value < 15_000 for (value,) in first) / len(first) < 0.6


def test_duplicates_do_not_count_toward_sample_limit(spark):
    docs_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "if(id < 50, string(id), '') AS text"
    )
    labels_df = docs_df.selectExpr("doc_id", "1 AS label")
    assert corpus.bounded_sample(docs_df.select("text"), 300).count() == 51
    assert [
        corpus.sample_labelled_texts(docs_df, labels_df, "label", n).count()
        for n in (20, 300)
    ] == [20, 51]
