"""Test the label model against known accuracies and the quality scorer against held-out labels."""

import math
import re
import string
from collections import Counter
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from screenledger.llm import plans
from screenledger.llm.corpus import words
from screenledger.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    fit_quality_model,
    prose_labellers,
)
from tests.llm.brute_force import dawid_skene
from tests.llm.support import documents, make_edge_case_rows, read_sample_rows
from tests.support import assert_rows, frame, sample_dir


@pytest.fixture(scope="module")
def simulated():
    """Simulate votes from labellers with known accuracies on a corpus with 70% good documents."""
    rng = np.random.default_rng(1)
    accuracies = {"sharp": 0.95, "fair": 0.8, "weak": 0.65, "weaker": 0.6, "blind": 0.5}
    true_labels = (rng.random((40_000, 1)) < 0.7).astype(int)
    votes = np.where(
        rng.random((40_000, 5)) < list(accuracies.values()),
        true_labels,
        1 - true_labels,
    )
    votes = np.where(rng.random(votes.shape) < 0.2, ABSTAIN, votes)
    votes = np.where(rng.random(votes.shape) < 0.1, None, votes)
    return accuracies, Counter(map(tuple, votes.tolist()))


def test_label_model_recovers_accuracies_without_ground_truth(spark, simulated):
    accuracies, pattern_counts = simulated
    model = fit_label_model(tuple(accuracies), pattern_counts)
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.priors[GOOD] == pytest.approx(0.7, abs=0.03)
    votes_df = frame(
        spark, "votes array<int>", [([GOOD, None, BAD, BAD, BAD],), ([None] * 5,)]
    )
    (minority_posterior,), (no_votes_posterior,) = votes_df.select(
        model.posterior(F.col("votes"))
    ).collect()
    assert minority_posterior > 0.8
    assert no_votes_posterior == pytest.approx(model.priors[GOOD])


def test_warns_when_fit_does_not_converge(simulated):
    accuracies, pattern_counts = simulated
    with pytest.warns(UserWarning, match="not settled"):
        fit_label_model(tuple(accuracies), pattern_counts, max_steps=2)


def test_scorer_accuracy_on_held_out_documents(spark):
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels")
    }
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    model = fit_quality_model(
        documents(spark, [row for row in rows if row[0] not in quality_labels])
    )
    scores = model.score(
        documents(spark, [row for row in rows if row[0] in quality_labels])
    ).collect()
    for label, min_recall in [(GOOD, 0.98), (BAD, 0.9)]:
        is_correct = [
            (score >= 0.5) == label
            for doc_id, score in scores
            if quality_labels[doc_id] == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_soft_labels_and_scores_match_python_reference(spark):
    doc_id_by_text = {
        row["text"]: row["doc_id"] for row in read_sample_rows("documents")
    }
    rows = sorted((doc_id, text) for text, doc_id in doc_id_by_text.items())
    docs_df = documents(spark, rows)
    votes_col = F.array(*prose_labellers().values())
    model = fit_quality_model(docs_df)
    votes_df = docs_df.withColumn("words", words("text")).select(
        votes_col.alias("votes")
    )
    actual = votes_df.select("votes", model.labels.posterior(F.col("votes"))).collect()
    expected = dawid_skene([tuple(votes) for votes, _ in actual])
    assert [posterior for _, posterior in actual] == pytest.approx(expected, abs=1e-3)

    feature_index = cache(HashingTF(numFeatures=model.scorer.numFeatures).indexOf)
    weights = model.scorer.coefficients.toArray()
    expected_scores = {}
    for doc_id, text in sorted(rows, key=lambda row: len(row[1]))[:120:3]:
        tokens = text.split()
        num_repeats = sum(first == second for first, second in pairwise(tokens))
        tokens += re.findall(f"[{re.escape(string.punctuation)}]+", text)
        num_uppercase_runs = sum(
            is_upper and len(list(run)) > 1
            for is_upper, run in groupby(text, str.isupper)
        )
        tokens += ["<repeated word>"] * num_repeats + [
            "<shouted word>"
        ] * num_uppercase_runs
        counts = Counter(map(feature_index, tokens))
        margin = sum(weights[n] * counts[n] for n in counts) / math.hypot(
            *counts.values()
        )
        expected_scores[doc_id] = 1 / (1 + math.exp(-margin - model.scorer.intercept))
    actual_scores = dict(
        plans.quality_scores(spark, sample_dir("sf0.01")).drop("kept").collect()
    )
    assert {
        doc_id: actual_scores[doc_id] for doc_id in expected_scores
    } == pytest.approx(expected_scores, abs=1e-3)


def test_filter_stays_accurate_with_a_million_duplicates(spark, tmp_path):
    sample_df = spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet")[
        "doc_id", "text"
    ]
    duplicates_df = spark.range(10**6, 2 * 10**6).selectExpr(
        "id", "if(id % 9 = 0, 'Click here', '')"
    )
    sample_df.union(duplicates_df).write.parquet(str(tmp_path / "documents.parquet"))
    scores_df = plans.quality_scores(spark, str(tmp_path)).filter("doc_id < 1000000")
    predictions = dict(scores_df.select("doc_id", "kept").collect())
    for label, min_recall in [(GOOD, 0.98), (BAD, 0.9)]:
        labelled_ids = [
            row["doc_id"]
            for row in read_sample_rows("labels")
            if row["quality"] == label
        ]
        assert (
            np.mean([predictions[doc_id] == label for doc_id in labelled_ids])
            >= min_recall
        )


def test_scores_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows())
    scores = fit_quality_model(docs_df).score(docs_df).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert {row.doc_id for row in scores if row.score == 0} == {900, 901, 902, None}
    assert len({row.score for row in scores if row.doc_id == 905}) == 1
    assert all(0 <= row.score <= 1 for row in scores)


def test_empty_training_set_falls_back_to_default_scores(spark):
    model = fit_quality_model(documents(spark, []))
    assert_rows(model.score(documents(spark, [])), [])
    assert_rows(
        model.score(documents(spark, [(1, "text"), (2, None)])), [(1, 0.5), (2, 0.0)]
    )
