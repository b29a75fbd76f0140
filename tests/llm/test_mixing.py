"""Test that sampling rates are optimal and on target, and that the classifier generalises."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenledger.llm import plans, policy
from screenledger.llm.corpus import select_texts
from screenledger.llm.mixing import (
    apply_mixture,
    fit_sampling_rates,
    build_mixture_plan,
)
from tests.llm.brute_force import compute_domain_posteriors, projected_rates
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import assert_rows, frame, sample_dir

MEMBERSHIPS_SCHEMA = "n_rows long, n_tokens long, posterior array<double>"
LABELS_SCHEMA = "doc_id long, domain string"


def collect_fitted_rates(spark, rows, weights, **options):
    rates_df = fit_sampling_rates(
        frame(spark, MEMBERSHIPS_SCHEMA, rows), weights, **options
    )
    return [row.rate for row in rates_df.orderBy("n_tokens").collect()]


def test_soft_membership_rates_meet_targets_with_minimal_adjustment(spark):
    posteriors = np.random.default_rng(1).dirichlet([0.15] * 3, 60)
    tokens = np.arange(100, 160)
    weights = np.array([0.4, 0.35, 0.25])
    domain_tokens = (posteriors * tokens[:, None]).T
    multipliers = np.linalg.solve(
        domain_tokens @ posteriors, weights * tokens.sum() - domain_tokens.sum(axis=1)
    )
    rows = [
        (1, size, posterior)
        for size, posterior in zip(tokens.tolist(), posteriors.tolist())
    ]
    assert collect_fitted_rates(spark, rows, weights.tolist()) == pytest.approx(
        1 + posteriors @ multipliers, abs=0.01
    )


def test_clips_rates_and_warns_on_missed_target_or_non_convergence(spark):
    rows = [(1, 10, [1.0, 0.0, 0.0]), (2, 45, [0.0, 1.0, 0.0])]
    with pytest.warns(UserWarning, match="misses a domain's target by 70 tokens"):
        assert collect_fitted_rates(spark, rows, [1, 0, 0], max_rate=3) == [3, 0]
    with pytest.warns(UserWarning, match="not settled"):
        actual = collect_fitted_rates(
            spark, rows, [1, 1, 0], token_budget=18, max_steps=1
        )
    assert actual == pytest.approx([0.9, 0.1])


@pytest.mark.filterwarnings("error:the mixture misses")
def test_upsamples_rare_domain_to_its_target(spark):
    rows = [(1, 20, [1.0, 0.0]), (1, 980, [0.0, 1.0])]
    assert collect_fitted_rates(spark, rows, [14, 86]) == pytest.approx([7, 860 / 980])
    corpus = documents(
        spark,
        [(1, generate_prose(1, 100, ["xa", "yo", "zu"])), (2, generate_prose(2, 4900))],
    )
    labels = frame(spark, LABELS_SCHEMA, [(1, "rare"), (2, "usual")])
    plan = build_mixture_plan(corpus, labels, {"rare": 14, "usual": 86}).collect()
    rare_tokens = sum(row.rate * row.n_tokens * row.posterior[0] for row in plan)
    assert rare_tokens == pytest.approx(700, abs=1)


def test_sample_mixture_meets_domain_weights_and_predicts_true_language(spark):
    plan = (
        plans.domain_mixture(spark, sample_dir("sf0.01")).toPandas().set_index("doc_id")
    )
    for domain, weight in policy.DOMAIN_WEIGHTS.items():
        token_share = plan.n_tokens * plan[f"p_{domain}"] / plan.n_tokens.sum()
        assert (token_share * plan.rate).sum() == pytest.approx(weight, abs=0.001)
        assert (token_share * plan.copies).sum() == pytest.approx(weight, abs=0.04)
    assert ((plan.copies - plan.rate).abs() < 1).all() and (plan.rate >= 0).all()
    labelled_ids = [row["doc_id"] for row in read_sample_rows("labels")]
    holdout = plan.drop(labelled_ids).query("p_low_quality < 0.5")
    language = {
        row["doc_id"]: f"p_{row['lang']}" for row in read_sample_rows("documents")
    }
    assert (
        holdout.filter(like="p_").idxmax(axis=1) == holdout.index.map(language)
    ).mean() > 0.97


def test_posteriors_and_zero_clipped_rates_match_numpy_reference(spark):
    rng = random.Random(1)
    shared_words = "red green blue".split()
    vocabularies = {
        name: shared_words + [f"{name}{n}" for n in range(6)] for name in "abc"
    }
    domains = rng.choices("abc", [6, 3, 1], k=90)
    texts = [
        " ".join(rng.choices(vocabularies[name], k=rng.randint(1, 12)))
        for name in domains
    ]
    labels = list(enumerate(domains))[:50]
    targets = {"a": 3, "b": 47, "c": 50}
    plan = build_mixture_plan(
        documents(spark, enumerate(texts)), frame(spark, LABELS_SCHEMA, labels), targets
    )
    actual = plan.orderBy("doc_id").toPandas()
    posteriors = compute_domain_posteriors(
        set(zip(texts[:50], domains)), targets, texts
    )
    expected = projected_rates(
        posteriors, actual.n_tokens.to_numpy(), list(targets.values())
    )
    assert np.stack(actual.posterior) == pytest.approx(posteriors)
    assert actual.rate.to_numpy() == pytest.approx(expected, abs=0.02)
    assert ((actual.rate == 0) & (expected == 0)).sum() >= 5


def test_heavily_upsampled_document_is_spread_across_partitions(spark):
    copies = {1: 10**7, 2: 0, 3: 1, 4: 64, 5: 65, 6: 4097}
    corpus = frame(
        spark, "doc_id long, text string", [(doc_id, "text") for doc_id in copies]
    )
    copies_col = F.element_at(F.lit(list(copies.values())), F.col("doc_id").cast("int"))
    mixed_df = apply_mixture(
        corpus, select_texts(corpus).withColumn("copies", copies_col)
    )
    partition_counts = (
        mixed_df.groupBy("doc_id", F.spark_partition_id()).count().toPandas()
    )
    assert (
        partition_counts.groupby("doc_id")["count"].sum().to_dict() | {2: 0} == copies
    )
    assert partition_counts["count"].max() < 10**7 / 20


def test_supports_copy_counts_above_int32_max(spark, monkeypatch):
    monkeypatch.setattr("screenledger.llm.corpus.FAN_OUT", 100_000)
    monkeypatch.setattr("screenledger.llm.corpus._COPIES_PER_TASK", 10**9)
    corpus = frame(spark, "doc_id long, text string", [(1, "text")])
    mixed_df = apply_mixture(
        corpus, select_texts(corpus).withColumn("copies", F.lit(3 * 10**9))
    )
    assert mixed_df.take(2) == [(1, "text")] * 2


def test_handles_edge_case_rows(spark):
    rows = [
        (n, generate_prose(n, syllables=["xa", "yo", "zu"])) for n in range(4)
    ] + make_edge_case_rows()
    labels = [
        (0, "rare"),
        (0, "rare"),
        (1, None),
        (2, "unlisted"),
        (None, "rare"),
        (904, "usual"),
    ]
    corpus = documents(spark, rows)
    targets = {"rare": 1, "usual": 99}
    plan = build_mixture_plan(corpus, frame(spark, LABELS_SCHEMA, labels), targets)
    plan_by_id = {row.doc_id: row for row in plan.collect()}
    assert plan.count() == len(set(rows))
    assert (plan_by_id[905].n_rows, plan_by_id[904].n_tokens) == (2, 60_000)
    assert plan_by_id[900].n_tokens == 0 and plan_by_id[900].posterior == pytest.approx(
        [0.5, 0.5]
    )
    assert plan_by_id[3].rate == pytest.approx(2.5, abs=0.3)
    mixed_df = apply_mixture(corpus, plan)
    assert mixed_df.dtypes == corpus.dtypes
    expected = [
        (row.doc_id,) for row in plan.collect() for _ in range(row.n_rows * row.copies)
    ]
    assert_rows(mixed_df.select("doc_id"), expected)


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    empty_labels = frame(spark, LABELS_SCHEMA, [])
    targets = {"a": 1, "b": 1}
    assert_rows(build_mixture_plan(documents(spark, []), empty_labels, targets), [])
    unlabelled_plan = build_mixture_plan(
        documents(spark, [(1, "some text")]), empty_labels, targets
    )
    assert_rows(
        unlabelled_plan.select("posterior", "rate", "copies"), [([0.5, 0.5], 1.0, 1)]
    )
    with pytest.raises(ValueError, match="nonnegative"):
        build_mixture_plan(documents(spark, []), empty_labels, {"a": 1, "b": -1})
