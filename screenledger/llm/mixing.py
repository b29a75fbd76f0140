"""Resample a corpus to target domain weights, allowing soft domain membership.

A classifier assigns each document a posterior over the domains. A nonnegative sampling rate is
then fitted per document so that each domain's expected token count meets its target.
Only built-in Spark functions are used; each pass collects one value per domain to the driver.
"""

import math
import operator
import warnings
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.llm.corpus import (
    DOCUMENT_KEY,
    sample_labelled_texts,
    replicate_documents,
    select_texts,
    deterministic_uniform,
    words,
)
from screenledger.sources.workspace import ScratchTables, materialize

# Number of feature-hashing buckets, which bounds the size of the broadcast weights table.
_HASH_BUCKETS = 1 << 17
# Weight given to the pooled word frequencies when smoothing each domain's frequencies.
_SMOOTHING = 0.1
_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model over hashed words, with a prior per domain and `log_ratios` per `bucket`."""

    priors: Sequence[float]
    weights: DataFrame

    def posteriors(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash`, `n_rows`, `n_tokens` and `posterior` per distinct document.

        Tokens are words. Summed log ratios are divided by the square root of the token count, since
        words in a text are highly correlated and would otherwise give overconfident posteriors.
        """
        domain_indices = range(len(self.priors))
        log_ratio_sums = (
            select_texts(documents)
            .withColumn("words", words("text"))
            .withColumn("n_tokens", F.size("words").cast("long"))
            .select(
                *DOCUMENT_KEY,
                "n_tokens",
                F.posexplode_outer("words").alias("place", "word"),
            )
            .withColumn("bucket", _hash_bucket("word"))
            .join(F.broadcast(self.weights), "bucket", "left")
            .groupBy(*DOCUMENT_KEY, "n_tokens")
            .agg(
                F.count_if(F.expr("coalesce(place, 0) = 0")).alias("n_rows"),
                F.array(
                    *(F.sum(F.col("log_ratios")[index]) for index in domain_indices)
                ).alias("sums"),
            )
        )
        scale = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
        logits = [
            F.coalesce(F.col("sums")[index], F.lit(0.0)) / scale
            + (math.log(prior) if prior else -math.inf)
            for index, prior in enumerate(self.priors)
        ]
        exp_logits = [
            F.exp(F.col("logits")[index] - F.array_max("logits"))
            for index in domain_indices
        ]
        posterior = F.array(
            *(value / _sum_columns(exp_logits) for value in exp_logits)
        ).alias("posterior")
        return log_ratio_sums.withColumn("logits", F.array(*logits)).select(
            *DOCUMENT_KEY, "n_rows", "n_tokens", posterior
        )


def fit_domain_classifier(
    labelled: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Train a classifier for `domains` on rows of `text` and `domain`, ignoring other domains.

    A domain with no training rows is never predicted. If no domain has any, all are equally likely.
    """
    training_rows = labelled.filter(F.col("domain").isin(*domains))
    count_exprs = [F.count_if(F.col("domain") == domain) for domain in domains]
    domain_sizes = training_rows.agg(*count_exprs).first()
    bucket_counts = materialize(
        training_rows.select("domain", F.explode(words("text")).alias("word"))
        .groupBy(_hash_bucket("word").alias("bucket"))
        .agg(F.array(*count_exprs).alias("counts"), F.count("*").alias("pooled"))
    )
    count_cols = [F.col("counts")[index] for index in range(len(domains))]
    token_totals = [
        total or 1 for total in bucket_counts.agg(*map(F.sum, count_cols)).first()
    ]
    pooled_frequency = F.col("pooled") / sum(token_totals)
    log_ratios = [
        F.log((1 - _SMOOTHING) * count / total / pooled_frequency + _SMOOTHING)
        for count, total in zip(count_cols, token_totals)
    ]
    return DomainClassifier(
        [
            size / sum(domain_sizes) if any(domain_sizes) else 1 / len(domain_sizes)
            for size in domain_sizes
        ],
        bucket_counts.select("bucket", F.array(*log_ratios).alias("log_ratios")),
    )


def fit_sampling_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    *,
    token_budget: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling `rate` in [0, `max_rate`] to rows of `n_rows`, `n_tokens` and `posterior`.

    Starting from uniform rates, projected gradient descent minimises the sum over domains of
    (expected - target)^2 / available, measured in tokens. The gradient is computed per token, so a
    step size of 1 is stable for any input. Each step runs one aggregation over the rows.

    Targets split `token_budget` (default: the corpus size) in proportion to `weights`. The fit
    converges when no domain changes by more than `tolerance` of the budget in one step. Warns if it
    has not converged after `max_steps`, or if the best mixture misses a target by more than 1% of
    the budget.
    """
    checkpoints = ScratchTables()
    rates = checkpoints.advance(memberships)
    available_tokens = _expected_tokens(
        rates.withColumn("rate", F.lit(1.0)), len(weights)
    )
    if not any(available_tokens):
        return rates.withColumn("rate", F.lit(min(1.0, max_rate)))
    budget = sum(available_tokens) if token_budget is None else token_budget
    targets = [budget * weight / sum(weights) for weight in weights]
    initial_rate = min(budget / sum(available_tokens), max_rate)
    rates, expected = rates.withColumn("rate", F.lit(initial_rate)), [
        initial_rate * size for size in available_tokens
    ]
    for step in range(1, max_steps + 1):
        gradient = _sum_columns(
            F.col("posterior")[index] * ((expected[index] - targets[index]) / size)
            for index, size in enumerate(available_tokens)
            if size
        )
        projected_rate = F.least(
            F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(max_rate)
        )
        rates = rates.withColumn("rate", projected_rate)
        if step % _CHECKPOINT_INTERVAL == 0:
            rates = checkpoints.advance(rates)
        previous, expected = expected, _expected_tokens(rates, len(weights))
        if _max_abs_difference(expected, previous) <= tolerance * budget:
            break
    else:
        warnings.warn(
            f"the rates have not settled after {max_steps} steps", stacklevel=2
        )
    if (max_error := _max_abs_difference(expected, targets)) > 0.01 * budget:
        warnings.warn(
            f"the mixture misses a domain's target by {max_error:.0f} tokens",
            stacklevel=2,
        )
    return rates


def build_mixture_plan(
    documents: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    *,
    token_budget: float | None = None,
    max_rate: float = math.inf,
    max_training_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document are needed to meet the domain weights in `targets`.

    `labels` provides the `domain` for a subset of `doc_id`s; the classifier trains on at most
    `max_training_rows` of them. Returns one row per distinct document with `doc_id`, `text_hash`,
    `n_rows`, `n_tokens`, `posterior` (ordered as in `targets`), `rate` and `copies`. `copies` is
    the rate stochastically rounded using `seed`, so its expected value equals the rate.
    Underrepresented domains are oversampled until they meet their target, unless capped by
    `max_rate`.

    Null or empty texts have no tokens and use the prior as their posterior; long texts are not
    truncated. Duplicate rows form one document: all `n_rows` count, and each gets `copies`. Null
    ids are sampled like any other, while null labels and other columns are ignored. With no labels,
    domains are indistinguishable and all rates are equal. Empty input returns no rows.
    """
    if min(targets.values(), default=0) < 0 or not any(targets.values()):
        raise ValueError(
            "target weights must be nonnegative, and at least one positive"
        )
    labelled = sample_labelled_texts(documents, labels, "domain", max_training_rows)
    memberships = fit_domain_classifier(labelled, list(targets)).posteriors(documents)
    weights = list(targets.values())
    rates = fit_sampling_rates(
        memberships, weights, token_budget=token_budget, max_rate=max_rate
    )
    return rates.withColumn(
        "copies",
        F.floor(F.col("rate") + deterministic_uniform(*DOCUMENT_KEY, F.lit(seed))),
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its `copies` from `build_mixture_plan`, preserving all columns."""
    return replicate_documents(documents, plan, "copies")


def _hash_bucket(word_col: str) -> Column:
    return F.pmod(F.xxhash64(word_col), F.lit(_HASH_BUCKETS))


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def _expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    tokens = F.col("rate") * F.col("n_tokens") * F.col("n_rows")
    totals = rates.agg(
        *(F.sum(tokens * F.col("posterior")[index]) for index in range(n_domains))
    )
    return [total or 0.0 for total in totals.first()]


def _max_abs_difference(left: Sequence[float], right: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right))
