"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labellers vote on every document. Expectation-maximisation estimates each
labeller's accuracy from their agreement (Dawid and Skene, 1979). The resulting soft labels train
a logistic regression on hashed tokens, which generalises to documents that no heuristic covers.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows
from screenledger.llm.corpus import bounded_sample, select_texts, words
from screenledger.sources.workspace import ScratchTables

BAD, GOOD, ABSTAIN = 0, 1, 2
# Vote pattern counts are collected to the driver; there are at most 4 ** MAX_LABELLERS patterns.
MAX_LABELLERS = 10

# Frequent function words of English, German, French and Spanish.
_FUNCTION_WORDS = """
    the of and to in a is that for it as was with be by on are this from or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los se del las por con no una su para es al lo
""".split()
_NUM_FEATURES = 1 << 16


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with class `priors` and `likelihoods[labeller, true class, vote]`."""

    names: tuple[str, ...]
    priors: np.ndarray
    likelihoods: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = (self.likelihoods * self.priors[:, None])[:, :, [BAD, GOOD]]
        accuracy = np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))
        return dict(zip(self.names, accuracy.tolist()))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is `GOOD` given its array of votes."""
        log_odds = F.lit(float(np.log(self.priors[GOOD] / self.priors[BAD])))
        for index, log_likelihoods in enumerate(np.log(self.likelihoods)):
            log_ratios = F.lit((log_likelihoods[GOOD] - log_likelihoods[BAD]).tolist())
            log_odds += F.zeroifnull(F.get(log_ratios, votes[index]))
        return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class QualityModel:
    """A label model and the classifier trained from it. `scorer` is None for an empty corpus."""

    labels: LabelModel
    scorer: LogisticRegressionModel | None

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its text is high quality.

        Null, empty and blank texts score 0, and long texts are not truncated. Null ids and
        duplicate rows are preserved, identical texts get the same score, and other columns are
        ignored. A model fitted on an empty table scores all non-blank texts 0.5.
        """
        df = _with_features(_with_words(select_texts(documents)))
        probability = F.lit(0.5)
        if self.scorer is not None:
            df = self.scorer.transform(df)
            probability = vector_to_array("probability")[GOOD]
        score = F.when(F.size("words") > 0, probability).otherwise(0.0)
        return df.select("doc_id", score.alias("score"))


def vote(bad: Column, good: Column | None = None) -> Column:
    """Build a labeller that votes `BAD` if `bad`, else `GOOD` if `good`, else `ABSTAIN`."""
    return (
        F.when(bad, BAD)
        .when(F.lit(False) if good is None else good, GOOD)
        .otherwise(ABSTAIN)
    )


def prose_labellers() -> dict[str, Column]:
    """Return heuristic labellers for English, German, French and Spanish prose.

    A labeller is an expression over a document's `text` and its array of `words`. It abstains when
    inconclusive and is null when it does not apply, for example when the text is too short.
    """
    n_words = F.greatest(F.size("words"), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)) / n_words

    def vote_by_range(
        ratio: Column, low: float, high: float, votes: list[int]
    ) -> Column:
        """Select the vote for a ratio below `low`, between `low` and `high`, or from `high` up."""
        return F.lit(votes)[
            F.width_bucket(ratio, F.lit(low), F.lit(high), 1).cast("int")
        ]

    n_function_words = F.size(
        F.filter("words", lambda word: word.isin(_FUNCTION_WORDS))
    )
    lexical_diversity = F.size(F.array_distinct("words")) / F.pow(n_words, 0.8)
    lines = F.split("text", "\n+")
    bad_to_good = [BAD, ABSTAIN, GOOD]
    general_rules = {
        "symbols": vote_by_range(
            match_rate(r"[|#$%&*^~=<>{}]+|[!?]{2,}"), 0.03, 0.15, bad_to_good[::-1]
        ),
        "shouting": vote(_count_uppercase_runs() / n_words > 0.25),
        "stutter": vote(_count_repeated_words() / n_words > 0.2),
        "repeated_lines": vote(F.size(F.array_distinct(lines)) < 0.6 * F.size(lines)),
    }
    long_text_rules = {
        "word_length": vote(~(F.length("text") / n_words).between(4, 11)),
        "function_words": vote_by_range(
            n_function_words / n_words, 0.1, 0.18, bad_to_good
        ),
        "sentences": vote_by_range(
            match_rate(r"[.?]\s+\p{Lu}\p{Ll}"), 0.015, 0.04, bad_to_good
        ),
        "variety": vote_by_range(lexical_diversity, 0.8, 1.4, bad_to_good),
    }
    return general_rules | {
        name: F.when(n_words >= 30, rule) for name, rule in long_text_rules.items()
    }


def fit_quality_model(
    documents: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    *,
    max_training_rows: int = 20_000,
) -> QualityModel:
    """Estimate the labellers' accuracies on all `documents` and train the classifier.

    The classifier is trained on the soft labels of up to `max_training_rows` distinct texts. Both
    steps deduplicate texts, so duplicates do not affect the model.
    `labellers` defaults to `prose_labellers()`.
    """
    labellers = prose_labellers() if labellers is None else labellers
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"between 1 and {MAX_LABELLERS} labellers are needed")
    votes = F.array(*labellers.values())
    corpus = select_texts(documents)
    text_votes = (
        _with_words(corpus).select("text_hash", votes.alias("votes")).distinct()
    )
    patterns = text_votes.groupBy("votes").count().collect()
    label_model = fit_label_model(
        tuple(labellers), {tuple(votes): n for votes, n in patterns}
    )
    sample = _with_words(bounded_sample(corpus.select("text"), max_training_rows))
    sample = sample.withColumn("votes", votes)
    if sample.isEmpty():
        return QualityModel(label_model, None)
    with ScratchTables() as scratch:
        soft_label = label_model.posterior(F.col("votes")).alias("good")
        examples = scratch.store(_with_features(sample).select("features", soft_label))
        weighted_labels = explode_rows(
            {"label": GOOD, "weight": F.col("good")},
            {"label": BAD, "weight": 1 - F.col("good")},
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.02, elasticNetParam=0.5, tol=1e-3
        )
        return QualityModel(
            label_model, estimator.fit(examples.select("features", weighted_labels))
        )


def fit_label_model(
    names: tuple[str, ...],
    pattern_counts: Mapping[tuple[int | None, ...], int],
    *,
    tolerance: float = 1e-6,
    max_steps: int = 1000,
) -> LabelModel:
    """Fit a label model by expectation-maximisation on document counts per vote pattern.

    Initialising from the majority vote determines which latent class is `GOOD`. Abstention is
    modelled as a vote, so labellers that only vote `BAD` or abstain are weighted correctly. Null
    votes are treated as missing data and ignored.
    """
    patterns = sorted(pattern_counts, key=repr)
    counts = np.array([pattern_counts[pattern] for pattern in patterns], float)
    one_hot = np.array(patterns, float).reshape(len(patterns), len(names), 1) == (
        BAD,
        GOOD,
        ABSTAIN,
    )
    posteriors = _normalise(one_hot.sum(axis=1)[:, [BAD, GOOD]] + 0.1)
    for _ in range(max_steps):
        expected = posteriors * counts[:, None]
        priors = _normalise(expected.sum(axis=0) + 1)
        likelihoods = _normalise(
            np.einsum("pc,plv->lcv", expected, one_hot) + _prior_pseudocounts()
        )
        log_joint = np.einsum("plv,lcv->pc", one_hot, np.log(likelihoods)) + np.log(
            priors
        )
        prev_posteriors = posteriors
        posteriors = _normalise(np.exp(log_joint))
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=tolerance):
            break
    else:
        warnings.warn(
            f"the label model has not settled after {max_steps} steps", stacklevel=2
        )
    return LabelModel(names, priors, likelihoods)


def _prior_pseudocounts() -> np.ndarray:
    """Return a weak prior, indexed by true class and vote, that favours correct votes."""
    return np.array([[1.0, 0.25, 1.0], [0.25, 1.0, 1.0]])


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", words("text"))


def _count_repeated_words() -> Column:
    return F.expr("size(filter(words, (word, place) -> word = get(words, place - 1)))")


def _count_uppercase_runs() -> Column:
    return F.regexp_count("text", F.lit(r"\p{Lu}{2,}"))


def _with_features(df: DataFrame) -> DataFrame:
    """Add L2-normalised hashed term frequencies as `features`.

    Terms are words, punctuation runs, and marker tokens for repeated words and uppercase runs.
    """
    tokens = F.concat(
        "words",
        F.regexp_extract_all("text", F.lit(r"\p{Punct}+"), 0),
        F.array_repeat(F.lit("<repeated word>"), _count_repeated_words()),
        F.array_repeat(F.lit("<shouted word>"), _count_uppercase_runs()),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=_NUM_FEATURES
    )
    term_frequencies = hashing_tf.transform(df.withColumn("tokens", tokens))
    return Normalizer(inputCol="counts", outputCol="features").transform(
        term_frequencies
    )
