"""Toxicity scoring based on clause matching with a weighted finite-state grammar.

The grammar is defined in `transducers` and its four-language vocabulary in `lexicons`. Labelled
documents are used to learn additional insults and to calibrate hit weights into a probability.
"""

import json
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from screenledger.functions.columns import explode_rows
from screenledger.llm import transducers
from screenledger.llm.corpus import sample_labelled_texts, text_or_empty
from screenledger.llm.lexicons import GRAMMAR_WORDS, SEED_LEXICON
from screenledger.llm.transducers import HARM, HITS, INSULT, WORD, Transducer
from screenledger.models.logistic import fit_logistic
from screenledger.operators.joins import lookup
from screenledger.sources.workspace import ScratchTables

# Prior pseudo-examples: the hit weights of a ten-word text, paired with its toxic label.
# Each has a sample weight of `prior_rows`, which the labelled data has to outweigh.
_PRIOR_WORDS = 10
_PRIORS = (
    ({}, 0),
    ({"plain": 1}, 0),
    ({"plain": 2}, 1),
    ({"aimed": 3}, 1),
    ({"threatening": 5}, 1),
    ({"negated": 1}, 0),
    ({"reported": 1.5}, 0),
)
# Minimal regularization to keep the coefficients finite when the training data is separable.
_REG_PARAM = 1e-5
_CLASSES = (("toxic", 1), ("clean", 0))
_STEM_LENGTHS = range(3, 9)
_TOKEN_PATTERN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[,:\"“”„«»]")
_CLAUSE_END_PATTERN = re.compile(r"[.!?;]+[\"”»]?|\n")
_MATCHES_TYPE = pa.struct(
    {
        **dict.fromkeys(HITS, pa.float64()),
        "n_words": pa.int64(),
        "n_clauses": pa.int64(),
        "worst_clause": pa.string(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A term-to-word-class lexicon and logistic regression coefficients for the matched clauses.

    `weights` has one coefficient per log-scaled hit type, in `HITS` order, followed by one for the
    log-scaled density of plain hits (per 100 words, excluding the first hit). The defaults need no
    training and flag any text with a targeted insult, a threat or a high density of plain insults.
    """

    lexicon: Mapping[str, str] = field(default_factory=SEED_LEXICON.copy)
    intercept: float = -4.0
    weights: tuple[float, ...] = (2.0, 5.0, 5.0, 0.0, 0.0, 2.0)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1), `n_clauses` matched and `worst_clause` for each row.

        `worst_clause` is the first clause with the highest weight. The score depends only on the
        text, so identical texts get the same score. Null or empty text has no clauses and gets the
        baseline score; long text is not truncated. Null ids and duplicate rows are preserved, other
        columns are ignored, and empty input returns no rows.
        """
        matched = documents.select("doc_id", self.matches().alias("matches"))
        return matched.select(
            "doc_id",
            self._chance().alias("score"),
            "matches.n_clauses",
            "matches.worst_clause",
        )

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Keep the rows that score below `threshold`, with all columns and without a shuffle."""
        matched = documents.select(
            F.struct("*").alias("row"), self.matches().alias("matches")
        )
        return matched.where(self._chance() < threshold).select("row.*")

    def matches(self) -> Column:
        """Return a struct column with the `ClauseMatcher.summary` of the `text` column."""
        lexicon = dict(self.lexicon)
        grammar = transducers.build_grammar()

        @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
        def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = ClauseMatcher(lexicon, grammar)
            for batch in batches:
                yield pa.array(
                    [matcher.summary(text.as_py()) for text in batch], _MATCHES_TYPE
                )

        return match_clauses(text_or_empty())

    def _chance(self) -> Column:
        terms = (weight * feature for weight, feature in zip(self.weights, _features()))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


class ClauseMatcher:
    """Runs the grammar on each clause, using the language with the largest vocabulary overlap."""

    def __init__(self, lexicon: Mapping[str, str], grammar: Transducer):
        self._lexicon = lexicon
        self._grammar = grammar
        self._stem_lengths = sorted(
            {len(term) - 1 for term in lexicon if term.endswith("*")}
        )
        self._hostile_terms = ahocorasick.Automaton()
        for terms in (*GRAMMAR_WORDS.values(), dict(sorted(lexicon.items()))):
            for term in (
                term
                for term, word_class in terms.items()
                if word_class in (INSULT, HARM)
            ):
                stem = term.removesuffix("*")
                self._hostile_terms.add_word(stem, (len(stem), stem != term))
        self._hostile_terms.make_automaton()

    def clauses(self, text: str) -> list[tuple[str, dict[str, float]]]:
        """Return each matched clause, lowercased, with its total weight per hit type.

        Only clauses containing a hostile term can match, so the others are not tokenized.
        """
        text = text.lower().replace("’", "'")
        match_ends = [
            end
            for end, (length, is_stem) in self._hostile_terms.iter(text)
            if (end < length or not text[end - length].isalnum())
            and (is_stem or not text[end + 1 : end + 2].isalnum())
        ]
        if not match_ends:
            return []
        bounds = [
            0,
            *(match.end() for match in _CLAUSE_END_PATTERN.finditer(text)),
            len(text),
        ]
        candidate_indices = sorted({bisect_right(bounds, end) for end in match_ends})
        clauses = (
            text[bounds[index - 1] : bounds[index]].strip()
            for index in candidate_indices
        )
        return [(clause, hits) for clause in clauses if (hits := self._hits(clause))]

    def summary(self, text: str) -> dict:
        """Return the total weight per type in `HITS`, `n_words`, `n_clauses` and `worst_clause`."""
        clauses = self.clauses(text)
        worst, _ = max(
            clauses, key=lambda clause: sum(clause[1].values()), default=(None, None)
        )
        weights = {
            hit_type: sum(hits.get(hit_type, 0.0) for _, hits in clauses)
            for hit_type in HITS
        }
        return dict(
            weights,
            n_words=len(text.split()),
            n_clauses=len(clauses),
            worst_clause=worst,
        )

    def _hits(self, clause: str) -> dict[str, float]:
        tokens, hits = _TOKEN_PATTERN.findall(clause), {}
        grammar_words = max(
            GRAMMAR_WORDS.values(), key=lambda vocab: len(vocab.keys() & tokens)
        )
        word_classes = (
            grammar_words.get(token) or self._word_class(token) for token in tokens
        )
        for output, weight in self._grammar.run(word_classes):
            if output in HITS:
                hits[output] = hits.get(output, 0.0) + weight
        return hits

    def _word_class(self, token: str) -> str:
        token = token.removeprefix("d'").removeprefix("l'")
        if token in self._lexicon:
            return self._lexicon[token]
        stems = (
            f"{token[:length]}*" for length in self._stem_lengths if length < len(token)
        )
        return next(filter(None, map(self._lexicon.get, stems)), WORD)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    prior_rows: int = 50,
) -> ToxicityModel:
    """Learn insults and fit the coefficients using the `toxic` column (0 or 1) of `labels`.

    At most `max_training_rows` labelled texts are used. Plain, aimed, threatening, negated and
    reported hits each get their own coefficient. Each prior example counts as `prior_rows` texts,
    so hit types that are rare in the training data stay close to their prior. Other label values
    are ignored, and a text with both labels counts towards both classes. Returns the untrained
    model if either class is missing.
    """
    binary_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").where(
        "toxic IN (0, 1)"
    )
    examples = sample_labelled_texts(
        documents, binary_labels, "toxic", max_training_rows
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    model = ToxicityModel(dict.fromkeys(learn_insults(examples), INSULT) | SEED_LEXICON)
    labelled = examples.select(
        model.matches().alias("matches"), "toxic", F.lit(1).alias("rows")
    )
    priors = examples.sparkSession.range(1, numPartitions=1).select(
        explode_rows(
            *(
                {
                    "matches": _build_prior_matches(hits),
                    "toxic": label,
                    "rows": prior_rows,
                }
                for hits, label in _PRIORS
            )
        )
    )
    # The driver collects at most one row of eight numbers per training example.
    feature_counts = (
        labelled.union(priors).groupBy(*_features(), "toxic").agg(F.sum("rows"))
    )
    intercept, *weights = _calibrate(np.array(sorted(feature_counts.collect())))
    return ToxicityModel(model.lexicon, intercept, tuple(weights))


def learn_insults(
    examples: DataFrame, *, min_lift: float = 15, terms_per_text: int = 2
) -> list[str]:
    """Return the words and stems in `text` that are predictive of the `toxic` label.

    A term is a candidate if it is at least `min_lift` times as frequent in toxic texts as in clean
    ones. Any rare word in a toxic text with many near-duplicates also passes that test, so each
    toxic text votes only for its top `terms_per_text` candidates, and a term needs two votes.
    """
    words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)?"), 0
    )
    occurrences = examples.withColumn("example", F.xxhash64("text")).select(
        "example", "toxic", F.explode(F.array_distinct(words)).alias("word")
    )
    rank_window = Window.partitionBy("example").orderBy(F.desc("strength"), "term")
    with ScratchTables() as scratch:
        counts = [
            F.count_if(F.col("toxic") == label).alias(name) for name, label in _CLASSES
        ]
        vocabulary = scratch.store(occurrences.groupBy("word").agg(*counts))
        term_votes = (
            lookup(
                occurrences.where("toxic = 1"),
                _select_best_terms(vocabulary, min_lift),
                "word",
                "inner",
            )
            .withColumn("place", F.dense_rank().over(rank_window))
            .where(F.col("place") <= terms_per_text)
            .groupBy("term")
            .agg(F.count_distinct("example").alias("nominations"))
        )
        return sorted(
            row.term for row in term_votes.where("nominations >= 2").collect()
        )


def _select_best_terms(vocabulary: DataFrame, min_lift: float) -> DataFrame:
    """Select the strongest `term` (the word or a stem) per `word`; ties go to the most specific.

    `strength` is a smoothed estimate of the odds that an occurrence of the term is toxic. Words
    already in the seed lexicon are excluded from the stem counts.
    """
    is_new = ~F.col("word").isin(*SEED_LEXICON)
    stems = [
        F.when(
            is_new & (F.length("word") > length), F.expr(f"left(word, {length}) || '*'")
        )
        for length in _STEM_LENGTHS
    ]
    terms = vocabulary.select(
        "*", F.posexplode(F.array(*stems, "word")).alias("detail", "term")
    )
    totals = [F.sum(name).alias(name) for name, _ in _CLASSES]
    total_toxic, total_clean = (total or 1 for total in vocabulary.agg(*totals).first())
    candidates = (
        terms.groupBy("term")
        .agg(*totals)
        .where(F.col("toxic") / total_toxic >= min_lift * F.col("clean") / total_clean)
        .where("toxic >= 4")
        .selectExpr("term", "toxic / (clean + 10) AS strength")
    )
    return (
        lookup(terms, candidates, "term", "inner")
        .groupBy("word")
        .agg(F.max(F.struct("strength", "detail", "term")).alias("best"))
        .select("word", "best.term", "best.strength")
    )


def _calibrate(data: np.ndarray) -> list[float]:
    """Fit a logistic model to (*features, label, count) rows, with non-negative feature weights."""
    design_matrix = np.column_stack([np.ones(len(data)), data[:, :-2]])
    while (coefs := fit_logistic(design_matrix, data[:, -2], data[:, -1], _REG_PARAM))[
        1:
    ].min() < 0:
        design_matrix[:, 1 + coefs[1:].argmin()] = 0
    return coefs.tolist()


def _build_prior_matches(hits: Mapping[str, float]) -> Column:
    summary = dict.fromkeys(HITS, 0) | dict(hits, n_words=_PRIOR_WORDS)
    return F.from_json(F.lit(json.dumps(summary)), from_arrow_type(_MATCHES_TYPE))


def _features() -> list[Column]:
    """Build the feature columns. Density excludes the first plain insult, as it may be literal."""
    extra_hits = F.greatest(F.col("matches.plain") - 1, F.lit(0))
    density = 100 * extra_hits / F.greatest("matches.n_words", F.lit(1))
    return [*(F.log1p(f"matches.{hit_type}") for hit_type in HITS), F.log1p(density)]
