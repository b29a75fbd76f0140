"""Naive Bayes classification of support ticket causes from agent notes."""

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.dates import midnight
from screenledger.operators.joins import lookup
from screenledger.sources.workspace import materialize

# Log-likelihoods are summed as integer multiples of this, so summation order cannot affect ties.
_PRECISION = 1e-9


def classify_ticket_cause(tickets: DataFrame, scored_from: dt.date) -> DataFrame:
    """Return a `predicted_cause` for tickets with no cause or opened on or after `scored_from`.

    Trains Naive Bayes on the remaining tickets. Words are deduplicated per note, so a pasted log
    cannot outweigh the agent's text. Word counts stay in a DataFrame that is joined to the notes,
    so the vocabulary can be any size. The prediction is null only if there is no training data.
    """
    is_training = (F.col("opened_at") < midnight(scored_from)) & not_null("cause")
    training_df = tickets.filter(is_training)
    scoring_df = tickets.filter(~is_training)
    # Collects only one row per cause.
    class_counts = dict(sorted(training_df.groupBy("cause").count().collect()))
    if not class_counts:
        return scoring_df.selectExpr(
            "case_number", "cause", "string(NULL) AS predicted_cause"
        )
    known_words = lookup(
        _tokenize_notes(scoring_df),
        _word_likelihoods(training_df, list(class_counts)),
        "word",
        "inner",
    )
    # Add an extra row per ticket, so notes with no known words are still scored using the priors.
    evidence = known_words.unionByName(
        scoring_df.select("case_number", "cause"), allowMissingColumns=True
    )
    scores = (
        F.zeroifnull(F.sum(F.col("likelihoods")[i]))
        + round(math.log(count) / _PRECISION)
        for i, count in enumerate(class_counts.values())
    )
    best_index = F.array_position("scores", F.array_max("scores")).cast("int")
    return (
        evidence.groupBy("case_number", "cause")
        .agg(F.array(*scores).alias("scores"))
        .withColumn(
            "predicted_cause", F.element_at(F.lit(list(class_counts)), best_index)
        )
        .drop("scores")
    )


def _word_likelihoods(training_df: DataFrame, causes: list[str]) -> DataFrame:
    """Compute `likelihoods`, the Laplace-smoothed log-likelihoods of each `word` per cause."""
    smoothed_counts = (F.count_if(F.col("cause") == cause) + 1 for cause in causes)
    counts = materialize(
        _tokenize_notes(training_df)
        .groupBy("word")
        .agg(F.array(*smoothed_counts).alias("counts"))
    )
    count_columns = [F.col("counts")[i] for i in range(len(causes))]
    totals = counts.agg(*map(F.sum, count_columns)).first()
    likelihoods = (
        F.log(count / total) / _PRECISION for count, total in zip(count_columns, totals)
    )
    return counts.select(
        "word", F.array(*likelihoods).cast("array<bigint>").alias("likelihoods")
    )


def _tokenize_notes(tickets: DataFrame) -> DataFrame:
    """Tokenize each note into one row per distinct lower-cased `word`."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("description", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    word = F.explode(F.array_distinct(words)).alias("word")
    return tickets.select("case_number", "cause", word)
