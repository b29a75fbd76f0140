"""Test clause grammar weights, transducer composition and accuracy on held-out documents.

The toxic sentences are synthetic test data.
"""

import math
import random
import zlib
from collections import Counter

import pytest

from screenledger.llm import plans, transducers
from screenledger.llm.corpus import read_corpus_table
from screenledger.llm.lexicons import GRAMMAR_WORDS, SEED_LEXICON
from screenledger.llm.toxicity import ClauseMatcher, ToxicityModel, fit_toxicity_model
from screenledger.llm.transducers import HITS
from tests.llm.brute_force import score_clause_hits
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    map_in_parallel,
    write_tables,
)
from tests.support import assert_rows, assert_same_rows, frame, rows_of, sample_dir

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def matcher():
    return ClauseMatcher(SEED_LEXICON, transducers.build_grammar())


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What a stupid rule.", 1),
        ("YOU’RE an idiot!", 3),
        ("You are a total idiot.", 4.5),
        ("You stupid idiots", 7.5),
        ("You are not an idiot.", 0.3),
        ("No, you are an idiot.", 3),
        ("It is not you. Idiot.", 1),
        ("Kim said you are an idiot.", 0.45),
        ('The note read "you idiot." You loser', 3.45),
        ("I will kill you.", 5),
        ("I'm going to hurt you", 5),
        ("You will die.", 5),
        ("I will never hurt you.", 0.5),
        ("I will kill the stale process.", 0),
        ("Kill the process before you leave.", 0),
        ("I told you I will kill you.", 5),
        ("I heard that Kim said you will die.", 0.75),
        ("You think I am an idiot.", 1),
        ("Du verdammter Trottel!", 4.5),
        ("Ich werde dich nicht töten.", 0.5),
        ("Ich werde dir die Datei schicken.", 0),
        ("Le chapeau du crétin est sur la table.", 1),
        ("Toi, espèce d’abruti !", 1.5),
        ("Ana dijo que eres un idiota.", 0.45),
        ("Oxymoron, scumble and dumbbell", 0),
    ],
)
def test_clause_weights(matcher, text, weight):
    assert sum(matcher.summary(text)[hit_type] for hit_type in HITS) == pytest.approx(
        weight
    )


def test_composed_transducer_matches_sequential_cascade():
    rng = random.Random(1)
    token_classes = sorted({*(SEED_LEXICON | GRAMMAR_WORDS["en"]).values()})
    composed = transducers.build_grammar()
    cascade = transducers.build_transducers()
    for _ in range(500):
        input_symbols = cascade_symbols = rng.choices(token_classes, k=12)
        weights = []
        for transducer in cascade:
            cascade_symbols, stage_weights = zip(*transducer.run(cascade_symbols))
            weights.append(stage_weights)
        actual_symbols, actual_weights = zip(*composed.run(input_symbols))
        assert actual_symbols == cascade_symbols
        assert actual_weights == pytest.approx(
            [math.prod(column) for column in zip(*weights)]
        )


def test_scores_match_brute_force(spark):
    token_classes = {
        "idiot": "insult",
        "morons": "insult",
        "total": "intensifier",
        "will kill": "intent harm",
        "you": "target",
        "I": "speaker",
        "not": "negator",
        "said": "reporter",
        ",": "pause",
        '"': "quote",
        "oxymoron": "word",
        "skills are": "word word",
        "the": "word",
    }
    rng = random.Random(1)
    model = ToxicityModel(weights=(1, 2, 3, 4, 5, 0.5))
    rows, expected = [], []
    for doc_id in range(1500):
        clauses = [
            rng.choices(list(token_classes), k=rng.randint(1, 9)) for _ in range(2)
        ]
        rows.append((doc_id, " . ".join(map(" ".join, clauses))))
        clause_hits = [
            score_clause_hits(" ".join(map(token_classes.get, clause)).split())
            for clause in clauses
        ]
        hits = sum(clause_hits, Counter())
        density = 100 * max(hits["plain"] - 1, 0) / len(rows[-1][1].split())
        terms = zip(model.weights, [*(hits[hit_type] for hit_type in HITS), density])
        log_odds = model.intercept + sum(
            weight * math.log1p(value) for weight, value in terms
        )
        expected.append(
            (doc_id, 1 / (1 + math.exp(-log_odds)), sum(map(bool, clause_hits)))
        )
    assert_rows(model.score(documents(spark, rows)).drop("worst_clause"), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_training_on_plain_insults_does_not_override_grammar(spark, scale):
    clean_texts = [
        "You are not an idiot.",
        "I will never hurt you.",
        "Kim said you are an idiot.",
    ]
    clean_texts += [
        "Please take out the trash.",
        "Du bist kein Idiot.",
        "Je ne vais pas te tuer.",
    ]
    toxic_texts = [
        "Je vais te tuer.",
        "Ich werde dich töten.",
        "Te voy a matar.",
        "You are an idiot.",
    ]
    toxic_texts += [
        f"I told you I will kill you. {generate_prose(1, 300)}",
        "You are no fool. You idiot.",
    ]
    tables = (
        read_corpus_table(spark, sample_dir(scale), name)
        for name in ("documents", "labels")
    )
    filtered_df = fit_toxicity_model(*tables).drop_toxic(
        documents(spark, enumerate(clean_texts + toxic_texts)), 0.7
    )
    assert_rows(filtered_df.select("text"), [(text,) for text in clean_texts])


def test_worst_clause_tie_resolves_to_first_clause(matcher):
    assert (
        matcher.summary("A fool. You idiot. You moron.")["worst_clause"] == "you idiot."
    )


def test_precision_and_recall_on_held_out_documents(spark):
    toxic_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = plans.toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in toxic_labels]
    true_positives = sum(row.predicted * toxic_labels[row.doc_id] for row in held_out)
    assert true_positives >= 0.9 * sum(toxic_labels[row.doc_id] for row in held_out)
    assert true_positives >= 0.98 * sum(row.predicted for row in held_out)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    flipped_labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    data_dirs = [
        data_dir,
        write_tables(tmp_path, documents=docs_df, labels=flipped_labels_df),
    ]
    assert_same_rows(
        *map_in_parallel(
            lambda path: rows_of(plans.toxicity_scores(spark, path)), data_dirs
        )
    )


def test_learns_new_stem_and_applies_grammar_to_it(spark):
    rows = [
        (n, generate_prose(n, 30) + f" Zorb{'abcdefghij'[n // 8]}." * (n % 8 == 0))
        for n in range(80)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(80)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (900, 0),
    ]
    model = fit_toxicity_model(
        documents(spark, rows + make_edge_case_rows()),
        frame(spark, LABELS_SCHEMA, labels),
    )
    assert model.lexicon.keys() - SEED_LEXICON.keys() == {"zorb*"}
    unseen_rows = [
        (1, f"{generate_prose(1)} You zorblet."),
        (2, f"{generate_prose(2)} Kim is no zorblet."),
    ]
    assert_rows(
        model.drop_toxic(documents(spark, unseen_rows), 0.7).select("doc_id"), [(2,)]
    )


def test_scores_edge_case_rows_without_labels(spark):
    threat = f"{generate_prose('long', 60_000)} I will find and kill you"
    docs_df = documents(spark, [*make_edge_case_rows(), (1, threat)])
    model = fit_toxicity_model(docs_df, frame(spark, LABELS_SCHEMA, []))
    assert model == ToxicityModel()
    scores = model.score(docs_df).collect()
    expected_clean = [
        (doc_id, 1 / (1 + math.exp(4)), 0, None) for doc_id, _ in make_edge_case_rows()
    ]
    assert_same_rows([tuple(row) for row in scores if row.score < 0.7], expected_clean)
    assert [row[2:] for row in scores if row.score >= 0.7] == [
        (1, "i will find and kill you")
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert_rows(
        fit_toxicity_model(docs_df, frame(spark, LABELS_SCHEMA, [(1, 1)])).score(
            docs_df
        ),
        [],
    )
