"""Test that decontamination flags verbatim and re-parameterised items but not near misses.

All questions are synthetic.
"""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from screenledger.llm import plans
from screenledger.llm.benchmark_index import index_benchmark
from screenledger.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
    find_shared_passages,
)
from screenledger.llm.templates import SlotVocabulary
from tests.llm.brute_force import count_covered_tokens, build_question_template
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, frame, physical_plan, sample_dir

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and meets {1} there. "
    "If {2} then walks another {4} {6}, how far has {0} walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ana", "Bo", "Ana", 3, 4, "km", "km")
SHORT_QUESTION = "Wie groß ist die Straße dort?"
NUMERIC_TEXT = "1 1 2 3 5 8 13 21 34 55 89 144 233 377"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (4, "of the"),
    (5, None),
    (6, ""),
]
UNCHECKED_COLUMNS = ("text_hash", "is_short", "is_generic")

# (document text, expected item ids, expected number of changed slots)
CASES = [
    (f"{generate_prose(1)} {ORIGINAL_QUESTION} {generate_prose(2)}", [1, 7], 0),
    (ORIGINAL_QUESTION.upper(), [1, 7], 0),
    (ORIGINAL_QUESTION.lower().replace(" ", " \n ").replace(",", ""), [1, 7], 0),
    (ORIGINAL_QUESTION.title(), [1, 7], 0),
    (
        QUESTION_TEMPLATE.format(
            "Émile", "Kim", "Émile", "1,200.5", "seven", "miles", "miles"
        ),
        [1, 7],
        5,
    ),
    (QUESTION_TEMPLATE.format("Bo", "Ana", "Bo", 9, 9, "km", "km"), [1, 7], 4),
    (
        QUESTION_TEMPLATE.format(
            "Mary Jo", "Li Na", "Mary Jo", "twenty-one", "3/4", "km", "km"
        ),
        [1, 7],
        4,
    ),
    (
        QUESTION_TEMPLATE.format(
            "Cy", "Jean-Luc", "Cy", "2 million", "Two dozen", "km", "km"
        ),
        [1, 7],
        4,
    ),
    (
        "Yesterday " + QUESTION_TEMPLATE.format("Cy", "Di", "Cy", 5, 6, "km", "km"),
        [1, 7],
        4,
    ),
    (f"Yesterday {ORIGINAL_QUESTION}", [1, 7], 0),
    (
        QUESTION_TEMPLATE.format(
            "Mary Jo", "Li Na", "Mary Lou", "twenty-one", "3/4", "km", "km"
        ),
        [],
        0,
    ),
    ("Mary " * 50_000 + "one " * 50_000, [], 0),
    (" ".join(ORIGINAL_QUESTION.split()[:13]), [1, 7], 0),
    (
        f"{generate_prose('long', 50_000)} {SHORT_QUESTION.upper()} {NUMERIC_TEXT}",
        [2, 3],
        0,
    ),
    (" ".join(ORIGINAL_QUESTION.split()[:12]), [], 0),
    (QUESTION_TEMPLATE.format("Cy", "Di", "Ed", 5, 6, "yards", "yards"), [], 0),
    (QUESTION_TEMPLATE.format("Cy", "Cy", "Cy", 5, 6, "yards", "yards"), [], 0),
    (QUESTION_TEMPLATE.format("Cy", "Di", "Cy", 5, 6, "yards", "hours"), [], 0),
    (" ".join(map(str, range(100, 130))), [], 0),
]


def benchmark(spark, rows):
    return with_clashing_columns(frame(spark, "item_id long, text string", rows))


@pytest.mark.parametrize("cells", [1, 1 << 21], ids=["saturated sieve", "sparse sieve"])
def test_flags_copies_and_variants_and_handles_edge_cases(spark, monkeypatch, cells):
    monkeypatch.setattr("screenledger.operators.sieves.MAX_CELLS", cells)
    corpus = documents(
        spark, [*enumerate(text for text, *_ in CASES), *make_edge_case_rows()]
    )
    matches = find_benchmark_matches(corpus, benchmark(spark, BENCHMARK_ITEMS))
    report = contamination_report(corpus, matches)
    expected = [
        (n, bool(ids), ids, changed) for n, (_, ids, changed) in enumerate(CASES)
    ]
    expected += [(doc_id, False, [], 0) for doc_id, _ in make_edge_case_rows()]
    assert_rows(
        report.select("doc_id", "contaminated", "item_ids", "changed_slots"), expected
    )
    assert "Python" not in physical_plan(report) and "Arrow" not in physical_plan(
        report
    )


PROMPT_PREFIX = (
    "Read the note that Ana left for Bo and then pick the best answer below."
)


def test_common_passage_matches_no_item_and_join_stays_linear(spark):
    items = [(n, f"{PROMPT_PREFIX} {generate_prose(n, 20)}") for n in range(5000)]
    rows = [(n, f"{PROMPT_PREFIX} {generate_prose(-n - 0.5, 20)}") for n in range(4998)]
    corpus = documents(spark, [*rows, (-1, items[42][1]), (-2, generate_prose(43, 20))])
    matches = find_benchmark_matches(corpus, benchmark(spark, items))
    assert_rows(
        matches.select("doc_id", "item_id", "matched_tokens"),
        [(-1, 42, 35), (-2, 43, 20)],
    )
    assert index_benchmark(benchmark(spark, items)).seed_hits(
        corpus
    ).count() < 10 * len(rows)


def test_reports_shared_passage_with_its_member_items(spark):
    items = [
        (n, f"{PROMPT_PREFIX} {n * 'z'} {generate_prose(n, 20)}") for n in range(1, 300)
    ]
    corpus = documents(
        spark, enumerate([PROMPT_PREFIX, items[41][1], generate_prose(41, 20)])
    )
    passages, members = find_shared_passages(
        corpus, index_benchmark(benchmark(spark, items + BENCHMARK_ITEMS))
    )
    assert_rows(
        passages.select("doc_id", "n_items", "n_windows"), [(0, 299, 8), (1, 299, 8)]
    )
    pairs = passages.join(members, "passage_id").select("doc_id", "item_id")
    assert_rows(pairs, [(doc_id, n) for doc_id in (0, 1) for n in range(1, 300)])


def test_matches_items_with_little_or_no_unique_text(spark):
    prefix = f"{PROMPT_PREFIX} Be brief."
    items = [(n, f"{prefix} {n * 'z'}") for n in range(20)]
    items += [
        (20 + n, f"{generate_prose('story', 30)} {generate_prose(n, 10)}")
        for n in range(3)
    ]
    texts = [
        f"{prefix} zzz",
        prefix.replace("Read", "Find"),
        generate_prose("story", 30),
    ]
    matches = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert_rows(
        matches.select("doc_id", "item_id"), [(0, 0), (0, 3), (2, 20), (2, 21), (2, 22)]
    )


def test_indexes_items_sharing_a_template_as_one_family(spark):
    items = [
        (n, QUESTION_TEMPLATE.format("Ana", "Bo", "Ana", n, 999 + n, "m", "m"))
        for n in range(5, 300)
    ]
    items += [(301, QUESTION_TEMPLATE.format("Ana", "Bo", "Cy", 3, 4, "km", "km"))]
    texts = [
        QUESTION_TEMPLATE.format("Di", "Ed", name, 1, 2, "feet", "feet")
        for name in ("Flo", "Di")
    ]
    corpus = documents(spark, enumerate([*texts, dict(items)[42]]))
    matches = find_benchmark_matches(corpus, benchmark(spark, items))
    expected = [(0, 301, 1.0), (1, 5, 1.0), (2, 42, 1.0)]
    assert_rows(matches.select("doc_id", "item_id", "coverage"), expected)
    families = index_benchmark(benchmark(spark, items)).members.groupBy("family")
    assert_rows(
        families.agg(F.count_distinct("item_id")).drop("family"), [(295,), (1,)]
    )


def test_short_items_match_literally_and_are_flagged(spark):
    items = [
        "Is 91 prime?",
        "What is 17*23?",
        "Solve 3x = 12",
        "of the",
        "Why?",
        "<?> +",
        " \n",
    ]
    texts = [f"So: {item} Fine." for item in items] + ["Is 97 prime?"]
    corpus = documents(spark, enumerate(texts))
    items_df = benchmark(spark, enumerate(items))
    report = contamination_report(corpus, find_benchmark_matches(corpus, items_df))
    expected = [(n, n < 3, [n] * (n < 3), [n] * (n < 6)) for n in range(8)]
    assert_rows(
        report.select("doc_id", "contaminated", "item_ids", "short_item_ids"), expected
    )
    assert_rows(
        drop_contaminated(corpus, items_df).select("doc_id"),
        [(n,) for n in range(3, 8)],
    )


def test_treats_multilingual_and_custom_units_and_numbers_as_slots(spark):
    questions = {
        "a ladder leans on a wall exactly {} above the ground so how long is it": (
            "3 feet",
            "5 m",
        ),
        "im korb liegen am frühen morgen nur noch {} rote äpfel neben den birnen und den nüssen": (
            "drei",
            "fünfundzwanzig",
        ),
        "le train roule sans arrêt pendant environ {} vers le sud avant de rentrer au dépôt": (
            "3 heures",
            "40 jours",
        ),
        "the old ship sails north for about {} before it turns back to the harbour": (
            "2 leagues",
            "7 fathoms",
        ),
    }
    items, texts = (
        enumerate(
            [template.format(values[n]) for template, values in questions.items()]
        )
        for n in (0, 1)
    )
    items_df = benchmark(spark, items)
    corpus = documents(spark, texts)
    custom_vocabulary = SlotVocabulary(numbers=[], units=["leagues", "fathoms"])
    for vocabulary, expected_ids in [
        (SlotVocabulary(), [0, 1, 2]),
        (custom_vocabulary, [3]),
    ]:
        matches = find_benchmark_matches(
            corpus, items_df, vocabulary=vocabulary
        ).filter("coverage = 1")
        assert_rows(matches.select("doc_id", "item_id"), [(n, n) for n in expected_ids])


def test_sample_items_match_after_a_single_word_edit(spark):
    items = [
        (row["item_id"], row["text"]) for row in read_sample_rows("benchmark", "sf0.1")
    ]
    variants = {
        (item_id, " ".join([*words[:pos], *edit, *words[pos + 1 :]]))
        for item_id, text in items
        if len(words := text.split()) <= 20
        for pos, word in enumerate(words)
        for edit in (["zzz"], [], ["zzz", word])
    }
    matches = find_benchmark_matches(
        documents(spark, variants), benchmark(spark, items)
    )
    assert matches.filter("doc_id = item_id").count() >= 0.99 * len(variants) > 1000


def test_random_slot_changes_and_edits_match_brute_force(spark):
    rng = random.Random(1)
    slot_words = {"numbers": ["two"], "units": ["km", "kg"], "openers": ["the"]}
    slot_values = {
        "N": ["Ana", "Bo", "Cy", "Di"],
        "#": ["3", "41", "two"],
        "U": ["km", "kg"],
    }
    words = "walks buys gives to from and with apples far then".split()

    def fill_slots(pattern):
        return [rng.choice(slot_values.get(word, [word])) for word in pattern]

    def make_variant(item):
        substitutions = dict(
            pair
            for values in slot_values.values()
            for pair in zip(values, rng.sample(values, len(values)))
        )
        variant = [
            substitutions.get(word, word) if rng.random() < 0.85 else word
            for word in item
        ]
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + 1] = ["other"] * rng.randint(1, 2)
        return " ".join([*rng.choices(words, k=3), *variant[rng.choice([0, 0, 5]) :]])

    patterns = [
        [
            token
            for _ in range(size)
            for token in (*rng.choices(words, k=2), rng.choice([*slot_values, "of"]))
        ]
        for size in range(3, 11)
    ]
    items = [["Ana", *fill_slots(pattern)] for pattern in patterns]
    texts = [make_variant(rng.choice(items)) for _ in range(400)]
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        templates = build_question_template(
            " ".join(item), **slot_words
        ), build_question_template(text, **slot_words)
        matched_tokens = max(
            count_covered_tokens(*templates, is_literal) for is_literal in (False, True)
        )
        if matched_tokens >= min(13, 0.9 * len(item)):
            expected.append((doc_id, item_id, matched_tokens))
    assert 100 < len(expected) < 300
    items_df = benchmark(spark, enumerate(map(" ".join, items)))
    corpus = documents(spark, enumerate(texts))
    vocabulary = SlotVocabulary(**slot_words)
    matches = find_benchmark_matches(corpus, items_df, vocabulary=vocabulary)
    assert_rows(matches.select("doc_id", "item_id", "matched_tokens"), expected)


def test_reports_all_items_sharing_windows_and_rejects_inconsistent_slots(spark):
    excerpt = " ".join(ORIGINAL_QUESTION.split()[:15])
    items = [
        (1, ORIGINAL_QUESTION),
        (2, excerpt),
        (3, ORIGINAL_QUESTION.replace(",", ";")),
    ]
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Cy", "Di", "Ed", 5, 6, "yards", "yards"
    )
    corpus = documents(spark, enumerate([ORIGINAL_QUESTION, inconsistent_variant]))
    matches = find_benchmark_matches(corpus, benchmark(spark, items))
    assert_rows(
        matches.select("doc_id", "item_id", "coverage"),
        [(0, n, 1.0) for n in (1, 2, 3)],
    )


def test_item_with_multiword_slots_matches_once_with_full_coverage(spark):
    item = QUESTION_TEMPLATE.format(
        "Mary Jo", "Li Na", "Mary Jo", "twenty-one", "3/4", "km", "km"
    )
    corpus = documents(spark, enumerate([item, item.lower(), ORIGINAL_QUESTION]))
    matches = find_benchmark_matches(corpus, benchmark(spark, [(1, item)])).drop(
        *UNCHECKED_COLUMNS
    )
    assert_rows(matches, [(0, 1, 31, 1.0, 0), (1, 1, 31, 1.0, 0), (2, 1, 25, 1.0, 4)])


def test_sums_matched_spans_of_a_lightly_edited_copy(spark):
    item = "Tom walks 3 km to the market and then he walks 4 km back home along the river. How far?"
    texts = [
        item.replace(" he ", " she "),
        item.replace(" he ", " she ").replace("Tom", "Ana").replace("3", "7"),
        item.replace(" he ", " "),
        item.replace(" he ", " he slowly "),
        " ".join(item.split()[:9] * 2),
        item.replace(" he ", " she ").replace("4 km", "4 hours"),
        item.replace("Tom walks 3", "Ana walks 7").replace("4 km", "5 hours"),
    ]
    matches = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, item)])
    )
    expected = [(0, 19, 0.95, 0), (1, 19, 0.95, 2), (2, 19, 0.95, 0), (3, 20, 1.0, 0)]
    assert_rows(matches.drop(*UNCHECKED_COLUMNS, "item_id"), expected)


def test_slot_heavy_items_match_with_different_numbers(spark):
    def format_range(start, count):
        return ", ".join(map(str, range(start, start + count)))

    items = [
        (1, "Find the mean of 3, 5, 7, 9, 11, 13, 15, 17, 19"),
        (2, f"add {format_range(1, 15)}"),
    ]
    rows = [
        (None, f"{generate_prose(1)} Find the mean of {format_range(40, 9)}."),
        (1, f"Now sort {format_range(40, 15)}."),
        (
            2,
            f"Find the mean of {format_range(40, 6)} and also of {format_range(50, 9)}.",
        ),
        (3, format_range(100, 50)),
        (4, f"Then add {format_range(40, 15)}."),
        (5, f"Then add {format_range(40, 14)}."),
    ]
    matches = find_benchmark_matches(documents(spark, rows), benchmark(spark, items))
    assert_rows(
        matches.drop(*UNCHECKED_COLUMNS), [(None, 1, 13, 1.0, 9), (4, 2, 16, 1.0, 15)]
    )


def test_matches_items_with_few_words_or_no_spaces(spark):
    items = [
        "Define photosynthesis.",
        "Who wrote Hamlet?",
        "中国的首都是哪里？",
        "他有3个苹果",
        "the end",
    ]
    texts = [
        "Please define photosynthesis in the end.",
        "So who wrote Hamlet?",
        "请问中国的首都是哪里呢",
        "如果他有12个苹果的话",
        "She met the man who wrote Ulysses. 中国的首都很大",
    ]
    corpus = documents(spark, enumerate(texts))
    matches = find_benchmark_matches(corpus, benchmark(spark, enumerate(items)))
    expected = [(n, n, 1.0, False) for n in range(4)] + [(0, 4, 1.0, True)]
    assert_rows(matches.select("doc_id", "item_id", "coverage", "is_short"), expected)


def test_handles_edge_case_benchmark_items(spark):
    corpus = documents(spark, make_edge_case_rows())
    matches = find_benchmark_matches(corpus, benchmark(spark, make_edge_case_rows()))
    expected = [(doc_id, doc_id, 1.0) for doc_id in (903, 904, 905, 906, 906, None)]
    assert_rows(matches.select("doc_id", "item_id", "coverage"), expected)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, SHORT_QUESTION),
        (None, "clean"),
        (1, SHORT_QUESTION),
        (1, SHORT_QUESTION),
        (1, "clean"),
    ]
    corpus = documents(spark, rows)
    items_df = benchmark(spark, [(None, SHORT_QUESTION)])
    report = contamination_report(corpus, find_benchmark_matches(corpus, items_df))
    flagged = (True, [], 6, 1.0, 0, [])
    clean = (False, [], 0, 0.0, 0, [])
    assert_rows(
        report,
        [(None, *flagged), (None, *clean), (1, *flagged), (1, *flagged), (1, *clean)],
    )


def test_sample_matches_brute_force_substring_search(spark):
    items = [
        (row["item_id"], row["text"].upper()) for row in read_sample_rows("benchmark")
    ]
    texts = [
        (row["doc_id"], row["text"].upper()) for row in read_sample_rows("documents")
    ]
    expected = [
        (doc_id, sorted(n for n, item in items if item in text))
        for doc_id, text in texts
    ]
    assert any(item_ids for _, item_ids in expected)
    report = plans.benchmark_contamination(spark, sample_dir("sf0.01"))
    assert_rows(report.select("doc_id", "item_ids"), expected)


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert_rows(
        find_benchmark_matches(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)),
        [],
    )
    assert_rows(
        find_benchmark_matches(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
        ),
        [],
    )
