"""An inverted index from token windows (n-grams) to equivalence classes of benchmark items.

Items with the same tokenization (`reading`) and slot repetition pattern form one class, which is
searched for once. Different classes may still share text, such as an instruction line. A search is
therefore seeded only from a class's rarer n-grams, and checks shared ones by position afterwards.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenledger.llm.corpus import (
    DOCUMENT_KEY,
    min_id_sort_key,
    select_texts,
    text_or_empty,
)
from screenledger.llm.templates import (
    LITERAL,
    SIGNS,
    TEMPLATE,
    SlotVocabulary,
    is_slot,
    windows,
)
from screenledger.operators.joins import lookup
from screenledger.operators.sieves import sieve
from screenledger.sources.workspace import materialize

ITEM_KEY = ("item_id", "item_hash")

# A tokenization is short if its token count and non-slot character count are both below these.
_SHORT_TOKENS, _SHORT_CHARS = 5, 12


@dataclass(frozen=True)
class BenchmarkIndex:
    """Materialized index tables for one benchmark.

    * `members`: one row per item and tokenization, with its `class_id`, `literal_class` (shared by
      items with the same words) and `family` (shared by items with the same template).
    * `classes`: one row per class, with the `kind`, `words` and `reading` of its lowest-id item and
      the `slot_types` of those words in the item's template.
    * `windows`: the n-grams of each class, with `window_hash`, `position`, `width`, the number of
      classes containing the n-gram (`sharing`), and `is_shared`, `is_plain` and `is_seed` flags.
    """

    vocabulary: SlotVocabulary
    max_width: int
    members: DataFrame
    classes: DataFrame
    windows: DataFrame

    def hits(self, documents: DataFrame, targets: DataFrame) -> DataFrame:
        """Return `key`, `position` and `window_hash` for document n-grams that may match `targets`.

        A size-bounded broadcast Bloom filter drops nearly all non-matches during the scan.
        """
        # Collects at most one row per tokenization kind.
        widths = dict(
            targets.groupBy("kind").agg(F.collect_set("width")).collect()
        ) or {LITERAL: []}
        by_kind = F.array(
            *(F.lit(widths.get(kind, [])).cast("array<int>") for kind in range(3))
        )
        tokenized = self.vocabulary.readings(select_texts(documents), sorted(widths))
        with_widths = tokenized.withColumn("width", F.explode(by_kind[F.col("kind")]))
        ngrams = windows(with_widths, self.max_width)
        return sieve(ngrams, "window_hash", targets, "window_hash").select(
            F.struct(*DOCUMENT_KEY).alias("key"), "position", "window_hash"
        )

    def seed_hits(self, documents: DataFrame) -> DataFrame:
        """Join document n-grams to class seeds by hash and compute each candidate match's `start`.

        Join fan-out is bounded by `max_sharing`, unless a class falls back to its rarest n-gram.
        """
        seeds = self.windows.filter("is_seed").withColumnRenamed(
            "position", "item_position"
        )
        return lookup(
            self.hits(documents, seeds), seeds, "window_hash", "inner"
        ).selectExpr(
            *("key", "kind", "class_id", "item_tokens", "is_plain"),
            "position - item_position + 1 AS start",
        )


def index_benchmark(
    benchmark: DataFrame,
    vocabulary: SlotVocabulary = SlotVocabulary(),
    window: int = 8,
    max_sharing: int = 8,
) -> BenchmarkIndex:
    """Index every item (`item_id`, `text`) that is not null or blank.

    N-grams have `window` tokens. Items shorter than `2 * window` use at most five, so that some
    n-grams survive a single edit, and still shorter items form a single n-gram. An n-gram is
    flagged `is_shared` if it occurs in more than `max_sharing` classes.
    """
    members = materialize(_build_class_members(benchmark, vocabulary))
    class_attributes = F.struct(members.drop(*ITEM_KEY, "class_id", "family").columns)
    classes = materialize(
        members.groupBy("class_id")
        .agg(F.min_by(class_attributes, min_id_sort_key(*ITEM_KEY)).alias("first"))
        .selectExpr("class_id", "first.*", "size(first.words) AS item_tokens")
    )
    class_ngrams = materialize(_build_class_windows(classes, window, max_sharing))
    member_ids = members.select(*ITEM_KEY, "class_id", "literal_class", "family")
    return BenchmarkIndex(vocabulary, window, member_ids, classes, class_ngrams)


def _build_class_members(benchmark: DataFrame, vocabulary: SlotVocabulary) -> DataFrame:
    """Tokenize items and assign classes, skipping short or all-slot templates as too permissive."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    non_slot_tokens = F.filter("reading", lambda token: ~is_slot(token))
    n_tokens = F.size("words")
    n_chars = F.length(F.array_join(non_slot_tokens, ""))
    is_short = (n_tokens < _SHORT_TOKENS) & (n_chars < _SHORT_CHARS)
    is_common = (
        (n_tokens == 1)
        | (F.col("kind") == SIGNS)
        | F.forall("words", vocabulary.is_opener)
    )
    slots = F.filter(
        F.arrays_zip("reading", "words"), lambda pair: is_slot(pair.reading)
    )
    slot_numbers = F.expr("transform(words, word -> int(array_position(fills, word)))")
    slot_pattern = F.when(F.col("kind") == TEMPLATE, F.col("slot_numbers"))
    by_item = Window.partitionBy(*ITEM_KEY)
    return (
        items.withColumn("item_hash", F.xxhash64("text"))
        .transform(vocabulary.readings, [LITERAL, TEMPLATE, SIGNS])
        .filter((n_chars > 0) & ~(is_short & (F.col("kind") == TEMPLATE)))
        .withColumns(
            {
                "first_kind": F.min("kind").over(by_item),
                "fills": F.max(slots["words"]).over(by_item),
                "fill_types": F.max(slots["reading"]).over(by_item),
            }
        )
        .filter((F.col("kind") != SIGNS) | (F.col("first_kind") == SIGNS))
        .withColumn("slot_numbers", slot_numbers)
        .withColumn("class_id", F.xxhash64("kind", "reading", slot_pattern))
        .select(
            *(*ITEM_KEY, "class_id", "kind", "words", "reading"),
            F.expr(
                "transform(slot_numbers, number -> get(fill_types, number - 1)) AS slot_types"
            ),
            F.min_by("class_id", "kind").over(by_item).alias("literal_class"),
            F.max_by("class_id", "kind").over(by_item).alias("family"),
            is_short.alias("is_short"),
            (is_short & is_common).alias("is_generic"),
        )
    )


def _build_class_windows(
    classes: DataFrame, window: int, max_sharing: int
) -> DataFrame:
    """Build each class's n-grams and mark the non-shared ones as seeds, or else the rarest.

    An n-gram is flagged `is_plain` if at least a third of its tokens are not slots. Other n-grams
    would match any table of numbers or list of names, so they are seeds only if no n-gram in the
    class has more non-slot tokens.
    """
    short_width = F.least("item_tokens", F.lit(min(window, _SHORT_TOKENS)))
    width = F.when(F.col("item_tokens") < 2 * window, short_width).otherwise(window)
    # Mark slots first: a lambda applied after the explode would copy the whole item per n-gram.
    with_widths = classes.withColumns(
        {"width": width, "slot_marks": F.transform("reading", is_slot)}
    )
    ngrams = windows(with_widths, window).selectExpr(
        *("class_id", "kind", "item_tokens", "position", "width", "window_hash"),
        "size(array_remove(slice(slot_marks, position, width), true)) AS plain_words",
    )
    class_counts = ngrams.groupBy("window_hash").agg(
        F.count_distinct("class_id").alias("sharing")
    )
    by_class = Window.partitionBy("class_id")
    by_ngram = Window.partitionBy("class_id", "window_hash")
    can_seed = F.col("is_plain") | (
        F.col("plain_words") == F.max("plain_words").over(by_class)
    )
    is_rarest = F.col("sharing") == F.min(
        F.when(F.col("can_seed"), F.col("sharing"))
    ).over(by_class)
    return (
        lookup(ngrams, class_counts, "window_hash", "inner")
        .withColumn("is_shared", F.col("sharing") > max_sharing)
        .withColumn("is_plain", F.expr("3 * plain_words >= width"))
        .withColumn(
            "can_seed",
            can_seed & (F.col("position") == F.min("position").over(by_ngram)),
        )
        .withColumn("is_seed", F.col("can_seed") & (~F.col("is_shared") | is_rarest))
        .drop("plain_words", "can_seed")
    )
