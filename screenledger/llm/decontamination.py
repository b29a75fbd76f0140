"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Each text has two representations (see `templates`). The template replaces numbers, names and units
with typed placeholders, so "Ana walks 3 km" matches "Mary Jo walks twenty-one miles". The literal
representation is only case-folded, which catches copies where capitalisation no longer identifies
names. Token windows from both are hash-joined with the benchmark windows (see `benchmark_index`).
Each hit aligns an item with a document, and the two are then compared over the item's full length.
Template matches require consistent slot values. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows
from screenledger.llm.benchmark_index import ITEM_KEY, BenchmarkIndex, index_benchmark
from screenledger.llm.corpus import DOCUMENT_KEY, drop_listed_documents, select_texts
from screenledger.llm.templates import LITERAL, NUMBER, TEMPLATE, SlotVocabulary
from screenledger.operators.joins import lookup
from screenledger.operators.sieves import sieve
from screenledger.sources.workspace import materialize

_MEASURES = ("matched_tokens", "coverage", "changed_slots")


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    vocabulary: SlotVocabulary = SlotVocabulary(),
    window: int = 8,
    max_sharing: int = 8,
    min_matched_tokens: int = 13,
    min_coverage: float = 0.9,
    min_consistency: float = 0.9,
) -> DataFrame:
    """Match each document to the `benchmark` items (`item_id`, `text`) it contains.

    A match of `window` tokens seeds an alignment, which covers every item token that matches along
    with an adjacent token. The alignment is accepted if at least `min_consistency` of its slots are
    consistent: values repeated in the item are repeated in the document, and distinct names or
    units remain distinct. Otherwise only its complete literal windows count. A template with no
    plain window must be fully covered. An item matches if the union of its alignments covers
    `min_matched_tokens` or `min_coverage` of its non-shared tokens, so edited copies can match.

    Tokens are shared if their passage occurs in more than `max_sharing` distinct items. Such a
    passage alone matches none of them and is reported by `find_shared_passages` instead. An item
    with fewer than `window` non-shared tokens also requires `min_coverage` of all its tokens, and
    an item with none requires full coverage.

    Items with identical words are all reported. Items that differ only in slot values form a
    `family` in the index's `members`; a variant with no literal match reports the smallest id.

    Returns `doc_id`, `text_hash`, `item_id`, the metrics `matched_tokens`, `coverage` and
    `changed_slots` (each the maximum over both representations), and two flags. `is_short` marks
    items under five tokens and twelve characters. Short and slot-only items are matched literally.
    `is_generic` marks short items that could occur in any text by chance: a single token, or only
    common words or symbols.

    Case, punctuation and whitespace are ignored, and long texts are not truncated. Null and blank
    texts match nothing, and duplicate rows are reported once. Null ids pass through, other columns
    are ignored, and either input may be empty.
    """
    index = index_benchmark(benchmark, vocabulary, window, max_sharing)
    n_matched = F.size("covered")
    n_unshared = F.col("item_tokens") - F.size("shared")
    n_unshared_matched = F.size(F.array_except("covered", "shared"))
    required_coverage = (
        F.when(n_unshared == 0, 1).when(n_unshared < window, min_coverage).otherwise(0)
    )
    coverage = n_matched / F.col("item_tokens")
    family_window = Window.partitionBy("key", "family")
    return (
        _compute_alignments(documents, index, window, min_consistency)
        .groupBy("key", "class_id")
        .agg(
            _collect_array_union("covered").alias("covered"),
            _collect_array_union("slots").alias("slots"),
        )
        .transform(lookup, _get_class_metadata(index), "class_id", "inner")
        .filter(
            n_unshared_matched
            >= F.least(F.lit(min_matched_tokens), min_coverage * n_unshared)
        )
        .filter(coverage >= required_coverage)
        .select("*", F.inline("items"))
        .groupBy("key", "family", *ITEM_KEY)
        .agg(
            F.max(n_matched).alias("matched_tokens"),
            F.max(coverage).alias("coverage"),
            F.expr(
                "max(size(filter(slots, it -> it.fill != it.item_fill))) AS changed_slots"
            ),
            *(F.min(flag).alias(flag) for flag in ("is_short", "is_generic")),
            F.max(F.col("kind") != TEMPLATE).alias("is_literal"),
        )
        .withColumn(
            "is_named", F.col("is_literal") | ~F.max("is_literal").over(family_window)
        )
        .filter("is_named")
        .select("key.*", "item_id", *_MEASURES, "is_short", "is_generic")
    )


def contamination_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarise the output of `find_benchmark_matches` for each row of `documents`.

    Returns `doc_id`, `contaminated`, the sorted `item_ids`, and the maximum `matched_tokens`,
    `coverage` and `changed_slots` over those items (zero for a clean document). Generic items are
    excluded from all of these. Short items, including generic ones, are listed in `short_item_ids`
    for review. An item with a null id still counts as contamination but appears in neither list.
    """
    key = F.struct(*DOCUMENT_KEY).alias("key")
    is_non_generic = ~F.col("is_generic")
    id_filters = {"item_ids": is_non_generic, "short_item_ids": F.col("is_short")}
    match_summary = matches.groupBy(key).agg(
        *(
            F.collect_set(F.when(cond, F.col("item_id"))).alias(name)
            for name, cond in id_filters.items()
        ),
        *(F.max(F.when(is_non_generic, F.col(name))).alias(name) for name in _MEASURES),
    )
    item_ids, short_item_ids = (
        f"sort_array(coalesce({name}, array())) AS {name}" for name in id_filters
    )
    return lookup(
        select_texts(documents).select("doc_id", key), match_summary, "key"
    ).selectExpr(
        "doc_id",
        "coverage IS NOT NULL AS contaminated",
        item_ids,
        *(f"coalesce({name}, 0) AS {name}" for name in _MEASURES),
        short_item_ids,
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that match a non-generic benchmark item, preserving all columns."""
    matches = find_benchmark_matches(documents, benchmark).filter("NOT is_generic")
    return drop_listed_documents(
        documents, materialize(matches.select(*DOCUMENT_KEY).distinct())
    )


def find_shared_passages(
    documents: DataFrame, index: BenchmarkIndex
) -> tuple[DataFrame, DataFrame]:
    """Find documents containing passages shared by many items, and list each passage's items.

    A passage groups all shared literal windows that occur in the same set of items. The first
    DataFrame has `doc_id`, `text_hash`, `passage_id`, `n_items` and the matched `n_windows`; the
    second has `passage_id` and `item_id`. This avoids producing a row per document-item pair.
    """
    shared_windows = index.windows.filter(
        F.col("is_shared") & (F.col("kind") == LITERAL)
    )
    window_items = lookup(
        shared_windows.select("window_hash", "class_id").distinct(),
        index.members,
        "class_id",
    )
    passages = materialize(
        window_items.groupBy("window_hash").agg(
            F.bit_xor(F.xxhash64(*ITEM_KEY)).alias("passage_id"),
            F.count("*").alias("n_items"),
        )
    )
    document_passages = (
        lookup(index.hits(documents, shared_windows), passages, "window_hash", "inner")
        .select("key.*", "passage_id", "n_items", "window_hash")
        .groupBy(*DOCUMENT_KEY, "passage_id", "n_items")
        .agg(F.count_distinct("window_hash").alias("n_windows"))
    )
    passage_items = lookup(window_items, passages, "window_hash").select(
        "passage_id", "item_id"
    )
    return document_passages, passage_items.distinct()


def _get_class_metadata(index: BenchmarkIndex) -> DataFrame:
    """Return each class with its `shared` token positions and the `items` to report on a match."""
    shared_positions = (
        index.windows.filter("is_shared")
        .groupBy("class_id")
        .agg(
            _collect_array_union(
                F.expr("sequence(position, position + width - 1)")
            ).alias("shared")
        )
    )
    class_items = index.members.groupBy("class_id", "literal_class").agg(
        F.collect_list(F.struct("family", *ITEM_KEY)).alias("items")
    )
    return (
        index.classes.drop("words", "reading")
        .join(class_items, ["class_id", "literal_class"])
        .join(shared_positions, "class_id", "left")
        .withColumn("shared", F.coalesce("shared", F.array()))
    )


def _extract_aligned_passages(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Extract each aligned document span as normalised tokens (`shape`) and words (`fill`).

    Only documents with a hit are tokenised again. Literal hits are also shifted by one token in
    each direction, to align the rest of the item after a word insertion or deletion.
    """
    offsets = F.when(F.col("kind") == LITERAL, F.lit([-1, 0, 1])).otherwise(F.lit([0]))
    alignment_cols = ["kind", "class_id", "item_tokens", "start"]
    candidates = materialize(
        index.seed_hits(documents)
        .withColumn("step", F.explode(offsets))
        .withColumn("start", F.expr("start + step"))
        .groupBy("key", *alignment_cols)
        .agg(F.max("is_plain").alias("is_plain"))
        .groupBy("key")
        .agg(F.collect_list(F.struct(*alignment_cols, "is_plain")).alias("alignments"))
    )
    kinds = index.classes.agg(F.collect_set("kind")).first()[0] or [LITERAL]

    def build_slice_expr(tokens_col: str) -> str:
        """Build SQL for the aligned slice, null-padded if the item starts before the document."""
        slice_expr = f"slice({tokens_col}, it.start + lead, it.item_tokens - lead)"
        return f"concat(array_repeat(string(NULL), lead), {slice_expr})"

    return (
        sieve(select_texts(documents), "text_hash", candidates, "key.text_hash")
        .select(F.struct(*DOCUMENT_KEY).alias("key"), "text")
        .transform(lookup, candidates, "key", "inner")
        .transform(index.vocabulary.readings, kinds)
        .withColumn("own", F.expr("filter(alignments, it -> it.kind = kind)"))
        .withColumn("it", F.explode("own"))
        .withColumn("lead", F.expr("greatest(1 - it.start, 0)"))
        .selectExpr(
            *("key", "it.class_id", "it.is_plain"),
            f"{build_slice_expr('reading')} AS shape",
            f"{build_slice_expr('words')} AS fill",
        )
    )


def _compute_alignments(
    documents: DataFrame, index: BenchmarkIndex, window: int, min_consistency: float
) -> DataFrame:
    """Compute each alignment's accepted item positions (`covered`) and filled template `slots`.

    Multi-word values at either end of an item are ignored, as they may include surrounding text.
    A changed slot is a mismatch in the literal representation, so literal alignments also look for
    slots adjacent to the matched positions.
    """

    def get_slot_binding(position: Column) -> Column:
        source_cols = {"shape": "slot_types", "fill": "fill", "item_fill": "words"}
        slot = F.struct(
            *(
                F.get(column, position - 1).alias(name)
                for name, column in source_cols.items()
            )
        )
        may_cross_boundary = position.isin(1, F.col("item_tokens")) & slot.fill.rlike(
            "[ -]"
        )
        return F.when(
            slot.shape.isNotNull() & slot.fill.isNotNull() & ~may_cross_boundary, slot
        )

    covered_expr = """filter(sequence(1, item_tokens), place -> agrees[place - 1]
        AND (get(agrees, place - 2) IS NOT FALSE OR get(agrees, place) IS NOT FALSE))"""
    full_windows_expr = f"""flatten(transform(
        filter(covered, place -> slice(agrees, place, {window}) = array_repeat(true, {window})),
        place -> sequence(place, place + {window - 1})))"""
    nearby_positions = F.expr(
        "flatten(transform(covered, place -> array(place - 1, place, place + 1)))"
    )
    is_template = F.col("kind") == TEMPLATE
    slots = F.transform(
        F.when(is_template, F.col("covered")).otherwise(nearby_positions),
        get_slot_binding,
    )
    # Emit each array through a generator so it is not recomputed inside the next array's lambda.
    return (
        lookup(
            _extract_aligned_passages(documents, index),
            index.classes,
            "class_id",
            "inner",
        )
        .select(
            "*",
            explode_rows(
                {"agrees": F.expr("zip_with(reading, shape, (a, b) -> a <=> b)")}
            ),
        )
        .select("*", explode_rows({"covered": F.expr(covered_expr)}))
        .filter("is_plain OR size(covered) = item_tokens")
        .select("*", explode_rows({"slots": F.array_distinct(F.array_compact(slots))}))
        .withColumn(
            "is_consistent", _slot_consistency(F.col("slots")) >= min_consistency
        )
        .filter(F.col("is_consistent") | ~is_template)
        .select(
            *("key", "class_id"),
            F.expr(f"if(is_consistent, covered, {full_windows_expr}) AS covered"),
            F.when(is_template, F.col("slots")).alias("slots"),
        )
    )


def _slot_consistency(slots: Column) -> Column:
    """Return the fraction of distinct slot bindings consistent with a one-to-one substitution.

    Two different numbers may legitimately map to the same number, so this is not a conflict.
    """

    def get_replacement_key(slot: Column) -> Column:
        return F.concat_ws(" ", slot.fill, F.when(slot.shape == NUMBER, slot.item_fill))

    old_values = slots["item_fill"]
    new_values = F.transform(slots, get_replacement_key)
    n_consistent = F.least(
        F.size(F.array_distinct(old_values)), F.size(F.array_distinct(new_values))
    )
    return F.coalesce(F.try_divide(n_consistent, F.size(slots)), F.lit(1.0))


def _collect_array_union(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
