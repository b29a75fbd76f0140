"""An exact similarity join for strings at edit distance 1, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows
from screenledger.operators.joins import lookup

_CHUNK_SIZE = 256


def one_edit_pairs(
    names: DataFrame, tags: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Match each `name` to every `tag` that differs by one insertion, deletion or substitution.

    Both inputs must be unique on `group_keys` and their text column. Returns the `group_keys`,
    `name` and `tag` columns.

    Two such strings are equal after deleting the edited character from one or both. A deletion
    signature is hashed at every position and used as a join key, so each signature matches at most
    one tag per character of the alphabet. Strings with no candidate of compatible length are
    filtered out first.
    """
    names = names.select(*group_keys, "name", F.xxhash64("name").alias("name_id"))
    tags = tags.select(*group_keys, "tag", F.xxhash64("tag").alias("tag_id"))
    edits = explode_rows(
        {"name_skips": 1, "tag_skips": 1},
        {"name_skips": 0, "tag_skips": 1},
        {"name_skips": 1, "tag_skips": 0},
    )
    name_edits = names.select("*", edits).withColumn(
        "kept", F.expr("length(name) - name_skips")
    )
    tag_edits = tags.selectExpr("*", "explode(array(0, 1)) AS tag_skips").withColumn(
        "kept", F.expr("length(tag) - tag_skips")
    )
    blocking_keys = [*group_keys, "kept", "tag_skips"]
    name_signatures = _deletion_signatures(
        lookup(
            name_edits,
            tag_edits.select(blocking_keys).distinct(),
            blocking_keys,
            "inner",
        ),
        "name",
    )
    tag_signatures = _deletion_signatures(
        lookup(
            tag_edits,
            name_edits.select(blocking_keys).distinct(),
            blocking_keys,
            "inner",
        ),
        "tag",
    )
    # Shuffle ids rather than strings with the signatures. Join the strings back to the few
    # candidate pairs to rule out hash collisions.
    return (
        name_signatures.join(tag_signatures, [*blocking_keys, "digest"])
        .select(*group_keys, "name_id", "tag_id")
        .distinct()
        .join(names, [*group_keys, "name_id"])
        .join(tags, [*group_keys, "tag_id"])
        .filter(F.levenshtein("name", "tag", 1) == 1)
        .select(*group_keys, "name", "tag")
    )


def _deletion_signatures(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per position in `text_col`, with a `digest` of the retained prefix and suffix.

    Text outside a chunk is hashed once for all positions in it, which keeps long strings cheap.
    """
    skips_col = f"{text_col}_skips"
    prefix_suffix_sql = f"left({text_col}, start), substr({text_col}, start + {_CHUNK_SIZE} + {skips_col} + 1)"
    return (
        df.selectExpr("*", f"explode(sequence(0, kept, {_CHUNK_SIZE})) AS start")
        .selectExpr(
            *df.columns,
            f"xxhash64({prefix_suffix_sql}) AS outside",
            f"substr({text_col}, start + 1, {_CHUNK_SIZE} + {skips_col}) AS chunk",
        )
        .selectExpr("*", f"explode(sequence(0, length(chunk) - {skips_col})) AS cut")
        .selectExpr(
            *df.columns,
            f"xxhash64(outside, left(chunk, cut), substr(chunk, cut + {skips_col} + 1)) AS digest",
        )
    )
