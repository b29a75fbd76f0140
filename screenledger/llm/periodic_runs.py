"""Detect and collapse consecutively repeated word sequences, such as looping model output.

Runs never span documents, so this takes a single pass over the corpus with no shuffle. Each task
streams a document's words through the online detector in `square_catching`.
"""

from collections.abc import Iterable
from functools import partial
from itertools import compress, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from screenledger.llm.batches import Batches, batch_by_size, iter_rows
from screenledger.llm.corpus import select_texts
from screenledger.llm.square_catching import Run, PeriodicRunDetector

_BATCH_BYTES = 4 << 20
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_dropped": pa.int64(),
        "runs": pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64()))),
        "collapsed": pa.binary(),
    }
)


def find_periodic_runs(
    documents: DataFrame, *, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_dropped`, periodic `runs` and the `collapsed` text per row.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span whose
    length is at least `min_words` and at least `min_repeats` times its smallest period. `runs`
    lists each run's `start`, `length` and `period` in words, sorted by start and then period. Runs
    may overlap or nest. A word is dropped if it falls after the first period of any run containing
    it, and `collapsed` joins the remaining words with single spaces.

    Null, empty or blank texts have no words or runs and collapse to an empty string. Long texts are
    processed in full, with no limit on the period. Null ids and duplicate rows pass through, other
    columns are ignored, and empty input returns no rows.
    """
    detector = PeriodicRunDetector(min_words, min_repeats)
    return (
        select_texts(documents)
        .select("doc_id", F.col("text").cast("binary"))
        .mapInArrow(partial(_find_runs, detector), from_arrow_schema(_RESULT_SCHEMA))
        .withColumn("collapsed", F.col("collapsed").cast("string"))
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there is none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def _find_runs(catchers: PeriodicRunDetector, batches: Batches) -> Batches:
    for rows in batch_by_size(
        iter_rows(batches), lambda row: len(row["text"]) + 256, _BATCH_BYTES
    ):
        yield pa.RecordBatch.from_pylist(
            [_analyse_document(catchers, **row) for row in rows], _RESULT_SCHEMA
        )


def _analyse_document(
    catchers: PeriodicRunDetector, doc_id: int | None, text: bytes
) -> dict:
    words = text.split()
    runs = catchers.extend(map({}.setdefault, words, count())) + catchers.finish()
    collapsed_words = _collapse_repeats(words, runs) if runs else words
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_dropped": len(words) - len(collapsed_words),
        "runs": [
            run._asdict()
            for run in sorted(runs, key=lambda run: (run.start, run.period))
        ],
        "collapsed": b" ".join(collapsed_words),
    }


def _collapse_repeats(words: list[bytes], runs: Iterable[Run]) -> list[bytes]:
    keep_mask = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return list(compress(words, keep_mask))
