"""Helpers for building small test corpora. All texts are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import frame, sample_dir

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "key",
        "row",
        "text_hash",
        "words",
        "score",
        "digest",
        "content",
        "fingerprint",
        "copies",
    ),
    *(
        "host",
        "rule",
        "payload",
        "block",
        "features",
        "matches",
        "domain",
        "toxic",
        "a.b",
    ),
)


def with_clashing_columns(df):
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def documents(spark, rows):
    """Create a (`doc_id`, `text`) DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(frame(spark, "doc_id long, text string", rows))


def pages(spark, rows):
    return with_clashing_columns(
        frame(spark, "page_id long, url string, html string", rows)
    )


def generate_prose(
    seed,
    n_words=60,
    syllables=("ka", "lo", "mi", "ren", "tu", "sa", "vor", "pel", "ni"),
):
    """Generate deterministic sentences of pseudowords and English stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "in", "with"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(min(10, n_words - n)))
        for n in range(0, n_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows():
    """Return null, empty, blank, non-ASCII and long texts, null/duplicate ids, a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "Größe naïve 日本語 🙂 " * 12),
        (904, generate_prose("long", 60_000)),
        (905, generate_prose("repeated")),
        (905, generate_prose("repeated")),
        (906, generate_prose("one")),
        (906, generate_prose("other")),
        (None, generate_prose("no id")),
        (None, None),
    ]


def read_sample_rows(table, scale="sf0.01"):
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def write_tables(data_dir, **tables):
    """Write each DataFrame to `<data_dir>/<name>.parquet` and return the directory path."""
    for name, df in tables.items():
        pq.write_table(pa.table(df.toArrow()), data_dir / f"{name}.parquet")
    return str(data_dir)


def fetch_sql_rows(data_dir, table, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(query).fetchall()


def map_in_parallel(func, cases):
    """Apply `func` to the cases in a thread pool, as one tiny Spark job leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(func, cases))
