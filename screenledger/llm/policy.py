"""Settings and rules shared by the predefined corpus queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows
from screenledger.llm.url_filter import ALLOW, BLOCK

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
PASSAGE_BYTES = 100
WINDOW_WORDS = 20
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Target token fractions for high-quality text per language and low-quality text in any language.
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.14, "low_quality": 0.05}

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def url_rules(spark: SparkSession) -> DataFrame:
    """Return `URL_RULES` as a DataFrame."""
    rules = (dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES)
    return spark.range(1, numPartitions=1).select(explode_rows(*rules))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the third of the documents held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def is_anchor() -> Column:
    """Return whether `vec_id` is an anchor for hard negative mining."""
    return F.col("vec_id") % 100 == 0


def training_labels(labels: DataFrame) -> DataFrame:
    """Return the labels that are not held out."""
    return labels.filter(~is_held_out())


def build_domain_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each labelled `doc_id` a `domain`: its language, or `low_quality` if so labelled."""
    min_quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    domain = F.expr(
        "CASE quality WHEN 0 THEN 'low_quality' WHEN 1 THEN lang END AS domain"
    )
    languages = documents.select("doc_id", "lang").distinct()
    return languages.join(min_quality, "doc_id").select("doc_id", domain)
