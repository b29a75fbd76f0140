"""SparkSession builder with default settings tuned for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on adaptive query execution to broadcast small tables and handle skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The history compresses to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Concurrent output writers avoid the sort before a partitioned write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # The reports share more generated classes than the default codegen cache of 100 can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value from `spark-submit`."""
    builder = SparkSession.builder.appName("screenledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
