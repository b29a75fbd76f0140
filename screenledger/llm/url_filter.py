"""URL allow/block filtering by host and path rules, implemented as a sort-merge range join.

The reversed host labels and the path form a sort key such as `org.example/` + `/en/1`, and a rule
covers the interval of keys prefixed by its own key. These intervals are either nested or disjoint,
so a single pass over the sorted rules and URLs needs only a stack of active rules. The rules are
never broadcast, so the rule table can be as large as the URL table.
"""

from bisect import bisect_left
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.llm.batches import Batches
from screenledger.llm.corpus import bounded_sample
from screenledger.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PAGE_COLUMNS = ["page_id", "host", "path"]
_SAMPLES_PER_RANGE = 40
# Partition bounds only need to balance the load, so a key prefix is sufficient.
_BOUND_BYTES = 256
# This byte never occurs in UTF-8, so appending it gives an upper bound for all keys with a prefix.
_MAX_KEY_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW
) -> DataFrame:
    """Match each page's `url` against `rules`, which has the columns `host`, `path` and `verdict`.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The rule
    with the longest combined host and path wins; ties go to the longer host, then to `block`.
    Returns one row per input row: `page_id`, `host`, `path`, `rule` (null if none matches) and
    `verdict` (`default` if none matches).

    The host follows the first `://` and is lowercased (ASCII only); the path ends at `?` or `#`.
    Both are empty for a null URL or one without `://`, and are compared without truncation. Null
    and duplicate ids are preserved. Rules without a host or verdict are ignored, and a null rule
    path matches any path. Other columns are ignored. If `rules` is empty, every page gets the
    default; if `pages` is empty, no rows are returned.
    """
    intervals = materialize(_build_rule_intervals(rules))
    depths = sorted(
        {1, *(depth for (depth,) in intervals.select("depth").distinct().collect())}
    )
    probes = _build_probes(materialize(_parse_urls_with_row_ids(pages)), depths)
    events = probes.unionByName(intervals, allowMissingColumns=True)
    sorted_events = _partition_by_range(events).sortWithinPartitions(
        "key", F.col("rule").isNull()
    )
    precedence = F.struct(F.length("rule"), "depth", "verdict", "rule")
    return (
        sorted_events.mapInArrow(_match_innermost_rules, sorted_events.schema)
        .groupBy("row", *_PAGE_COLUMNS)
        .agg(F.max(precedence).alias("best"))
        .select(
            *_PAGE_COLUMNS,
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict")
        )
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reversed_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _build_sort_key(labels: Column) -> Column:
    return (
        F.concat(F.array_join(labels, "."), F.lit("/"), "path")
        .cast("binary")
        .alias("key")
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        F.col("host").rlike("^[^/]+$") & F.col("verdict").isNotNull()
    ).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    # Deduplicate by host and path. On conflict, max() picks `block` over `allow`.
    return (
        valid_rules.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _build_sort_key(_reversed_labels()),
            F.concat("host", "path").alias("rule"),
            "verdict",
            F.size(_reversed_labels()).alias("depth"),
        )
    )


def _parse_urls_with_row_ids(pages: DataFrame) -> DataFrame:
    """Extract each page's host and path, adding a unique `row` id to distinguish duplicate rows."""
    url = F.coalesce("url", F.lit(""))
    return pages.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )


def _build_probes(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Explode each URL into one join key per domain suffix whose label count is in `depths`."""
    return (
        urls.withColumn("labels", _reversed_labels())
        .withColumn("depth", F.explode(F.lit(depths)))
        .filter(F.col("depth") <= F.size("labels"))
        .select(
            _build_sort_key(F.slice("labels", 1, F.col("depth"))),
            "depth",
            *urls.columns
        )
    )


def _partition_by_range(events: DataFrame) -> DataFrame:
    """Range-partition the events evenly, replicating each rule to every partition it overlaps.

    The bounds include each probe's `row` id, so a hot URL can span several partitions.
    """
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_keys = events.select(
        F.substring("key", 1, _BOUND_BYTES).alias("key"),
        F.zeroifnull("row").alias("row"),
    )
    sample = bounded_sample(
        partition_keys, num_partitions * _SAMPLES_PER_RANGE
    ).collect()
    sample = sorted((bytes(key), row_id) for key, row_id in sample)
    bounds = [
        sample[len(sample) * i // num_partitions]
        for i in range(1, num_partitions)
        if sample
    ]
    schema = events.withColumn("range", F.lit(0)).schema
    assigned_events = events.mapInArrow(partial(_assign_ranges, bounds), schema)
    return assigned_events.repartitionById(num_partitions, "range").drop("range")


def _assign_ranges(bounds: list[tuple[bytes, int]], batches: Batches) -> Batches:
    for batch in batches:
        event_indices, partition_ids = [], []
        for i, (key, row_id) in enumerate(
            zip(batch["key"].to_pylist(), batch["row"].to_pylist())
        ):
            prefix = key[:_BOUND_BYTES]
            if row_id is None:
                first = bisect_left(bounds, (prefix,))
                last = bisect_left(bounds, (prefix + _MAX_KEY_SENTINEL,))
            else:
                first = last = bisect_left(bounds, (prefix, row_id))
            event_indices += [i] * (last - first + 1)
            partition_ids += range(first, last + 1)
        yield batch.take(event_indices).append_column(
            "range", pa.array(partition_ids, pa.int32())
        )


def _match_innermost_rules(batches: Batches) -> Batches:
    """Match each probe to its longest-prefix rule. Rules must sort before probes on equal keys.

    Unmatched probes are dropped, except for the top-level domain probe, which ensures that every
    page appears in the output.
    """
    active_rules = []
    for batch in batches:
        probes = []
        for event in batch.to_pylist():
            while active_rules and not event["key"].startswith(active_rules[-1]["key"]):
                active_rules.pop()
            if event["rule"] is not None:
                active_rules.append(event)
            elif active_rules:
                rule = {name: active_rules[-1][name] for name in ("rule", "verdict")}
                probes.append(event | rule)
            elif event["depth"] == 1:
                probes.append(event)
        yield pa.RecordBatch.from_pylist(probes, batch.schema)
