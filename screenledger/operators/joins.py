"""Equi-joins that handle data skew from hot keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import SALT_BUCKETS, not_null, deterministic_salt

# Lookup rows for hot keys are broadcast if their JSON-serialized size is within this limit.
MAX_BROADCAST_BYTES = 8 << 20

_SLICE_ROWS = 64
_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


class HotKey(NamedTuple):
    """A frequent key's `xxhash64`, its row count, and whether all its rows are in one partition."""

    key_hash: int
    rows: int
    is_piled_up: bool


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `facts` to a lookup `table` with few rows per key. Null keys never match.

    No broadcast hint is used because lookup tables grow with the fleet. Spark broadcasts the table
    when it is small enough. Otherwise both sides are shuffled and adaptive query execution (AQE)
    splits skewed partitions, which requires both sides to come directly from the join's own
    shuffle. A table just grouped by the join key would reuse its partitioning and prevent this, so
    null-safe equality is used to force a new shuffle. Consecutive lookups on the same key would
    share that shuffle, so combine their tables into one instead.

    If Spark will neither broadcast nor handle skew, this falls back to `skew_aware_lookup`, which
    scans the facts to find hot keys. `where` is an extra join condition, such as a validity range.
    """
    keys = [on] if isinstance(on, str) else list(on)
    skew_join_enabled = all(
        facts.sparkSession.conf.get(name).lower() == "true" for name in _SKEW_SETTINGS
    )
    if skew_join_enabled or facts.isStreaming or will_be_broadcast(table):
        return _join_on_keys(facts, table, keys, how, where, "<=>")
    return skew_aware_lookup(facts, table, keys, how, where)


def skew_aware_lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Perform a `lookup` that handles skew from `hot_keys` without relying on AQE.

    Only the lookup rows for hot keys are broadcast, so their facts need no shuffle by key. A second
    scan of the facts joins the remaining keys as usual. If those lookup rows are too large, or the
    facts already combine several scans, a single salted join is used instead. This keeps chained
    lookups from doubling the work at each step. Hot keys only affect the query plan: the result
    stays correct if the tables change after the keys are counted.
    """
    skewed_keys = hot_keys(facts, keys)
    if not skewed_keys:
        return _join_on_keys(facts, table, keys, how, where)
    cast_keys = (F.col(key).try_cast(dict(facts.dtypes)[key]) for key in keys)
    is_hot = F.xxhash64(*cast_keys).isin([key.key_hash for key in skewed_keys])
    hot_facts = facts.filter(is_hot)
    hot_lookup = table.filter(is_hot & not_null(*keys))
    salt = deterministic_salt(F.spark_partition_id(), F.struct("*"))
    if _count_scans(facts) > 1 or _json_bytes(hot_lookup) > MAX_BROADCAST_BYTES:
        # Double the partition count to allow as many tasks for hot keys as for the other keys.
        num_partitions = 2 * _shuffle_partitions(facts)
        num_salts = (
            F.when(is_hot, min(2 * num_partitions, SALT_BUCKETS))
            .otherwise(1)
            .cast("long")
        )
        salted = facts.withColumn("_salt", salt % num_salts).repartition(
            num_partitions, *keys, "_salt"
        )
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return _join_on_keys(salted, replicated, [*keys, "_salt"], how, where).drop(
            "_salt"
        )
    if any(key.is_piled_up for key in skewed_keys):
        hot_facts = (
            hot_facts.withColumn("_salt", salt).repartition("_salt").drop("_salt")
        )
    hot_joined = _join_on_keys(hot_facts, F.broadcast(hot_lookup), keys, how, where)
    return _join_on_keys(facts.filter(~is_hot), table, keys, how, where).unionByName(
        hot_joined
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[HotKey]:
    """Return keys that would each fill over half an average shuffle partition, most frequent first.

    There are fewer such keys than twice the partition count, so at most that many are collected.
    """
    max_keys = 2 * _shuffle_partitions(rows)
    hashed = rows.select(
        F.xxhash64(*keys).alias("key_hash"), F.spark_partition_id().alias("part")
    )
    # The rollup adds a grand total row, which sorts first.
    counts = (
        hashed.rollup("key_hash")
        .agg(F.count("*").alias("rows"), F.expr("min(part) = max(part)"))
        .orderBy(F.desc("rows"), F.asc_nulls_first("key_hash"))
        .take(max_keys)
    )
    return [HotKey(*key) for key in counts[1:] if key.rows * max_keys > counts[0].rows]


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, distributing the output evenly.

    `left` is salted, and each `right` row is replicated only for the salts present for its key.
    Rare keys therefore avoid replication, while hot keys are spread across many tasks.
    """
    salted = left.withColumn("_salt", deterministic_salt(*left.columns))
    replicated = lookup(right, salted.select(*on, "_salt").distinct(), on, "inner")
    return salted.join(replicated, [*on, "_salt"]).drop("_salt")


def sorted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    order_by: Sequence[Column],
    right_id: str,
) -> DataFrame:
    """Return the inner join, sorted by `order_by` on the distinct `left` rows, then by `right_id`.

    Sorting after the join would compute it twice, once just to sample range boundaries, so range
    partitioning is done first. Each key's right rows are bucketed into slices by their unique
    integer id, and each left row is replicated per slice, so partitions produce similar row counts.
    """
    key_stats = right.groupBy(on).agg(
        F.min(right_id).cast("double").alias("_low"),
        F.max(right_id).cast("double").alias("_high"),
        F.ceil(F.count("*") / _SLICE_ROWS).alias("_slices"),
    )
    slice_expr = (
        f"least(floor(({right_id} - _low) / (_high - _low + 1) * _slices), _slices - 1)"
    )
    sliced_right = lookup(right, key_stats, on, "inner").select(
        *right.columns, F.expr(slice_expr).alias("_slice")
    )
    num_partitions = _shuffle_partitions(left)
    return (
        lookup(left, key_stats, on, "inner")
        .selectExpr(*left.columns, "explode(sequence(0, _slices - 1)) AS _slice")
        .repartitionByRange(num_partitions, *order_by, "_slice")
        .withColumn("_range", F.spark_partition_id())
        .transform(lookup, sliced_right, [on, "_slice"], "inner")
        .repartitionById(num_partitions, "_range")
        .sortWithinPartitions(*order_by, right_id)
        .drop("_slice", "_range")
    )


def will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the `explain("cost")` size estimate is within the broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return int(str(_optimized_plan(table).stats().sizeInBytes())) <= threshold


def _join_on_keys(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
    equality_op: str = "=",
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
        )
    )
    if where is not None:
        condition &= where
    if how in ("inner", "semi"):
        facts = facts.filter(not_null(*keys))
    aliased_table = table.filter(not_null(*keys)).withColumnsRenamed(aliases)
    return facts.join(aliased_table, condition, how).drop(*aliases.values())


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _json_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def _count_scans(rows: DataFrame) -> int:
    return _optimized_plan(rows).collectLeaves().size()


def _optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()
