"""Graph algorithms whose number of iterations is logarithmic in the longest path.

Each iteration is checkpointed to the shared work directory, so losing an executor costs at most one
iteration. A checkpoint is deleted once the next one is complete.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows, not_null
from screenledger.operators.joins import lookup
from screenledger.sources.workspace import ScratchTables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of an edge list (`source`, `target`) to its `component`'s minimum node.

    The minimum nodes themselves are omitted. This is the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It uses
    aggregations and lookups instead of adjacency lists to avoid skew from high-degree nodes.
    """
    checkpoints = ScratchTables()
    current_edges = checkpoints.advance(
        edges.filter("source != target")
        .selectExpr("greatest(source, target) AS high", "least(source, target) AS low")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoints.advance(_small_star(_large_star(current_edges)))
    return current_edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined = lookup(edges, _min_neighbours(edges, "low"), "low")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        explode_rows(
            {"node": F.col("high"), "is_high": True},
            {"node": F.col("low"), "is_high": False},
        )
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("max(is_high) AND count(*) > 1").alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def break_cycles(nodes: DataFrame) -> DataFrame:
    """Set `parent` to null for the minimum `node` in every cycle, producing a forest.

    Uses pointer jumping: each iteration doubles the jump distance and drops nodes whose pointer has
    passed a root. Once no node finds a smaller ancestor, the cycles are broken at the nodes that
    are their own minimum ancestor.
    """
    pointers = nodes.filter(not_null("parent")).selectExpr(
        "node", "parent AS ahead", "parent AS least"
    )
    checkpoints = ScratchTables()
    while True:
        next_hops = pointers.selectExpr(
            "node AS ahead", "ahead AS beyond", "least AS least_beyond"
        )
        pointers = checkpoints.advance(
            lookup(pointers, next_hops, "ahead", "inner").selectExpr(
                "node",
                "beyond AS ahead",
                "least(least, least_beyond) AS least",
                "least_beyond < least AS improved",
            )
        )
        if pointers.filter("improved").isEmpty():
            break
    new_roots = pointers.filter("node = least").selectExpr("node", "true AS _cut")
    return (
        nodes.join(new_roots, "node", "left")
        .withColumn("parent", F.expr("if(_cut, NULL, parent)"))
        .drop("_cut")
    )


def aggregate_subtrees(forest: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each `node` with its `root`, its `depth` and `measures` summed over its subtree.

    At the start of an iteration, a node holds the sums of all descendants fewer than `jump_size`
    levels below it. These are added to its ancestor exactly `jump_size` levels up, which doubles
    the depth covered without enumerating all node-ancestor pairs.
    """
    checkpoints = ScratchTables()
    state = checkpoints.advance(
        forest.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "int(parent IS NOT NULL) AS depth",
            *measures,
        )
    )
    jump_size = 1
    while not (active_nodes := state.filter(F.col("depth") == jump_size)).isEmpty():
        descendant_sums = active_nodes.groupBy(F.col("root").alias("node")).agg(
            *(F.sum(name).alias(f"_below_{name}") for name in measures)
        )
        ancestors = state.selectExpr(
            "node AS root", "root AS next_root", "depth AS further"
        )
        state = checkpoints.advance(
            lookup(state, ancestors, "root")
            .join(descendant_sums, "node", "left")
            .selectExpr(
                "node",
                "next_root AS root",
                "depth + further AS depth",
                *(
                    f"{name} + coalesce(_below_{name}, 0) AS {name}"
                    for name in measures
                ),
            )
        )
        jump_size *= 2
    return state
