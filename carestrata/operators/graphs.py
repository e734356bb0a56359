"""Connected components and transitive closures computed with iterative joins.

Each iteration doubles the distance covered, so a chain of a million edges needs about twenty. Each
result is materialised in the work directory, which truncates lineage and survives executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from carestrata.operators.joins import join_skewed
from carestrata.sources.workspace import materialise, materialise_with_metric


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_skewed(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_skewed(edges, _get_min_neighbours(edges, "high"), ["high"], "left")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.where("is_high = 1 AND edges > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node; a component's root is its minimum node.

    ``edges`` has the columns ``a`` and ``b``. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): it never increases the edge count and
    never collects all of a node's neighbours in one task.
    """
    directed = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialise(directed.where("high <> low").distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "components")
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow each node's path to its terminal node, which has no outgoing edge.

    ``edges`` has one row per ``node``, with its non-null ``target``. The result has the ``end`` of
    each node's path and its length in ``hops``; both are null if the path enters a cycle.
    """
    pending_expr = count_if(~col("done"))
    initial = edges.select("node", "target", lit(1).cast("bigint").alias("hops"))
    paths, pending = materialise_with_metric(
        initial.withColumn("done", lit(False)), "paths", pending_expr
    )
    previous_pending = None
    # Each iteration resolves at least one pending acyclic path, so no progress means only cycles remain.
    while pending not in (0, previous_pending):
        successors = paths.select(
            col("node").alias("target"), struct(*paths.columns).alias("next")
        )
        extended = paths.where("NOT done").join(successors, "target", "left")
        extended = extended.select(
            "node",
            coalesce("next.target", "target").alias("target"),
            (col("hops") + zeroifnull("next.hops")).alias("hops"),
            coalesce("next.done", lit(True)).alias("done"),
        )
        previous_pending = pending
        paths, pending = materialise_with_metric(
            extended.union(paths.where("done")), "paths", pending_expr
        )
    return paths.select(
        "node",
        when(col("done"), col("target")).alias("end"),
        when(col("done"), col("hops")).alias("hops"),
    )


def ancestors(tree: DataFrame) -> DataFrame:
    """Return the distinct (``node``, ``ancestor``) pairs of a hierarchy, including self-pairs.

    ``tree`` has one row per ``node``, with its ``parent``. A null or unknown parent ends a path,
    and cycles are allowed.
    """
    known_nodes = tree.select(col("node").alias("ancestor"))
    initial_pairs = tree.select(
        "node", explode(array("node", "parent")).alias("ancestor")
    )
    closure = initial_pairs.join(known_nodes, "ancestor", "left_semi").select(
        "node", "ancestor"
    )
    previous_count = None
    while True:
        closure, pair_count = materialise_with_metric(
            closure.distinct(), "ancestors", count("*")
        )
        if pair_count == previous_count:
            return closure
        previous_count = pair_count
        extended = closure.toDF("node", "via").join(
            closure.toDF("via", "ancestor"), "via"
        )
        closure = extended.select("node", "ancestor")
