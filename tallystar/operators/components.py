"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.skew import enable_skew_join_split
from tallystar.sources.scratch import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column, undirected edge list with its `component`.

    A component is identified by one of its nodes. Each iteration maps every node to the node with
    the lowest hash among itself and its neighbours, then merges nodes with the same label. Even a
    long chain halves per iteration and a star collapses immediately, so the first iteration
    dominates the cost. Nodes that have only self-loops are excluded.
    """
    edges, mappings = edges.toDF("a", "b"), []
    while True:
        non_loops = edges.filter(F.col("a") != F.col("b"))
        edges, counts = materialize_with_metrics(
            non_loops.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct(),
            edges=F.count("*"),
        )
        if mappings and not counts["edges"]:
            break
        mapping = enable_skew_join_split(
            _min_hash_neighbours(edges, salt=len(mappings))
        )
        mappings.append(mapping)
        edges = (
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to the node with the lowest salted hash among itself and its neighbours.

    The hash has no collisions on 64-bit ids, so the result is deterministic when recomputed.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(salt), node_col)

    min_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )
