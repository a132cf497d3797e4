"""Traversal of parent-child hierarchies of any depth, including cycles, by pointer doubling.

Each iteration advances every node's pointer to its current ancestor's pointer, so depth d takes
about log2(d) iterations. There is always one row per node, and ancestor-descendant pairs are never
enumerated. Resolved nodes leave the working set immediately, and each iteration is materialized to
truncate the lineage.

A forest is a DataFrame with a unique `node` and its `parent`, which is null or another `node`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.amounts import coalesce_default, sum_columns
from tallystar.operators.frames import union_all
from tallystar.operators.skew import enable_skew_join_split
from tallystar.sources.scratch import materialize_with_metrics


def build_forest(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Build a forest from `df`, setting references to nonexistent parents to null."""
    valid_parents = df.select(F.col(node_col).alias("parent"))
    edges = df.select(F.col(node_col).alias("node"), F.col(parent_col).alias("_named"))
    # Rows without a parent join on their own id to avoid skew on the null key.
    joined = edges.join(
        valid_parents, F.coalesce("_named", "node") == F.col("parent"), "left"
    )
    has_parent = F.col("_named").isNotNull()
    return joined.select("node", F.when(has_parent, F.col("parent")).alias("parent"))


def find_roots(forest: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth`; both are null for nodes in or below a cycle."""
    is_root = F.col("parent").isNull()
    reached_root = F.col("arrived")
    state = forest.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        F.when(is_root, 0).otherwise(1).cast("long").alias("depth"),
        is_root.alias("arrived"),
    )
    resolved = []
    while True:
        state, counts = materialize_with_metrics(
            state, arrived=F.count_if(reached_root), climbing=F.count_if(~reached_root)
        )
        resolved.append(state.filter(reached_root))
        pending = state.filter(~reached_root)
        # Depths are contiguous, so if no node reaches a root in this iteration, none will later.
        if not counts["arrived"] or not counts["climbing"]:
            return union_all([*resolved, pending.select("node")]).drop("arrived")
        ancestors = union_all([*resolved, pending]).toDF(
            "root", "next_root", "further", "arrives"
        )
        # Without a rebalance, an iteration may write one file per file from all earlier iterations.
        joined = pending.join(ancestors, "root").hint("rebalance")
        state = joined.select(
            "node",
            F.col("next_root").alias("root"),
            (F.col("depth") + F.col("further")).alias("depth"),
            F.col("arrives").alias("arrived"),
        )


def compute_subtree_totals(forest: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` over each `node` and all of its descendants.

    Before iteration k, a node holds the total of its descendants less than 2^k edges away, and it
    propagates that total to its ancestor 2^k edges up. This is exact except on cycles, where totals
    are counted repeatedly. Cycle nodes are those that never stop receiving totals; each gets the
    total of everything attached to its cycle, which is identified by its minimum node id.
    `forest` is read twice, so pass a materialized DataFrame.
    """
    active = forest.withColumnRenamed("parent", "jump").withColumn(
        "least", F.col("node")
    )
    is_active = F.col("jump").isNotNull() | F.col("received")
    resolved, prev_receiver_count = [], None
    while True:
        state, counts = materialize_with_metrics(
            _propagate_totals(active, measures),
            active=F.count_if(is_active),
            receivers=F.count_if("received"),
            relabelled=F.count_if(F.col("received") & F.col("relabelled")),
        )
        resolved.append(state.filter(~is_active))
        active = state.filter(is_active)
        only_cycles_remain = (
            counts["receivers"] == prev_receiver_count and not counts["relabelled"]
        )
        if only_cycles_remain or not counts["active"]:
            break
        prev_receiver_count = counts["receivers"]

    cycle_nodes = active.filter("received").select("node", F.col("least").alias("loop"))
    cycle_totals = (
        active.select("node", "jump")
        .join(forest, "node")
        .groupBy(F.col("jump").alias("node"))
        .agg(*sum_columns(*measures))
        .join(cycle_nodes, "node")
        .groupBy("loop")
        .agg(*sum_columns(*measures))
    )
    resolved.append(active.filter(~F.col("received")))
    resolved.append(cycle_nodes.join(enable_skew_join_split(cycle_totals), "loop"))
    return union_all(df.select("node", *measures) for df in resolved)


def _propagate_totals(active: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one iteration of `compute_subtree_totals`.

    Only totals that accumulate around a cycle overflow, and those are discarded.
    """
    incoming_totals = (
        active.filter(F.col("jump").isNotNull())
        .groupBy(F.col("jump").alias("node"))
        .agg(
            F.struct(*[F.try_sum(name).alias(name) for name in measures]).alias("below")
        )
    )
    ancestors = active.select("node", "jump", "least").toDF(
        "via", "next_jump", "next_least"
    )
    return (
        active.join(incoming_totals, "node", "left")
        .join(ancestors, F.coalesce("jump", "node") == F.col("via"))
        .select(
            "node",
            F.col("next_jump").alias("jump"),
            F.least("least", "next_least").alias("least"),
            *[
                F.try_add(name, coalesce_default(f"below.{name}")).alias(name)
                for name in measures
            ],
            F.col("below").isNotNull().alias("received"),
            (F.col("next_least") < F.col("least")).alias("relabelled"),
        )
    )
