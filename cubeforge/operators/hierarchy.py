"""Parent-child hierarchies: reaching nodes from their roots, closures,
flattened level columns and rollups over subtrees.

A root is a node whose parent is NULL or itself.  A node is reached when its
chain of parents arrives at a root; every other node lies under an orphan (a
parent key that no node has) or a cycle.

Plan shape.  :func:`walk_from_roots` doubles the part of the chain it knows
with every join, so a tree of a thousand levels takes ten joins, not a thousand.
Both sides of each join are shuffled, so adaptive execution can split a parent
with very many children, and every step is materialised, so a lost executor
recomputes one step.  Each reached node carries its path from the root (an array
as long as the tree is deep), from which levels, closures and level columns are
plain projections.
Unreached nodes are classified by pointer doubling (:func:`classify_unreached`)
in ``log2(unreached)`` self-joins, however long their chains are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeforge.session import cut_lineage


def is_root(key: str = "key", parent: str = "parent"):
    return F.col(parent).isNull() | (F.col(parent) == F.col(key))


def walk_from_roots(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Every node reached from a root, with ``level`` (1 for roots) and
    ``path`` (keys from the root down to the node itself).

    A node knows the end of its path and the node ``_above`` that end; putting
    that node's own end in front doubles it.  Ends that arrive at a root are
    whole.  A step that completes no path has none left to complete: what
    remains hangs under a missing parent or a cycle.
    """
    step = cut_lineage(nodes.select(
        F.col(key).alias("_key"), F.when(~is_root(key, parent), F.col(parent)).alias("_above"),
        F.array(key).alias("path"),
    ))
    reached = complete = step.where("_above is null")
    while not complete.isEmpty():
        partial = step.where("_above is not null")
        upper = reached.unionByName(partial).select(
            F.col("_key").alias("_upper"), F.col("_above").alias("_next"), F.col("path").alias("_front")
        )
        step = cut_lineage(partial.join(upper, F.col("_above") == F.col("_upper")).select(
            "_key", F.col("_next").alias("_above"), F.concat("_front", "path").alias("path")
        ))
        complete = step.where("_above is null")
        reached = reached.unionByName(complete)
    return reached.select(F.col("_key").alias(key), F.size("path").alias("level"), "path")


def classify_unreached(nodes: DataFrame, reached: DataFrame, key: str, parent: str) -> DataFrame:
    """Nodes that no root reaches, with ``reason`` ('orphan' or 'cycle') and
    ``missing_key`` (the absent parent key an orphan's chain ends at).

    Every unreached node points to a parent that is either absent or itself
    unreached.  Pointer doubling follows ``2**k`` links per node after ``k``
    rounds, so ``ceil(log2(n + 1))`` rounds resolve every chain that ends at
    an absent key; the nodes still unresolved lead into a cycle.
    """
    unreached = nodes.select(F.col(key).alias("_key"), F.col(parent).alias("_parent")).join(
        reached.select(F.col(key).alias("_key")), "_key", "left_anti"
    )
    present = nodes.select(F.col(key).alias("_present")).distinct()
    state = unreached.join(present, F.col("_parent") == F.col("_present"), "left").select(
        "_key",
        F.col("_parent").alias("_target"),
        F.col("_present").isNull().alias("_done"),
        F.when(F.col("_present").isNull(), F.col("_parent")).alias("_missing"),
    )
    state = cut_lineage(state)
    n = state.count()
    rounds = math.ceil(math.log2(n + 1)) if n else 0
    for _ in range(rounds):
        other = state.select(
            F.col("_key").alias("_o_key"), F.col("_target").alias("_o_target"),
            F.col("_done").alias("_o_done"), F.col("_missing").alias("_o_missing"),
        )
        joined = state.join(other, (~F.col("_done")) & (F.col("_target") == F.col("_o_key")), "left")
        resolves = ~F.col("_done") & F.coalesce(F.col("_o_done"), F.lit(False))
        state = cut_lineage(joined.select(
            "_key",
            F.when(F.col("_done") | resolves, F.col("_target")).otherwise(F.col("_o_target")).alias("_target"),
            (F.col("_done") | resolves).alias("_done"),
            F.when(resolves, F.col("_o_missing")).otherwise(F.col("_missing")).alias("_missing"),
        ))
    return state.select(
        F.col("_key").alias(key),
        F.when(F.col("_done"), F.lit("orphan")).otherwise(F.lit("cycle")).alias("reason"),
        F.col("_missing").alias("missing_key"),
    )


def closure(reached: DataFrame, key: str) -> DataFrame:
    """One row per reached node and each ancestor on its path, itself
    included at distance 0: ``key, ancestor_key, distance, level``."""
    exploded = reached.select(key, "level", F.posexplode("path").alias("_pos", "ancestor_key"))
    return exploded.select(
        key,
        "ancestor_key",
        (F.col("level") - 1 - F.col("_pos")).cast("int").alias("distance"),
        "level",
    )


def level_column(i: int) -> str:
    return f"level_{i:02d}"


def flatten_levels(reached: DataFrame, key: str, depth: int) -> DataFrame:
    """One column per level from the root down (``level_01`` ...
    ``level_<depth>``); columns below a node's own level are NULL.  Raises if
    a node lies deeper than ``depth``."""
    deepest = reached.agg(F.max("level")).first()[0]
    if deepest is not None and deepest > depth:
        raise ValueError(f"node at level {deepest} does not fit in {depth} level columns")
    return reached.select(
        key, "level",
        *[F.get(F.col("path"), i).cast("bigint").alias(level_column(i + 1)) for i in range(depth)],
    )


def rollup_to_level(per_node: DataFrame, node_key: str, flat: DataFrame, level: int,
                    measures: Sequence[tuple[str, str]]) -> DataFrame:
    """Re-add per-node measures to their ancestor at ``level``.

    ``per_node`` holds measures already summed per node (and any extra
    grouping columns); ``measures`` lists ``(column, type)`` pairs.  Only sums
    and counts re-add, so nothing else belongs in ``per_node``.
    """
    target = level_column(level)
    extra = [c for c in per_node.columns if c != node_key and c not in {m for m, _ in measures}]
    mapped = flat.where(F.col(target).isNotNull()).select(F.col(flat.columns[0]).alias(node_key), target)
    joined = per_node.join(mapped, node_key, "inner")
    return joined.groupBy(target, *extra).agg(*[F.sum(m).cast(t).alias(m) for m, t in measures])
