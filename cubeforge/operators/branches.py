"""Branches of a tree as ranges, and sums over them.

A walk through the tree, depth first, enters each node once and leaves it once, and
everything below a node lies between the two.  A sum over a branch is therefore the
difference of two running totals, and a branch is a range of numbers, which a plain
filter can ask for.  Either takes two rows per node however deep the tree is, where a
closure has a row for every node and ancestor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeforge.operators.positions import running_totals


def branch_totals(reached: DataFrame, key: str, per_node: DataFrame, measures: Sequence[tuple[str, str]]) -> DataFrame:
    """``key, level`` and each of ``measures`` summed over the node and all its
    descendants.

    ``reached`` comes from :func:`~cubeforge.operators.hierarchy.walk_from_roots`;
    ``per_node`` has at most one row per node, and rows of other nodes are left out.
    ``measures`` lists ``(column, type)`` pairs.  A sum over no value is NULL.
    """
    names = [name for name, _ in measures]
    counts = [f"_n_{name}" for name in names]
    nodes = reached.join(per_node.select(key, *names), key, "left").select(
        key, "level", F.transform("path", lambda step: F.struct(F.lit(0).alias("leaves"), step.alias("step"))).alias("_at"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in names],
        *[F.col(name).isNotNull().cast("bigint").alias(count) for name, count in zip(names, counts)],
    )
    # An array sorts after its own beginning, and leaving a node after all steps below it.
    leave = F.struct(F.lit(1).alias("leaves"), F.element_at("_at", -1)["step"].alias("step"))
    own = [*names, *counts]
    tour = nodes.withColumn("_leaves", F.lit(False)).unionByName(nodes.select(
        key, "level", F.concat("_at", F.array(leave)).alias("_at"), F.lit(True).alias("_leaves"),
        *[F.lit(0).cast(nodes.schema[c].dataType).alias(c) for c in own],
    ))
    running = running_totals(tour, [F.col("_at")], {c: f"_to_{c}" for c in own})
    between = running.groupBy(key, "level").agg(
        *[F.sum(F.when(F.col("_leaves"), F.col(f"_to_{c}")).otherwise(F.col(c) - F.col(f"_to_{c}"))).alias(c) for c in own]
    )
    return between.select(
        key, "level", *[F.when(F.col(f"_n_{name}") > 0, F.col(name)).cast(dtype).alias(name) for name, dtype in measures]
    )


def branch_ranges(reached: DataFrame, key: str) -> DataFrame:
    """``key, level, place, last_place``: nodes numbered from 1 so that the branch of a
    node is everything placed from its ``place`` to its ``last_place``."""
    path = F.transform("path", lambda step: F.struct(step.alias("step")))
    placed = running_totals(reached.select(key, path.alias("_at"), F.lit(1).cast("bigint").alias("_one")),
                            [F.col("_at")], {"_one": "place"})
    sizes = branch_totals(reached, key, reached.select(key, F.lit(1).alias("_size")), [("_size", "bigint")])
    return sizes.join(placed.select(key, "place"), key).select(
        key, "level", "place", (F.col("place") + F.col("_size") - 1).alias("last_place")
    )
