"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeforge.session import cut_lineage


_FEW_LINKS, _FEW_TASKS = 1_000_000, 8


def _sign(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is
    its smallest node.

    Every node tells its neighbours the smallest node it knows, first the larger
    neighbours, then the smaller ones, until each component is a star around its
    smallest node.  That takes a logarithmic number of rounds even for a long
    chain.  Minima are combined before the shuffle, so a node with very many
    links is no single group, and each round is checkpointed.  Rounds over few links
    run in few tasks, since each step would otherwise write a file per partition.
    """
    def compact(rows: DataFrame) -> DataFrame:
        return rows.coalesce(_FEW_TASKS) if before[0] <= _FEW_LINKS else rows

    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a <> b").distinct()
    )
    before = _sign(edges)
    while before[0]:
        both = compact(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        lowest = compact(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        larger = compact(
            both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .filter("a <> b").distinct()
        )
        lowest = compact(larger.groupBy("a").agg(F.min("b").alias("low")))
        edges = cut_lineage(compact(
            larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
            .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
        ))
        after = _sign(edges)
        if after == before:
            break
        before = after
    found = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
