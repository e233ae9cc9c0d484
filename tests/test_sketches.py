"""Stored sketches count unions and overlaps of partitions within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from cubeforge.operators.sketches import LG_CAPACITY, relative_error, sketch_capacity, sketch_keys


def test_large_counts_stay_within_the_stated_error(spark):
    n = 8 * sketch_capacity()
    keys = spark.range(n).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("part"), "id")
    half_shared = keys.select("part", F.when(F.col("part") == 1, F.col("id")).otherwise(F.col("id") + n // 2).alias("k"))
    sketches = sketch_keys(half_shared.unionByName(half_shared), ["part"], ["k"])  # repeats add nothing
    one, two = (sketches.where(F.col("part") == part).select(F.col("k").alias(f"k{part}")) for part in (1, 2))
    union = sketches.agg(F.theta_sketch_estimate(F.theta_union_agg("k", LG_CAPACITY))).first()[0]
    shared = one.join(two).select(F.theta_sketch_estimate(F.theta_intersection("k1", "k2"))).first()[0]
    assert abs(union - 1.5 * n) <= 4 * relative_error() * 1.5 * n
    assert abs(shared - 0.5 * n) <= 4 * relative_error() * 1.5 * n


def test_partitions_without_keys_count_nothing(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), ("b", 7), ("b", None), ("b", 7)], "part string, k bigint")
    counts = sketch_keys(rows, ["part"], ["k"]).select("part", F.theta_sketch_estimate("k"))
    assert dict(map(tuple, counts.collect())) == {"a": 0, "b": 1}
    assert sketch_keys(rows.where("false"), ["part"], ["k"]).count() == 0
