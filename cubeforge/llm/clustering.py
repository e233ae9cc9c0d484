"""Clustering whole-number vectors around centroids, inside the JVM.

Every step is a Spark expression.  The centroids are a literal array in the plan:
``zip_with`` and ``aggregate`` give a vector's squared distance to each, and the
smallest ``(distance, number)`` names its cluster.  New centroids are column sums
per cluster, which combine before the shuffle, so a cluster that holds most
vectors is one row per task.  Only the centroids pass through the driver.

All arithmetic is on 64-bit integers, so results do not depend on the order of
rows or on how they are partitioned.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.llm.top_vectors import whole_vectors
from cubeforge.session import cut_lineage


def first_centroids(vectors: DataFrame, k: int, seed: int = 1) -> list[list[int]]:
    """The ``k`` vectors whose ids have the smallest seeded SHA-256, in its order.
    Rows that repeat an id follow the order of their components; rows without an
    id are never chosen."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = vectors.filter("vec_id is not null").orderBy(digest, "vector").limit(k)
    return [row.vector for row in chosen.select("vector").collect()]


def nearest_centroid(vector: Column, centroids: list[list[int]]) -> Column:
    """``(distance, cluster)`` of the nearest centroid; of equally near ones the
    first."""

    def distance(centroid: Column, cluster: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda x, c: (x - c) * (x - c))
        total = F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)
        return F.struct(total.alias("distance"), cluster.alias("cluster"))

    literal = F.array(*[F.lit(np.array(centroid, np.int64)) for centroid in centroids])
    return F.array_min(F.transform(literal, distance))


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the floored mean of the vectors nearest to it; one
    without vectors stays."""
    sums = [F.sum(F.get("vector", F.lit(at))).alias(f"sum_{at}") for at in range(len(centroids[0]))]
    cluster = nearest_centroid(F.col("vector"), centroids)["cluster"]
    moved = list(centroids)
    for row in vectors.groupBy(cluster.alias("cluster")).agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        moved[row.cluster] = [total // row.n for total in row[2:]]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for
    each row of ``vectors(vec_id, vector array<long>)``.

    ``distance`` is squared; inertias are its sums over the cluster and over all.
    Fewer than ``k`` vectors give as many clusters.  All vectors must be equally
    long.  Each row is a vector of its own, also if its id is null or repeated.  A
    table without vectors, or without any id, gives no rows.  Components so large
    that a squared distance leaves 64 bits raise an overflow error.
    """
    vectors = cut_lineage(vectors.select("vec_id", "vector"))
    centroids = first_centroids(vectors, k, seed)
    if not centroids:
        empty = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return vectors.sparkSession.createDataFrame([], empty)
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    nearest = nearest_centroid(F.col("vector"), centroids)
    placed = cut_lineage(vectors.select("vec_id", nearest.alias("nearest")).select("vec_id", "nearest.cluster", "nearest.distance"))
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{kind}>"), F.col("cluster"))

    return placed.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(cluster, 0) for cluster in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in sixteen clusters, in steps of 1/64."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").filter(F.size("embedding") == 64)
    return cluster_vectors(whole_vectors(embeddings, scale=64))
