"""Exact nearest vectors by inner product over a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it; sorted by that
key and cut into blocks, the vectors of a pivot form rings (annuli) around it.
For a query ``q`` and a vector ``x`` the triangle inequality bounds their
distance from below by ``|d(q, p) - d(x, p)|``, and with it the inner product
from above::

    q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2

A query has a score to beat from a bounded sample, so it needs only the rings
within a certain width on both sides of its own distance.  Queries travel in
blocks to the rings they need, by an equi-join on the pivot; each pair of blocks
is one matrix product.  A group of equal vectors is cut into blocks like any
other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeforge.session import cut_lineage

_BLOCK = 1024  # vectors in a ring
_QUERIES = 256  # queries in a block
_EXACT = 2.0 ** 53  # whole numbers a double holds
_KEYED = "pivot int, distance double, vec_id long, vector array<long>, least double"


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    if not left.size or not right.size or np.abs(left).max() * float(np.abs(right).max()) * left.shape[1] < _EXACT:
        return left.astype(np.float64) @ right.astype(np.float64).T
    return (left.astype(object) @ right.astype(object).T).astype(np.float64)


def _key(pivots: np.ndarray, sample: np.ndarray, sample_ids: np.ndarray, k: int):
    """Nearest pivot, distance, and a score that the k-th best reaches."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            if not len(ids):
                continue
            vectors = np.array(batch.column(1).to_pylist(), np.int64)
            far = np.sqrt(((vectors[:, None, :] - pivots[None]).astype(np.float64) ** 2).sum(axis=2))
            nearest = far.argmin(axis=1)
            scores = _product(vectors, sample)
            scores[ids[:, None] == sample_ids[None]] = -np.inf
            least = np.sort(scores, axis=1)[:, -k] if len(sample) >= k else np.full(len(ids), -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest.astype(np.int32)), pa.array(far.min(axis=1)), batch.column(0), batch.column(1), pa.array(least)],
                ["pivot", "distance", "vec_id", "vector", "least"],
            )

    return key


def _in_blocks(size: int):
    """Sorted rows as blocks of one pivot: ``pivot, low, high, norm, ids, least,
    vectors``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots = batch.column(0).to_numpy()
            edges = np.flatnonzero(np.diff(pivots)) + 1
            for part in np.split(np.arange(len(pivots)), edges):
                for start in range(0, len(part), size):
                    rows = part[start:start + size]
                    rows = rows[np.argsort(batch.column(2).to_numpy()[rows], kind="stable")]
                    chosen = batch.take(pa.array(rows))
                    vectors = np.array(chosen.column(3).to_pylist(), np.int64)
                    distance = chosen.column(1).to_numpy()
                    norm = float((vectors.astype(np.float64) ** 2).sum(axis=1).max())
                    values = [
                        int(pivots[rows[0]]), float(distance.min()), float(distance.max()), norm,
                        chosen.column(2).to_numpy().tobytes(), chosen.column(4).to_numpy().tobytes(), vectors.tobytes(),
                    ]
                    types = [pa.int32(), pa.float64(), pa.float64(), pa.float64()] + [pa.binary()] * 3
                    names = ["pivot", "low", "high", "norm", "ids", "least", "vectors"]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    return cut


def _needed_rings(pivots: np.ndarray, norms: dict[int, float]):
    """For each block of queries and each pivot, how near and how far rings may
    be that still hold a wanted vector."""

    def need(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                least = np.frombuffer(row["least"], np.float64)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(least), -1).astype(np.float64)
                size = (vectors ** 2).sum(axis=1)
                found = []
                for pivot, norm in norms.items():
                    room = size + norm - 2 * least
                    reach = np.sqrt(np.maximum(room, 0)) * (1 + 1e-9) + 1e-6  # never short by rounding
                    far = np.sqrt(((vectors - pivots[pivot]) ** 2).sum(axis=1))
                    can = room >= 0
                    if can.any():
                        found.append((pivot, float((far - reach)[can].min()), float((far + reach)[can].max())))
                columns = list(zip(*found)) if found else [[], [], []]
                count = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.float64(), pa.float64()))]
                    + [pa.array([row[c]] * count, pa.binary()) for c in ("ids", "least", "vectors")],
                    ["q_pivot", "q_from", "q_to", "q_ids", "q_least", "q_vectors"],
                )

    return need


def _best(k: int):
    """The k best of each ring for each query that can use them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                queries, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                least = np.frombuffer(row["q_least"], np.float64)
                scores = _product(
                    np.frombuffer(row["q_vectors"], np.int64).reshape(len(queries), -1),
                    np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1),
                )
                scores[queries[:, None] == ids[None]] = -np.inf
                found = []
                for _ in range(min(k, len(ids))):
                    best = scores.argmax(axis=1)  # the first of equal ones, so the smallest id
                    score = scores[np.arange(len(queries)), best]
                    good = np.isfinite(score) & (score >= least)
                    found.append((queries[good], ids[best[good]], score[good].astype(np.int64)))
                    scores[np.arange(len(queries)), best] = -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"]
                )

    return search


def whole_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                  scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with each component ``x`` as ``floor(scale * x)``.
    Vectors that are null or empty or hold a null or non-finite component are left
    out, as are rows without an id."""
    values = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return embeddings.filter(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & F.coalesce(fine, F.lit(False))).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(values, lambda x: F.floor(x * scale).cast("long")).alias("vector"),
    )


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 32, sample: int = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``vectors(vec_id,
    vector)`` where ``is_query`` holds, the ``k`` other rows of highest inner
    product, equal ones by smaller id.

    Pivots and the scores to beat come from a sample of ``sample`` vectors; the
    search itself covers all.  All vectors must be equally long.  Rows that repeat
    an id are one vector only if they are equal; an id is never its own result.
    """
    spark = vectors.sparkSession
    vectors = vectors.dropDuplicates()
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    points = np.array([r.vector for r in chosen], np.int64)
    centres = np.unique(points, axis=0)[:: max(1, len(points) // pivots)][:pivots]
    ids = np.array([r.vec_id for r in chosen])
    single = np.unique(ids, return_index=True)[1]
    keyed = cut_lineage(vectors.select("vec_id", "vector").mapInArrow(_key(centres, points[single], ids[single], k), _KEYED))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = "pivot int, low double, high double, norm double, ids binary, least binary, vectors binary"

    def blocks(rows: DataFrame, size: int) -> DataFrame:
        order = ["pivot", "distance", "vec_id"]
        return rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_in_blocks(size), block)

    rings = cut_lineage(blocks(keyed, _BLOCK))
    norms = {r.pivot: r.norm for r in rings.groupBy("pivot").agg(F.max("norm").alias("norm")).collect()}  # one per pivot
    needs = blocks(keyed.filter(is_query), _QUERIES).mapInArrow(
        _needed_rings(centres, norms),
        "q_pivot int, q_from double, q_to double, q_ids binary, q_least binary, q_vectors binary",
    )
    pairs = rings.join(needs, (F.col("pivot") == F.col("q_pivot")) & (F.col("high") >= F.col("q_from")) & (F.col("low") <= F.col("q_to")))
    found = pairs.select("ids", "vectors", "q_ids", "q_least", "q_vectors").repartition(parts).mapInArrow(
        _best(k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_vectors(vectors, F.col("vec_id") % 50 == 0)
