"""Classifier and vector search."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from cubeforge.llm import classifier, top_vectors


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = classifier.document_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    unseen = scored.filter("held_out and quality is not null")
    right = unseen.filter(F.col("predicted") == F.col("quality")).count()
    assert right >= 0.95 * unseen.count() > 0


def test_scores_do_not_depend_on_neighbours_or_pieces(monkeypatch):
    random = np.random.default_rng(1)
    model = classifier.Model(random.normal(size=2 << classifier._BITS).astype(np.float32), 0.5)
    texts = [b"", b"a", "é à la carte".encode() * 9, b"word word other " * 5]
    together = model.score(texts)
    assert np.allclose(together, [model.score([text])[0] for text in texts])
    monkeypatch.setattr(classifier, "_PIECE", 7)
    assert np.allclose(together, model.score(texts))
    assert classifier.fit([]).score([b"text"])[0] == 0.5


def test_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(2)
    points = random.integers(-3, 4, (300, 6)).astype(float)
    rows = [(i, point.tolist(), 0) for i, point in enumerate(points)]
    rows += [(1000 + i, points[0].tolist(), 0) for i in range(40)]
    rows += [(5000, None, 1), (5001, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (5002, [float("nan")] * 6, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, pivot int")
    vectors = top_vectors.whole_vectors(table, scale=1)
    valid = {i: np.array(v) for i, v, _ in rows if i < 5000}
    expected = set()
    for query in (i for i in valid if i % 50 == 0):
        best = sorted((-int(valid[query] @ v), i) for i, v in valid.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = top_vectors.top_vectors(vectors, F.col("vec_id") % 50 == 0, pivots=4, sample=30)
    assert {tuple(r) for r in found.collect()} == expected
    assert top_vectors.top_vectors(vectors.limit(0), F.lit(True)).count() == 0
