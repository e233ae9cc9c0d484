"""Clustering, fill-in-middle and fingerprints against plain Python, on rows made up
for the test with null, empty, repeated and very long texts among them."""

from __future__ import annotations

import hashlib
import random
import re
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from cubeforge.llm import clustering, fingerprints, middle_filling
from cubeforge.llm.top_vectors import whole_vectors

SCHEMA = "doc_id long, text string, lang string, n long, part int, form string, first string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random_ = random.Random(3)
    texts = [None, "", "a", "é", "aaaa", "\x00\n\n", "two words", "has <P> in it", "<", "ends in <P", "漢字 und Wörter\r\n1,234"]
    vocabulary = [f"wo{chr(97 + i % 26)}{'rd' * (i % 4)}" for i in range(200)] + ["Élan", "𝔘nicode", "<", "M>", "!?", " "]
    texts += [" ".join(random_.choices(vocabulary, k=random_.randint(1, 300))) for _ in range(60)]
    texts += [" ".join(random_.choices(vocabulary, k=400_000)), "same " * 3000, texts[20], texts[20]]
    rows = [(5 * i, text, None if i % 3 else "en", 1, 2, "x", "y") for i, text in enumerate(texts)]
    return rows + rows[20:22]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_fill_in_middle_equals_plain_python(docs, rows, spark):
    expected = []
    for doc, text, *_ in rows:
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        n, digest = len(units), sha(f"1:{doc}")
        h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            expected.append((doc, n, "plain", text, None, None))
        elif h4 % 100 < 20:
            expected.append((doc, n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)))
        else:
            expected.append((doc, n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)))
    made = middle_filling.fill_in_middle(docs)
    assert sorted(map(tuple, made.collect()), key=str) == sorted(expected, key=str)
    assert {row[2] for row in expected} == {"plain", "spm", "psm"}
    texts = {doc: text or "" for doc, text, *_ in rows}
    for row in made.select("doc_id", middle_filling.original_text(F.col("output"), F.col("form")).alias("text")).collect():
        assert row.text == texts[row.doc_id]
    assert middle_filling.fill_in_middle(docs.limit(0)).count() == 0
    nameless = middle_filling.fill_in_middle(docs.filter("doc_id = 60").withColumn("doc_id", F.lit(None)))
    assert nameless.first().doc_id is None and nameless.first().n > 0


def test_edited_texts_follow_descending_ids(docs, rows):
    ordered = sorted(rows, key=lambda row: -row[0])
    texts = [row[1] or "" for row in ordered]
    found = fingerprints.compare_with_edits(docs).collect()
    assert len(found) == len(rows)
    of_text = {row.doc_id: row.fingerprint for row in found}
    expected = []
    for (doc, *_), text, after in zip(ordered, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        expected.append((doc, len(text), sha(edited)))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == sorted(expected)
    alone = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(docs).collect()}
    assert of_text == alone
    same: dict[str, set] = {}
    for doc, text, *_ in rows:
        same.setdefault(text or "", set()).add(alone[doc])
    assert all(len(prints) == 1 for prints in same.values())
    texts_by_id = {row[0]: text for row, text in zip(ordered, texts)}
    for row in found:
        repeats = len(set(texts_by_id[row.doc_id].split())) < 10
        if row.n_chars > 400 and not repeats and row.near_next < 1:  # 1: followed by a copy of itself
            assert row.near_edited > row.near_next + 0.1


def test_single_and_no_documents_have_fingerprints(spark, docs):
    one = fingerprints.compare_with_edits(docs.filter("doc_id = 0")).collect()
    assert [(r.doc_id, r.n_chars, r.near_edited, r.near_next) for r in one] == [(0, 0, 1.0, 1.0)]
    assert fingerprints.compare_with_edits(docs.limit(0)).count() == 0


def test_equal_passages_have_equal_phrases_inside():
    random_ = random.Random(5)
    passage = "".join(random_.choices("abcdefgh ", k=2000))
    found = []
    for shift in (0, 1, 17, 300):
        text = "".join(random_.choices("xyzuvw ", k=shift)) + passage
        symbols = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        owner = np.zeros(len(symbols), np.int32)
        for _ in range(3):
            symbols, owner = fingerprints.next_phrases(symbols, owner)
        found.append(set(symbols.tolist()))
    assert all(len(found[0] & other) >= 0.9 * len(found[0]) for other in found)
    left, right = fingerprints.sketch_texts([passage, passage[:1000] + "".join(random_.choices("klmnop ", k=1000))])
    assert 0.3 < fingerprints.likeness(left[None], right[None])[0] < 0.7


def plain_clusters(rows: list[tuple], k: int = 16, rounds: int = 3, scale: int = 64):
    vectors = [
        (i, [floor(scale * x) for x in v]) for i, v, *_ in rows
        if v is not None and len(v) == 6 and all(x is not None and isfinite(x) for x in v)
    ]
    centroids = [v for _, v in sorted(vectors, key=lambda row: (sha(f"1:{row[0]}"), row[1]))[:k]]

    def place(v):
        return min((sum((x - c) ** 2 for x, c in zip(v, centroid)), at) for at, centroid in enumerate(centroids))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for _, v in vectors:
            members.setdefault(place(v)[1], []).append(v)
        for at, own in members.items():
            centroids[at] = [sum(column) // len(own) for column in zip(*own)]
    placed = [(i, *place(v)) for i, v in vectors]
    return [
        (i, at, far, sum(f for _, f, a in placed if a == at), sum(f for _, f, _ in placed), sha(",".join(map(str, centroids[at]))))
        for i, far, at in placed
    ]


@pytest.mark.parametrize("count", [300, 5, 0])
def test_clusters_equal_plain_python(spark, count):
    random_ = np.random.default_rng(4)
    points = random_.normal(size=(count, 6)).astype(np.float32).astype(float).tolist()
    rows = [(i, point, 1, 2) for i, point in enumerate(points)]
    rows += [(9000 + i, points[0], 1, 2) for i in range(count // 3)] + rows[:3]  # a hot vector, repeated rows
    odd = [None, [], [1.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows += [(20_000 + i, vector, 1, 2) for i, vector in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int, vector int").repartition(4)
    found = clustering.cluster_vectors(whole_vectors(table.filter(F.size("embedding") == 6), scale=64))
    assert sorted(map(tuple, found.collect())) == sorted(plain_clusters(rows))
