"""A text classifier on learned vectors of hashed words and character trigrams.

Every word and every run of three bytes has a vector, found by its hash.  A
document is the mean of its words' vectors and of its trigrams' vectors, and a
softmax over two classes decides.  Training is plain stochastic gradient descent
in NumPy on a bounded sample of labelled documents.

After training, a vector matters only by its part in the output, so scoring
needs one number per hash: a table of fixed size that every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.llm.words import in_slices, utf8_texts, word_hashes

_BITS = 15  # hashes of words, and as many of trigrams
_PIECE = 1 << 22  # bytes whose trigrams are looked up at once


def _word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words in order, and where each text's words begin.  A pair
    of equal words has one bucket of its own, whatever the word is."""
    words, bounds = word_hashes(texts)
    buckets = (words >> np.uint64(64 - _BITS)).astype(np.int64)
    twice = np.flatnonzero(words[1:] == words[:-1]) + 1
    buckets[np.setdiff1d(twice, bounds, assume_unique=False)] = 0
    return buckets, bounds


def _trigrams(text: bytes) -> np.ndarray:
    """Hashes of all runs of three bytes of ``text`` between two line ends."""
    data = np.frombuffer(b"\n" + text + b"\n", np.uint8).astype(np.uint32)
    value = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``label, buckets, shares`` of each labelled text; the shares of words and
    of trigrams each sum to one half."""
    for batch in in_slices(batches):
        buckets, shares = [], []
        for text in utf8_texts(batch.column(1)):
            counts = []
            for hashes in (_word_buckets([text])[0], _trigrams(text) if text else np.zeros(0)):
                count = np.bincount(hashes.astype(np.int64), minlength=1 << _BITS)
                counts.append(count / max(1, 2 * count.sum()))
            share = np.concatenate(counts).astype(np.float32)
            found = np.flatnonzero(share)
            buckets.append(found.astype(np.int32))
            shares.append(share[found])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            ["label", "buckets", "shares"],
        )


@dataclass
class Model:
    """What each hash adds to the log odds of label 1, and the constant."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        words, bounds = _word_buckets(texts)
        of_words = self.weights[words]
        of_trigrams = self.weights[1 << _BITS:]
        odds = np.full(len(texts), self.bias)
        for at, text in enumerate(texts):
            if bounds[at] < bounds[at + 1]:
                odds[at] += of_words[bounds[at]:bounds[at + 1]].mean(dtype=np.float64) / 2
            total = 0.0
            for start in range(0, len(text), _PIECE):
                # pieces overlap, so that each trigram of the text counts once
                piece = _trigrams(text[max(0, start - 2):start + _PIECE])
                inner = piece[1 if start else 0:len(piece) if start + _PIECE >= len(text) else -1]
                total += of_trigrams[inner].sum(dtype=np.float64)
            odds[at] += total / max(1, len(text)) / 2
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], size: int = 16, epochs: int = 6, rate: float = 20.0,
        seed: int = 0) -> Model:
    """Gradient descent over ``(label, buckets, shares)``.  Without examples every
    text scores one half."""
    if not examples:
        return Model(np.zeros(2 << _BITS, np.float32), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (2 << _BITS, size))
    output, bias = random.normal(0, 0.3, (2, size)), np.zeros(2)
    steps = epochs * len(examples)
    order = np.concatenate([random.permutation(len(examples)) for _ in range(epochs)])
    for step, at in enumerate(order):
        label, buckets, shares = examples[at]
        pace = rate * (1 - step / steps)
        mean = shares @ vectors[buckets]
        odds = output @ mean + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        back = error @ output
        output -= pace / 100 * np.outer(error, mean)
        bias -= pace / 1000 * error
        vectors[buckets] -= pace * shares[:, None] * back
    return Model((vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(id_column: Column) -> Column:
    """Documents that training never sees: a fifth, by a checksum of the id."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", max_examples: int = 4000) -> Model:
    """Fit on at most ``max_examples`` labelled documents that are not held out,
    chosen by a hash of their id.  Null labels, ids with both labels and ids without a
    document are passed over; a null text is an empty example."""
    chosen = (
        labels.select(F.col(id_column).cast("long").alias("_id"), F.col(label_column).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & ~held_out(F.col("_id")))
        .groupBy("_id").agg(F.min("label").alias("label"), F.max("label").alias("other")).filter("label = other").drop("other")
        .orderBy(F.xxhash64("_id"), "_id").limit(max_examples)
    )
    texts = docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "_id").select("label", "text", "_id")
        .mapInArrow(_features, "label int, buckets array<int>, shares array<float>").toArrow()
    )
    examples = [
        (label, buckets.values.to_numpy(), shares.values.to_numpy().astype(np.float64))
        for label, buckets, shares in zip(rows["label"].to_pylist(), rows["buckets"], rows["shares"])
    ]
    # the order in which partitions arrive must not matter
    examples.sort(key=lambda e: (e[0], len(e[1]), e[2].tobytes()))
    return fit(examples)


def score_quality(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score)`` for each row; a null or empty text gets the model's
    constant."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = model.score(utf8_texts(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: Model, text_column: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``; a null or empty text
    has the model's constant as its score."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([pa.nulls(len(texts)), texts], ["id", "text"])
        scores = [model.score(utf8_texts(part.column(1))) for part in in_slices(iter([batch]))]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return docs.filter(score(F.col(text_column)) >= least)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are
    not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
