"""Removing passages that repeat an earlier text.

A passage is a duplicate if each of its words lies in a window of ``length`` words
that also starts earlier, in a document of smaller id or further up in the same
one.

The reference is indexed by windows of ``length`` words and dealt into blocks by
the window's hash, so every document is held against every block that can match
it, in one shuffle and without pairs of documents.  A block answers for each
window whether it starts earlier.  This takes the place of a greedy Lempel-Ziv
parse: a run of hits may come from different earlier texts and need not be a
longest match, but which words are repeated does not depend on that, and windows
can be looked up independently of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.llm import blocks
from cubeforge.llm.words import in_slices, utf8_texts, window_hashes, word_hashes

_WIDTH = 7  # bytes of a hash within its block


def _later(entries: blocks.Entries) -> np.ndarray:
    """Which entries have the hash of an entry that starts earlier."""
    ordered = np.sort(entries.hashes)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    later = np.zeros(len(entries.hashes), bool)
    if not len(repeated):
        return later
    at = np.minimum(np.searchsorted(repeated, entries.hashes), len(repeated) - 1)
    chosen = np.flatnonzero(repeated[at] == entries.hashes)
    group, docs, places = at[chosen], entries.docs[entries.owner[chosen]], entries.places[chosen]
    order = np.lexsort((places, docs, group))
    group, docs, places = group[order], docs[order], places[order]
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
    # rows that repeat an id are the same place, not an earlier one
    later[chosen[order]] = (docs != docs[first]) | (places != places[first])
    return later


def _send_phrases(length: int, parts: int):
    """Each batch's phrases as rows for the blocks.  A phrase that the batch
    holds earlier is a hit at once and only its first place is sent on."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            docs = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(docs, kind="stable")
            texts = utf8_texts(batch.column(1))
            words, bounds = word_hashes([texts[i] for i in order])
            owner = np.repeat(np.arange(len(docs)), np.diff(bounds))
            phrases = window_hashes(words, length)
            inside = owner[:len(phrases)] == owner[length - 1:] if len(phrases) else np.zeros(0, bool)
            owner = owner[:len(phrases)][inside]
            places = (np.flatnonzero(inside) - bounds[owner]).astype(np.int32)
            entries = blocks.Entries(
                docs[order], np.diff(bounds), np.zeros(len(docs), np.int64), owner, phrases[inside], places,
            )
            later = _later(entries)
            rows = list(_answers(entries, later, parts))
            sent = entries.take(~later)
            part = (sent.hashes >> np.uint64(48)) % np.uint64(parts)
            rows += sent.split(part.astype(np.uint16 if parts < 1 << 16 else np.int64), False, _WIDTH)
            yield blocks.record_batch(rows)

    return send


def _answers(entries: blocks.Entries, later: np.ndarray, parts: int) -> Iterator[tuple]:
    found = entries.take(later)
    found.hashes = np.zeros(0, np.uint64)
    return found.by_document(parts, _WIDTH)


def _ask_block(parts: int):
    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        done = rows[rows.known]
        read = [blocks.Entries.of_row(r, _WIDTH) for r in rows[~rows.known].itertuples()]
        if not read:
            return done
        entries = blocks.merged(read)
        answers = list(_answers(entries, _later(entries), parts))
        return pd.concat([done, pd.DataFrame(answers, columns=rows.columns)])

    return ask


def factor_spans(hits: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one word of the spans that phrases starting at the
    ascending ``hits`` cover."""
    new = np.ones(len(hits), bool)
    new[1:] = hits[1:] - hits[:-1] > length
    last = np.roll(new, -1)
    if len(last):
        last[-1] = True
    return hits[new], hits[last] + length


def _factors(length: int):
    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        entries = blocks.merged([blocks.Entries.of_row(r, _WIDTH) for r in rows.itertuples()])
        docs, at = np.unique(entries.docs, return_inverse=True)
        owner = at[entries.owner]
        order = np.lexsort((entries.places, owner))
        bounds = np.searchsorted(owner[order], np.arange(len(docs) + 1))
        places = entries.places[order]
        spans = [factor_spans(places[bounds[i]:bounds[i + 1]], length) for i in range(len(docs))]
        return pd.DataFrame({"span_id": docs, "begins": [s[0] for s in spans], "ends": [s[1] for s in spans]})

    return gather


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 20) -> DataFrame:
    """``(span_id, begins, ends)``: for each document with repeated passages the
    word ranges they cover, as two arrays.

    A passage counts if its ``length`` or more words start earlier too.  The
    first occurrence is no duplicate.  Null and empty texts have no words; rows
    without an id take no part; rows that repeat an id count as one document.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sent = source.filter("id is not null").mapInArrow(_send_phrases(length, parts), blocks.SCHEMA)
    found = sent.groupBy("part").applyInPandas(_ask_block(parts), blocks.SCHEMA)
    return found.groupBy("part").applyInPandas(
        _factors(length), "span_id long, begins array<int>, ends array<int>"
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts = utf8_texts(batch.column(1))
        begins, ends = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        n_words, n_removed, kept = [], [], []
        for text, firsts, lasts in zip(texts, begins, ends):
            words = text.split()
            n_words.append(len(words))
            at, left = 0, words if not firsts else []
            for first, last in zip(firsts or (), lasts or ()):
                left += words[at:first]
                at = last
            if firsts:
                left += words[at:]
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          length: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row: its text without the
    spans of :func:`repeated_spans`, the kept words joined by one space."""
    spans = repeated_spans(docs, id_column, text_column, length)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    joined = texts.join(spans, F.col("doc_id") == F.col("span_id"), "left")
    cut = joined.select("doc_id", "text", "begins", "ends").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept binary"
    )
    return cut.withColumn("kept", F.col("kept").cast("string"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier passages of 20 words or more,
    with the digest of the rest."""
    cut = remove_repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
