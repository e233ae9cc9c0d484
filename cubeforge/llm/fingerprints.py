"""Fingerprints of texts from locally consistent parsing.

A text is cut into phrases, the phrases' names form a shorter sequence, and that is
cut again.  Where a cut falls depends on few neighbouring symbols only, so equal
passages get equal phrases inside, wherever they stand in their texts:

1. A run of equal symbols is one symbol.
2. Deterministic coin tossing: a symbol's label is the lowest bit in which it
   differs from the symbol before, and that bit's value.  Neighbours keep different
   labels, and four rounds leave six labels.
3. A phrase begins where a label is larger than both beside it.  Its name is a hash
   of its symbols.

Names of phrases of about ten characters and of the longer ones above them make up
the fingerprint: 64 slots, each with the smallest name that falls into it.  The share
of equal slots estimates the share of different phrases that two texts have in common.
A text that only repeats itself has few of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.llm.words import in_slices, mix
from cubeforge.session import cut_lineage

_LEVELS = 4  # phrases of about 3, 9, 27 and 81 characters
_SLOTS = 64
_SLICE = 1 << 20


def _beside(values: np.ndarray, step: int) -> np.ndarray:
    """The value before (``step`` 1) or after (-1) each one; 0 at the end."""
    moved = np.roll(values, step)
    moved[slice(1) if step > 0 else slice(-1, None)] = 0
    return moved


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of coin tossing.  ``first`` marks where texts begin; these symbols
    have none before them and are compared with their own complement."""
    before = np.where(first, ~symbols, _beside(symbols, 1))
    differ = symbols ^ before
    lowest = differ & (~differ + symbols.dtype.type(1))
    place = np.bitwise_count(lowest - symbols.dtype.type(1))
    return (2 * place + ((symbols & lowest) != 0)).astype(np.uint8)


def next_phrases(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases of all texts, and each phrase's text.  ``owner``
    is the text of each symbol and ascends."""
    new = np.ones(len(symbols), bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    length = np.diff(starts, append=len(symbols))
    symbols, owner = symbols[starts], owner[starts]
    symbols = np.where(length > 1, mix(symbols + length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), symbols)
    first = np.ones(len(symbols), bool)
    first[1:] = owner[1:] != owner[:-1]
    labels = _labels(symbols, first)
    for _ in range(3):
        labels = _labels(labels, first)
    last = np.roll(first, -1)
    peak = ((labels > _beside(labels, 1)) | first) & ((labels > _beside(labels, -1)) | last)
    starts = np.flatnonzero(peak | first)
    within = np.arange(len(symbols)) - np.repeat(starts, np.diff(starts, append=len(symbols)))
    parts = mix(symbols + within.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    names = mix(np.add.reduceat(parts, starts)) if len(starts) else parts
    return names, owner[starts]


def sketch_texts(texts: list[str]) -> np.ndarray:
    """One row of 64 bytes for each text; 0 marks a slot without a name, as are all
    of an empty text."""
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(text) for text in texts])
    slots = np.full(len(texts) * _SLOTS, np.iinfo(np.uint64).max)
    for level in range(_LEVELS):
        symbols, owner = next_phrases(symbols, owner)
        if level:
            np.minimum.at(slots, owner.astype(np.int64) * _SLOTS + (symbols >> np.uint64(58)).astype(np.int64), mix(symbols))
    filled = slots != np.iinfo(np.uint64).max
    return np.where(filled, 1 + slots % np.uint64(255), 0).astype(np.uint8).reshape(-1, _SLOTS)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row of two arrays of sketches, the estimated share of phrases that
    both texts have: 1 for equal sketches, also of empty texts, 0 for nothing
    in common."""
    either = ((left != 0) | (right != 0)).sum(axis=1)
    shared = ((left == right) & (left != 0)).sum(axis=1)
    return np.where(either == 0, 1.0, 2 * shared / np.maximum(1, either + shared))


def _fingerprints(sketches: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in sketches]


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (128 hex digits) for each row.  Equal texts have equal
    fingerprints; a null text counts as empty."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, _SLICE):
            found = _fingerprints(sketch_texts([text or "" for text in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(sketch, "doc_id long, fingerprint string")


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
_NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compared(ids: list, texts: list[str], after: list[str], own: np.ndarray, others: np.ndarray) -> list:
    """The columns of :data:`_RESULT` for texts and those that follow them, with the
    sketches of both."""
    edited = [text[:len(text) - len(text) // 2] + other[:len(text) // 2] for text, other in zip(texts, after)]
    changed = sketch_texts(edited)
    return [
        ids, list(map(len, texts)), [hashlib.sha256(text.encode()).hexdigest() for text in edited],
        _fingerprints(own), _fingerprints(changed), likeness(own, changed), likeness(own, others),
    ]


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows ``doc_id, text, part``, each compared with the one after it.  The
    last row of a partition comes back as it is, with the partition's first text."""
    names, types = [*_NAMES, "part", "last_text", "first_text"], [*_TYPES, pa.int32(), pa.string(), pa.string()]
    ids, texts, first, part = [], [], None, None
    for batch in in_slices(batches, _SLICE):
        ids = ids[-1:] + batch.column(0).to_pylist()
        texts = texts[-1:] + [text or "" for text in batch.column(1).to_pylist()]
        if first is None:
            first, part = texts[0], batch.column(2)[0].as_py()
        sketches = sketch_texts(texts)
        columns = _compared(ids[:-1], texts[:-1], texts[1:], sketches[:-1], sketches[1:]) + [[None] * (len(ids) - 1)] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    if ids:
        columns = [ids[-1:]] + [[None]] * 6 + [[part], texts[-1:], [first]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, _SLICE):
        ids, texts, after = (batch.column(at).to_pylist() for at in range(3))
        columns = _compared(ids, texts, after, sketch_texts(texts), sketch_texts(after))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from another one, for each row:
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.

    The edited text is the document with its second half replaced by the beginning
    of the next document, in descending order of ids; the first follows the last.  A
    null text counts as empty.  Rows that repeat an id stand side by side, and rows
    without an id come last.  A single row is followed by itself.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    compared = cut_lineage(
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
        .mapInArrow(_in_order, f"{_RESULT}, part int, last_text string, first_text string")
    )
    ends = compared.filter("part is not null")
    parts = sorted(row.part for row in ends.select("part").collect())  # one number per partition
    follows = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    firsts = ends.select(F.col("part").alias("next_part"), "first_text")
    across = (
        ends.select("doc_id", "last_text", "part").join(follows, "part").join(firsts, "next_part")
        .select("doc_id", "last_text", "first_text").mapInArrow(_across, _RESULT)
    )
    return compared.filter("part is null").select(*_NAMES).unionByName(across)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, beside those of their edited texts."""
    return compare_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))
