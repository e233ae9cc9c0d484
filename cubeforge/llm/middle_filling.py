"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, and the middle is
moved to the end behind marks that name the pieces.  Cuts fall between units: runs
of letters A-Z, and single characters of any other kind, so no word is cut.

The pieces of a whole batch are made at once by Arrow's compute functions: the
units of all texts become one flat array with the number of each unit's text, a
unit's ordinal decides its role, and the units of a role are joined again per text.
Memory is about thirty times a batch's text; batches are cut to a few megabytes,
so only a single text larger than that needs more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.llm.words import in_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A unit in UTF-8: letters A-Z, or one character (its first byte and those that continue it)
_UNIT = r"([A-Za-z]+|[^A-Za-z\x80-\xBF][\x80-\xBF]*)"
_END = b"\xff"  # is in no UTF-8 text
_SLICE = 2 << 20


def _draw(place: int, key: Column) -> Column:
    """The ``place``-th group of eight hex digits of the key's SHA-256 as a number."""
    return F.conv(F.substring(F.sha2(key.cast("binary"), 256), 8 * place - 7, 8), 16, 10).cast("long")


def _pieces(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """The number of units of each binary text, and its prefix, middle and suffix,
    which end after ``first % (n + 1)`` and ``second % (n + 1)`` units, the smaller
    one first."""
    ended = pc.replace_substring_regex(texts, _UNIT, b"\\1" + _END)
    units = pc.split_pattern(ended, _END)  # an empty one follows the last
    listed = pc.list_value_length(units).to_numpy().astype(np.int64)
    count = listed - 1
    cuts = np.sort([first.to_numpy() % listed, second.to_numpy() % listed], axis=0)
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    begins = pa.array(np.cumsum(listed) - listed)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(begins, parent))
    before, after = (pc.less(ordinal, pc.take(pa.array(cut), parent)) for cut in cuts)
    roles = [before, pc.and_not(after, before), pc.invert(after)]
    joined = []
    for role, sizes in zip(roles, (cuts[0], cuts[1] - cuts[0], listed - cuts[1])):
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        joined.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(flat, role)), b""))
    return pa.array(count), joined


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, _SLICE):
        texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
        count, (prefix, middle, suffix) = _pieces(texts, batch.column("first"), batch.column("second"))
        marked = pc.match_substring_regex(texts, "|".join([PREFIX, SUFFIX, MIDDLE]))
        plain = pc.or_(pc.or_(batch.column("plain"), marked), pc.equal(count, 0))
        suffix_first = batch.column("suffix_first")
        mark = [pa.scalar(m.encode()) for m in (PREFIX, SUFFIX, MIDDLE)]
        none = pa.scalar(b"")
        psm = pc.binary_join_element_wise(mark[0], prefix, mark[1], suffix, mark[2], middle, none)
        spm = pc.binary_join_element_wise(mark[1], suffix, mark[0], prefix, mark[2], middle, none)
        form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
        output = pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm))
        lengths = [
            pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(piece.cast(pa.string())).cast(pa.int64()))
            for piece in (prefix, middle)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), count, form, output.cast(pa.string()), *lengths],
            ["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"],
        )


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 90,
                   suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, output, prefix_chars, middle_chars`` for each row.

    About ``percent`` % of the texts are rearranged, ``suffix_first_percent`` % of
    these with the suffix first (form ``spm``, the others ``psm``).  The rest is
    ``plain``: ``output`` is the text and both lengths are null.  So are texts that
    hold one of the marks, and empty ones; a null text counts as empty.  The seeded
    hash of the id decides, so rows that repeat an id are cut at the same draws;
    a null id draws like an empty one.  ``n`` counts units.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("long").cast("string"), F.lit("")))
    source = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
        _draw(1, key).alias("first"), _draw(2, key).alias("second"),
        (_draw(3, key) % 100 >= percent).alias("plain"), (_draw(4, key) % 100 < suffix_first_percent).alias("suffix_first"),
    )
    schema = "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long"
    return source.mapInArrow(_rearranged, schema)


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    moved, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def first(mark: str) -> Column:  # up to the mark, without the mark it begins with
        return F.substring_index(moved, mark, 1).substr(F.lit(len(mark) + 1), F.length(output))

    psm = F.concat(first(SUFFIX), middle, F.substring_index(moved, SUFFIX, -1))
    spm = F.concat(F.substring_index(moved, PREFIX, -1), middle, first(PREFIX))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged to fill in the middle, with digests of the result
    and of the text restored from it."""
    rearranged = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    restored = original_text(F.col("output"), F.col("form"))
    return rearranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )
