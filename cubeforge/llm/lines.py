"""Removing lines that many sites share: menus, notices, cookie banners.

How widely a line is spread is the number of distinct sites that have it.  Each
line hash gets a HyperLogLog sketch of its sites; sketches merge map-side, so a
line on a third of all pages is one small row per task.  Sketches decide where
the estimate is clear.  Lines near the threshold are counted exactly.

A text that many sites have copied as a whole has widespread lines too.  That is
a matter for near-duplicate removal, which keeps one of the copies, so the lines
stay in documents without any other line, and in edited copies that consist mostly of
such lines.  A short page loses its menu and footer even if they outweigh its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.llm.blocks import by_owner
from cubeforge.llm.joins import broadcast_few
from cubeforge.llm.ngram_join import near_duplicate_components, ngram_sets
from cubeforge.llm.words import SPACE_CHARS, in_slices, utf8_texts
from cubeforge.session import cut_lineage

_SKETCH_BITS = 9
_MARGIN = 0.25  # over five standard errors of a sketch of that size


def _line_key(line: Column) -> Column:
    """Hash of a line without its outer white space; null if nothing is left."""
    text = F.btrim(line, F.lit(SPACE_CHARS))
    return F.when(text != "", F.xxhash64(text))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``key`` of the lines of ``lines(key, site)`` that at least ``min_sites``
    sites have."""
    spread = cut_lineage(
        lines.groupBy("key").agg(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS)).alias("sites"))
        .select("key", F.hll_sketch_estimate("sites").alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - _MARGIN))
    )
    clear = spread.filter(F.col("sites") > min_sites * (1 + _MARGIN)).select("key")
    unclear = broadcast_few(spread.filter(F.col("sites") <= min_sites * (1 + _MARGIN)).select("key"))
    counted = (
        lines.filter("site is not null").distinct().join(unclear, "key", "left_semi")
        .groupBy("key").agg(F.count(F.lit(1)).alias("exact")).filter(F.col("exact") >= min_sites).select("key")
    )
    return clear.unionByName(counted)


def _word_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, own, component, whole`` with both texts as hashes of their runs of three
    words; a null text stays null."""
    for batch in in_slices(batches):
        columns = []
        for texts in (batch.column(1), batch.column(3)):
            owner, hashes = ngram_sets(utf8_texts(texts), 3)
            hashes = hashes[by_owner(owner)].view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(batch)))]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes), mask=pc.is_null(texts)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), columns[0], batch.column(2), columns[1]], ["id", "own", "component", "whole"]
        )


def edited_copies(pages: DataFrame, min_share: float = 1 / 3) -> DataFrame:
    """``id`` of the ``pages(id, own, whole)`` that are copies of another page.

    ``whole`` is a page's text and ``own`` what no other site has line by line.  Pages
    that share a large menu are near duplicates too, so a copy must also have a third
    of its own text, in runs of three words, in another page of its group: an edited
    line has, a page's own news have not.  Each page is compared with the first
    and the last page of its group.
    """
    alike = near_duplicate_components(pages, "id", "whole").filter("component_id <> doc_id")
    members = cut_lineage(
        alike.select(F.explode(F.array("doc_id", "component_id")).alias("id"), F.col("component_id").alias("component")).distinct()
    )
    models = members.groupBy("component").agg(F.max("id").alias("last_id"))
    chosen = members.join(models, "component").select(
        "id", "component", ((F.col("id") == F.col("component")) | (F.col("id") == F.col("last_id"))).alias("is_model")
    )
    triples = cut_lineage(
        pages.join(chosen, "id").select("id", "own", "component", F.when(F.col("is_model"), F.col("whole")).alias("whole"))
        .mapInArrow(_word_triples, "id long, own array<long>, component long, whole array<long>")
    )
    against = triples.filter("whole is not null").select("component", F.col("id").alias("model"), F.col("whole").alias("model_whole"))
    shared = F.size(F.array_intersect("own", "model_whole"))
    return (
        triples.select("id", "own", "component").join(against, "component")
        .filter((F.col("id") != F.col("model")) & (shared >= min_share * F.size("own"))).select("id").distinct()
    )


def remove_widespread_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            site_column: str = "source", min_sites: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` with widespread lines taken out of ``text_column``, and the
    columns ``n_lines`` and ``n_removed_lines`` (lines with a word), which replace
    columns of that name.

    A line is widespread if at least ``min_sites`` distinct sites have it.  Such
    lines stay in a document that has no others.  They also stay if they make up more
    than ``max_share`` of its lines' characters and the document is a copy of another
    one of that kind (:func:`edited_copies`).  Documents without a site count for
    none, but lose such lines too.  Null and empty texts stay as they are, and so do
    rows without an id.  Rows that repeat an id are treated by the lines of all of them.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != text_column]).alias("row"), F.col(id_column).cast("long").alias("id"),
        F.col(site_column).cast("string").alias("site"), F.col(text_column).alias("text"),
    )
    split = F.split(F.col("text"), "\n", -1)
    lines = cut_lineage(
        rows.select("id", "site", F.explode(split).alias("line"))
        .select("id", "site", _line_key(F.col("line")).alias("key")).filter("key is not null").distinct()
    )
    found = broadcast_few(widespread_lines(lines.select("key", "site"), min_sites))
    of_document = cut_lineage(lines.join(found, "key").groupBy("id").agg(F.collect_set("key").alias("keys")))
    keyed = F.transform(split, lambda line: F.struct(line.alias("line"), _line_key(line).alias("key")))
    kept = F.filter("lines", lambda line: line.key.isNull() | ~F.array_contains("keys", line.key))
    marked = rows.join(of_document, "id", "left").withColumn("lines", keyed).withColumn("kept", F.when(F.col("keys").isNotNull(), kept))

    def characters(column: str) -> Column:
        return F.length(F.array_join(F.col(f"{column}.line"), ""))

    def with_words(column: str) -> Column:
        return F.size(F.array_compact(F.col(f"{column}.key")))

    kept_text = F.array_join(F.col("kept.line"), "\n")
    mostly = cut_lineage(
        marked.filter(F.col("keys").isNotNull() & (characters("kept") < (1 - max_share) * characters("lines")))
        .select("id", kept_text.alias("own"), F.col("text").alias("whole"))
    )
    copies = edited_copies(mostly).withColumn("is_copy", F.lit(True))
    cut = F.col("keys").isNotNull() & F.col("is_copy").isNull() & (with_words("kept") > 0)
    n_lines = F.coalesce(F.when(F.col("lines").isNotNull(), with_words("lines")), F.lit(0))
    made = {
        text_column: F.when(F.col("cut"), kept_text).otherwise(F.col("text")), "n_lines": n_lines,
        "n_removed_lines": F.when(F.col("cut"), n_lines - with_words("kept")).otherwise(0),
    }
    names = dict.fromkeys([*docs.columns, *made])
    cleaned = marked.join(copies, "id", "left").withColumn("cut", cut)
    return cleaned.select(*[made.get(name, F.col(f"row.`{name}`")).alias(name) for name in names])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return remove_widespread_lines(docs)
