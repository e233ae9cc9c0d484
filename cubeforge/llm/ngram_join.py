"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The overlaps of all documents would be the product of the sparse document by
n-gram matrix with its transpose.  That product is not computed, since a frequent
n-gram adds to the cells of all pairs of its documents.  Only few cells can reach
the threshold ``t``; sizes tell which, and only these pairs are compared:

1. Documents with equal n-grams are one row of the matrix.
2. The matrix is dealt out in blocks of n-grams.  Each block finds its columns
   with more than one row; all others add nothing to any overlap.  A row with
   fewer than ``t * size`` entries left cannot have a partner and is dropped,
   which removes nearly all of a normal corpus.
3. Two sets with similarity ``t`` share one of the first
   ``size - ceil(t * size) + 1`` n-grams of each, in any order common to all.
   With rare n-grams first, these columns are short; a fixed number of counters
   tells the frequent ones.  Columns with the same rows, such as the n-grams of a
   passage that some documents share, become one column.
4. Each column first links its documents to its smallest one only, so a large
   group of near copies costs a few pairs per document and not all pairs.  Then
   only pairs of documents that are still in different components are compared,
   if their sizes and places in the column allow the threshold at all.

Each comparison intersects the two sets of n-grams, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.llm import blocks
from cubeforge.llm.components import connected_components
from cubeforge.llm.joins import broadcast_few
from cubeforge.llm.words import in_slices, mix, utf8_texts, window_hashes, word_hashes
from cubeforge.session import cut_lineage

_WIDTH = 5  # bytes of a hash within its block
_FULL_WIDTH = 8  # and with the number of its block, which tells n-grams of all blocks apart
_NO_DIGEST = np.iinfo(np.int64).min
_COUNTERS = 1 << 18  # for how often n-grams occur; they only set the order


def ngram_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, hash)`` of the distinct n-grams of each text, by hash."""
    words, bounds = word_hashes(texts)
    lengths = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    windows = window_hashes(words, n)
    inside = owner[:len(windows)] == owner[n - 1:] if len(windows) else np.zeros(0, bool)
    owners, hashes = [owner[:len(windows)][inside]], [windows[inside]]
    for length in range(1, n):  # a shorter text is one n-gram as a whole
        short = np.flatnonzero(lengths == length)
        if len(short):
            value = np.full(len(short), length, np.uint64)
            for shift in range(length):
                value = value * np.uint64(0x9E3779B97F4A7C15) + words[bounds[short] + shift]
            owners.append(short.astype(np.int32))
            hashes.append(value)
    owner, hashes = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((owner, hashes)) if len(owners) > 1 else np.argsort(hashes, kind="stable")
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new]


def _shared(hashes: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Which entries have a hash that also occurs with another digest."""
    ordered = np.sort(hashes)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    shared = np.zeros(len(hashes), bool)
    if len(repeated):
        at = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
        chosen = np.flatnonzero(repeated[at] == hashes)
        group, digest = at[chosen], digests[chosen]
        some = np.empty(len(repeated), digests.dtype)
        some[group] = digest  # any one of the group
        differs = np.zeros(len(repeated), bool)
        differs[group[digest != some[group]]] = True
        shared[chosen] = differs[group]
    return shared


def _two_of_each(hashes: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Of the entries with the same hash (side by side) the first, and the first
    that has another digest."""
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    start = np.maximum.accumulate(np.where(new, np.arange(len(hashes)), 0))
    other = digests != digests[start]
    count = np.cumsum(other)
    return new | (other & (count - count[start] == 1))


def _block(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The block of each n-gram, by the bits that are not sent to it."""
    return (hashes >> np.uint64(8 * _WIDTH)) % np.uint64(parts)


def _numbered(hashes: np.ndarray, block: np.ndarray | int) -> np.ndarray:
    """N-grams as numbers that differ between blocks too."""
    within = hashes & np.uint64((1 << 8 * _WIDTH) - 1)
    return within | (np.asarray(block).astype(np.uint64) << np.uint64(8 * _WIDTH))


def _send_ngrams(n: int, parts: int):
    """Each batch of documents as rows for the blocks of n-grams.  An n-gram that
    the batch holds more than once is known to be shared if its documents differ, and
    two of these are enough for its block: a very frequent one does not pile up there."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 4 << 20):
            docs = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(docs, kind="stable")
            texts = utf8_texts(batch.column(1))
            owner, hashes = ngram_sets([texts[i].lower() for i in order], n)
            grouped = blocks.by_owner(owner)
            sizes = np.bincount(owner, minlength=len(docs))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(~hashes[grouped]), dtype=np.uint64)])
            ends = np.cumsum(sizes)
            digests = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
            sent = _two_of_each(hashes, digests[owner])[grouped]
            owner, hashes = owner[grouped], hashes[grouped]
            entries = blocks.Entries(docs[order], sizes, digests, owner, hashes, np.zeros(0, np.int32))
            shared = _shared(hashes, digests[owner])
            known = entries.take(shared, all_docs=True)
            known.hashes = _numbered(known.hashes, _block(known.hashes, parts))
            rows = list(known.by_document(parts, _FULL_WIDTH, all_docs=True))
            sent = entries.take(sent)
            part = _block(sent.hashes, parts)
            rows += sent.split(part.astype(np.uint16 if parts < 1 << 16 else np.int64), False, _WIDTH)
            yield blocks.record_batch(rows)

    return send


def _shared_columns(parts: int):
    """In one block of n-grams: the entries that other documents have too."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        done = rows[rows.known]
        read = [blocks.Entries.of_row(r, _WIDTH) for r in rows[~rows.known].itertuples()]
        if not read:
            return done
        entries = blocks.merged(read)
        shared = _shared(entries.hashes, entries.digests[entries.owner])
        entries.digests = np.full(len(entries.docs), _NO_DIGEST)
        entries.hashes = _numbered(entries.hashes, int(rows.part.iloc[0]))
        found = entries.take(shared).by_document(parts, _FULL_WIDTH)
        return pd.concat([done, pd.DataFrame(list(found), columns=rows.columns)])

    return find


def _candidates(percent: int):
    """In one range of documents: each with its size and digest and, if it has
    enough shared n-grams for a partner, these n-grams."""

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        entries = blocks.merged([blocks.Entries.of_row(r, _FULL_WIDTH) for r in rows.itertuples()])
        docs, at = np.unique(entries.docs, return_inverse=True)
        sizes, digests = np.zeros(len(docs), np.int64), np.full(len(docs), _NO_DIGEST)
        np.maximum.at(sizes, at, entries.sizes)
        np.maximum.at(digests, at, entries.digests)
        owner = at[entries.owner]
        order = np.lexsort((entries.hashes, owner))
        owner, hashes = owner[order], entries.hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        owner, hashes = owner[new], hashes[new].astype(np.int64)
        bounds = np.searchsorted(owner, np.arange(len(docs) + 1))
        enough = (np.diff(bounds) * 100 >= percent * sizes) & (sizes > 0)
        return pd.DataFrame({
            "doc_id": docs, "n_shingles": sizes, "digest": digests,
            "shared": [hashes[bounds[i]:bounds[i + 1]] if enough[i] else None for i in range(len(docs))],
        })

    return gather


def _rare_first(often: np.ndarray):
    """Order each set by how often its n-grams occur, as far as the counters, which
    many n-grams share, can tell.  Any order serves that is the same for all."""

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = []
            for row in batch.column(2):
                values = row.values.to_numpy()
                grams.append(values[np.lexsort((values, often[values & (_COUNTERS - 1)]))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(grams, pa.list_(pa.int64()))], ["doc", "n", "grams"]
            )

    return order


def _ceil_share(value: Column, percent: int) -> Column:
    return F.floor((value * percent + 99) / 100)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the threshold, by exact overlap."""
    pairs = cut_lineage(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    sets = sets.join(broadcast_few(wanted), "doc", "left_semi")  # if few, the other sets need not move
    left = sets.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", overlap.alias("both"), (F.col("n_a") + F.col("n_b")).alias("total"))
        .filter(100 * F.col("both") >= percent * (F.col("total") - F.col("both")))
        .select("a", "b")
    )


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              n: int = 5, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Documents are linked when at least ``percent`` % of the union of their
    distinct word ``n``-grams (A-Z in lower case) are in both; a component holds
    what links connect and is named by its smallest id.  A text of fewer than
    ``n`` words is one n-gram; a null or empty text, or one without words, has
    none and stays alone.  Rows without an id take no part.  Rows that repeat an
    id count as one document.  Other columns are not read.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sent = source.filter("id is not null").mapInArrow(_send_ngrams(n, parts), blocks.SCHEMA)
    found = sent.groupBy("part").applyInPandas(_shared_columns(parts), blocks.SCHEMA)
    sized = cut_lineage(found.groupBy("part").applyInPandas(
        _candidates(percent), "doc_id long, n_shingles long, digest long, shared array<long>"
    ))
    return _components(sized, percent)


def _distinct_columns(columns: DataFrame) -> DataFrame:
    """``columns(gram, doc, n, before)`` that two or more documents share, those with
    the same documents as one: ``column, head, doc, n, first, last``.

    ``head`` is the smallest document; ``first`` and ``last`` are the places of the
    column's first and last n-gram in the document's set.
    """
    rows = columns.groupBy("gram").agg(
        F.min("doc").alias("head"), F.count(F.lit(1)).alias("df"), F.bit_xor(F.xxhash64("doc")).alias("docs")
    ).filter("df > 1").withColumn("column", F.xxhash64("head", "df", "docs")).select("gram", "head", "column")
    return columns.join(rows, "gram").groupBy("column", "head", "doc", "n").agg(
        F.min("before").alias("first"), F.max("before").alias("last")
    )


def _possible_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components (``own``) that may reach the threshold.

    The first column that a pair shares must leave enough of both sets behind it, and what
    lies before and after any n-gram they share bounds their overlap.  A pair has a member
    outside the component of the column's head (``lead``); if both are, the smaller one asks.
    """
    asking = [F.col(c).alias(f"{c}_a") for c in ("doc", "n", "first", "last", "own")]
    needed = F.ceil((F.col("n") + F.col("n_a")) * percent / (100 + percent))
    follows = F.least(F.col("n") - F.col("first"), F.col("n_a") - F.col("first_a"))
    around = F.least("last", "last_a") + F.least(F.col("n") - F.col("last"), F.col("n_a") - F.col("last_a"))
    once = (F.col("own") == F.col("lead")) | (F.col("doc_a") < F.col("doc"))
    met = placed.filter("own <> lead").select("column", *asking).join(placed, "column").filter(
        (F.col("own") != F.col("own_a")) & once & (follows >= needed) & (around >= needed)
    )
    return met.select(F.least("doc", "doc_a").alias("a"), F.greatest("doc", "doc_a").alias("b")).distinct()


def _components(sized: DataFrame, percent: int) -> DataFrame:
    firsts = broadcast_few(
        sized.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1").drop("copies")
    )
    classes = cut_lineage(
        sized.filter("n_shingles > 0").select("doc_id", "digest").join(firsts, "digest")
        .filter("doc_id <> first_id").select(F.col("doc_id").alias("copy_id"), "first_id")
    )
    rows = sized.filter("shared is not null").join(classes, F.col("doc_id") == F.col("copy_id"), "left_anti")
    rows = rows.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), F.col("shared").alias("grams"))
    counter = F.col("gram").bitwiseAND(F.lit(_COUNTERS - 1))
    counts = rows.select(F.explode("grams").alias("gram")).groupBy(counter.alias("counter")).count().toPandas()
    often = np.zeros(_COUNTERS, np.int64)
    often[counts["counter"]] = counts["count"]
    sets = cut_lineage(rows.mapInArrow(_rare_first(often), "doc long, n long, grams array<long>"))
    # n-grams of no other document come first in the order; they need no column
    alone = F.col("n") - F.size("grams")
    prefix = F.col("n") - _ceil_share(F.col("n"), percent) + 1 - alone
    columns = (
        sets.filter(prefix > 0)
        .select("doc", "n", alone.alias("alone"), F.posexplode(F.slice("grams", F.lit(1), prefix.cast("int"))).alias("at", "gram"))
        .select("doc", "n", "gram", (F.col("alone") + F.col("at")).alias("before"))
    )
    columns = cut_lineage(_distinct_columns(columns))
    stars = columns.filter("doc <> head").select(F.col("head").alias("a"), F.col("doc").alias("b")).distinct()
    links = cut_lineage(_verified(stars, sets, percent))
    grouped = connected_components(links)

    def component(of: str, name: str) -> DataFrame:
        return grouped.select(F.col("node").alias(of), F.col("component").alias(name))

    placed = cut_lineage(
        columns.join(component("doc", "own"), "doc", "left").join(component("head", "lead"), "head", "left")
        .withColumns({"own": F.coalesce("own", "doc"), "lead": F.coalesce("lead", "head")})
    )
    pairs = _possible_pairs(placed, percent).join(stars, ["a", "b"], "left_anti")
    more = _verified(pairs, sets, percent)
    # stars of the first components, joined by the new links
    final = connected_components(links.unionByName(more))
    joined = (
        sized.select("doc_id", "n_shingles")
        .join(classes.withColumnRenamed("copy_id", "doc_id"), "doc_id", "left")
        .withColumn("node", F.coalesce("first_id", "doc_id"))
        .join(final, "node", "left")
    )
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents: five words, 75 %."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"))
