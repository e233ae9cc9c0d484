"""Packing documents into training sequences of a fixed number of tokens.

Best fit needs only the lengths, and there are at most ``capacity`` different
ones.  So the plan is made over the histogram of lengths, longest first: all
documents of one length go at once into the fullest sequences they fit, and what
is left opens new ones.  The plan says for each length which ranks take which
places; documents then find theirs by their rank within their length.  The
histogram and the plan are bounded by ``capacity``, whatever the corpus holds.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.llm.tokens import encoder, tokenizer_json
from cubeforge.llm.words import in_slices
from cubeforge.operators.positions import with_position
from cubeforge.session import cut_lineage

PLAN = (
    "length int, first_rank long, last_rank long, first_sequence long, per_sequence int, first_offset int"
)


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[tuple]:
    """Best-fit decreasing over ``{length: count}``.  Each row of the result
    (:data:`PLAN`) gives the ranks ``first_rank..last_rank`` (from 0) of a length
    ``per_sequence`` neighbouring places each in the sequences from
    ``first_sequence`` on."""
    plan, opened = [], 0
    spaces: list[int] = []  # free lengths that occur, ascending
    free: dict[int, list[tuple[int, int]]] = {}  # free length: runs of sequences (first, count)

    def leave(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in free:
                insort(spaces, space)
                free[space] = []
            free[space].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = free[space].pop()
                if not free[space]:
                    del free[space]
                    spaces.pop(at)
            else:
                space, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = min(space // length, left)
            used = min(count, left // each)
            plan.append((length, rank, rank + used * each - 1, first, each, capacity - space))
            leave(space - each * length, first, used)
            leave(space, first + used, count - used)
            rank += used * each
            left -= used * each
    return plan


def _pieces(definition: str, capacity: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder(definition).encode_all(batch.column(1))):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        encoder(definition).rest()

    return cut


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.

    A document is its token ids and ``end_id``; a null or empty text is the end
    id alone.  Only documents longer than ``capacity`` are cut.  Each row of
    ``docs`` is a document, also if its id is null or repeated.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = cut_lineage(source.mapInArrow(
        _pieces(tokenizer_json(tokenizer), capacity, end_id),
        "doc_id long, piece int, start long, length long, ids_crc32 long",
    ))
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # <= capacity rows
    plan = docs.sparkSession.createDataFrame(plan_sequences(histogram, capacity), PLAN)
    shorter, before = [], 0
    for length in sorted(histogram):
        shorter.append((length, before))
        before += histogram[length]
    smaller = docs.sparkSession.createDataFrame(shorter, "length int, shorter long")
    places = F.broadcast(plan.join(smaller, "length").withColumnRenamed("length", "of_length"))
    rank = F.col("pos") - 1 - F.col("shorter")
    return (
        with_position(pieces, [F.col("length"), F.col("doc_id"), F.col("piece")])
        .join(places, (F.col("length") == F.col("of_length")) & rank.between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("_nth", rank - F.col("first_rank"))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(F.col("_nth") / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + F.col("_nth") % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
