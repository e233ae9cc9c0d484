"""Token ids on disk with as few bits per id as the vocabulary needs.

A token table is a Parquet dataset with one row per block of whole documents, in
ascending order of their ids:

* ``part``, ``block``: the block's place; ``first`` the ids before it in its part,
  ``held`` the ids in it;
* ``docs``: document ids (64-bit little-endian), ``ends``: where each document's
  ids end within the block (64-bit little-endian);
* ``bits``: the width of an id, ``payload``: the ids, bit-packed.

``ends`` lets a reader jump to any document of a block, and ``unpack`` turns the
payload into an array in one step.  Spark's own writer stores the blocks, so they
can lie in any file system and a lost executor leaves no broken file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeforge.llm.tokens import encoder, tokenizer_json
from cubeforge.llm.words import in_slices
from cubeforge.session import new_output_dir

_BLOCK_IDS = 1 << 18  # a block closes after so many ids; one document is never split
_SCHEMA = "part int, block int, first long, held long, docs binary, ends binary, bits int, payload binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``bits`` bits for each id, most significant first (whole bytes:
    little-endian)."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(wide[:, 32 - bits:]).tobytes()


def unpack(payload: bytes, bits: int, count: int, start: int = 0) -> np.ndarray:
    """``count`` ids from position ``start`` on; only their bytes are read."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", count, start * bits // 8).astype("<u4")
    first = start * bits
    data = np.frombuffer(payload, np.uint8)[first // 8:(first + count * bits + 7) // 8]
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = np.unpackbits(data)[first % 8:first % 8 + count * bits].reshape(count, bits)
    return np.packbits(wide).view(">u4").astype("<u4")


def _blocks(definition: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first = TaskContext.get().partitionId(), 0, 0
        bits = int(encoder(definition).vocabulary - 1).bit_length()
        docs: list[int] = []
        parts: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            ends = np.cumsum([len(p) // 4 for p in parts])
            row = (
                part, block, first, len(ids), np.array(docs, "<i8").tobytes(), ends.astype("<i8").tobytes(), bits,
                pack(ids, bits),
            )
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
            names = ["part", "block", "first", "held", "docs", "ends", "bits", "payload"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in in_slices(batches):
            for doc, ids in zip(batch.column(0).to_pylist(), encoder(definition).encode_all(batch.column(1))):
                docs.append(doc)
                parts.append(ids + end)
                held += len(parts[-1]) // 4
                if held >= _BLOCK_IDS:
                    yield close()
                    block, first, held = block + 1, first + held, 0
                    docs, parts = [], []
        if docs:
            yield close()
        encoder(definition).rest()

    return write


def write_tokens(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                 end_id: int = 1, tokenizer: str | None = None) -> None:
    """Encode every text, end it with ``end_id`` and write a token table.

    A null or empty text is the end id alone.  Rows without an id are left out:
    nothing could find them.  Rows that repeat an id are written one after the
    other.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .filter("doc_id is not null")
        .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(_blocks(tokenizer_json(tokenizer), end_id), _SCHEMA)
        .write.parquet(path)
    )


def _documents(row: dict) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """A block's document ids, where each starts among all ids, and its ids."""
    ends = np.frombuffer(row["ends"], "<i8")
    starts = np.concatenate([[0], ends[:-1]])
    ids = unpack(row["payload"], row["bits"], row["held"])
    return np.frombuffer(row["docs"], "<i8"), starts + row["first"] + row["before"], [ids[a:b] for a, b in zip(starts, ends)]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place in range(len(batch)):
            docs, starts, ids = _documents(batch.slice(place, 1).to_pylist()[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs), pa.array(starts), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "start", "ids"]
            )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place in range(len(batch)):
            docs, starts, ids = _documents(batch.slice(place, 1).to_pylist()[0])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs), pa.array(starts), pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with the number of ids ``before`` their part."""
    table = spark.read.schema(_SCHEMA).parquet(path)
    sizes = table.groupBy("part").agg(F.sum("held").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return table.join(F.broadcast(before), "part")  # one row per written partition


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of a token table; ``start`` counts the ids of all
    documents before."""
    return _placed_blocks(spark, path).mapInArrow(_read, "doc_id long, start long, ids array<int>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of a token table: the checksum is
    that of the ids as little-endian 32-bit integers."""
    return _placed_blocks(spark, path).mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token table of all documents and digest what it gives back."""
    path = new_output_dir(spark, "document_tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return token_digests(spark, path)
