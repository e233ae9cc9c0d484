"""Finding licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, the copyright
statement and a few spellings.  With these taken out, equal licences have equal
digests, and finding them is one hash join with the digests of the known texts.
Whole documents are looked up as well as their single lines, since most documents
state a licence in a line.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.llm.joins import broadcast_few
from cubeforge.llm.licence_texts import full_texts, notices
from cubeforge.llm.words import in_slices, utf8_texts
from cubeforge.session import cut_lineage

# Spellings that count as the same word (British and American, and variants).
SPELLINGS = (
    (b"licence", b"license"), (b"sub license", b"sublicense"), (b"non infringement", b"noninfringement"),
    (b"copyright owner", b"copyright holder"), (b"organisation", b"organization"),
    (b"https ", b"http "),
    (b"59 temple place suite 330 boston ma 02111 1307 usa", b"51 franklin street fifth floor boston ma 02110 1301 usa"),
)
# Typographic quotes, dashes and the no-break space.
_MARKS = [mark.encode() for mark in "‘’“”«»–—… "]
_PLAIN = bytes(
    byte if byte >= 128 or byte == 10 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower()
)
# Without a year or a mark, only a capitalised name tells a statement from wrapped prose.
_COPYRIGHT = re.compile(
    rb"\W*(?:(?i:copyright|\(c\)|\xc2\xa9)[^\n]{0,80}?\b\d{4}\b|(?i:copyright)\s*(?:\([cC]\)|\xc2\xa9)|\xc2\xa9"
    rb"|Copyright\s+(?:by\s+)?(?!Notice|Holder|Owner|Licen|Law|Act\b)[A-Z])"
)
# What may follow a copyright statement on its line.
_NEXT = re.compile(
    rb"\b(?:all\s+rights\s+reserved|(?:licen[sc]ed|released|distributed|published|available)\s+under|th(?:is|e)\s+\w+\s+is\s"
    rb"|permission\s+(?:is|to)\s|redistribution\s+and\s|spdx-|licen[sc]e:|(?:mit|isc|bsd|apache)\s[^\n.]*licen[sc]e)|$", re.IGNORECASE
)
_RESERVED = re.compile(rb"\W*all\s+rights\s+reserved\s*(?:[^\w\s]+|$)", re.IGNORECASE)
RESERVED = "All-Rights-Reserved"
_RESERVED_LINE = b"all rights reserved"


def _without_copyright(line: bytes) -> bytes:
    """The line after its copyright statement; reserved rights get a line of their own."""
    if statement := _COPYRIGHT.match(line):
        line = line[_NEXT.search(line, statement.end()).start():]
    if reserved := _RESERVED.match(line):
        return _RESERVED_LINE + b"\n" + line[reserved.end():]
    return line


def canonical_lines(text: bytes) -> list[bytes]:
    """The lines of a UTF-8 text in lower case, without punctuation and copyright
    statements, words one space apart and known variants spelled alike."""
    if any(sign in text for sign in (b"opyright", b"OPYRIGHT", b"\xc2\xa9", b"(c)", b"(C)", b"eserved", b"ESERVED")):
        text = b"\n".join(map(_without_copyright, text.split(b"\n")))
    for mark in _MARKS:
        if mark in text:
            text = text.replace(mark, b" ")
    return [b" ".join(line.split()) for line in text.translate(_PLAIN).split(b"\n")]


def text_digest(canonical: bytes) -> int:
    for variant, spelling in SPELLINGS:
        canonical = canonical.replace(variant, spelling)
    return int.from_bytes(hashlib.blake2b(canonical, digest_size=8).digest(), "little", signed=True)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``whole``: the digest of each text, ``lines``: those of its distinct lines.
    Reserved rights belong to the copyright statement and not to the whole text,
    unless there is nothing else."""
    for batch in in_slices(batches):
        whole, lines = [], []
        for text in utf8_texts(batch.column(1)):
            found = [line for line in canonical_lines(text) if line]
            terms = [line for line in found if line != _RESERVED_LINE] or found[:1]
            whole.append(text_digest(b" ".join(terms)) if terms else None)
            lines.append([text_digest(line) for line in dict.fromkeys(found)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(whole, pa.int64()), pa.array(lines, pa.list_(pa.int64()))], ["id", "whole", "lines"]
        )


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, licence_text)`` of the built-in catalogue: full texts and the
    one-line notices that name a licence or reserve all rights."""
    return spark.createDataFrame([*full_texts(), *notices(), (RESERVED, "All rights reserved.")], "licence string, licence_text string")


def find_licences(docs: DataFrame, licences: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, licences, whole_text)`` for every row of ``docs``: the sorted
    names of the licences that it states, and whether the text is nothing but one.
    Reserved rights are named only where no licence is.

    ``licences(licence, licence_text)`` may hold several texts of a licence.  Null
    and empty texts state none.  Rows that repeat an id are looked up each on its
    own.
    """
    def digested(rows: DataFrame, name: str, text: str, kind: str) -> DataFrame:
        return rows.select(F.col(name).cast(kind), text).mapInArrow(_digests, f"id {kind}, whole long, lines array<long>")

    known = broadcast_few(
        digested(licences, "licence", "licence_text", "string").filter("whole is not null")
        .groupBy(F.col("whole").alias("digest")).agg(F.min("id").alias("licence"))
    )
    rows = cut_lineage(digested(docs, id_column, text_column, "long").withColumn("row", F.monotonically_increasing_id()))
    parts = rows.select("row", "whole", F.explode(F.array_union("lines", F.array("whole"))).alias("digest"))
    found = parts.join(known, "digest").groupBy("row").agg(
        F.sort_array(F.collect_set("licence")).alias("found"), F.max(F.col("digest") == F.col("whole")).alias("all")
    )
    found = found.withColumn("found", F.when(F.size("found") > 1, F.array_remove("found", RESERVED)).otherwise(F.col("found")))
    return rows.join(found, "row", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("found", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("all", F.lit(False)).alias("whole_text"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"), known_licences(spark))
