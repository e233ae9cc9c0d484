"""Rows that carry many documents' hashes at once.

Text yields about one hash per word.  As rows of their own they would cost more
than the text itself, so a task packs what it has to send to one hash range, or
back to one range of documents, into a single row:

* ``docs``: document ids, ascending; ``sizes`` and ``digests``: two numbers per
  document, for which the operator has its own use;
* ``counts``: how many entries follow for each of these documents;
* ``hashes`` and ``places``: the entries, in the order of the documents.

``part`` is the range the row goes to.  Integer columns are stored as
differences with equal-weight bytes side by side, so that the shuffle's
compression removes their zero bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SCHEMA = "part int, known boolean, docs binary, sizes binary, digests binary, counts binary, hashes binary, places binary"


def pack_ints(values: np.ndarray, dtype: str = "<i8") -> bytes:
    steps = np.diff(values.astype(dtype), prepend=np.zeros(1, dtype))
    return steps.view(np.uint8).reshape(-1, np.dtype(dtype).itemsize).T.tobytes()


def unpack_ints(data: bytes, dtype: str = "<i8") -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


def pack_hashes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each hash."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_hashes(data: bytes, width: int) -> np.ndarray:
    full = np.zeros((len(data) // width, 8), np.uint8)
    full[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return full.view("<u8").ravel()


@dataclass
class Entries:
    """Entries of several documents; ``owner`` indexes ``docs`` and ascends."""

    docs: np.ndarray
    sizes: np.ndarray
    digests: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray
    places: np.ndarray

    def row(self, part: int, known: bool, width: int) -> tuple:
        counts = np.bincount(self.owner, minlength=len(self.docs))
        return (
            int(part), known, pack_ints(self.docs), pack_ints(self.sizes, "<i4"),
            pack_ints(self.digests), pack_ints(counts, "<i4"),
            pack_hashes(self.hashes, width), pack_ints(self.places, "<i4"),
        )

    @classmethod
    def of_row(cls, row, width: int) -> "Entries":
        docs = unpack_ints(row.docs)
        counts = unpack_ints(row.counts, "<i4")
        return cls(
            docs, unpack_ints(row.sizes, "<i4"), unpack_ints(row.digests), np.repeat(np.arange(len(docs)), counts),
            unpack_hashes(row.hashes, width), unpack_ints(row.places, "<i4"),
        )

    def take(self, which: np.ndarray, all_docs: bool = False) -> "Entries":
        """The chosen entries (a mask or positions in order), with the
        documents that have any; with ``all_docs`` the others too."""
        owner = self.owner[which]
        places = self.places[which] if len(self.places) else self.places
        hashes = self.hashes[which] if len(self.hashes) else self.hashes
        if all_docs:
            return Entries(self.docs, self.sizes, self.digests, owner, hashes, places)
        kept, owner = np.unique(owner, return_inverse=True)
        return Entries(self.docs[kept], self.sizes[kept], self.digests[kept], owner, hashes, places)

    def split(self, parts: np.ndarray, known: bool, width: int):
        """One row per part; ``parts`` holds the part of each entry."""
        order = np.argsort(parts, kind="stable")
        found, begins = np.unique(parts[order], return_index=True)
        for part, which in zip(found, np.split(order, begins[1:])):
            yield self.take(which).row(part, known, width)

    def by_document(self, parts: int, width: int, all_docs: bool = False):
        """One row per range of documents, for what returns to them.  With
        ``all_docs``, documents without entries are listed too."""
        home = document_part(self.docs, parts)
        for part in np.unique(home if all_docs else home[self.owner]):
            of_part = np.flatnonzero(home == part)
            place = np.full(len(self.docs), -1)
            place[of_part] = np.arange(len(of_part))
            chosen = place[self.owner] >= 0
            rows = Entries(
                self.docs[of_part], self.sizes[of_part], self.digests[of_part], place[self.owner[chosen]],
                self.hashes[chosen] if len(self.hashes) else self.hashes,
                self.places[chosen] if len(self.places) else self.places,
            )
            yield rows.row(part, True, width)


def document_part(docs: np.ndarray, parts: int) -> np.ndarray:
    mixed = docs.astype("<i8").view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def merged(rows: list[Entries]) -> Entries:
    """The entries of several rows as one; a document may be listed twice."""
    before = np.cumsum([0] + [len(r.docs) for r in rows[:-1]])
    return Entries(
        np.concatenate([r.docs for r in rows]), np.concatenate([r.sizes for r in rows]),
        np.concatenate([r.digests for r in rows]),
        np.concatenate([r.owner + b for r, b in zip(rows, before)]),
        np.concatenate([r.hashes for r in rows]), np.concatenate([r.places for r in rows]),
    )


def by_owner(owner: np.ndarray) -> np.ndarray:
    """Positions that sort entries by document, keeping their order in each."""
    small = len(owner) == 0 or owner.max() < 1 << 16
    return np.argsort(owner.astype(np.uint16) if small else owner, kind="stable")


def record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.bool_()] + [pa.binary()] * 6
    names = ["part", "known", "docs", "sizes", "digests", "counts", "hashes", "places"]
    columns = list(zip(*rows)) if rows else [[]] * 8
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
