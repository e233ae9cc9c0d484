"""Words of whole texts as arrays: splitting, hashing, windows.

A word is a maximal run of characters other than space and the control
characters tab to carriage return, which is what ``bytes.split()`` separates on
UTF-8 text.  Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The word pattern, for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed in one piece; its tables of powers stay in the CPU's cache.
_SPAN = 1 << 15


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null is the empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def in_slices(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches, whose second column is the text, in slices of about ``size``
    bytes of text, so that the arrays made from one stay small."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        slices = np.cumsum(lengths) // size
        edges = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(batch)]
        for start, stop in zip(edges[:-1], edges[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def _powers(base: int, count: int) -> np.ndarray:
    table = np.full(count, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin
    (one bound more than texts)."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    stops = np.flatnonzero(~space[:-1] & space[1:]) + 1
    text_starts = np.cumsum([1] + [len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_starts)
    hashes = np.empty(len(starts), np.uint64)
    powers, inverse = _powers(_BASE, 2 * _SPAN), _powers(_INVERSE, 2 * _SPAN)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(stops, begin + _SPAN, side="right")))
        length = int(stops[last - 1] - begin)
        if length > len(powers):  # one very long word
            powers, inverse = _powers(_BASE, length), _powers(_INVERSE, length)
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum((data[begin:begin + length] + np.uint64(1)) * powers[:length], out=sums[1:])
        at = starts[first:last] - begin
        hashes[first:last] = (sums[stops[first:last] - begin] - sums[at]) * inverse[at]
        first = last
    return mix(hashes), bounds


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on, across text bounds."""
    count = max(0, len(words) - size + 1)
    result = np.zeros(count, np.uint64)
    for shift in range(size):
        result *= np.uint64(_BASE)
        result += words[shift:shift + count]
    return mix(result)
