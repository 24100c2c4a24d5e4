"""Vectorised work on the UTF-8 bytes of an Arrow text column, for use inside tasks.

Words are runs of bytes from a given class; the classes in use are unions of ASCII
characters and all bytes above ASCII, so runs of bytes are runs of characters too.
Every function works on whole texts and treats null as the empty text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: One random 64-bit value for each byte, and the same with capital letters sharing that of their small letter.
EXACT = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
CASELESS = EXACT.copy()
CASELESS[65:91] = EXACT[97:123]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Everything but white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Letters, digits and everything above ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def blocks(batches: Iterable[pa.RecordBatch], column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `most` bytes of the text column, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the position where each text starts, then the end."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], (at - at[0]).astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base, modulo 2**64."""
    low = np.full(1024, base, np.uint64)
    low[0] = 1
    high = np.full(n // 1024 + 1, pow(base, 1024, 2**64), np.uint64)
    high[0] = 1
    return np.multiply.outer(np.multiply.accumulate(high), np.multiply.accumulate(low)).ravel()[:n]


def prefix_hashes(data: np.ndarray, codes: np.ndarray = CASELESS) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which span_hashes() takes the hash of any span, and the powers it needs."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.add.accumulate(codes[data] * _powers(_BASE, len(data)), out=sums[1:])
    return sums, _powers(_INVERSE, len(data) + 1)


def span_hashes(hashed: tuple[np.ndarray, np.ndarray], first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    sums, powers = hashed
    return mix((sums[end] - sums[first]) * powers[first] + (end - first).astype(np.uint64))


def words(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and each text's first word (then the number of words)."""
    member = np.zeros(len(data) + 1, bool)
    member[:-1] = inside[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = member[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    first = np.flatnonzero(member & (~before | cut))
    end = np.flatnonzero(before & (~member | cut))
    return first, end, np.searchsorted(first, starts)


def word_hashes(texts: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, A-Z lower-cased, and each text's first word (then their number)."""
    data, starts = utf8(texts)
    first, end, of = words(data, starts, inside)
    return span_hashes(prefix_hashes(data), first, end), of


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` words; runs across two texts are for the caller to leave out."""
    n = max(0, len(hashes) - size + 1)
    total = np.full(n, np.uint64(size))
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)
