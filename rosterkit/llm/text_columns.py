"""Reading text columns inside tasks: bounded slices, lower-cased words and their hashes.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20  # text handled at once, so memory doesn't grow with the batch
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))


def slices(batches, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into consecutive slices of about ``max_bytes`` of ``column``.

    A slice has at least one row, so a single very long text is never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(
            zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text, null as empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def split_words(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text, in order."""
    return text.translate(WORD_BYTES).split()


class BoundedCache(dict):
    """A dict that computes missing values with ``make`` and remembers at least ``limit`` of them.

    When it is full, values that aren't asked for until it is full again are forgotten.
    """

    def __init__(self, make, limit: int = 500_000):
        super().__init__()
        self._make, self._limit, self._older = make, limit, {}

    def __missing__(self, key):
        value = self._older.pop(key, None)
        if value is None:
            value = self._make(key)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


def word_hashes(texts: list[bytes], cache: BoundedCache) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words start (one more at the end)."""
    words = [split_words(t) for t in texts]
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) for w in words], out=starts[1:])
    return np.fromiter(map(cache.__getitem__, chain.from_iterable(words)), np.uint64,
                       starts[-1]), starts


def hash_cache() -> BoundedCache:
    return BoundedCache(xxhash.xxh64_intdigest)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and where each text's shingles start.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(starts)
    short = (counts > 0) & (counts < size)
    n = np.where(short, 1, np.maximum(counts - size + 1, 0))
    out_starts = np.zeros(len(n) + 1, np.int64)
    np.cumsum(n, out=out_starts[1:])
    first = np.arange(out_starts[-1]) + np.repeat(starts[:-1] - out_starts[:-1], n)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    length = np.repeat(np.minimum(counts, size), n)
    value = np.zeros(len(first), np.uint64)
    for k in range(size):
        term = padded[first + k]
        if short.any():
            term = np.where(k < length, term, np.uint64(k))
        value = value * np.uint64(0x100000001B3) + term
    return mix(value), out_starts


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's LONG."""
    return x.view(np.int64)
