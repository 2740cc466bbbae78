"""Split texts into words and hash word sequences, a whole Arrow column at a time.

Words are maximal runs of bytes other than ASCII white space, so the work runs
on the UTF-8 bytes that Arrow already holds. Word and n-gram hashes are
polynomial sums modulo 2**64 passed through a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds the memory of a task whatever the batch size.
CHUNK_BYTES = 2_000_000
#: Texts handled at once, so that 16 bits number them.
CHUNK_TEXTS = 50_000

_BASE = 0x9E3779B97F4A7C1B
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of a column of texts, in order."""

    first: np.ndarray  #: index of each text's first word, and at the end the number of words
    hashes: np.ndarray  #: 64-bit hash of each word
    start: np.ndarray  #: byte range of each word in ``data``
    end: np.ndarray
    data: np.ndarray  #: bytes of all texts


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = min(max(at + 1, int(np.searchsorted(ends, before + size, "right"))), at + CHUNK_TEXTS)
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts, with the end of the last; a null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit sums evenly."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def split_words(texts: pa.Array, lower: bool = False, punctuation: bool = True) -> Words:
    """Find and hash the words of every text.

    ``lower`` lower-cases A to Z first; without ``punctuation``, ASCII
    characters other than letters and digits part words as white space does.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = (_IN_WORD if punctuation else _ALPHANUMERIC)[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(_BASE_INVERSE, n)[start])
    return Words(np.searchsorted(start, offsets), hashes, start, end, data)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` items from each position on, for all positions that have as many."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    done, width, part, size = None, 0, hashes, 1
    while True:
        if n & size:
            done = part if done is None else _join(part, size, done, width)
            width += size
        if width == n:
            return mix(done)
        part, size = _join(part, size, part, size), 2 * size


def _join(left: np.ndarray, left_width: int, right: np.ndarray, right_width: int) -> np.ndarray:
    n = min(len(left), len(right) - left_width)
    return left[:n] * np.uint64(pow(_STEP, right_width, 2**64)) + right[left_width : left_width + n]


def lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The least of the ``n`` values from each position on."""
    width = 1
    while 2 * width <= n:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - (n - width)], values[n - width :])


def window_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Positions from which ``n`` words follow within the same text."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(len(ends)) + n <= ends)


def deal(keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal 64-bit hashes into ``n`` equal ranges: the order by range, and where each range starts in it."""
    part = ((keys >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    order = np.argsort(part.astype(np.uint16 if n <= 65536 else np.uint32), kind="stable")
    return order, np.searchsorted(part[order], np.arange(n + 1, dtype=np.uint64))


def row_list(column: pa.Array) -> pa.Array:
    """A list column of one row that holds the whole column."""
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)


def blobs(parts: list[np.ndarray]) -> pa.Array:
    """One binary value for each array."""
    return pa.array([x.tobytes() for x in parts], pa.binary())


def joined(column: pa.Array, kind: type) -> np.ndarray:
    """All values of a binary column as one array."""
    return np.concatenate([np.frombuffer(x, kind) for x in column.to_pylist()] or [np.empty(0, kind)])
