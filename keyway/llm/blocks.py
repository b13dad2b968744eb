"""Words of many texts at once: NumPy arrays over an Arrow column, without a Python object per word.

Tasks get Arrow batches of texts and look at them in blocks of bounded size. In a block the texts
lie end to end in one byte buffer, so splitting, lower-casing and hashing words are a few passes over
that buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_U = np.uint64
_rng = np.random.Generator(np.random.PCG64(20240229))
# A random 64-bit value per byte and odd multipliers; A-Z share the values of a-z.
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_STEP = _U(0x9E3779B97F4A7C15)
_STEP_BACK = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_POWERS = [np.ones(1, _U), np.ones(1, _U)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the step and of its inverse, kept for the next block."""
    if len(_POWERS[0]) < n:
        size = max(n, min(2 * n, BLOCK_BYTES + 1))
        for k, step in enumerate((_STEP, _STEP_BACK)):
            out = np.full(size, step, _U)
            out[0] = 1
            _POWERS[k] = np.multiply.accumulate(out)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


@dataclass
class Words:
    """The words of a block of texts: byte ranges, 64-bit hashes of their lower-cased bytes, and for
    each text the range of its words (``first[i]`` to ``first[i + 1]``)."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word the position of its text in the block."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``size`` bytes; a longer text is a slice of its own."""
    _, offsets = utf8(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def find_words(column: pa.Array) -> Words:
    """Splits texts at ASCII white space and hashes every word without regard to ASCII case."""
    data, offsets = utf8(column)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(0, _U), np.zeros(len(offsets), np.int64))
    word = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | edge[1:n]
    ends = word
    ends[:-1] &= ~ends[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, back = powers(n + 1)
    total = np.zeros(n + 1, _U)
    np.cumsum(_BYTE[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * back[start] + (end - start).astype(_U))
    return Words(data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and for each text the range of its runs.

    A text with fewer words, but at least one, has a single run: all its words.
    """
    counts = np.diff(words.first)
    h = words.hash
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    if not len(h):
        return np.zeros(0, _U), first
    padded = np.concatenate([h, np.zeros(size, _U)])
    mixed = np.full(len(h), size, _U)
    for k in range(size):
        mixed = (mixed ^ padded[k : k + len(h)]) * _STEP
        mixed ^= mixed >> _U(29)
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    out = mixed[at]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        one = _U(counts[i])
        with np.errstate(over="ignore"):
            for x in h[words.first[i] : words.first[i + 1]]:
                one = (one ^ x) * _STEP
                one ^= one >> _U(29)
        out[first[i]] = one
    return out, first
