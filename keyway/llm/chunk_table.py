"""Token ids of repeated chunks of text, looked up instead of computed again.

Words repeat, so a tokenizer that treats the chunks between white space independently need see each
distinct chunk once. A table belongs to one worker process and is only a cache: losing it, or starting
it anew when it is full, changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa


# Chunks, their ids end to end, and how many each has.
Encoded = tuple[list[str], np.ndarray, np.ndarray]


def from_lists(chunks: list[str], found: list[list[int]]) -> Encoded:
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return chunks, np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum())), counts


class ChunkTable:
    """Maps chunks to the ids that ``encode`` gives them; starts anew beyond ``limit`` chunks.

    ``encode`` may return the chunks in several groups, each in an order of its own.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Encoded]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0
        self.start = np.zeros(1 << 16, np.int64)
        self.count = np.zeros(1 << 16, np.int64)

    def _add(self, chunks: list[str], flat: np.ndarray, counts: np.ndarray) -> None:
        at, to = len(self.place), len(self.place) + len(chunks)
        while to > len(self.start):
            self.start, self.count = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.count))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.start[at:to] = self.used + np.cumsum(counts) - counts
        self.count[at:to] = counts
        self.used += len(flat)
        self.place.update(zip(chunks, range(at, to)))

    def lookup(self, chunks: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks in order, and where those of each text begin.

        ``first[i]`` to ``first[i + 1]`` is the range of the chunks of text ``i``.
        """
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.place) + len(distinct) > self.limit:
            self.clear()
        new = [c for c in distinct if c not in self.place]
        for group in self.encode(new) if new else ():
            self._add(*group)
        place = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        at = place[coded.indices.to_numpy(zero_copy_only=False)] if len(chunks) else np.zeros(0, np.int64)
        counts = self.count[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.start[at] - ends[:-1], counts)]
        return ids, ends[first]
