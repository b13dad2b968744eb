"""Benchmark decontamination by greedy string tiling.

A document that shares no run of ``min_match`` words with a benchmark item cannot hold it, so such
seeds are looked up first, for all words of a block of documents at once. For each pair that shares
one, the longest matches that do not overlap are marked again and again until none is left; because
each marked tile may lie anywhere, a passage whose sentences were reordered is covered all the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyway.llm.blocks import find_words, shingle_hashes, split_blocks

_BASE = np.uint64(0x2545F4914F6CDD1D)


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``size`` words, each from sums over the whole sequence."""
    powers = np.full(len(words) + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])])
    # Every window is brought to the power of the end of the sequence, so equal windows are equal.
    return (total[size:] - total[:-size]) * powers[len(words) - size :: -1][: len(words) - size + 1]


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles ``(start in item, start in text, length)`` that cover ``item`` by pieces of ``text``.

    Both are word hashes. The longest match of unmarked words is taken first, ties by the earliest
    place in the item, then in the text; every word of either side belongs to one tile at most.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles = []
    size = min(len(item), len(text))
    while size >= min_match:
        found = _matches(item, text, free_item, free_text, size)
        if not found:
            # Matches of every length up to the longest exist too: halve the search for that length.
            low, high = min_match - 1, size - 1
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if _matches(item, text, free_item, free_text, middle) else (low, middle - 1)
            size = low
            continue
        for i, j in found:
            if free_item[i : i + size].all() and free_text[j : j + size].all():
                free_item[i : i + size] = free_text[j : j + size] = False
                tiles.append((i, j, size))
    return tiles


def _matches(
    item: np.ndarray, text: np.ndarray, free_item: np.ndarray, free_text: np.ndarray, size: int
) -> list[tuple[int, int]]:
    """Places of equal windows of unmarked words; for each item window its first place in the text."""

    def windows(words: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free)])
        at = np.flatnonzero(taken[size:] == taken[:-size])
        return _window_hashes(words, size)[at], at

    a, at_item = windows(item, free_item)
    b, at_text = windows(text, free_text)
    # Both hash to the power of their own sequence's end; move them to a common one.
    shift = np.uint64(pow(int(_BASE), abs(len(text) - len(item)), 1 << 64))
    a, b = (a * shift, b) if len(text) >= len(item) else (a, b * shift)
    b, first = np.unique(b, return_index=True)
    place = np.searchsorted(b, a)
    hit = (place < len(b)) & (b[np.minimum(place, len(b) - 1)] == a) if len(b) else np.zeros(len(a), bool)
    pairs = zip(at_item[hit].tolist(), at_text[first[place[hit]]].tolist())
    return [(i, j) for i, j in pairs if (item[i : i + size] == text[j : j + size]).all()]


@dataclass(frozen=True)
class Benchmark:
    """A block of benchmark items: word hashes per item, and their seeds in ascending order."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    owner: np.ndarray
    sieve: np.ndarray


def index_items(rows: list[tuple[object, str]], min_match: int) -> Benchmark:
    words = find_words(pa.array([text for _, text in rows], pa.string()))
    seeds, first = shingle_hashes(words, min_match)
    owner = np.repeat(np.arange(len(rows)), np.diff(first))
    order = np.argsort(seeds, kind="stable")
    sieve = np.zeros(1 << 20, bool)
    sieve[(seeds & np.uint64(len(sieve) - 1)).astype(np.int64)] = True
    texts = [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    return Benchmark([i for i, _ in rows], texts, seeds[order], owner[order], sieve)


def covered_items(
    texts: pa.Array, benchmark: Benchmark, min_match: int, min_coverage: float
) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """``(text, item, tiles)`` for each text of the block that covers enough of an item."""
    words = find_words(texts)
    runs, first = shingle_hashes(words, min_match)
    maybe = np.flatnonzero(benchmark.sieve[(runs & np.uint64(len(benchmark.sieve) - 1)).astype(np.int64)])
    low = np.searchsorted(benchmark.seeds, runs[maybe], "left")
    high = np.searchsorted(benchmark.seeds, runs[maybe], "right")
    text = np.searchsorted(first, maybe, "right") - 1
    hits = high > low
    pairs = {
        (int(t), int(benchmark.owner[k])) for t, a, b in zip(text[hits], low[hits], high[hits]) for k in range(a, b)
    }
    for t, k in sorted(pairs):
        item, own = benchmark.words[k], words.hash[words.first[t] : words.first[t + 1]]
        tiles = greedy_tiles(item, own, min(min_match, len(item)))
        if sum(size for _, _, size in tiles) >= min_coverage * len(item):
            yield t, k, tiles


def item_blocks(benchmark: DataFrame, max_chars: int) -> Iterator[list[tuple[object, str]]]:
    """The benchmark in blocks of bounded text, so that any number of items can be searched for."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        if block and size + len(row.text) > max_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    if block:
        yield block


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.6,
    block_chars: int = 8_000_000,
) -> DataFrame:
    """Documents that hold a benchmark item, one row per pair.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. Returns both ids, ``coverage`` (the share of the item's words in tiles of at least
    ``min_match`` words) and ``tiles``. An item shorter than ``min_match`` words must occur whole as
    a text of its own. Null and empty texts hold nothing. Items go to the tasks in blocks of
    ``block_chars`` characters; every block is compared with all documents.
    """
    tile = T.StructType([T.StructField(n, T.IntegerType()) for n in ("item_word", "text_word", "words")])
    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], benchmark.schema["item_id"]])
    schema = schema.add("coverage", T.DoubleType()).add("tiles", T.ArrayType(tile))
    context = docs.sparkSession.sparkContext

    def search(rows: list[tuple[object, str]]) -> DataFrame:
        shared = context.broadcast(index_items(rows, min_match))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("item_word", "text_word", "words")]))
            for batch in batches:
                for part in split_blocks(batch):
                    found = list(covered_items(part.column("text"), items, min_match, min_coverage))
                    if not found:
                        continue
                    named = [[dict(zip(("item_word", "text_word", "words"), t)) for t in tiles] for _, _, tiles in found]
                    share = [sum(t[2] for t in tiles) / len(items.words[k]) for _, k, tiles in found]
                    owners = part.column("doc_id").take(pa.array([t for t, _, _ in found]))
                    ids = pa.array([items.ids[k] for _, k, _ in found])
                    yield pa.RecordBatch.from_arrays([owners, ids, pa.array(share), pa.array(named, kind)], schema.names)

        return docs.mapInArrow(run, schema)

    found = [search(rows) for rows in item_blocks(benchmark, block_chars)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.6,
    block_chars: int = 8_000_000,
) -> DataFrame:
    """The rows of ``docs``, with their own columns, that hold no benchmark item (see ``find_leaks``)."""

    def clean(docs: DataFrame, rows: list[tuple[object, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index_items(rows, min_match))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in split_blocks(batch):
                    keep = np.ones(part.num_rows, bool)
                    keep[[t for t, _, _ in covered_items(part.column("text"), shared.value, min_match, min_coverage)]] = False
                    yield part.filter(pa.array(keep))

        return docs.mapInArrow(run, docs.schema)

    return reduce(clean, item_blocks(benchmark, block_chars), docs)


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is covered."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return leaks.select("doc_id", "item_id", "coverage", F.size("tiles").alias("n_tiles"))
