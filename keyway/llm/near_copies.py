"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. A first scan notes each text's number of shingles and a fingerprint of its shingle set, and counts
   shingles in a table of fixed size.
2. Two sets of the wanted similarity share several of their rarest shingles (of about a fifth of them at
   0.8). These are shuffled, and sets that share enough of them fall into one family. Texts in no family
   have no near copy and are done.
3. A family is cut into tiles of sets of similar size. In a tile, bit counts of hashed bitmaps bound
   the overlap of two sets from above, and only pairs within reach are intersected.

Equal sets are one node throughout, so a text copied a million times is compared once. The links found
are merged into components. Fingerprints have 64 bits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.llm.blocks import find_words, mix, shingle_hashes, split_blocks
from keyway.llm.components import connected, local_roots
from keyway.llm.id_filter import maybe_in
from keyway.session import fresh_dir

_BITS, _SLICES = 22, 16
# A shingle of so many sets or fewer is looked at pair by pair.
_FEW = 8


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    runs, first = shingle_hashes(find_words(texts), size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(runs[a:b])


def fingerprint(hashes: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a set given as sorted hashes."""
    return int(np.array([np.bitwise_xor.reduce(mix(hashes)), hashes.sum()]).view(np.int64) @ np.array([1, 3]))


def scan_sets(docs: DataFrame, size: int) -> DataFrame:
    """One row per document (``doc_id, n_shingles, print``) and, per task, rows with its shingle
    counts (``slice, counts``). ``print`` is null for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BITS, np.uint32)
        names = ["doc_id", "n_shingles", "print", "slice", "counts"]
        for batch in batches:
            for part in split_blocks(batch):
                sets = list(shingle_sets(part.column("text"), size))
                n = [len(s) for s in sets]
                places = (np.concatenate(sets) >> np.uint64(64 - _BITS)).astype(np.int64)
                counts += np.bincount(places, minlength=len(counts)).astype(np.uint32)
                prints = [fingerprint(s) if len(s) else None for s in sets]
                none = [pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())]
                ids = part.column("doc_id")
                yield pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), pa.array(prints, pa.int64()), *none], names)
        packed = [zlib.compress(x.tobytes(), 1) for x in np.split(counts, _SLICES)]
        none = [pa.nulls(_SLICES, pa.int64())] * 3
        slices = pa.array(range(_SLICES), pa.int32())
        yield pa.RecordBatch.from_arrays([*none, slices, pa.array(packed, pa.binary())], names)

    schema = "doc_id long, n_shingles long, print long, slice int, counts binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def rarity_table(scanned: DataFrame) -> np.ndarray:
    """How common the shingles of each table place are, in 256 logarithmic steps."""

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << _BITS) // _SLICES, np.int64)
        for batch in batches:
            for packed in batch.column("counts"):
                total += np.frombuffer(zlib.decompress(packed.as_py()), np.uint32)
        steps = np.minimum(np.log2(total + 1) * 6, 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([steps.tobytes()])], ["slice", "steps"])

    parts = scanned.where("slice is not null").select("slice", "counts").groupBy("slice")
    rows = sorted(map(tuple, parts.applyInArrow(add, "slice int, steps binary").collect()))
    return np.frombuffer(b"".join(steps for _, steps in rows), np.uint8)


def chains(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Puts entries with one key in order of size and cuts them where sizes are too far apart.

    An entry stands for texts of ``low`` to ``high`` shingles. No text before a cut can be a near copy
    of one after it. Returns the order, where each chain begins in it, the largest size up to each
    entry of its chain, and the entries that continue a chain.
    """
    order = np.lexsort((low, keys))
    keys, low, high = keys[order], low[order], high[order]
    group = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    most = np.maximum.accumulate((group << 32) + high) - (group << 32) if len(keys) else high
    near = (group[1:] == group[:-1]) & (100 * most[:-1] >= percent * low[1:])
    return order, np.flatnonzero(np.concatenate([[True], ~near])[: len(keys)]), most, np.flatnonzero(near) + 1


def shared_needed(n: np.ndarray) -> np.ndarray:
    """How many of their rarest shingles two near copies share at least, by the size of the smaller one."""
    return 1 + n // 40


def entry_pairs(sizes: np.ndarray, begin: np.ndarray, count: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of every two entries of a chain (``count`` entries from ``begin`` on) that are similar in size."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, int(count.max(initial=1))):
        left = count > step
        begin, count = begin[left], count[left]
        at = np.arange((count - step).sum()) + np.repeat(begin - np.cumsum(count - step) + count - step, count - step)
        at = at[100 * sizes[at] >= percent * sizes[at + step]]
        a.append(at)
        b.append(at + step)
    return np.concatenate(a), np.concatenate(b)


def family_links(docs: DataFrame, size: int, percent: int, rarity: np.ndarray) -> DataFrame:
    """Links ``a``-``b`` between fingerprints whose sets share enough of their rarest shingles.

    Unrelated texts of a large corpus share a rare shingle or two by chance, so one alone links no pair:
    the shingles that a pair shares are counted. Only a shingle of more than ``_FEW`` sets links all of
    them at once, as their pairs would be too many.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, keys, needs, prints, sizes = shared.value, [], [], [], []
        for batch in batches:
            for part in split_blocks(batch):
                for hashes in shingle_sets(part.column("text"), size):
                    if not len(hashes):
                        continue
                    # Rare places first, ties in hash order: one order for all texts.
                    order = steps[(hashes >> np.uint64(64 - _BITS)).astype(np.int64)].astype(np.uint64)
                    order = (order << np.uint64(56)) | (mix(hashes) >> np.uint64(8))
                    need = len(hashes) - (percent * len(hashes) + 99) // 100 + int(shared_needed(len(hashes)))
                    need = min(need, len(hashes))
                    keys.append(np.partition(order, need - 1)[:need])
                    needs.append(need)
                    prints.append(fingerprint(hashes))
                    sizes.append(len(hashes))
        if prints:
            sizes = np.repeat(np.array(sizes, np.int64), needs)
            yield from merged(np.concatenate(keys).view(np.int64), np.repeat(np.array(prints, np.int64), needs), sizes)

    def distinct(keys: np.ndarray, prints: np.ndarray, *more: np.ndarray) -> list[np.ndarray]:
        """Entries without those that repeat a key and print."""
        order = np.lexsort((prints, keys))
        k, p = keys[order], prints[order]
        order = order[np.concatenate([[True], (k[1:] != k[:-1]) | (p[1:] != p[:-1])])[: len(k)]]
        return [x[order] for x in (keys, prints, *more)]

    def merged(keys: np.ndarray, prints: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One row per shingle and set. Of a shingle with many sets one row per chain of sizes is left,
        with a link from every print to its local root."""
        keys, prints, sizes = distinct(keys, prints, sizes)
        order, begin, most, linked = chains(keys, sizes, sizes, percent)
        keys, prints, sizes = keys[order], prints[order], sizes[order]
        count = np.diff(np.append(begin, len(keys)))
        many = np.repeat(count > _FEW, count)
        nodes, at = np.unique(prints[many], return_inverse=True)
        place = np.cumsum(many) - 1
        linked = linked[many[linked]]
        root = local_roots(len(nodes), at[place[linked]], at[place[linked - 1]])
        inner = np.flatnonzero(root != np.arange(len(nodes)))
        few, begin, last = np.flatnonzero(~many), begin[count > _FEW], (begin + count - 1)[count > _FEW]
        # A span of sizes is negative where it stands for many sets.
        span = np.concatenate([sizes[few] << 32 | sizes[few], -(sizes[begin] << 32 | most[last])])
        link = np.arange(len(span) + len(inner)) >= len(span)
        key = np.concatenate([keys[few], keys[begin], nodes[inner]])
        a = np.concatenate([prints[few], nodes[root[at[place[begin]]]], nodes[inner]])
        b = pa.array(np.concatenate([np.zeros(len(span), np.int64), nodes[root[inner]]]), mask=~link)
        sizes = pa.array(np.concatenate([span, np.zeros(len(inner), np.int64)]), mask=link)
        for k in range(0, len(key), 1 << 16):
            part = slice(k, k + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(key[part]), pa.array(a[part]), b[part], sizes[part]], ["key", "a", "b", "sizes"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(a: np.ndarray, b: np.ndarray, needed: np.ndarray) -> Iterator[pa.RecordBatch]:
            columns = [np.minimum(a, b), np.maximum(a, b), needed.astype(np.int64)]
            for k in range(0, len(a), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(x[k : k + (1 << 16)]) for x in columns], ["a", "b", "needed"])

        keys, prints, sizes = ([np.zeros(0, np.int64)] for _ in range(3))
        for batch in batches:
            link = batch.column("b").is_valid()
            a, b = (batch.filter(link).column(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in "ab")
            yield from links(a, b, np.zeros(len(a)))
            rest = batch.filter(pc.invert(link))
            for values, name in ((keys, "key"), (prints, "a"), (sizes, "sizes")):
                values.append(rest.column(name).to_numpy(zero_copy_only=False).astype(np.int64))
        keys, prints, sizes = (np.concatenate(x) for x in (keys, prints, sizes))
        # The same set comes from several tasks; a row for many sets goes on standing for them.
        single = sizes > 0
        once = distinct(keys[single], prints[single], sizes[single])
        keys, prints, sizes = (np.concatenate([x, y[~single]]) for x, y in zip(once, (keys, prints, sizes)))
        low, high = abs(sizes) >> 32, abs(sizes) & 0xFFFFFFFF
        order, begin, _, linked = chains(keys, low, high, percent)
        prints, low, heavy = prints[order], low[order], sizes[order] < 0
        count = np.diff(np.append(begin, len(prints)))
        many = count > _FEW
        if len(begin):
            many |= np.logical_or.reduceat(heavy, begin)
        a, b = entry_pairs(low, begin[~many], count[~many], percent)
        yield from links(prints[a], prints[b], shared_needed(low[a]))
        linked = linked[np.repeat(many, count)[linked]]
        nodes, at = np.unique(np.concatenate([prints[linked], prints[linked - 1]]), return_inverse=True)
        root = local_roots(len(nodes), *np.split(at, 2))
        inner = np.flatnonzero(root != np.arange(len(nodes)))
        yield from links(nodes[inner], nodes[root[inner]], np.zeros(len(inner)))

    rows = docs.select("text").mapInArrow(rarest, "key long, a long, b long, sizes long")
    found = rows.repartition("key").mapInArrow(join, "a long, b long, needed long")
    found = found.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("needed").alias("needed"))
    return found.where("n >= needed").select("a", "b")


def tile_links(prints: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets of a tile which are near copies, directly or through others."""
    prints, keep = np.unique(prints, return_index=True)
    sets = [sets[i] for i in keep]
    n = np.array([len(s) for s in sets])
    width = max(64, 1 << int(2 * n.max() - 1).bit_length())
    bitmap = np.zeros((len(sets), width // 64), np.uint64)
    for row, hashes in zip(bitmap, sets):
        bits = np.zeros(width, bool)
        bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = True
        row[:] = np.packbits(bits).view(np.uint64)
    filled = np.bitwise_count(bitmap).sum(1).astype(np.int64)
    flat, first = np.concatenate(sets), np.concatenate([[0], np.cumsum(n)])
    group = np.arange(len(sets))
    a, b = [], []
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        common = np.bitwise_count(bitmap[others] & bitmap[i]).sum(1).astype(np.int64)
        # A bit that only one set has stands for at least one shingle that the other lacks.
        most = np.minimum(n[i] - filled[i] + common, n[others] - filled[others] + common)
        others = others[100 * most >= percent * (n[i] + n[others] - most)]
        if not len(others):
            continue
        at = np.arange(n[others].sum()) + np.repeat(first[others] - np.cumsum(n[others]) + n[others], n[others])
        place = np.minimum(np.searchsorted(sets[i], flat[at]), n[i] - 1)
        hit = np.concatenate([[0], np.cumsum(sets[i][place] == flat[at])])
        ends = np.cumsum(n[others])
        both = hit[ends] - hit[ends - n[others]]
        linked = others[100 * both >= percent * (n[i] + n[others] - both)]
        for j in linked.tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                a.append(i)
                b.append(j)
    return prints[np.array(a, np.int64)], prints[np.array(b, np.int64)]


def near_copy_links(docs: DataFrame, wanted: DataFrame, size: int, percent: int, tile_shingles: int) -> DataFrame:
    """Links between fingerprints of near copies.

    ``wanted`` names one document per set: ``doc_id, n_shingles, print, family``. A family of up to
    ``tile_shingles`` shingles is one tile. A larger one is cut by size, so that only texts similar in
    size meet, and a large band of sizes further into blocks, of which every two meet in one tile.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, sets = [], []
        for batch in batches:
            for part in split_blocks(batch):
                for wanted, hashes in zip(part.column("print").to_pylist(), shingle_sets(part.column("text"), size)):
                    # Of two rows with one id, only the text that was asked for counts.
                    if len(hashes) and fingerprint(hashes) == wanted:
                        prints.append(wanted)
                        sets.append(hashes)
        if sets:
            a, b = tile_links(np.array(prints, np.int64), sets, percent)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    large = wanted.groupBy("family").agg((F.sum("n_shingles") > tile_shingles).alias("large"))
    # Near copies differ in size by less than one band, so each goes to its own band and to the next.
    band = F.floor(F.log("n_shingles") / F.log(F.lit(100 / percent)) + 1e-9)
    found = wanted.join(large, "family").withColumn(
        "band", F.explode(F.when(F.col("large"), F.array(band, band + 1)).otherwise(F.array(F.lit(0).cast("long"))))
    )
    volume = found.groupBy("family", "band").agg(F.ceil(F.sum("n_shingles") / tile_shingles).alias("blocks"))
    found = found.join(volume, ["family", "band"])
    own = F.pmod("print", "blocks")
    found = found.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = [F.col("family"), F.col("band"), F.least(own, "other").alias("x"), F.greatest(own, "other").alias("y")]
    docs = docs.where(maybe_in(wanted, "doc_id"))  # most texts have no near copy and stay where they are
    found = docs.join(found.select("doc_id", *tile, "print"), "doc_id").drop("doc_id")
    return found.groupBy("family", "band", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, tile_shingles: int = 4_000_000) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored. A shingle is a run of
    ``size`` words without regard to ASCII case; a shorter text is one shingle. Returns one row per
    row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach,
    its own included. Texts that are null or without words have no shingle and stay alone, and so do
    rows without an id. Rows with equal ids are compared each by its own text.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "shingles")
    scan_sets(docs, size).write.parquet(path)
    scanned = spark.read.parquet(path)
    sets = scanned.where("slice is null").select("doc_id", "n_shingles", "print")
    roots = connected(family_links(docs, size, percent, rarity_table(scanned)))
    families = roots.union(roots.select("root", "root").distinct()).toDF("print", "family")
    # One document stands for all that have the same set.
    wanted = sets.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    path = fresh_dir(spark, "families")
    wanted.join(families, "print").write.parquet(path)
    wanted = spark.read.parquet(path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    links = connected(near_copy_links(texts, wanted, size, percent, tile_shingles))
    grouped = sets.join(links.toDF("print", "root"), "print", "left")
    grouped = grouped.select("doc_id", "n_shingles", F.coalesce("root", "print").alias("root"))
    lowest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return grouped.join(lowest, "root", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id")).alias("component_id"),
    )


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
