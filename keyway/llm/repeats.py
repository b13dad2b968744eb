"""Cut passages that occur more than once in the corpus, to the byte or to the word.

A byte goes when it lies in a string of ``length`` bytes that also starts anywhere else; a word likewise,
with runs of words. A text is a sequence of such units here. Sorting all suffixes of a corpus takes many
times its size, so only a sample of positions is shuffled:

1. Sample: of the grams that begin in a string of ``length`` units, the one with the smallest hash is
   its anchor. Equal strings have their anchor at the same offset, which is what a difference cover is
   used for, with far fewer positions.
2. Names: positions with one anchor are taken in steps (of 64 bytes or 8 words). The string that covers a
   whole step is named by a 64-bit fingerprint; equal names settle all positions of the step at once.
3. Rest: where only the part common to all strings of a step is repeated, at the ends of a repeated
   passage, narrower steps and then single positions are named in the same way.

Bit tables say which names are worth looking at. They grow with the number of names up to a bound; a wrong
yes costs a row, never a result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyway.llm.blocks import find_words, mix, powers, split_blocks, utf8
from keyway.session import fresh_dir

# Widths of the steps by unit.
STEPS = {"byte": (64, 8, 1), "word": (8, 1)}
# Bytes of text looked at in one go: a position takes over a hundred bytes in the arrays of a block.
_BLOCK = 1 << 18
# A bit table has 2 to this power places: the least, and what a task can hold.
_SIEVE_BITS, _SLICES = (20, 30), 16
_BYTE = np.random.Generator(np.random.PCG64(77)).integers(1, 1 << 63, 256, dtype=np.uint64)


class Anchors:
    """Fingerprints of a block of texts, and the runs of positions that have one anchor."""

    def __init__(self, texts: pa.Array, length: int, unit: str = "byte"):
        if unit == "word":
            words = find_words(texts)
            values, self.offsets = words.hash, words.first
        else:
            data, self.offsets = utf8(texts)
            values = _BYTE[data]
        n, gram = len(values), max(1, length * 8 // 25)
        up, self.back = powers(n + 1)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:n])])
        room = np.diff(self.offsets) - length + 1
        full = np.flatnonzero(room > 0)
        start = np.arange(room[full].sum()) + np.repeat(self.offsets[full] - np.cumsum(room[full]) + room[full], room[full])
        if not len(start):
            self.at = self.first = self.last = self.text = start
            return
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        bits = np.uint64(n.bit_length())
        keys = (self.total[gram:] - self.total[:-gram]) * self.back[: n - gram + 1]
        keys = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
        wide = length - gram + 1
        padded = np.full(-(-len(keys) // wide) * wide + wide, np.uint64(2**64 - 1))
        padded[: len(keys)] = keys
        rows = padded.reshape(-1, wide)
        ahead = np.minimum.accumulate(rows, 1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        anchor = (np.minimum(behind[start], ahead[start + wide - 1]) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        owner = np.repeat(full, room[full])
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])
        runs = np.flatnonzero(new)
        self.at, self.first, self.text = anchor[runs], start[runs], owner[runs]
        self.last = start[np.append(runs[1:], len(start)) - 1]
        self.gram = self.name(self.at, self.at + gram)

    def name(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the byte ranges."""
        return mix((self.total[end] - self.total[start]) * self.back[start] + (end - start).astype(np.uint64))

    def steps(self, runs: np.ndarray, length: int, size: int) -> dict[str, np.ndarray]:
        """The given runs cut at multiples of ``size`` units before their anchor; see ``narrower``."""
        whole = {"at": self.at, "first": self.first, "last": self.last, "text": self.text}
        return self.narrower({k: v[runs] for k, v in whole.items()}, length, size)

    def narrower(self, ranges: dict[str, np.ndarray], length: int, size: int) -> dict[str, np.ndarray]:
        """Ranges of positions cut into steps of ``size``.

        ``whole`` names the string that covers all strings of a step (0 if it leaves the text), ``part``
        the string they have in common. Both depend on the step's distance from the anchor, so one place
        never meets itself.
        """
        low, high = (ranges["at"] - ranges["last"]) // size, (ranges["at"] - ranges["first"]) // size
        count = high - low + 1
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
        at, first, last, text = (np.repeat(ranges[k], count) for k in ("at", "first", "last", "text"))
        near, far = at - size * step, at - size * step - size + 1
        inside = (far >= self.offsets[text]) & (near + length <= self.offsets[text + 1])
        salt = mix(step.astype(np.uint64) + np.uint64(size << 32))
        whole = self.name(np.where(inside, far, 0), np.where(inside, near + length, 0)) ^ salt
        part = self.name(near, far + length) ^ salt
        first, last = np.maximum(first, far), np.minimum(last, near)
        return {"whole": np.where(inside, whole, np.uint64(0)), "part": part, "at": at, "first": first, "last": last, "text": text}


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return split_blocks(batch, size=_BLOCK)


def _scan(docs: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Rows made from all texts; ``owner`` is a text's hash."""
    return docs.select("text", F.xxhash64("text").alias("owner")).mapInArrow(run, schema)


@dataclass(frozen=True)
class Sieve:
    """A bit table of names: ``holds`` is never wrong about a name it was built with."""

    power: int
    bits: np.ndarray

    def holds(self, names: np.ndarray) -> np.ndarray:
        at = names >> np.uint64(64 - self.power)
        return self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1 > 0


def sieve(names: DataFrame, power: int | None = None) -> Sieve:
    """A bit table of the single BIGINT column of ``names``.

    By default it has 32 to 64 places a name, between 2^20 and 2^30 of them, so its size is bounded.
    """
    if power is None:
        path = fresh_dir(names.sparkSession, "names")
        names.write.parquet(path)
        names = names.sparkSession.read.parquet(path)
        power = min(max(names.count().bit_length() + 5, _SIEVE_BITS[0]), _SIEVE_BITS[1])
    size = (1 << power) // 8 // _SLICES

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.unique(np.concatenate([np.zeros(0, np.uint64), *(b.column(0).to_numpy().view(np.uint64) for b in batches)]) >> np.uint64(64 - power))
        edges = np.searchsorted(found, np.arange(_SLICES + 1, dtype=np.uint64) << np.uint64(power) >> np.uint64(4))
        packed = []
        for k, (a, b) in enumerate(pairwise(edges)):
            at, bits = found[a:b] - np.uint64(k * size * 8), np.zeros(size, np.uint8)
            np.bitwise_or.at(bits, (at >> np.uint64(3)).astype(np.int64), np.uint8(128) >> (at & np.uint64(7)).astype(np.uint8))
            packed.append(zlib.compress(bits.tobytes(), 1))
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(packed)], ["slice", "bits"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, np.uint8)
        for batch in batches:
            for packed in batch.column("bits"):
                bits |= np.frombuffer(zlib.decompress(packed.as_py()), np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([bits.tobytes()])], ["slice", "bits"])

    schema = "slice int, bits binary"
    rows = names.mapInArrow(mark, schema).groupBy("slice").applyInArrow(merge, schema).collect()
    return Sieve(power, np.frombuffer(b"".join(r["bits"] for r in sorted(rows)) or bytes(size * _SLICES), np.uint8))


def _rows(columns: dict[str, np.ndarray], masks: dict[str, np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
    """The columns as BIGINT in batches of bounded size; a mask marks nulls."""
    masks = masks or {}
    arrays = [pa.array(v.astype(np.int64), mask=masks.get(k)) for k, v in columns.items()]
    for at in range(0, len(arrays[0]), 1 << 16):
        yield pa.RecordBatch.from_arrays([a.slice(at, 1 << 16) for a in arrays], list(columns))


def _settle(docs: DataFrame, read: Callable[[pa.Array], Anchors], size: int, wanted: Callable[[Anchors], dict[str, np.ndarray]]) -> DataFrame:
    """Names the wanted steps and finds the repeated ones.

    Returns two kinds of rows: ``owner, first, last`` of settled steps, and ``part, times`` for the
    common part of every step, with ``open`` = 1 where the step is not settled. Names met twice in a
    task are settled there, and only one of them goes on to meet those of other tasks, so a passage
    that a third of all texts share sends one row per task.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[np.ndarray]] = {k: [] for k in ("whole", "part", "owner", "first", "last")}
        for batch in batches:
            for part in _blocks(batch):
                anchors = read(part.column("text"))
                if not len(anchors.at):
                    continue
                steps = wanted(anchors)
                begin = anchors.offsets[steps["text"]]
                steps |= {"owner": part.column("owner").to_numpy()[steps["text"]]}
                steps |= {"first": steps["first"] - begin, "last": steps["last"] - begin}
                for k, values in found.items():
                    values.append(steps[k])
        if not found["whole"]:
            return
        rows = {k: np.concatenate(v) for k, v in found.items()}
        # A step whose covering string would leave its text has no name; it gets one of its own.
        rows["whole"] = np.where(rows["whole"] == 0, mix(rows["owner"].view(np.uint64) ^ mix(rows["first"].astype(np.uint64))), rows["whole"])
        _, place, at, times = np.unique(rows["whole"], return_index=True, return_inverse=True, return_counts=True)
        twice = times[at] > 1
        # Copies of a text have the same places, which need to be told once.
        places = mix(rows["owner"].view(np.uint64) ^ mix(rows["first"].astype(np.uint64)))
        told = np.flatnonzero(twice)[np.unique(places[twice], return_index=True)[1]]
        yield from _rows({k: v[told] for k, v in rows.items()} | {"times": np.zeros(len(told))})
        yield from _rows({k: v[place] for k, v in rows.items()} | {"times": times})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in batches:
            done = pc.equal(batch.column("times"), 0)
            yield from out(batch.filter(done), np.ones(pc.sum(done).as_py() or 0, bool), False)
            rest.append(batch.filter(pc.invert(done)))
        if rest:
            table = pa.Table.from_batches(rest).combine_chunks()
            _, at = np.unique(table.column("whole").to_numpy(), return_inverse=True)
            total = np.bincount(at, table.column("times").to_numpy())[at] if len(at) else at
            yield from out(table, total > 1, True)

    def out(rows: pa.RecordBatch | pa.Table, settled: np.ndarray, parts: bool) -> Iterator[pa.RecordBatch]:
        get = lambda name: rows.column(name).to_numpy()
        n = int(settled.sum())
        if n:
            chosen = {k: get(k)[settled] for k in ("owner", "first", "last")}
            none = np.zeros(n, np.int64)
            yield from _rows(chosen | {"part": none, "times": none, "open": none}, {"part": none == 0})
        if parts and len(settled) and size > 1:
            none = np.zeros(len(settled), np.int64)
            chosen = {"owner": none, "first": none, "last": none, "part": get("part"), "times": get("times"), "open": ~settled}
            yield from _rows(chosen, {"owner": none == 0})

    columns = "owner long, first long, last long, part long, times long"
    named = _scan(docs, name, "whole long, part long, owner long, first long, last long, times long")
    path = fresh_dir(docs.sparkSession, "steps")
    # Settled rows only pass through; they are dealt by their owner.
    key = F.when(F.col("times") > 0, F.col("whole")).otherwise(F.xxhash64("owner", "first"))
    named.repartition(key).mapInArrow(meet, f"{columns}, open long").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def repeated_starts(docs: DataFrame, length: int, unit: str = "byte", table_power: int | None = None) -> DataFrame:
    """Ranges ``first`` to ``last`` of places in a text (``owner``, its hash) where repeated strings start."""
    context, widths = docs.sparkSession.sparkContext, STEPS[unit]

    def read(texts: pa.Array) -> Anchors:
        return Anchors(texts, length, unit)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint64)]
        for batch in batches:
            for part in _blocks(batch):
                anchors = read(part.column("text"))
                if len(anchors.at):
                    found.append(anchors.gram)
        gram, times = np.unique(np.concatenate(found), return_counts=True)
        yield from _rows({"gram": gram, "times": times})

    counted = _scan(docs, grams, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    tables = [context.broadcast(sieve(counted.where("times > 1").select("gram"), table_power))]
    found = []
    for level, size in enumerate(widths):

        def wanted(anchors: Anchors, level: int = level) -> dict[str, np.ndarray]:
            """Steps of this level inside steps of the levels before that are still open."""
            runs = np.flatnonzero(tables[0].value.holds(anchors.gram))
            steps = anchors.steps(runs, length, widths[0])
            for above in range(1, level + 1):
                look = tables[above].value.holds(steps["part"])
                steps = anchors.narrower({k: v[look] for k, v in steps.items()}, length, widths[above])
            return steps

        rows = _settle(docs, read, size, wanted)
        found.append(rows.where("owner is not null").select("owner", "first", "last"))
        if size > 1:
            parts = rows.where("part is not null").groupBy("part").agg(F.sum("times").alias("times"), F.max("open").alias("open"))
            tables.append(context.broadcast(sieve(parts.where("times > 1 and open = 1").select("part"), table_power)))
    return reduce(DataFrame.unionAll, found)


def cut_repeats(
    docs: DataFrame, length: int = 400, unit: str = "byte", table_power: int | None = None, decode: bool = False
) -> DataFrame:
    """``docs`` with its columns, ``kept`` (the UTF-8 bytes left of ``text``) and ``removed``.

    ``removed`` lists the maximal runs of removed bytes as ``struct(start, end)``. Strings are judged on
    the input, within a text and across texts, and never across the end of a text. Null texts count as
    empty; texts shorter than ``length`` are never touched; repeated rows are copies of each other.
    Columns of ``docs`` that have the new names already are replaced. ``length`` must exceed the widest step.

    With ``unit`` "word", runs of ``length`` words are looked for, equal but for ASCII case and white space, and
    go from their first word to their last. ``table_power`` sets the size of the bit tables; it changes no result.
    With ``decode``, ``kept`` is a string; a character that loses a byte goes whole.
    """
    if length <= STEPS[unit][0]:
        raise ValueError(f"repeated strings must be longer than {STEPS[unit][0]} {unit}s")
    docs = docs.drop("kept", "removed")
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    starts = repeated_starts(texts, length, unit, table_power).groupBy("owner").agg(F.collect_set(F.struct("first", "last")).alias("_starts"))
    joined = docs.withColumn("_owner", F.xxhash64(F.coalesce("text", F.lit(""))))
    joined = joined.join(starts.withColumnRenamed("owner", "_owner"), "_owner", "left").select(*docs.columns, "_starts")
    run_type = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*docs.schema.fields, T.StructField("kept", T.StringType() if decode else T.BinaryType())]).add("removed", T.ArrayType(run_type))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in _blocks(batch):
                data, offsets = utf8(part.column("text"))
                words = find_words(part.column("text")) if unit == "word" else None
                kept, removed = [], []
                for i, starts in enumerate(part.column("_starts")):
                    own = data[offsets[i] : offsets[i + 1]]
                    if not starts.is_valid:
                        kept.append(own.tobytes())
                        removed.append([])
                        continue
                    edge = np.zeros(len(own) + 1, np.int64)
                    begin, end = starts.values.field("first").to_numpy(), starts.values.field("last").to_numpy() + length
                    if words is not None:
                        at = words.first[i]
                        begin, end = words.start[at + begin] - offsets[i], words.end[at + end - 1] - offsets[i]
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, end, -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    change = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).tolist()
                    runs = [{"start": a, "end": b} for a, b in zip(change[::2], change[1::2])]
                    kept.append(own[~gone].tobytes())
                    removed.append(runs)
                left = pa.array([x.decode(errors="ignore") for x in kept], pa.string()) if decode else pa.array(kept, pa.binary())
                columns = [*part.columns[:-1], left, pa.array(removed, kind)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.mapInArrow(cut, schema)


def drop_repeats(docs: DataFrame, length: int = 400, unit: str = "byte") -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``; a character that loses a byte goes whole.

    Every row stays, if need be with an empty text; a null text becomes an empty one.
    """
    names = docs.columns
    docs = docs.withColumnsRenamed({"kept": "_own_kept", "removed": "_own_removed"})
    left = cut_repeats(docs, length, unit, decode=True)
    return left.withColumn("text", F.col("kept")).select(docs.columns).toDF(*names)


def cut_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated passages, and a digest of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut_repeats(docs).select(
        "doc_id",
        (F.octet_length("kept") + size).cast("long").alias("n_bytes"),
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

