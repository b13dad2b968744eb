"""A hidden Markov language model of words, and the exact likelihood of every text under it.

Latent states emit word classes, and a class emits its words in proportion to their smoothed counts in
the training texts, so the states stay few while the vocabulary grows with the corpus. Frequent words
are classes of their own; others share a class by their ending and length.

Word counts are too many for any one machine. Documents are dealt into chunks; a chunk sends its
distinct words in packed arrays to the bucket that owns their hash range, and gets back how often each
occurs in all training texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyway.llm.blocks import find_words, mix, split_blocks
from keyway.llm.samples import held_out
from keyway.session import fresh_dir

ENDINGS = 1024
END_HASH = np.uint64(0xE4D0F7EC7A11AB1E)
_SLICES = 16
# Words between two divisions that keep products of probabilities in the range of a double.
_RESCALE = 8


@dataclass
class Tokens:
    """Hashes and classes of the words of some texts, each text followed by an end."""

    hash: np.ndarray
    kind: np.ndarray
    first: np.ndarray


@dataclass
class Model:
    """Hashes of the frequent words, and the probabilities of first states, steps and classes."""

    frequent: np.ndarray
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def read(self, texts: pa.Array) -> Tokens:
        """Classes: frequent words, then endings, then the end of a text."""
        w = find_words(texts)
        last, before = w.data[w.end - 1].astype(np.uint64), w.data[np.maximum(w.end - 2, w.start)].astype(np.uint64)
        length = np.minimum((w.end - w.start) // 3, 4).astype(np.uint64)
        kind = len(self.frequent) + (mix(last | before << np.uint64(8) | length << np.uint64(16)) % np.uint64(ENDINGS)).astype(np.int64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, w.hash), len(self.frequent) - 1)
            kind = np.where(self.frequent[at] == w.hash, at, kind)
        first = w.first + np.arange(len(w.first))
        return Tokens(np.insert(w.hash, w.first[1:], END_HASH), np.insert(kind, w.first[1:], len(self.frequent) + ENDINGS), first)


def _in_step(length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many of them are still running at each step."""
    order = np.argsort(-length, kind="stable")
    return order, len(length) - np.searchsorted(np.sort(length), np.arange(length.max(initial=0)), "right")


def log_likelihood(model: Model, kind: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural-log probability of each class sequence, by the scaled forward recursion over all of it."""
    order, running = _in_step(np.diff(first))
    total, begin, emit = np.zeros(len(order)), first[:-1][order], model.emit.T.copy()
    state = np.tile(model.start, (len(order), 1))
    for t, n in enumerate(running):
        state = (state[:n] @ model.step if t else state[:n]) * emit[kind[begin[:n] + t]]
        scale = state.sum(1)
        total[:n] += np.log(scale)
        state /= scale[:, None]
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(model: Model, kind: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of first states, steps and classes over whole texts, in one flat array."""
    return counts_and_likelihood(model, kind, first)[:-1]


def counts_and_likelihood(model: Model, kind: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The expected counts, followed by the natural-log probability of all texts under the model.

    There must be a text, and none without a word or end. All texts advance together, so texts of
    similar length take the least time.
    """
    states, classes = model.emit.shape
    order, running = _in_step(np.diff(first))
    begin, edge = first[:-1][order], np.concatenate([[0], np.cumsum(running)]).tolist()
    # The first word of every text, then the second of those that have one, and so on.
    seen = kind[np.concatenate([begin[:n] + t for t, n in enumerate(running)])]
    emit = model.emit.T.copy()[seen]
    forward, likelihood = np.empty_like(emit), 0.0
    for t, (a, b) in enumerate(itertools.pairwise(edge)):
        now = forward[a:b]
        if t:
            np.matmul(forward[edge[t - 1] : edge[t - 1] + b - a], model.step, out=now)
        else:
            now[:] = model.start
        now *= emit[a:b]
        if t % _RESCALE == 0:
            scale = now.sum(1, keepdims=True)
            now /= scale
            emit[a:b] /= scale
            likelihood += np.log(scale).sum()
    last = np.array(edge)[np.diff(first)[order] - 1] + np.arange(len(order))
    ends = 1 / forward[last].sum(1, keepdims=True)
    likelihood -= np.log(ends).sum()
    step, turn, back = np.zeros((states, states)), model.step.T.copy(), np.empty((0, states))
    for t in range(len(running) - 1, -1, -1):
        a, b = edge[t], edge[t + 1]
        after = np.concatenate([back @ turn, np.repeat(ends[len(back) : b - a], states, 1)])
        back = emit[a:b] * after
        if t:
            step += forward[edge[t - 1] : edge[t - 1] + b - a].T @ back
        forward[a:b] *= after
    emitted = np.stack([np.bincount(seen, weight, classes) for weight in forward.T])
    return np.concatenate([forward[: edge[1]].sum(0), (step * model.step).ravel(), emitted.ravel(), [likelihood]])


def updated(model: Model, counts: np.ndarray, prior: float = 0.01) -> Model:
    """The model that makes the expected counts likeliest; ``prior`` keeps every class possible."""
    k, m = model.emit.shape
    start, step, emit = counts[:k] + 1, counts[k : k + k * k].reshape(k, k) + 1, counts[k + k * k :].reshape(k, m) + prior
    return Model(model.frequent, start / start.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def frequent_words(docs: DataFrame, max_frequent: int = 2000) -> np.ndarray:
    """Hashes, in ascending order, of the words that are more than one in ``max_frequent`` of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for part in split_blocks(batch):
                for found, own in zip((words, counts), np.unique(find_words(part.column("text")).hash, return_counts=True)):
                    found.append(own)
        word, at = np.unique(np.concatenate(words), return_inverse=True)
        times = np.bincount(at, np.concatenate(counts), len(word)).astype(np.int64)
        # The row without a word has the number of all words.
        columns = [pa.array([*word.view(np.int64).tolist(), None], pa.int64()), pa.array(np.append(times, times.sum()))]
        yield pa.RecordBatch.from_arrays(columns, ["word", "times"])

    counted = docs.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    top = counted.orderBy(F.desc("times")).limit(max_frequent + 1).collect()
    total = sum(r["times"] for r in top if r["word"] is None)
    frequent = [r["word"] for r in top if r["word"] is not None and r["times"] * max_frequent > total]
    return np.sort(np.array(frequent, np.int64).view(np.uint64))


def first_model(frequent: np.ndarray, states: int, seed: int = 5) -> Model:
    """The model that training starts from: lasting states with random classes."""
    classes = len(frequent) + ENDINGS + 1
    rng = np.random.default_rng(seed)
    step = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    emit = rng.dirichlet(np.ones(classes), states) + 1 / classes
    return Model(frequent, np.full(states, 1 / states), step / step.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def write_classes(docs: DataFrame, model: Model, size: int = 1 << 21) -> DataFrame:
    """The word classes of all texts, written once for all rounds.

    A row has about ``size`` words: ``kinds`` of texts end to end, and their ``lengths``. Texts of
    similar length share a row, so that many run side by side up to their ends.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def pack(held: list[Tokens]) -> Iterator[pa.RecordBatch]:
        kind, length = np.concatenate([t.kind for t in held]), np.concatenate([np.diff(t.first) for t in held])
        order = np.argsort(length, kind="stable")
        begin, length = (np.cumsum(length) - length)[order], length[order]
        ends = np.cumsum(length)
        for texts in np.split(np.arange(len(order)), np.flatnonzero(np.diff(ends // size)) + 1):
            own = length[texts]
            at = np.arange(own.sum()) + np.repeat(begin[texts] - np.cumsum(own) + own, own)
            row = [pa.array([x.tobytes()]) for x in (kind[at].astype(np.uint16), own.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(row, ["kinds", "lengths"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Tokens] = []
        for batch in batches:
            for part in split_blocks(batch):
                held.append(shared.value.read(part.column("text")))
                if sum(len(t.kind) for t in held) > 4 * size:
                    yield from pack(held)
                    held = []
        if held:
            yield from pack(held)

    path = fresh_dir(docs.sparkSession, "word-classes")
    docs.select("text").mapInArrow(read, "kinds binary, lengths binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def train(docs: DataFrame, states: int = 8, rounds: int = 27, min_gain: float = 0.002) -> Model:
    """Baum-Welch rounds over every text of ``docs``; each task adds up its counts before sending them.

    Training ends when a round has raised the log likelihood of the texts by less than ``min_gain`` of it, or
    after ``rounds``.
    """
    model, before = first_model(frequent_words(docs), states), -np.inf
    classes = write_classes(docs, model)
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            counts = 0.0
            for batch in batches:
                for kinds, lengths in zip(batch.column("kinds"), batch.column("lengths")):
                    first = np.concatenate([[0], np.cumsum(np.frombuffer(lengths.as_buffer(), np.int64))])
                    counts = counts + counts_and_likelihood(shared.value, np.frombuffer(kinds.as_buffer(), np.uint16), first)
            if isinstance(counts, np.ndarray):
                packed = [x.tobytes() for x in np.array_split(counts, _SLICES)]
                yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(packed)], ["slice", "counts"])

        def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(np.frombuffer(x.as_py()) for batch in batches for x in batch.column("counts"))
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["slice", "counts"])

        schema = "slice int, counts binary"
        rows = classes.mapInArrow(expect, schema).groupBy("slice").applyInArrow(add, schema).collect()
        if not rows:
            break
        counts = np.concatenate([np.frombuffer(r["counts"]) for r in sorted(rows)])
        model = updated(model, counts[:-1])
        if counts[-1] - before < -min_gain * counts[-1]:
            break
        before = counts[-1]
    return model


def _read_chunk(model: Model, table: pa.Table) -> Tokens:
    """All tokens of a chunk's texts, whose blocks are read one by one."""
    blocks = [model.read(part.column("text")) for batch in table.to_batches() for part in split_blocks(batch)]
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b.first) for b in blocks]))])
    return Tokens(np.concatenate([b.hash for b in blocks]), np.concatenate([b.kind for b in blocks]), first)


def score_texts(docs: DataFrame, held_out: Column, chunk_docs: int = 4000) -> DataFrame:
    """Scores every row of ``docs`` (``doc_id``, ``text``) by a model of those where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; scores are log10
    probabilities, ``base_score`` under add-one word counts and ``score`` under the hidden Markov model.
    A word that the training texts lack has the probability of one unseen word of its class. Null and
    empty texts are a lone end. Other columns are ignored; repeated rows are scored alike.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    model = train(rows.where("not held_out"))
    chunks = max(1, -(-docs.count() // chunk_docs))
    bits = max(4, (chunks // 8).bit_length())
    shared = spark.sparkContext.broadcast(model)
    classes = model.emit.shape[1]
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)))

    def send(table: pa.Table) -> pa.Table:
        tokens = _read_chunk(shared.value, table)
        words, place, at = np.unique(tokens.hash, return_index=True, return_inverse=True)
        training = np.repeat(~table.column("held_out").to_numpy(), np.diff(tokens.first))
        counts = np.bincount(at, training, len(words)).astype(np.uint32)
        edges = np.searchsorted(words >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
        out = {"chunk": [table.column("chunk")[0].as_py()] * (1 << bits), "bucket": list(range(1 << bits))}
        for name, values in (("words", words), ("kinds", tokens.kind[place].astype(np.uint16)), ("counts", counts)):
            out[name] = [values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        return pa.table(out)

    def add(table: pa.Table) -> pa.Table:
        words, kinds, counts = (
            [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
            for name, kind in (("words", np.uint64), ("kinds", np.uint16), ("counts", np.uint32))
        )
        ends = np.cumsum([len(w) for w in words])[:-1]
        _, place, at = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        total = np.bincount(at, np.concatenate(counts), len(place)).astype(np.int64)
        kind = np.concatenate(kinds)[place]
        sums = np.stack([np.bincount(kind, total, classes), np.bincount(kind, total > 0, classes)])
        back = [x.tobytes() for x in np.split(total[at], ends)]
        bucket = table.column("bucket")[0].as_py()
        # The last row, of no chunk, has the tokens and the distinct words of every class.
        return pa.table(
            {"chunk": pa.array([*table.column("chunk").to_pylist(), None], pa.int64()), "bucket": [bucket] * (len(back) + 1), "counts": [*back, sums.tobytes()]}
        )

    sent = rows.groupBy("chunk").applyInArrow(send, "chunk long, bucket long, words binary, kinds binary, counts binary")
    path = fresh_dir(spark, "word-counts")
    sent.groupBy("bucket").applyInArrow(add, "chunk long, bucket long, counts binary").write.parquet(path)
    counted = spark.read.parquet(path)
    sums = np.zeros((2, classes))
    for row in counted.where("chunk is null").select("counts").toLocalIterator():
        sums += np.frombuffer(row["counts"]).reshape(2, classes)
    n, v = int(sums[0].sum()), int(sums[1].sum())
    schema = T.StructType([rows.schema["doc_id"], T.StructField("held_out", T.BooleanType())])
    for name in ("n_tokens", "n_known", "train_tokens"):
        schema = schema.add(name, T.LongType())
    schema = schema.add("base_score", T.DoubleType()).add("score", T.DoubleType())

    def score(table: pa.Table, counted: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({f.name: [] for f in schema}, schema=None)
        tokens = _read_chunk(shared.value, table)
        packed = sorted(zip(counted.column("bucket").to_pylist(), counted.column("counts").to_pylist()))
        known = np.concatenate([np.frombuffer(x, np.int64) for _, x in packed])
        count = known[np.unique(tokens.hash, return_inverse=True)[1]]
        begin = tokens.first[:-1]
        base = np.add.reduceat(np.log10((count + 1) / (n + v + 1)), begin)
        within = np.add.reduceat(np.log10((count + 1) / (sums.sum(0)[tokens.kind] + 1)), begin)
        latent = log_likelihood(shared.value, tokens.kind, tokens.first) / np.log(10)
        n_tokens = np.diff(tokens.first)
        known = np.add.reduceat((count > 0).astype(np.int64), begin)
        columns = [table.column("doc_id"), table.column("held_out"), n_tokens, known, np.full(len(begin), n), base, within + latent]
        return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], names=schema.names)

    return rows.groupBy("chunk").cogroup(counted.where("chunk is not null").groupBy("chunk")).applyInArrow(score, schema)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log probability of every document, learned from all but a held-out seventh."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, held_out(F.col("doc_id"), 7, 2))
