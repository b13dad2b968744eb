"""Which tokens of two tokenizers stand for the same text, and how often each pair meets in a corpus.

Both tokenizers cut a text into byte ranges. Where a token of each ends at one byte, a group ends, and the
tokens of a group are linked. Neither tokenizer joins a visible character to a space after it, so chunks
that begin at such spaces are aligned on their own, and each distinct chunk once per worker.

Pair counts need the whole corpus. Tasks write what they found in pieces of bounded size; a piece sends
each of its pairs once and gets back how many documents hold it.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from keyway.llm.blocks import split_blocks
from keyway.session import fresh_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A space after a visible character begins a chunk; texts with other spaces are cut with the second pattern.
_OTHER_SPACE = "^ |[^!-~\\pL\\pN\\pP\\pS] "
_CHUNK_START = re.compile(r"(?<=[!-~\w]) ")
_PIECE_BYTES = 1 << 23
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places in both ascending lists of the values that they share.

    The shorter list drives. From the last place in the longer one the step doubles until it passes the
    value, and a binary search ends inside the last step.
    """
    swap = len(a) > len(b)
    short, long = (b, a) if swap else (a, b)
    found, at = [], 0
    for i, end in enumerate(short):
        step = 1
        while at + step < len(long) and long[at + step] < end:
            step *= 2
        at = bisect_left(long, end, at + step // 2, min(at + step + 1, len(long)))
        if at == len(long):
            break
        if long[at] == end:
            found.append((at, i) if swap else (i, at))
    return found


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is printable Latin-1,
    else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Two tokenizers and a table of the chunks aligned so far; ``trim`` starts it anew beyond ``limit`` chunks."""

    def __init__(self, byte_level: str, pieces: bytes, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = byte_level_alphabet()
        tokens = sorted((i, t) for t, i in self.a.get_vocab().items())
        self.bytes_a = {i: bytes(alphabet[c] for c in t) if all(c in alphabet for c in t) else t.encode() for i, t in tokens}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(names)]
        self.size_a, self.size_b = {i: len(t) for i, t in self.bytes_a.items()}, [len(t) for t in self.bytes_b]
        self.name = [str(i) for i in range(max(len(self.bytes_b), tokens[-1][0] + 1))]
        self.mark, self.limit = self.b.piece_to_id("▁"), limit
        self.place: dict[str, int] = {}
        self._clear()

    def trim(self) -> None:
        """To be called when places found before are no longer needed."""
        if len(self.place) > self.limit:
            self._clear()

    def _clear(self) -> None:
        self.place = {}
        self.pair: dict[int, int] = {}
        self.names: list[str] = []
        self.counts = np.zeros((0, 5), np.int64)
        self.start, self.links = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _align(self, a: list[int], b: list[int]) -> tuple[str, list[int], int]:
        """The groups of a chunk as text, the keys of its linked pairs, and the number of groups."""
        width, name = len(self.bytes_b), self.name
        if len(a) == 1 or len(b) == 1:
            text = f"{','.join([name[i] for i in a])}|{','.join([name[i] for i in b])}"
            return text, [p * width + q for p in a for q in b], 1
        ends = [[*accumulate([size[i] for i in ids])] for size, ids in ((self.size_a, a), (self.size_b, b))]
        groups, links, i, j = [], [], 0, 0
        for x, y in common_ends(*ends):
            if x == i and y == j:
                groups.append(f"{name[a[x]]}|{name[b[y]]}")
                links.append(a[x] * width + b[y])
            else:
                own, other = a[i : x + 1], b[j : y + 1]
                groups.append(f"{','.join([name[k] for k in own])}|{','.join([name[k] for k in other])}")
                links += [p * width + q for p in own for q in other]
            i, j = x + 1, y + 1
        return ";".join(groups), links, len(groups)

    def _changed(self, chunks: list[str], first: list[list[int]], second: list[list[int]]) -> set[int]:
        """Places of the chunks that the tokens of one tokenizer do not give back."""
        found = [(self.bytes_a, first), (self.bytes_b, second)]
        own = [f" {c}".encode() for c in chunks]
        return {k for known, ids in found for k, (x, text) in enumerate(zip(ids, own)) if b"".join([known[i] for i in x]) != text}

    def _add(self, chunks: list[str]) -> None:
        first = [e.ids for e in self.a.encode_batch_fast([" " + c for c in chunks], add_special_tokens=False)]
        # The library puts a marker in front; a chunk that is nothing but this marker comes as "".
        second = [ids if c else [self.mark] for c, ids in zip(chunks, self.b.encode(chunks, num_threads=1))]
        changed = self._changed(chunks, first, second)
        found = [("", [], 0) if k in changed else self._align(a, b) for k, (a, b) in enumerate(zip(first, second))]
        names, keys, groups = zip(*found)
        self.place.update(zip(chunks, range(len(self.place), len(self.place) + len(chunks))))
        self.names += names
        counts = [[*map(len, first)], [*map(len, second)], groups, [*map(len, keys)], [not n for n in groups]]
        pair = self.pair
        links = [pair.setdefault(k, len(pair)) for own in keys for k in own]
        self.counts = np.concatenate([self.counts, np.array(counts, np.int64).T])
        self.links = np.concatenate([self.links, np.array(links, np.int32)])
        self.start = np.cumsum(self.counts[:, 3]) - self.counts[:, 3]

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The places in the table of all chunks of the texts, and where each text's begin; null and empty
        texts have none, and neither have texts that a tokenizer does not give back."""
        texts = texts.fill_null("")
        split, odd = pc.split_pattern(texts, " "), pc.match_substring_regex(texts, _OTHER_SPACE)
        if pc.any(odd).as_py():
            own = [_CHUNK_START.split(t) if x else c for t, x, c in zip(texts.to_pylist(), odd.to_pylist(), split.to_pylist())]
            split = pa.array(own, pa.list_(pa.string()))
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [c for c in distinct if c not in self.place]:
            self._add(new)
        place = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        at = place[coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else np.zeros(0, np.int64)
        size = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        owner = np.repeat(np.arange(len(size)), size)
        good = np.bincount(owner, self.counts[at, 4], len(size)) == 0
        good &= pc.binary_length(texts).to_numpy() > 0
        return at[good[owner]], np.concatenate([[0], np.cumsum(size * good)])

    def groups(self, at: np.ndarray, first: np.ndarray) -> list[str]:
        """The groups of every text, as ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers."""
        names = [self.names[i] for i in at.tolist()]
        return [";".join(names[i:j]) for i, j in pairwise(first.tolist())]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _read(byte_path: str, piece_path: str) -> tuple[str, bytes]:
    with open(byte_path, encoding="utf-8") as one, open(piece_path, "rb") as two:
        return one.read(), two.read()


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``docs`` with its columns and ``groups``, the linked tokens of ``text`` (see ``Aligner.groups``).

    The text is read with a space in front. ``groups`` is empty for null and empty texts and for texts that
    one of the tokenizers changes. A column of ``docs`` that has the name already is replaced.
    """
    files = _read(byte_path, piece_path)
    docs = docs.drop("groups")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for batch in batches:
            for part in split_blocks(batch):
                found = pa.array(aligner.groups(*aligner.look_up(part.column("text"))), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "groups"])
                aligner.trim()

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("groups", T.StringType())]))


def _write_pieces(docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """One row per piece of texts: per document its counts and groups' digest, and its pairs with their times.

    ``pairs`` has the distinct pairs of the piece and ``held`` how many of its documents hold each. For the
    documents one after the other, ``which`` has places in ``pairs`` and ``times`` how often a pair is linked.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("piece", T.LongType()), T.StructField("doc_id", T.ArrayType(id_type))])
    schema = schema.add("groups_sha256", T.ArrayType(T.StringType()))
    for name in ("counts", "pairs", "held", "sizes", "which", "times"):
        schema = schema.add(name, T.BinaryType())

    def pack(number: int, aligner: Aligner, held: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids = pa.concat_arrays([x for x, _, _ in held])
        at, size = np.concatenate([x for _, x, _ in held]), np.concatenate([np.diff(x) for _, _, x in held])
        first = np.concatenate([[0], np.cumsum(size)])
        total = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(aligner.counts[at, :4], 0)])
        digests = [sha256(x.encode()).hexdigest() if x else "" for x in aligner.groups(at, first)]
        links = aligner.counts[at, 3]
        ends = np.cumsum(links)
        pair = aligner.links[np.arange(ends[-1] if len(ends) else 0) + np.repeat(aligner.start[at] - ends + links, links)]
        owner = np.repeat(np.repeat(np.arange(len(size)), size), links)
        seen, times = np.unique(owner << 32 | pair, return_counts=True)
        own, which = np.unique(seen & 0xFFFFFFFF, return_inverse=True)
        keys = np.fromiter(aligner.pair, np.int64, len(aligner.pair))[own]
        values = (total[first[1:]] - total[first[:-1]], keys, np.bincount(which, minlength=len(own)), np.bincount(seen >> 32, minlength=len(size)))
        packed = [pa.array([x.astype(np.int64).tobytes()]) for x in values] + [pa.array([x.astype(np.int32).tobytes()]) for x in (which, times)]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), x) for x in (ids, pa.array(digests, pa.string()))]
        return pa.RecordBatch.from_arrays([pa.array([number]), *lists, *packed], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, held, size = _aligner(*files), TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in split_blocks(batch):
                if size >= _PIECE_BYTES:
                    yield pack(number, aligner, held)
                    number, held, size = number + 1, [], 0
                    aligner.trim()
                held.append((part.column("doc_id"), *aligner.look_up(part.column("text"))))
                size += part.column("text").nbytes
        if held:
            yield pack(number, aligner, held)

    path = fresh_dir(docs.sparkSession, "aligned")
    docs.select("doc_id", "text").mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def score_alignment(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How well the tokens of both tokenizers match in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of groups and of links; ``n_best``, the links
    whose pair is held by as many documents as any pair of the same first token; ``count_sum``, over links, of
    the documents that hold the pair; and the SHA-256 of the groups. Texts without groups (see
    ``align_tokens``) have zeros and an empty digest. Repeated rows count as documents of their own.
    """
    files = _read(byte_path, piece_path)
    pieces, width = _write_pieces(docs, files), len(_aligner(*files).bytes_b)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, pairs, held in zip(*(batch.column(i).to_pylist() for i in range(3))):
                pair, docs_with = np.frombuffer(pairs, np.int64), np.frombuffer(held, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), number)), pa.array(pair), pa.array(docs_with)], ["piece", "pair", "held"])

    sent = pieces.select("piece", "pairs", "held").mapInArrow(send, "piece long, pair long, held long")
    total = sent.groupBy("pair").agg(F.sum("held").alias("docs"))
    highest = total.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("docs").alias("most"))
    total = total.join(highest, F.expr(f"pair div {width}") == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    back = sent.select("piece", "pair").join(total, "pair")
    schema = T.StructType([docs.schema["doc_id"]])
    for name in (*_COUNTS, "n_best", "count_sum"):
        schema = schema.add(name, T.LongType())
    schema = schema.add("groups_sha256", T.StringType())

    def finish(piece: pa.Table, known: pa.Table) -> pa.Table:
        row = {name: piece.column(name)[0] for name in piece.column_names}
        counts = np.frombuffer(row["counts"].as_buffer(), np.int64).reshape(-1, 4)
        sizes = np.frombuffer(row["sizes"].as_buffer(), np.int64)
        which, times = (np.frombuffer(row[name].as_buffer(), np.int32) for name in ("which", "times"))
        order = np.argsort(known.column("pair").to_numpy())
        docs_with, best = (known.column(name).to_numpy()[order] for name in ("docs", "best"))
        at = np.argsort(np.argsort(np.frombuffer(row["pairs"].as_buffer(), np.int64)))[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        sums = [np.concatenate([[0], np.cumsum(times * values[at])]) for values in (best, docs_with)]
        columns = [row["doc_id"].values, *counts.T, *(x[ends[1:]] - x[ends[:-1]] for x in sums), row["groups_sha256"].values]
        return pa.table([x if isinstance(x, pa.Array) else pa.array(np.ascontiguousarray(x)) for x in columns], names=schema.names)

    return pieces.groupBy("piece").cogroup(back.groupBy("piece")).applyInArrow(finish, schema)


def align_documents(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """The alignment of every document's tokens; ``folder`` holds the tokenizers, by default that of ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_alignment(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
