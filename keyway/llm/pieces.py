"""SentencePiece ids of whole texts, and the texts back from the ids.

No piece of the model may run from a character into a following white-space marker, so the chunks
that begin at a marker are segmented independently. Each distinct chunk is segmented once per task
and its ids are put together by position, which gives what the library gives for the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyway.llm.blocks import split_blocks
from keyway.llm.chunk_table import ChunkTable, Encoded, from_lists

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_CHUNK = re.compile(" +[^ ]*")


class PieceEncoder:
    """A model with its chunk table. Refuses models whose pieces cross a marker."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces) or self.model.encode("a  b") == self.model.encode("a b"):
            raise ValueError("pieces of this model cross white space, or its normalizer drops some")
        self.mark = self.model.piece_to_id(MARK)
        self.table = ChunkTable(self._encode)

    def _encode(self, chunks: list[str]) -> Iterator[Encoded]:
        # The library puts a marker in front; a chunk that is nothing but this marker comes as "".
        found = self.model.encode(chunks, num_threads=1)
        yield from_lists(chunks, [ids if c else [self.mark] for c, ids in zip(chunks, found)])

    def encode(self, texts: pa.Array, end_id: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's begin; null counts as empty."""
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, " ")
        plain = pc.invert(pc.match_substring_regex(texts, f"^ |  | $|{MARK}"))
        if pc.all(plain).as_py() is not False:
            chunks, counts = pc.list_flatten(split), pc.list_value_length(split).to_numpy()
        else:  # runs of spaces belong to the word after them
            lists = [
                words if ok else [c[1:] for c in _CHUNK.findall(" " + text.replace(MARK, " "))]
                for ok, words, text in zip(plain.to_pylist(), split.to_pylist(), texts.to_pylist())
            ]
            chunks, counts = pa.array([c for words in lists for c in words], pa.string()), np.array([*map(len, lists)])
        full = pc.binary_length(texts).to_numpy() > 0
        first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        if not full.all():  # an empty text has no chunk
            keep = np.repeat(full, counts)
            chunks, first = chunks.filter(pa.array(keep)), np.concatenate([[0], np.cumsum(counts * full)]).astype(np.int64)
        ids, first = self.table.lookup(chunks, first)
        if end_id:
            ids = np.insert(ids, first[1:], self.model.eos_id())
            first = first + np.arange(len(first))
        return ids, first


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _encoded(
    batches: Iterator[pa.RecordBatch], model: bytes, end_id: bool
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, sentencepiece.SentencePieceProcessor]]:
    encoder = _encoder(model)
    try:
        for batch in batches:
            for part in split_blocks(batch):
                yield part, *encoder.encode(part.column("text"), end_id), encoder.model
    finally:  # the worker lives on and needs its memory for other steps
        encoder.table.clear()


def _id_lists(ids: np.ndarray, first: np.ndarray) -> list[list[int]]:
    flat = ids.tolist()
    return [flat[a:b] for a, b in pairwise(first.tolist())]


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_path: str, end_id: bool = True, decode: bool = False) -> DataFrame:
    """``docs`` with its columns, the ids of ``text`` in ``tokens`` and, if asked, their text in ``decoded``.

    The model file is read where this is called and travels with the tasks. A null text gives the ids
    of an empty one. Columns of ``docs`` that have the new names already are replaced.
    """
    model = _read(model_path)
    added = [T.StructField("tokens", T.ArrayType(T.IntegerType(), False))]
    added += [T.StructField("decoded", T.StringType())] if decode else []
    docs = docs.drop(*(f.name for f in added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, first, library in _encoded(batches, model, end_id):
            new = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))]
            if decode:
                new.append(pa.array(library.decode(_id_lists(ids, first), num_threads=1), pa.string()))
            yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def piece_digests(docs: DataFrame, model_path: str, end_id: bool = True) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the number of ids, and SHA-256 digests of the ids (decimal,
    joined by a space) and of the text decoded from them, to compare corpora without shipping ids."""
    model = _read(model_path)
    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_tokens", T.LongType())])
    schema = schema.add("ids_sha256", T.StringType()).add("decoded_sha256", T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, first, library in _encoded(batches, model, end_id):
            lists = _id_lists(ids, first)
            written = [sha256(" ".join(map(str, x)).encode()).hexdigest() for x in lists]
            decoded = [sha256(x.encode()).hexdigest() for x in library.decode(lists, num_threads=1)]
            columns = [part.column("doc_id"), pa.array(np.diff(first)), pa.array(written), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return piece_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_path)
