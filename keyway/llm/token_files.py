"""Token ids of a corpus as flat binary files for training jobs that map them into memory.

A corpus is a run of parts in ascending document order. Part ``n`` has

- ``part-n.tokens``: its ids, little-endian unsigned integers of the smallest width that fits the
  vocabulary (two or four bytes), documents end to end;
- ``part-n.offsets``: for each document, and for the end, the index of its first id in the part, as
  64-bit integers;
- ``part-n.docs``: the document ids as an Arrow file.

``parts.json`` lists the parts with their counts and bases; a part's base is the number of ids in all
parts before it, so base plus offset is a document's place in the corpus.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from keyway.llm.blocks import split_blocks
from keyway.llm.chunk_table import ChunkTable, Encoded, from_lists
from keyway.llm.shared_files import map_file, replacing
from keyway.session import fresh_dir

TOKENIZER_FILE = "word_bpe_49k.json"
# A token never spans a Latin letter and a stop after it, so a space put between changes no id. Not so for
# U+0130, whose lower case ends in a combining dot that the tokenizer joins to the stop.
_LETTER_STOP = "([A-Za-zÀ-ÖØ-öø-įı-ɏ])([.,;:!?])"
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


@dataclass(frozen=True)
class TokenFiles:
    """A written corpus: its folder, the width of an id in bytes, and per part (documents, ids, base)."""

    folder: str
    width: int
    parts: tuple[tuple[int, int, int], ...]


class WordEncoder:
    """Encodes distinct words. The tokenizer must drop white space and never join what it separates.

    For words of plain Latin letters its clean-up and splitting rules change nothing but case, so they
    go to its merge rules directly, which takes less than half the time. If they would change the ids
    of some probes, every word takes the whole way.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(tokenizer)
        # Tokens that are matched in the text as they stand, such as an end mark that a document quotes.
        added = [token.content for token in self.whole.get_added_tokens_decoder().values()]
        if any(" " in text or re.search(_LETTER_STOP, text) for text in added):
            raise ValueError("this tokenizer has added tokens that would be split")
        apart = [i for w in ("An", ",", "other", "word", ".") for i in self._ids(w)]
        if self._ids("An, other  word.") != apart:
            raise ValueError("this tokenizer does not encode words independently of the white space around them")
        self.merges = Tokenizer(self.whole.model)
        self.merges.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        probes = ["Other", "Été", "straße", "x", "UNDO", "señor"]
        self.direct = not any(map(_LATIN.fullmatch, added)) and all(self._ids(w) == self.merges.encode(w.lower(), add_special_tokens=False).ids for w in probes)

    def _ids(self, text: str) -> list[int]:
        return self.whole.encode(text, add_special_tokens=False).ids

    def __call__(self, words: list[str]) -> Iterator[Encoded]:
        plain = [w for w in words if self.direct and _LATIN.fullmatch(w)]
        if plain:
            found = self.merges.encode([w.lower() for w in plain], is_pretokenized=True, add_special_tokens=False)
            yield plain, np.array(found.ids, np.int32), np.bincount(found.word_ids, minlength=len(plain))
        rest = [w for w in words if not (self.direct and _LATIN.fullmatch(w))]
        if rest:
            yield from_lists(rest, [e.ids for e in self.whole.encode_batch_fast(rest, add_special_tokens=False)])


@lru_cache(maxsize=1)
def _table(tokenizer: str) -> ChunkTable:
    return ChunkTable(WordEncoder(tokenizer))


def encode_words(texts: pa.Array, table: ChunkTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and where each text's begin; null counts as empty."""
    split = pc.split_pattern(pc.replace_substring_regex(texts.fill_null(""), _LETTER_STOP, "\\1 \\2"), " ")
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())]).astype(np.int64)
    return table.lookup(pc.list_flatten(split), first)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, parts: int) -> TokenFiles:
    """Encodes ``text`` of every row in ascending ``doc_id`` order and writes the files described above.

    ``end_id`` follows each document. Null ids sort first and null texts count as empty; rows with
    equal ids stay separate documents, ordered by text. An empty table gives a corpus without ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    width = 2 if max(WordEncoder(tokenizer).whole.get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, table = TaskContext.get().partitionId(), _table(tokenizer)
        name = f"{folder}/part-{number:06d}"
        used, offsets, owners = 0, [np.zeros(1, np.int64)], []
        with replacing(f"{name}.tokens") as out:
            for batch in batches:
                for part in split_blocks(batch, size=1 << 23):
                    ids, first = encode_words(part.column("text"), table)
                    ids = np.insert(ids, first[1:], end_id)
                    ends = first[1:] + np.arange(1, len(first))
                    out.write(ids.astype(f"<u{width}").tobytes())
                    offsets.append(used + ends)
                    owners.append(part.select(["doc_id"]))
                    used += len(ids)
        places = np.concatenate(offsets)
        with replacing(f"{name}.offsets") as out:
            out.write(places.astype("<i8").tobytes())
        schema = owners[0].schema if owners else pa.schema([("doc_id", pa.null())])
        with replacing(f"{name}.docs") as out, pa.ipc.new_file(out, schema) as file:
            for owner in owners:
                file.write_batch(owner)
        yield pa.RecordBatch.from_pydict({"part": [number], "docs": [len(places) - 1], "ids": [used]})

    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    written = sorted(map(tuple, ordered.mapInArrow(run, "part long, docs long, ids long").collect()))
    bases = accumulate((ids for _, _, ids in written), initial=0)
    files = TokenFiles(folder, width, tuple((n, ids, base) for (_, n, ids), base in zip(written, bases)))
    with replacing(f"{folder}/parts.json") as out:
        out.write(json.dumps({"width": width, "parts": files.parts}).encode())
    return files


def token_digests(spark: SparkSession, files: TokenFiles, id_type: T.DataType) -> DataFrame:
    """What the files hold, one row per document: its place, its number of ids and their CRC-32 (as
    little-endian unsigned 32-bit integers)."""
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("start", T.LongType())])
    schema = schema.add("n_tokens", T.LongType()).add("ids_crc32", T.LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{files.folder}/part-{row['part']:06d}"
                ids = np.frombuffer(map_file(f"{name}.tokens"), f"<u{files.width}")
                places = np.frombuffer(map_file(f"{name}.offsets"), "<i8")
                at = 0
                for owner in pa.ipc.open_file(map_file(f"{name}.docs")).read_all().to_batches():
                    here = places[at : at + owner.num_rows + 1]
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(here[:-1], here[1:])]
                    columns = [owner.column(0), here[:-1] + row["base"], np.diff(here), np.array(sums, np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema.names)
                    at += owner.num_rows

    rows = [(n, base) for n, (docs, _, base) in enumerate(files.parts) if docs]
    listed = spark.createDataFrame(rows, "part int, base long").repartition(max(1, len(rows)))
    return listed.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the corpus as token files in the shared work folder and returns what they hold."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    parts = max(docs.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    files = write_token_files(docs, tokenizer_path, fresh_dir(spark, "tokens"), end_id, parts)
    return token_digests(spark, files, docs.schema["doc_id"].dataType)
