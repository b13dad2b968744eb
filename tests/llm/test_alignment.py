"""Linked tokens of two tokenizers against the libraries on whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyway.llm import alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_FILE, alignment.PIECE_FILE)]


def groups_of_whole(text, a, b, alphabet):
    """Token ids of the whole text in groups, from byte offsets; none if the bytes are not the text's."""
    if not text:
        return []
    one = a.encode(" " + text, add_special_tokens=False).ids
    two = b.encode(text)
    bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in one]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in two]
    if b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return []
    ends = []
    for tokens in (bytes_a, bytes_b):
        at = 0
        ends.append([at := at + len(t) for t in tokens])
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((one[i:x], two[j:y]))
        i, j = x, y
    return groups


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts of pieces that tokenizers treat in special ways."""
    rng = random.Random(4)
    parts = ["the ", " token", "iz", "ation", "  ", " ", "\n", "\t", "é", "İ:", "中文字", "𝔘", "don't", "<|endoftext|>", "</s>", "<0x0A>", "aaaa", "123", "!?", " ", "　", "▁", "\x00", "́", "ﬁ"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 25)))) for i in range(400)]
    return rows + [(500, None), (501, ""), (502, " "), (503, "  x "), (504, "word " * 20000), (None, "no id"), rows[0], (505, rows[0][1]), (506, "x" * 5000)]


def test_alignment_equals_the_libraries(spark, files):
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    rows, alphabet = odd_texts(), alignment.byte_level_alphabet()
    groups = [groups_of_whole(t, a, b, alphabet) for _, t in rows]
    links = [[(p, q) for own, other in g for p in own for q in other] for g in groups]
    held = Counter(pair for own in links for pair in set(own))
    highest = defaultdict(int)
    for (p, _), n in held.items():
        highest[p] = max(highest[p], n)
    want = []
    for (i, _), g, own in zip(rows, groups, links):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        counts = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(own))
        best = sum(held[pair] == highest[pair[0]] for pair in own)
        want.append((i, *counts, best, sum(held[pair] for pair in own), sha256(text.encode()).hexdigest() if text else ""))
    df = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, groups string").repartition(3)
    got = alignment.score_alignment(df, *files).collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert sum(bool(g) for g in groups) > 100 and sum(not g for g in groups) > 100
    shown = alignment.align_tokens(df, *files).select("doc_id", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")).collect()
    assert Counter(map(tuple, shown)) == Counter((w[0], w[-1]) for w in want)
    assert alignment.score_alignment(df.limit(0), *files).count() == 0


def test_common_ends_of_random_lists():
    rng = random.Random(8)
    for _ in range(300):
        a, b = (sorted(rng.sample(range(200), rng.randint(0, 60))) for _ in range(2))
        assert alignment.common_ends(a, b) == [(a.index(x), b.index(x)) for x in sorted(set(a) & set(b))]


def test_table_starts_anew(files):
    with open(files[0], encoding="utf-8") as one, open(files[1], "rb") as two:
        aligner = alignment.Aligner(one.read(), two.read(), limit=2)
    before = aligner.groups(*aligner.look_up(pa.array(["one two three"])))
    aligner.trim()
    assert not aligner.place
    assert aligner.groups(*aligner.look_up(pa.array(["one two three"]))) == before
