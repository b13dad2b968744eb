"""Deduplication, language model and tokenization against brute force and the tokenizer libraries."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from keyway.llm import hidden_markov, near_copies, pieces, repeats, token_files
from keyway.llm.blocks import find_words
from keyway.llm.chunk_table import ChunkTable
from keyway.llm.id_filter import maybe_in
from keyway.session import fresh_dir


@pytest.mark.parametrize("tile_shingles", [4_000_000, 100])
def test_near_duplicate_groups(docs, empty, texts, tile_shingles):
    sets = []
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets.append((i, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    root = {i: i for i, _ in sets}
    for _ in range(len(sets)):
        for (i, a), (j, b) in itertools.combinations(sets, 2):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[i] = root[j] = min(root[i], root[j])
    got = near_copies.near_duplicates(docs, tile_shingles=tile_shingles).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(s), root[i]) for i, s in sets)
    assert len(set(root.values())) < len(root)
    assert near_copies.near_duplicates(empty).count() == 0


def test_one_rare_shingle_in_common_makes_no_family(spark):
    words = [f"word{i}" for i in range(6200)]
    texts = [" ".join(words[200 * i : 200 * i + 205]) for i in range(30)]  # each ends as the next one begins
    texts.append(texts[0] + " end")
    sets = [set(x.tolist()) for x in near_copies.shingle_sets(pa.array(texts), 5)]
    rarity = np.ones(1 << 22, np.uint8)
    common = [x for a, b in itertools.pairwise(sets[:30]) for x in a & b]
    rarity[[x >> 42 for x in common]] = 0
    df = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(3)
    assert len(common) == 29
    prints = {near_copies.fingerprint(np.unique(np.array([*sets[i]], np.uint64))) for i in (0, 30)}
    assert [{*r} for r in near_copies.family_links(df, 5, 80, rarity).collect()] == [prints]


def test_id_filter_keeps_every_id_and_few_others(spark):
    ids = spark.range(-500, 500).union(spark.createDataFrame([(None,)], "id long"))
    rows = spark.range(-5000, 5000).union(spark.createDataFrame([(None,)], "id long"))
    left = {r.id for r in rows.where(maybe_in(ids, "id")).collect()}
    assert left >= {*range(-500, 500)} and len(left) < 1010 and None not in left
    assert rows.where(maybe_in(ids.limit(0), "id")).count() == 0


def test_pipeline_keeps_one_row_of_near_copies_when_ids_repeat(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "xyz")
    rows = [(1, one), (1, one), (2, two), (3, two + " end"), (3, three), (4, None), (None, three + " end")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, left.collect())) == Counter([(1, one), (2, two), (3, three), (4, None)])


@pytest.mark.parametrize("table_power", [None, 7])
def test_repeated_bytes(docs, empty, texts, table_power):
    length, times, want = 80, Counter(), Counter()
    data = [(i, (text or "").encode()) for i, text in texts]
    for _, b in data:
        times.update(b[k : k + length] for k in range(len(b) - length + 1))
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if times[b[k : k + length]] > 1:
                gone[k : k + length] = True
        want[(i, np.frombuffer(b, np.uint8)[~gone].tobytes())] += 1
    got = repeats.cut_repeats(docs, length, table_power=table_power)
    assert Counter((r.doc_id, bytes(r.kept)) for r in got.collect()) == want
    assert got.where("size(removed) > 0").count() > 3
    left = repeats.drop_repeats(docs, length)
    assert left.columns == docs.columns and left.count() == len(texts)
    assert repeats.cut_repeats(empty).count() == 0


@pytest.mark.parametrize("table_power", [None, 7])
def test_repeated_words(docs, empty, texts, table_power):
    length, times, want = 12, Counter(), Counter()
    word = re.compile(rb"[^\t-\r ]+")
    data = [(i, (text or "").encode()) for i, text in texts]
    runs = lambda b: [tuple(m.group().lower() for m in found[k : k + length]) for found in [[*word.finditer(b)]] for k in range(len(found) - length + 1)]
    for _, b in data:
        times.update(runs(b))
    for i, b in data:
        found, gone = [*word.finditer(b)], np.zeros(len(b), bool)
        for k, run in enumerate(runs(b)):
            if times[run] > 1:
                gone[found[k].start() : found[k + length - 1].end()] = True
        want[(i, np.frombuffer(b, np.uint8)[~gone].tobytes())] += 1
    got = repeats.cut_repeats(docs, length, "word", table_power)
    assert Counter((r.doc_id, bytes(r.kept)) for r in got.collect()) == want
    assert got.where("size(removed) > 0").count() > 3
    assert repeats.cut_repeats(empty, length, "word").count() == 0


def test_planted_passages_go_and_clean_texts_stay(spark):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))
    passages = [words(n) for n in (49, 55, 300)]  # with the line ends, 393 bytes are not enough
    # Other letters on either side, so that no passage goes on by chance.
    hosts = [(i, f"{words(80)}{chr(65 + i)}\n{passages[i % 3]}\n{chr(65 + i)}{words(40)}") for i in range(12)]
    clean = [(100 + i, words(200)) for i in range(20)]
    df = spark.createDataFrame(hosts + clean, "doc_id long, text string").repartition(4)
    for r in repeats.cut_repeats(df).collect():
        text = dict(hosts + clean)[r.doc_id]
        gone = r.doc_id < 100 and r.doc_id % 3
        assert bytes(r.kept).decode() == (text.replace(f"\n{passages[r.doc_id % 3]}\n", "") if gone else text)


def test_pipeline_cuts_repeated_passages_of_over_50_words(spark):
    short, fewer = " ".join("abcdefghijklmnopq" * 3), " ".join(f"lengthy{i}" for i in range(48))
    rows = [(1, f"One. {short} !"), (2, f"Two; {short} ?"), (3, f"Three. {fewer} !"), (4, f"Four; {fewer} ?")]
    left = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text.split() for r in left.collect()} == {1: ["One.", "!"], 2: ["Two;", "?"], **{i: t.split() for i, t in rows[2:]}}


def test_forward_and_baum_welch_counts():
    rng = np.random.default_rng(1)
    k, m = 3, 4
    model = hidden_markov.Model(np.zeros(0, np.uint64), rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(m), k))
    texts = [[0, 1, 3], [2], [1, 1, 0, 2, 3]]
    likelihood, counts = [], np.zeros(k + k * k + k * m)
    for seen in texts:
        total, own = 0.0, np.zeros_like(counts)
        for path in itertools.product(range(k), repeat=len(seen)):
            p = model.start[path[0]] * math.prod(model.emit[s, o] for s, o in zip(path, seen))
            p *= math.prod(model.step[a, b] for a, b in itertools.pairwise(path))
            total += p
            own[path[0]] += p
            for a, b in itertools.pairwise(path):
                own[k + a * k + b] += p
            for s, o in zip(path, seen):
                own[k + k * k + s * m + o] += p
        likelihood.append(math.log(total))
        counts += own / total
    kind, first = np.array(sum(texts, [])), np.array([0, 3, 4, 9])
    assert np.allclose(hidden_markov.log_likelihood(model, kind, first), likelihood)
    assert np.allclose(hidden_markov.expected_counts(model, kind, first), counts)


def test_baum_welch_counts_cover_long_texts():
    rng = np.random.default_rng(2)
    k, m, n = 3, 5, 300
    model = hidden_markov.Model(np.zeros(0, np.uint64), rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(m), k))
    kind = rng.integers(0, m, n)
    forward, back = [model.start * model.emit[:, kind[0]]], [np.ones(k)]
    for x in kind[1:]:
        forward.append(forward[-1] @ model.step * model.emit[:, x])
    for x in kind[:0:-1]:
        back.insert(0, model.step @ (model.emit[:, x] * back[0]))
    total = forward[-1].sum()
    steps = sum(np.outer(f, model.emit[:, x] * b) for f, x, b in zip(forward, kind[1:], back[1:])) * model.step / total
    got = hidden_markov.expected_counts(model, kind, np.array([0, n]))
    assert np.allclose(got[:k], forward[0] * back[0] / total)
    assert np.allclose(got[k : k + k * k].reshape(k, k), steps) and math.isclose(steps.sum(), n - 1)


def test_frequent_words_are_those_of_all_texts(spark, empty):
    rows = [(i, f"w{i} x{i} y{i}" + " often" * (i % 50 == 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    often = find_words(pa.array(["often"])).hash
    assert hidden_markov.frequent_words(docs, 200).tolist() == often.tolist()
    assert hidden_markov.frequent_words(docs, 100).tolist() == []
    assert len(hidden_markov.frequent_words(empty)) == 0


def test_training_reads_every_text(docs, texts):
    got = hidden_markov.train(docs, states=2, rounds=3)
    want = hidden_markov.first_model(hidden_markov.frequent_words(docs), 2)
    tokens = want.read(pa.array([t for _, t in texts], pa.string()))
    for _ in range(3):
        want = hidden_markov.updated(want, hidden_markov.expected_counts(want, tokens.kind, tokens.first))
    assert np.allclose(got.step, want.step) and np.allclose(got.emit, want.emit)


def test_training_ends_when_more_rounds_change_little(spark):
    rng = random.Random(2)
    kinds = [[f"{k}{i}" for i in range(30)] for k in "abc"]
    rows = [(i, " ".join(rng.choice(kinds[(i + t) % 3]) for t in range(60))) for i in range(300)]
    docs = spark.createDataFrame(rows[:250], "doc_id long, text string").repartition(3)
    per_word = []
    for rounds, gain in ((27, 0.002), (27, 0.0)):
        model = hidden_markov.train(docs, states=4, rounds=rounds, min_gain=gain)
        held = model.read(pa.array([t for _, t in rows[250:]]))
        per_word.append(hidden_markov.log_likelihood(model, held.kind, held.first).sum() / len(held.kind))
    assert per_word[0] == pytest.approx(per_word[1], rel=0.02)


def test_likelihood_comes_with_the_counts():
    rng = np.random.default_rng(3)
    model = hidden_markov.Model(np.zeros(0, np.uint64), rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(5), 3))
    kind, first = rng.integers(0, 5, 400), np.array([0, 1, 30, 400])
    got = hidden_markov.counts_and_likelihood(model, kind, first)[-1]
    assert got == pytest.approx(hidden_markov.log_likelihood(model, kind, first).sum())


def test_language_model_scores(docs, empty, texts):
    held = F.col("doc_id") % 7 == 2
    got = hidden_markov.score_texts(docs, held, chunk_docs=20).collect()
    words = [(i, [*(t or "").encode().lower().split(), None]) for i, t in texts]
    counts = Counter(w for i, own in words if i % 7 != 2 for w in own)
    n, v = sum(counts.values()), len(counts)
    want = sorted((i, len(w), sum(counts[x] > 0 for x in w), round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), 6)) for i, w in words)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.train_tokens == n and r.score < 0 for r in got)
    assert hidden_markov.score_texts(empty, held).count() == 0


def test_pieces_equal_the_library(docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = pieces.encode_pieces(docs, path, decode=True).collect()
    want = Counter((i, tuple(library.encode(t or "", add_eos=True))) for i, t in texts)
    assert Counter((r.doc_id, tuple(r.tokens)) for r in got) == want
    assert all(r.decoded == library.decode(r.tokens) for r in got)
    assert pieces.encode_pieces(empty, path).count() == 0


def test_added_tokens_keep_their_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    # Made-up texts that quote the marks of the tokenizer.
    quotes = ["\u0130: \u0130stanbul\u0130, o\u0130.", "foo <|endoftext|> bar", "end.<|endoftext|>An other", "<|startoftext|><|endoftext|>,", "<|ENDOFTEXT|> <|endoftext |>"]
    with open(path, encoding="utf-8") as file:
        table = ChunkTable(token_files.WordEncoder(file.read()))
    ids, first = token_files.encode_words(pa.array(quotes), table)
    got = [ids[a:b].tolist() for a, b in itertools.pairwise(first)]
    assert got == [library.encode(text, add_special_tokens=False).ids for text in quotes]
    assert got[1] == [23435, 49407, 2411]


def test_token_files_hold_the_library_ids(spark, docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, path, fresh_dir(spark, "tokens"), 2, 3)
    rows = sorted(token_files.token_digests(spark, files, docs.schema["doc_id"].dataType).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(i for i, _ in texts)
    ids = [(i, np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")) for i, t in texts]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter((i, len(x), zlib.crc32(x)) for i, x in ids)
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
    none = token_files.write_token_files(empty, path, fresh_dir(spark, "tokens"), 2, 3)
    assert token_files.token_digests(spark, none, docs.schema["doc_id"].dataType).count() == 0
