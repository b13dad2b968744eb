"""Filters and classifiers against direct statements of their rules, and on held-out rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from keyway.llm import line_rules, quality_model, tilings, toxicity, url_models


def test_document_counts(docs, empty, texts):
    got = Counter(tuple(r)[:6] for r in line_rules.clean_lines(docs).collect())
    want = Counter()
    for i, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want[(i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))] += 1
    assert got == want
    assert line_rules.clean_lines(empty).count() == 0


def test_failing_lines_are_dropped(spark):
    prose = "The river rose in the night and the village moved its boats uphill. " * 5
    rows = [(1, prose), (2, f"{prose}\nHome | News | Sport | Weather"), (3, "BUY!! NOW!! " * 80 + "\n" + "one two. ")]
    got = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id long, text string"), max_repeat_percent=100).collect()}
    assert got[1].kept and got[2].kept and not got[3].kept
    assert got[2].clean_text == prose


def test_url_rules(spark):
    rows = [
        (1, "https://a.com/x", "com/", "allow"),
        (2, "HTTP://WWW.Example.COM/en/1?q", "www.example.com/en/", "allow"),
        (3, "http://m.example.com/en/", "example.com/en/", "block"),
        (4, "http://b.net/fr/x#y", "net/fr/", "block"),
        (5, "http://com", None, None),
        (6, None, None, None),
        (7, "no address", None, None),
        (8, "http://telecom/x", None, None),
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u, _, _ in rows], "page_id long, url string, verdict string")
    got = {r.page_id: r for r in url_models.judge_urls(pages).collect()}
    for i, _, rule, verdict in rows:
        assert got[i].rule == rule and got[i].verdict in ((verdict,) if verdict else ("allow", "block"))
    assert (got[2].host, got[2].path) == ("www.example.com", "/en/1") and (got[6].host, got[7].path) == ("", "")
    assert url_models.judge_urls(pages.limit(0)).count() == 0


def test_whole_addresses_are_scored(spark):
    urls = ["http://a.com/?good=yes", "http://b.net/es/?bad=ads", "http://c.org/?good=yes", "HTTP://C.org/?bad=ads", "good=yes", "bad=ads", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    score = {r.page_id: r.score for r in url_models.judge_urls(pages).collect()}
    assert len(score) == len(urls) and score[2] > score[3] and score[4] > score[5]


def test_address_scores_equal_direct_counts(spark):
    rng = random.Random(5)
    hosts = [f"{rng.choice('abc')}{rng.choice('xyz')}.{end}" for end in ("com", "net", "org") for _ in range(6)]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(['es', 'fr', 'en'])}/{rng.randint(1, 99)}?q={rng.choice('ab')}" for _ in range(80)]
    urls += [urls[0], None, "", "no address", "http://Localhost:80/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_models.judge_urls(pages).collect()}
    assert len(got) == len(urls)

    def grams(url: str | None) -> list[str]:
        front, mark, rest = (url or "").partition("://")
        host = re.match("[^/?#]*", rest)[0]
        shape = front + mark + (host.lower().rpartition(".")[0] or host.lower()) + rest[len(host) :]
        padded = "^^^" + re.sub("[0-9]", "0", shape) + "$"
        return [padded[k : k + 4] for k in range(len(padded) - 3)]

    seen = {"allow": Counter(), "block": Counter()}
    for i, url in enumerate(urls):
        if got[i].rule:
            seen[got[i].verdict].update(g[k:] for g in grams(url) for k in range(3))
            seen[got[i].verdict].update("<" + g[k:3] for g in grams(url) for k in range(3))

    def log_p(side: str, gram: str) -> float:
        p = 1 / 64
        for k in (2, 1, 0):
            p = (seen[side][gram[k:]] + 2 * p) / (seen[side]["<" + gram[k:3]] + 2)
        return np.log(p)

    for i, url in enumerate(urls):
        gains = [log_p("allow", g) - log_p("block", g) for g in grams(url)]
        assert np.isclose(got[i].score, np.mean(gains)), url


def test_automaton_accepts_one_edit():
    terms = [toxicity.Term("rascal", True, 1), toxicity.Term("gru", False, 0)]
    machine = toxicity.build_automaton(terms)
    words = {"rascal": 1, "rscal": 2, "rasscal": 2, "rascol": 2, "rascals": 2, "rasols": 0, "xascal": 0, "gruff": 1, "gr": 0}
    data = np.frombuffer("".join(words).encode(), np.uint8)
    end = np.cumsum([len(w) for w in words])
    assert toxicity.run_automaton(machine, data, end - [len(w) for w in words], end).tolist() == list(words.values())


def _edits(a: str, b: str) -> int:
    """Insertions, deletions, replacements and swaps of neighbours that lead from ``a`` to ``b``."""
    cost = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i * j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            cost[i, j] = min(cost[i - 1, j] + 1, cost[i, j - 1] + 1, cost[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                cost[i, j] = min(cost[i, j], cost[i - 2, j - 2] + 1)
    return cost[len(a), len(b)]


def test_misspellings_equal_edit_distance():
    rng = random.Random(11)
    for _ in range(60):
        texts = {"".join(rng.choices("abc", k=rng.randint(3, 5))) for _ in range(4)}
        terms = [toxicity.Term(t, rng.random() < 0.5, rng.randint(0, 2)) for t in sorted(texts)]
        words = ["".join(rng.choices("abcd", k=rng.randint(1, 7))) for _ in range(200)]

        def label(word: str) -> int:
            best = 0
            for t in terms:
                for w in [word] if t.whole else [word[:k] for k in range(1, len(word) + 1)]:
                    if w == t.text:
                        return 1
                    near = t.slack == 2 and _edits(w, t.text) <= 1
                    if near or t.slack and w[0] == t.text[0] and _edits(w[1:], t.text[1:]) <= 1:
                        best = 2
            return best

        data = np.frombuffer("".join(words).encode(), np.uint8)
        end = np.cumsum([len(w) for w in words])
        got = toxicity.run_automaton(toxicity.build_automaton(terms), data, end - [len(w) for w in words], end)
        assert got.tolist() == [label(w) for w in words]


def test_quotation_is_told_from_abuse():
    # Made-up lines around a hit.
    assert toxicity.is_quoted('The review said "what a ', '" and closed.')
    assert toxicity.is_quoted("They called it ", " in the article")
    assert not toxicity.is_quoted("you are a ", " and you know it")


def test_classifiers_on_held_out_rows(spark, empty):
    rng = random.Random(3)
    plain = ["stone", "river", "paper", "light", "window", "garden", "music", "letter"]
    rows, labels = [], []
    for i in range(500):
        toxic, good = i % 4 == 0, i % 3 != 0
        words = rng.choices(plain, k=40) + (["grumbleface"] * 2 if toxic else [])
        rng.shuffle(words)
        text = " ".join(words) + f" {i}." if good else "### ".join(words) + f" {i}"
        rows.append((i, text, "x"))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x")], "doc_id long, text string, toxicity string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    training = "doc_id % 5 <> 0"
    from pyspark.sql import functions as F

    model = toxicity.fit_toxicity(docs, marks, F.expr(training))
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.5) == bool(t) for i, _, t in labels) and got[900] == got[901] < 0.5
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    machine = quality_model.fit_quality(docs, marks, F.expr(training))
    got = {r.doc_id: r.quality for r in quality_model.score_quality(docs, machine).collect()}
    held = [(got[i] >= 0.5) == bool(q) for i, q, _ in labels if i % 5 == 0]
    assert sum(held) >= 0.97 * len(held) and 0 <= got[900] <= 1
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, marks.limit(0))).count() == 0


def test_sum_of_squares_equals_all_pairs():
    rng = np.random.default_rng(0)
    k = len(quality_model.STRUCTURE)
    fm = quality_model.FactorisationMachine(0.3, rng.normal(size=8 + k), rng.normal(size=(8 + k, 3)), np.zeros(k), np.ones(k))
    word, first, dense = fm.features(pa.array(["b a b c.", "", "x Y"]))
    for i, logit in enumerate(fm.logit(word, first, dense)):
        own = word[first[i] : first[i + 1]]
        ids = [*own, *range(8, 8 + k)]
        x = [*[len(own) ** -0.5] * len(own), *dense[i]] if len(own) else dense[i]
        pairs = sum(x[p] * x[q] * (fm.factor[ids[p]] @ fm.factor[ids[q]]) for p in range(len(ids)) for q in range(p))
        assert np.isclose(logit, fm.bias + sum(fm.weight[j] * v for j, v in zip(ids, x)) + pairs)


def test_reordered_item_is_found(spark, docs, empty):
    item = "one two three four five six seven eight nine ten eleven twelve"
    words = item.split()
    rows = [(1, f"start {item} end"), (2, " ".join([*words[6:], "gap", *words[:6]])), (3, " ".join(words[:5])), (4, None)]
    found = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item, 1), (8, None, 1), (9, "", 1)], "item_id long, text string, doc_id long")
    got = {r.doc_id: (r.item_id, r.coverage, len(r.tiles)) for r in tilings.find_leaks(found, items).collect()}
    assert got == {1: (7, 1.0, 1), 2: (7, 1.0, 2)}
    assert {r.doc_id for r in tilings.drop_contaminated(found, items, block_chars=10).collect()} == {3, 4}
    assert tilings.find_leaks(empty, items).count() == 0 == tilings.find_leaks(docs, items.limit(0)).count()
