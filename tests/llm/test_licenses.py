"""Licence labels against a search word by word."""

from __future__ import annotations

import re

from keyway.llm import licenses

# Made-up documents around notices as they are printed, changed and cut.
TEXTS = [
    (1, "Some story. Released under the MIT License. More of it."),
    (2, "All rights reserved. Text. ALL RIGHTS\nreserved!"),
    (3, "all rights are reserved, cc-by, Cc By"),
    (4, "This work is now licensed under the GNU General Public License, version 3."),
    (5, "A note under the kind License of the mit released the version 2"),
    (6, "Redistribution and use in source or binary forms, with or without modification, are permitted provided that these following conditions are met"),
    (7, None),
    (8, ""),
    (9, " ,;\n"),
    (10, "word " * 30000 + "licensed under the Apache License Version 2.0"),
    (11, "Redistribution and use in source, then " + "other words follow " * 9 + "following conditions are met"),
    (12, "cc"),
    (13, "été cc by x cc byé CC (BY) naïve"),
    (1, "Some story. Released under the MIT License. More of it."),
    (1, "Another text with the same id"),
    (None, "Licensed under CC BY-NC 4.0."),
]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_labels_and_places(spark):
    df = spark.createDataFrame([(i, t, "own", 1) for i, t in TEXTS], "doc_id long, text string, labels string, words int").repartition(4)
    got = licenses.scan_licenses(df).collect()
    want = []
    for i, text in TEXTS:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        at = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in at]
        want.append((i, len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))))
    order = lambda rows: sorted(rows, key=repr)
    assert order((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == order(want)
    labels = {(r.doc_id, r.n_words): r.labels for r in got if r.labels}
    assert labels == {
        (1, 10): "mit", (2, 7): "reserved", (3, 8): "cc-by", (4, 13): "gpl,gpl-3.0", (6, 21): "bsd", (10, 30008): "apache-2.0", (13, 8): "cc-by", (None, 7): "cc-by,cc-by-nc-4.0"
    }
    assert all((r.score > 0) == bool(r.labels) and 0 <= r.score <= 1 for r in got)
    assert next(r.score for r in got if r.doc_id == 6) < 1
    assert licenses.scan_licenses(df.limit(0)).count() == 0


def test_shares_equal_a_search_over_all_places(spark):
    notice = "alpha beta gamma delta epsilon zeta eta theta"
    places = licenses.notice_places(spark, (("own", notice),))
    cases = [notice, "x y " + notice.replace("delta", "delta new"), notice.replace("gamma ", ""), notice + " " + notice, "alpha beta gamma", notice[::-1]]
    df = spark.createDataFrame([(i, t.split()) for i, t in enumerate(cases)], "k int, words array<string>")
    runs = {tuple(notice.split()[j : j + 3]) for j in range(6)}
    for r in licenses.find_notices(df, ["k"], places, min_share=0.3).collect():
        words = cases[r.k].split()[r.first : r.last + 1]
        held = {tuple(words[j : j + 3]) for j in range(len(words))} & runs
        assert abs(r.share - len(held) / 6) < 1e-9
    found = licenses.find_notices(df, ["k"], places).groupBy("k").count().collect()
    assert sorted(map(tuple, found)) == [(0, 1), (1, 1), (3, 2)]
