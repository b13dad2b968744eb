"""Approximate reports checked against exact brute-force counts within their stated bounds."""

from __future__ import annotations

import pytest

from keyway.plans import sketches as S
from keyway.plans.parse_sql import PARSED_LINES_CTE
from tests.conftest import duck, scale_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_pairs_per_feed_within_five_percent(spark, scale):
    base = scale_dir(scale)
    exact = dict(duck(base).execute(PARSED_LINES_CTE + """
        , feeds AS (SELECT DISTINCT file_path, feed FROM landing_files)
        SELECT f.feed, count(DISTINCT (p."first", p."second")) FROM parsed_lines p
        JOIN feeds f ON f.file_path = p.file_path WHERE p."first" IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.feed: r.distinct_pairs for r in S.approx_distinct_pairs(spark, base).collect()}
    assert set(got) == set(exact)
    for feed, n in exact.items():
        assert abs(got[feed] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_hot_keys_cover_one_percent_and_skip_half_percent(spark, scale):
    base = scale_dir(scale)
    con = duck(base)
    counts = dict(con.execute(PARSED_LINES_CTE + """
        SELECT "first", count(*) FROM parsed_lines WHERE "first" IS NOT NULL GROUP BY 1""").fetchall())
    m = sum(counts.values())
    got = {r.first: r.lines_est for r in S.approx_hot_partition_keys(spark, base).collect()}
    for k, c in counts.items():
        if c >= 0.01 * m:
            assert k in got
        if c < 0.005 * m:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * m


@pytest.mark.parametrize("scale", SCALES)
def test_partition_size_quantiles_rank_within_one_percent(spark, scale):
    base = scale_dir(scale)
    sizes = sorted(r[0] for r in duck(base).execute(PARSED_LINES_CTE + """
        SELECT count(DISTINCT "second") FROM parsed_lines WHERE "first" IS NOT NULL GROUP BY "first" """).fetchall())
    n = len(sizes)
    got = {r.q: r.size for r in S.approx_partition_size_quantiles(spark, base).collect()}
    assert sorted(got) == list(S.QUANTILES)
    for q, size in got.items():
        ranks = [i + 1 for i, s in enumerate(sizes) if s == size]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_range_split_points_near_best(spark, scale):
    base = scale_dir(scale)
    firsts = [r[0] for r in duck(base).execute(PARSED_LINES_CTE + """
        SELECT "first" FROM (SELECT DISTINCT "first", "second" FROM parsed_lines WHERE "first" IS NOT NULL)""").fetchall()]
    n = len(firsts)
    keys = sorted(set(firsts))
    below, acc = {}, 0
    from collections import Counter

    per = Counter(firsts)
    for k in keys:
        below[k] = acc
        acc += per[k]
    got = sorted((r.idx, r.split) for r in S.range_split_points(spark, base).collect())
    assert [i for i, _ in got] == list(range(1, 16))
    splits = [s for _, s in got]
    assert splits == sorted(splits)
    for k, split in got:
        target = k * n / 16
        best = min(abs(c - target) for c in below.values())
        assert abs(below[split] - target) <= best + 0.01 * n
