"""Components of links against a search by hand."""

from __future__ import annotations

import random

import pytest

from keyway.llm.components import connected


def roots(links):
    root = {i: i for link in links for i in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: r for i, r in root.items() if i != r}


RNG = random.Random(5)
CASES = {
    "none": [],
    "loops and repeats": [(1, 1), (4, 3), (3, 4), (4, 3)],
    "stars": [(9, 1), (1, 8), (7, 2)],
    "chain": [(i, i + 1) for i in range(-20, 40)],
    "two smaller neighbours": [(3, 1), (3, 2)],
    "random": [(RNG.randrange(300), RNG.randrange(300)) for _ in range(170)],
}


@pytest.mark.parametrize("links", CASES.values(), ids=CASES)
def test_smallest_id_of_each_component(spark, links):
    got = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.id for r in got})
    assert {r.id: r.root for r in got} == roots(links)
