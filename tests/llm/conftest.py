"""A small corpus with the odd rows that operators must take: nulls, blanks, copies and clashing columns."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, label int, score double, kept string"


@pytest.fixture(scope="session", autouse=True)
def importable_by_workers():
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Made-up prose over a small alphabet, so that runs of words repeat, with odd rows at the end."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 90))) + ".") for i in range(60)]
    near = [(100 + i, rows[i][1].replace(" ", "  ", 1).upper() + " end") for i in range(0, 30, 2)]
    odd = [(200, None), (201, ""), (202, " \n\t"), (203, "x"), (204, "a b\n" * 3000), (205, rows[3][1])]
    return rows + near + odd + [(5, rows[5][1])]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, 0.5, "own") for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
