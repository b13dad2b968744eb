"""Connected components of links, as DataFrame steps and within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyway.session import fresh_dir


def connected(links: DataFrame) -> DataFrame:
    """The components of undirected ``links`` (``a``, ``b``, both BIGINT).

    Returns ``id`` and ``root``, the smallest id of its component, for every id that is not itself a
    root. Alternates large-star and small-star steps until every component is a star around its root,
    which takes few rounds even for long chains. Every round is a set of combinable aggregations whose
    outcome is written to the shared folder.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges = _written(edges.distinct())
    while not _only_stars(edges):
        # Every id moves from its smaller neighbour to that one's smallest neighbour,
        low = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        moved = edges.join(low, "b", "left").select("a", F.coalesce("m", "b").alias("b"))
        # then the smaller neighbours of an id, and the id itself, to the smallest of them.
        least = moved.join(moved.groupBy("a").agg(F.min("b").alias("m")), "a")
        edges = least.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = _written(edges.distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).distinct()


def _written(edges: DataFrame) -> DataFrame:
    path = fresh_dir(edges.sparkSession, "links")
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every id that has a smaller neighbour has just one, which has none itself."""
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("to")).union(edges.select("b", F.lit(None)))
    ids = ends.groupBy("id").agg(F.min("to").alias("low"), F.max("to").alias("high"), F.count("*").alias("n"), F.count("to").alias("up"))
    return not ids.agg(F.max((F.col("low") < F.col("high")) | F.col("up").between(1, F.col("n") - 1))).first()[0]


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes 0 to ``count`` - 1 the smallest node that links ``a[i]``-``b[i]`` reach."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root
