"""Quality classifier: a factorisation machine over hashed words and the structure of a text.

Every word occurrence is a feature, and so is each structure statistic; pairs of features interact
through low-rank factors. The sum over all pairs is half of (square of the sum minus sum of the
squares), so a text is scored in time linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.llm.blocks import Words, find_words, split_blocks
from keyway.llm.samples import drop_near_copies, held_out, labelled_sample

STRUCTURE = (
    "length", "word length", "capitals", "digits", "marks", "stops", "lines", "repeats", "near repeats", "long words",
)
_KINDS = np.zeros((5, 256), bool)
_KINDS[0, 65:91] = True
_KINDS[1, 48:58] = True
_KINDS[2, [ord(c) for c in "#*$%&<>{}[]|\\^~=+_@"]] = True
_KINDS[3, [ord(c) for c in ".,;:?!'\""]] = True
_KINDS[4, 10] = True


def text_structure(words: Words) -> np.ndarray:
    """The statistics named in ``STRUCTURE`` for every text, each roughly between 0 and 1."""
    n = np.diff(words.offsets)
    counts = np.diff(words.first)
    size, tokens = np.maximum(n, 1), np.maximum(counts, 1)
    out = np.zeros((len(n), len(STRUCTURE)))

    def per_text(hits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(hits)])
        return total[bounds[1:]] - total[bounds[:-1]]

    h, long = words.hash, words.end - words.start
    out[:, 0] = np.log1p(counts) / 10
    out[:, 1] = per_text(long, words.first) / tokens / 20
    for k in range(5):
        out[:, 2 + k] = per_text(_KINDS[k][words.data], words.offsets) / size
    for k, back in ((7, 1), (8, 3)):
        same = np.zeros(len(h), bool)
        same[back:] = h[back:] == h[:-back]
        out[:, k] = per_text(same, words.first) / tokens
    out[:, 9] = per_text(long > 20, words.first) / tokens
    return out


@dataclass
class FactorisationMachine:
    """Bias, weight per feature and factors per feature; the last rows belong to the structure."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    @property
    def buckets(self) -> int:
        return len(self.weight) - len(STRUCTURE)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word buckets, the range of words per text and the standardised structure."""
        words = find_words(texts)
        dense = np.clip((text_structure(words) - self.centre) / self.scale, -5, 5)
        return (words.hash % np.uint64(self.buckets)).astype(np.int64), words.first, dense

    def sums(self, word: np.ndarray, first: np.ndarray, dense: np.ndarray) -> tuple[np.ndarray, ...]:
        """The linear part, the sums of factors and the sums of their squares, per text."""
        value = 1 / np.sqrt(np.maximum(np.diff(first), 1))
        table = np.hstack([self.weight[:, None], self.factor, (self.factor**2).sum(1, keepdims=True)])
        total = np.zeros((len(first) - 1, table.shape[1]))
        full = np.flatnonzero(np.diff(first))
        if len(full):
            total[full] = np.add.reduceat(table[word], first[full], axis=0)
        total[:, :-1] *= value[:, None]
        total[:, -1] *= value**2
        own = table[self.buckets :]
        total[:, :-1] += dense @ own[:, :-1]
        total[:, -1] += dense**2 @ own[:, -1]
        return total[:, 0], total[:, 1:-1], total[:, -1]

    def logit(self, word: np.ndarray, first: np.ndarray, dense: np.ndarray) -> np.ndarray:
        linear, factors, squares = self.sums(word, first, dense)
        return self.bias + linear + ((factors**2).sum(1) - squares) / 2

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(*self.features(texts)), -30, 30)))


def fit_machine(
    sample: Sequence[tuple[str, int]],
    buckets: int = 1 << 14,
    rank: int = 4,
    epochs: int = 12,
    batch: int = 64,
    rate: float = 0.05,
    penalty: float = 1e-4,
    seed: int = 7,
) -> FactorisationMachine:
    """Fits the machine to ``(text, label)`` pairs by AdaGrad on the logistic loss.

    With a single class, or no sample at all, the machine knows only the share of label 1 (a half
    without a sample).
    """
    rng = np.random.default_rng(seed)
    texts, y = pa.array([t for t, _ in sample], pa.string()), np.array([label for _, label in sample], float)
    k = len(STRUCTURE)
    fm = FactorisationMachine(0.0, np.zeros(buckets + k), np.zeros((buckets + k, rank)), np.zeros(k), np.ones(k))
    share = (y.sum() + 1) / (len(y) + 2)
    fm.bias = float(np.log(share / (1 - share)))
    if len(set(y)) < 2:
        return fm
    raw = text_structure(find_words(texts))
    fm.centre, fm.scale = raw.mean(0), np.maximum(raw.std(0), 1e-3)
    fm.factor = rng.normal(0, 0.01, fm.factor.shape)
    word, first, dense = fm.features(texts)
    seen_w, seen_v, seen_b = np.full(len(fm.weight), 1e-2), np.full(fm.factor.shape, 1e-2), 1e-2
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at : at + batch]
            counts = first[rows + 1] - first[rows]
            bounds = np.concatenate([[0], np.cumsum(counts)])
            ids = word[np.arange(bounds[-1]) + np.repeat(first[rows] - bounds[:-1], counts)]
            _, factors, _ = fm.sums(ids, bounds, dense[rows])
            p = 1 / (1 + np.exp(-np.clip(fm.logit(ids, bounds, dense[rows]), -30, 30)))
            g = (p - y[rows]) * balance[rows] / len(rows)
            value = 1 / np.sqrt(np.maximum(counts, 1))
            owner = np.repeat(np.arange(len(rows)), counts)
            gw, gv = np.zeros_like(fm.weight), np.zeros_like(fm.factor)
            gx = (g * value)[owner]
            gw[:buckets] = np.bincount(ids, gx, buckets)
            square = np.bincount(ids, (g * value**2)[owner], buckets)
            for f in range(rank):
                gv[:buckets, f] = np.bincount(ids, gx * factors[owner, f], buckets) - square * fm.factor[:buckets, f]
            gw[buckets:] = g @ dense[rows]
            gv[buckets:] = dense[rows].T @ (g[:, None] * factors) - (g @ dense[rows] ** 2)[:, None] * fm.factor[buckets:]
            gw += penalty * fm.weight * (gw != 0)
            gv += penalty * fm.factor * (gv != 0)
            seen_w += gw**2
            seen_v += gv**2
            seen_b += g.sum() ** 2
            fm.weight -= rate * gw / np.sqrt(seen_w)
            fm.factor -= rate * gv / np.sqrt(seen_v)
            fm.bias -= rate * g.sum() / np.sqrt(seen_b)
    return fm


def fit_quality(
    docs: DataFrame, labels: DataFrame, training: Column | None = None, per_class: int = 1500
) -> FactorisationMachine:
    """Fits the machine to at most about ``per_class`` labelled documents of each class."""
    training = F.lit(True) if training is None else training
    return fit_machine(drop_near_copies(labelled_sample(docs, labels, "quality", training, per_class)))


def score_quality(docs: DataFrame, model: FactorisationMachine, column: str = "quality") -> DataFrame:
    """``docs`` with its columns and a last one, named ``column``, from 0 to 1.

    Null and empty texts are scored by the structure of an empty text. A column of ``docs`` that has
    the name already is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_blocks(batch):
                score = pa.array(model.score(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, score], [*part.schema.names, column])

    docs = docs.drop(column)
    return docs.mapInArrow(run, docs.withColumn(column, F.lit(0.0)).schema)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out third."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    out = held_out(F.col("doc_id"), 3, 1)
    return score_quality(docs, fit_quality(docs, labels, ~out)).select(
        "doc_id",
        out.alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
    )
