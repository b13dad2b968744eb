"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyway.llm.blocks import find_words, shingle_hashes


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from training; null ids do not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, training: Column, per_class: int
) -> list[tuple[str, int]]:
    """About ``per_class`` training documents of each class, the same ones on every call.

    The labels are thinned first, by a hash of the id, to the bound; only then are texts read, so
    what reaches the driver does not grow with the corpus.
    """
    marked = labels.where(training & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")).distinct()
    size = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for value, count in size.items():
        share = F.when(F.col("label") == value, F.lit(min(1.0, per_class / count))).otherwise(share)
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = marked.where(spot < share)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    found = rows.toArrow().to_pylist()
    found.sort(key=lambda r: (r["doc_id"], r["label"], r["text"] or ""))
    return [(r["text"] or "", int(r["label"])) for r in found]


def drop_near_copies(sample: list[tuple[str, int]], hashes: int = 4) -> list[tuple[str, int]]:
    """The sample without texts that share their smallest shingle with an earlier one.

    Copies would make the words of one text look typical of its class.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for text, label in sample:
        runs, _ = shingle_hashes(find_words(pa.array([text])), 5)
        keys = {(k, int((runs ^ np.uint64(0x5851F42D4C957F2D * (k + 1) % (1 << 64))).min())) for k in range(hashes)} if len(runs) else set()
        if not keys & seen:
            kept.append((text, label))
        seen |= keys
    return kept
