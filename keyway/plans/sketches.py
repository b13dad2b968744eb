"""Approximate sizing reports: distinct records per feed, hot partition keys, partition-size
quantiles and range split points.

Each is one or two passes of combinable sketches (HyperLogLog++, Greenwald-Khanna quantiles,
Misra-Gries heavy hitters) that Spark merges across tasks, so memory per task is bounded by the
sketch, not by the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.operators.keys import dedup_primary_key
from keyway.operators.parse import parse_pairs
from keyway.session import fresh_dir
from keyway.sources.tables import read_lines, read_table


def packed_pair(first: Column, second: Column) -> Column:
    """(first, second) as one BIGINT: an exact, order-keeping encoding of the pair."""
    return F.shiftleft(first.cast("bigint"), 32).bitwiseOR(second.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))


def approx_distinct_pairs(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per source feed, an estimate of the distinct records its files carry (HyperLogLog++).

    With a relative standard deviation of 1% the estimate stays well within 5% of the exact count.
    A line's feed is the landing-log feed of its file; the landing log is reduced to distinct
    (file, feed) before the join so repeated deliveries do not repeat lines.
    """
    feeds = read_table(spark, base_dir, "landing_files").select("file_path", "feed").dropDuplicates()
    pairs = parse_pairs(read_lines(spark, base_dir, ("file_path", "value")), keep=("file_path",))
    tagged = pairs.join(feeds, "file_path")
    return tagged.groupBy("feed").agg(
        F.approx_count_distinct(packed_pair(F.col("first"), F.col("second")), rsd).cast("double").alias("distinct_pairs")
    )


def _heavy_hitters(capacity: int):
    """Per task: exact counts of the task's keys reduced to a Misra-Gries summary of ``capacity``
    counters (each count lowered by the (capacity+1)-th largest), plus the task's line total."""

    def summarize(batches):
        keys, total = [], 0
        for pdf in batches:
            keys.append(pdf["first"].to_numpy(dtype=np.int64))
            total += len(pdf)
        if not keys:
            return
        values, counts = np.unique(np.concatenate(keys), return_counts=True)
        if len(counts) > capacity:
            cut = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
            counts = counts - cut
            keep = counts > 0
            values, counts = values[keep], counts[keep]
        yield pd.DataFrame({"first": values.astype(np.int64), "count": counts.astype(np.int64), "total": 0})
        yield pd.DataFrame({"first": [None], "count": [0], "total": [total]}).astype(
            {"first": "Int64", "count": "int64", "total": "int64"}
        )

    return summarize


def approx_hot_partition_keys(
    spark: SparkSession, base_dir: str, share: float = 0.01, error: float = 0.0005
) -> DataFrame:
    """Partition keys that carry at least ``share`` of the parsed lines, in one pass.

    Each task keeps ``1/error`` counters; summing the summaries undercounts any key by at most
    ``error`` times the line total. Keys whose lower bound reaches ``0.75 * share`` are reported,
    which keeps every key at ``share`` or above and drops every key under half of it.
    """
    capacity = int(np.ceil(1.0 / error))
    pairs = parse_pairs(read_lines(spark, base_dir, ("value",))).select("first")
    summaries = pairs.mapInPandas(_heavy_hitters(capacity), "first long, count long, total long")
    merged = summaries.groupBy("first").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    path = _stage_dir(spark, "heavy-hitters")
    merged.write.parquet(path)
    merged = spark.read.parquet(path)
    total = merged.where(F.col("first").isNull()).agg(F.sum("total")).first()[0] or 0
    keys = merged.where(F.col("first").isNotNull() & (F.col("count") >= F.lit(0.75 * share * total)))
    return keys.select(F.col("first").cast("int").alias("first"), F.col("count").cast("double").alias("lines_est"))


QUANTILES = (0.5, 0.9, 0.99, 1.0)


def approx_partition_size_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of partition size (distinct seconds per first) from a merged quantile sketch."""
    records = dedup_primary_key(parse_pairs(read_lines(spark, base_dir, ("value",))), ["first", "second"])
    sizes = records.groupBy("first").agg(F.count(F.lit(1)).alias("size"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = sizes.agg(F.percentile_approx("size", qs, accuracy).alias("v"))
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("size")))).select(
        F.col("q").cast("double").alias("q"), F.col("size").cast("bigint").alias("size")
    )


def range_split_points(spark: SparkSession, base_dir: str, ranges: int = 16, accuracy: int = 10_000) -> DataFrame:
    """Boundaries of ``first`` that cut the distinct records into ``ranges`` ranges of about equal size.

    A quantile sketch over the records' ``first`` gives a candidate key per boundary; one more
    pass counts, for each candidate, the records below it, the records on it and the next key
    above it, and the boundary is whichever of candidate and next key lands closer to its target.
    Boundaries never decrease.
    """
    records = dedup_primary_key(parse_pairs(read_lines(spark, base_dir, ("value",))), ["first", "second"])
    records = records.select("first")
    path = _stage_dir(spark, "split-points")
    records.write.parquet(path)
    records = spark.read.parquet(path)
    ks = list(range(1, ranges))
    cands = records.agg(
        F.percentile_approx("first", [k / ranges for k in ks], accuracy).alias("c"), F.count(F.lit(1)).alias("n")
    ).first()
    n, cand = cands["n"], [int(v) for v in cands["c"]] if cands["c"] else []
    if n == 0:
        return spark.createDataFrame([], "idx int, split int")
    aggs = []
    for i, v in enumerate(cand):
        aggs += [
            F.count_if(F.col("first") < F.lit(v)).alias(f"below{i}"),
            F.min(F.when(F.col("first") > F.lit(v), F.col("first"))).alias(f"next{i}"),
            F.count_if(F.col("first") == F.lit(v)).alias(f"on{i}"),
        ]
    stats = records.agg(*aggs).first()
    out, prev = [], None
    for i, k in enumerate(ks):
        target = k * n / ranges
        v, below, on, nxt = cand[i], stats[f"below{i}"], stats[f"on{i}"], stats[f"next{i}"]
        best = v
        if nxt is not None and abs(below + on - target) < abs(below - target):
            best = nxt
        if prev is not None and best < prev:
            best = prev
        out.append((k, int(best)))
        prev = best
    return spark.createDataFrame(out, "idx int, split int")


def _stage_dir(spark: SparkSession, label: str) -> str:
    return fresh_dir(spark, label)
