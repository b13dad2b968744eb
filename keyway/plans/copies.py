"""Comparing and aligning two copies of a keyed table, say one filled row by row and one in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.operators.bulk import bulk_load
from keyway.plans import writes as W
from keyway.plans.ingest import _store_with
from keyway.session import fresh_dir, work_dir
from keyway.sources.store import KeyedStore
from keyway.sources.tables import read_table


def in_differing_ranges(pairs: DataFrame, ranges: int = 4096, parts: int = 64) -> DataFrame:
    """The rows of ``pairs`` in those ranges of ``first`` where two copies do not hold the same pairs.

    ``pairs`` has ``first``, ``second`` and ``side``: -1 for rows of one copy, 1 for those of the other;
    a copy holds no pair twice. Per range a count and a checksum that ignores order are compared, and
    ranges that differ are compared again in ``parts`` smaller ones. Only these digests are shuffled.
    """
    low, high = pairs.agg(F.min("first"), F.max("first")).first()
    if low is None:
        return pairs
    for count in (ranges, ranges * parts):
        numbered = pairs.withColumn("_range", F.width_bucket("first", F.lit(float(low)), F.lit(float(high) + 1), F.lit(count)))
        # Equal hashes of both copies cancel out.
        digest = numbered.groupBy("_range").agg(
            F.sum("side").alias("more"), F.bit_xor(F.xxhash64(F.col("first").cast("long"), F.col("second").cast("long"))).alias("rest")
        )
        differ = digest.where("more <> 0 OR rest <> 0").select("_range")
        # At most ``count`` numbers, whatever the size of the table.
        pairs = numbered.join(F.broadcast(differ), "_range", "left_semi").drop("_range")
    return pairs


def align_copies(left: KeyedStore, right: KeyedStore, keyspace: str, table: str) -> DataFrame:
    """Gives each copy of a key-only table of ``(first, second)`` the pairs that only the other holds.

    Pairs keep their write time and ttl. Returns one row per ``first`` whose pairs differed: the pairs of
    each copy before (``left_pairs``, ``right_pairs``) and those it received (``added_to_left``,
    ``added_to_right``). What is missing is written to the shared work folder before a copy is touched; after a
    stop between the two, another call adds the rest. Copies that are equal are left as they are.
    """
    spark = left.spark
    rows = [store.table(keyspace, table).select(*W.WRITE_COLUMNS, F.lit(side).alias("side")) for store, side in ((left, -1), (right, 1))]
    pairs = in_differing_ranges(rows[0].unionByName(rows[1]))
    held = pairs.groupBy("first", "second").agg(
        F.sum("side").alias("side"), F.max("write_ts").alias("write_ts"), F.max_by("ttl", "write_ts").alias("ttl")
    )
    path = fresh_dir(spark, "compared")
    held.write.parquet(path)
    held = spark.read.parquet(path)
    for store, only_other in ((left, 1), (right, -1)):
        missing = held.where(F.col("side") == only_other).drop("side")
        if not missing.isEmpty():
            store.upsert(keyspace, table, missing, staged=True)
    counts = held.groupBy("first").agg(
        F.count_if(F.col("side") <= 0).alias("left_pairs"),
        F.count_if(F.col("side") >= 0).alias("right_pairs"),
        F.count_if(F.col("side") > 0).alias("added_to_left"),
        F.count_if(F.col("side") < 0).alias("added_to_right"),
    )
    return counts.where("added_to_left + added_to_right > 0")


def align_row_and_bulk_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both pairs tables kept in two copies, one taking the row-mode loads of the write log and one the
    bulk loads, then aligned: what differed per ``first``, and how many pairs each copy received."""
    row_writes, load_runs = (read_table(spark, base_dir, t) for t in ("row_writes", "load_runs"))
    tables = (W.PAIRS, W.ARCHIVE)
    by_row, in_bulk = (_store_with(spark, base_dir, label, restore=tables) for label in ("by_row", "in_bulk"))
    out = None
    for name in tables:
        rows, bulk = (W.applicable_writes(row_writes, load_runs.where(F.col("mode") == mode), *name) for mode in ("row", "bulk"))
        by_row.upsert(*name, rows.select(*W.WRITE_COLUMNS))
        bulk_load(in_bulk, *name, bulk, f"{work_dir(spark)}/staging", delete_staged=True)
        found = align_copies(by_row, in_bulk, *name).select(
            F.lit(name[0]).alias("keyspace_name"),
            F.col("first").cast("int").alias("first"),
            F.col("left_pairs").alias("row_pairs"),
            F.col("right_pairs").alias("bulk_pairs"),
            F.col("added_to_left").alias("added_to_row"),
            F.col("added_to_right").alias("added_to_bulk"),
        )
        out = found if out is None else out.unionByName(found)
    return out


ALIGNED_PAIRS_SQL = """
WITH held AS (
  SELECT keyspace_name, "first", "second", true AS by_row, true AS in_bulk FROM table_rows
  WHERE table_name = 'pairs' AND keyspace_name IN ('ingest', 'archive')
  UNION ALL
  SELECT r.keyspace_name, w."first", w."second", r.mode = 'row', r.mode = 'bulk'
  FROM row_writes w JOIN load_runs r ON r.load_id = w.load_id
  WHERE w."first" IS NOT NULL AND w."second" IS NOT NULL AND r.mode IN ('row', 'bulk')
    AND r.table_name = 'pairs' AND r.keyspace_name IN ('ingest', 'archive')
), pairs AS (
  SELECT keyspace_name, "first", "second", bool_or(by_row) AS by_row, bool_or(in_bulk) AS in_bulk FROM held GROUP BY 1, 2, 3
)
SELECT keyspace_name, "first", count(*) FILTER (by_row) AS row_pairs, count(*) FILTER (in_bulk) AS bulk_pairs,
       count(*) FILTER (NOT by_row) AS added_to_row, count(*) FILTER (NOT in_bulk) AS added_to_bulk
FROM pairs GROUP BY 1, 2 HAVING NOT bool_and(by_row AND in_bulk)"""
