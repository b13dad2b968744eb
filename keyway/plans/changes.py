"""Upserts that rewrite only what changes: large tables kept as one folder per bucket of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.operators.keys import latest_per_key
from keyway.plans import writes as W
from keyway.plans.history import in_micros
from keyway.plans.ingest import MERGED_TABLES
from keyway.session import fresh_dir
from keyway.sources.tables import read_table


def _replace_buckets(rows: DataFrame, path: str) -> None:
    """Writes ``rows`` as the whole contents of the buckets they lie in; other buckets keep their files."""
    laid = rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", "first", "second")
    laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def store_buckets(rows: DataFrame, path: str, key: Sequence[str], buckets: int = 64) -> None:
    """Starts a bucketed table at ``path`` with the latest of ``rows`` per key."""
    bucket = F.pmod(F.hash("first"), F.lit(buckets)).alias("bucket")
    _replace_buckets(_latest(rows, key).select("*", bucket), path)


def _latest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return latest_per_key(rows, key, values=[c for c in ("second",) if c not in key]).select(*W.WRITE_COLUMNS)


def upsert_buckets(writes: DataFrame, path: str, key: Sequence[str], buckets: int = 64) -> DataFrame:
    """Applies ``writes`` to the table at ``path``; returns the rows that it stores anew.

    Per key the latest write wins. The result has the stored columns and ``change``: ``added`` or
    ``changed``. Only buckets that hold such a row are rewritten, so a batch applied twice rewrites
    nothing. Their new contents are complete in the shared work folder before the table is touched,
    and stay there, should the rewrite stop midway.
    """
    spark = writes.sparkSession
    bucket = F.pmod(F.hash("first"), F.lit(buckets)).alias("bucket")
    batch = fresh_dir(spark, "batch")
    _latest(writes, key).select("*", bucket).write.parquet(batch)
    incoming = spark.read.parquet(batch)
    hit = [r.bucket for r in incoming.select("bucket").distinct().collect()]  # at most one row per bucket
    stored = spark.read.parquet(path).where(F.col("bucket").isin(hit))
    row = F.struct("write_ts", "second", "ttl")
    both = stored.select("*", F.lit(True).alias("old")).unionByName(incoming.select("*", F.lit(False).alias("old")))
    best = both.groupBy(*key, "bucket").agg(F.max(row).alias("new"), F.max(F.when(F.col("old"), row)).alias("was"))
    best = best.where(~F.col("new").eqNullSafe(F.col("was")))
    change = F.when(F.col("was").isNull(), "added").otherwise("changed").alias("change")
    found = fresh_dir(spark, "changed-rows")
    fields = [F.col(f"new.{c}").alias(c) for c in ("second", "write_ts", "ttl")]
    best.select("first", *fields, "bucket", change).write.parquet(found)
    changes = spark.read.parquet(found)
    hit = [r.bucket for r in changes.select("bucket").distinct().collect()]
    if hit:
        rows = stored.where(F.col("bucket").isin(hit)).join(changes.select(*key), list(key), "left_anti")
        staged = fresh_dir(spark, "buckets")
        rows.unionByName(changes.drop("change")).write.parquet(staged)
        _replace_buckets(spark.read.parquet(staged), path)
    return changes.drop("bucket")


def upsert_changed_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The write log applied to the three stored tables, with the rows that it adds or changes."""
    row_writes, load_runs, table_rows = (read_table(spark, base_dir, t) for t in ("row_writes", "load_runs", "table_rows"))
    out = None
    for keyspace, table in MERGED_TABLES:
        key = ["first"] if (keyspace, table) == W.LATEST else ["first", "second"]
        path = fresh_dir(spark, "bucketed")
        store_buckets(W.stored_rows(table_rows, keyspace, table), path, key)
        changes = upsert_buckets(in_micros(row_writes, load_runs, keyspace, table), path, key)
        changes = changes.select(F.lit(keyspace).alias("keyspace_name"), F.lit(table).alias("table_name"), *W.WRITE_COLUMNS, "change")
        out = changes if out is None else out.unionByName(changes)
    return out


CHANGED_ROWS_SQL = """
WITH stored AS (
  SELECT keyspace_name, table_name, "first", "second", write_ts, ttl, CASE WHEN table_name = 'pairs' THEN "second" END AS rest
  FROM table_rows QUALIFY row_number() OVER (
    PARTITION BY keyspace_name, table_name, "first", rest ORDER BY write_ts DESC, "second" DESC, ttl DESC NULLS LAST) = 1
), everything AS (
  SELECT * FROM stored
  UNION ALL
  SELECT r.keyspace_name, r.table_name, w."first", w."second", CASE WHEN r.mode = 'bulk' THEN w.write_ts * 1000 ELSE w.write_ts END,
         w.ttl, CASE WHEN r.table_name = 'pairs' THEN w."second" END
  FROM row_writes w JOIN load_runs r ON r.load_id = w.load_id WHERE w."first" IS NOT NULL AND w."second" IS NOT NULL
    AND (r.keyspace_name, r.table_name) IN (('ingest', 'pairs'), ('archive', 'pairs'), ('ingest', 'latest_by_first'))
), best AS (
  SELECT * FROM everything QUALIFY row_number() OVER (
    PARTITION BY keyspace_name, table_name, "first", rest ORDER BY write_ts DESC, "second" DESC, ttl DESC NULLS LAST) = 1
)
SELECT b.keyspace_name, b.table_name, b."first", b."second", b.write_ts, b.ttl,
       CASE WHEN s."first" IS NULL THEN 'added' ELSE 'changed' END AS change
FROM best b LEFT JOIN stored s ON s.keyspace_name = b.keyspace_name AND s.table_name = b.table_name
  AND s."first" = b."first" AND s.rest IS NOT DISTINCT FROM b.rest
WHERE s."first" IS NULL OR (s."second", s.write_ts) IS DISTINCT FROM (b."second", b.write_ts) OR s.ttl IS DISTINCT FROM b.ttl"""
