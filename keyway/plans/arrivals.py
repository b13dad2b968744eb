"""Incremental loads: every file that arrived since it was last loaded, and none twice.

A log holds one row per loaded file with the arrival it covers. An arrival counts as loaded when this
log, or a successful load of its whole directory that started later, covers it. So a file delivered
again is loaded again, once, and a run with nothing new does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.functions import paths as P
from keyway.operators.parse import classify_lines
from keyway.operators.stamp import stamp_writes
from keyway.plans.ingest import open_store
from keyway.plans.parse_sql import PARSED_LINES_CTE
from keyway.session import fresh_dir, path_exists
from keyway.sources.catalog import TableSpec
from keyway.sources.store import KeyedStore
from keyway.sources.tables import read_lines, read_table

PAIRS = TableSpec("ingest", "pairs", (("first", "int"), ("second", "int")), ("first",), (("second", "asc"),))


def new_arrivals(landing_files: DataFrame, load_runs: DataFrame, keyspace: str, table: str) -> DataFrame:
    """Data files with an arrival that no successful load into ``keyspace.table`` has read: ``file_path``
    and the latest such ``arrived``."""
    files = landing_files.where(P.is_data_path(F.col("file_path"))).select(
        "file_path", "modified_at", P.parent_dir(F.col("file_path")).alias("input_path")
    )
    named = (F.col("keyspace_name") == keyspace) & (F.col("table_name") == table)
    # Of all loads of a directory the last one covers the most.
    done = load_runs.where(named & (F.col("status") == "succeeded")).groupBy("input_path").agg(F.max("started_at").alias("read"))
    left = files.join(done, "input_path", "left").where(F.col("read").isNull() | (F.col("modified_at") > F.col("read")))
    return left.groupBy("file_path").agg(F.max("modified_at").alias("arrived"))


def distinct_lines(text_lines: DataFrame) -> DataFrame:
    """Every distinct line with its pair, or null for a rejected one.

    Lines are parsed before they meet, so a hash stands for the text in the shuffle.
    """
    line = F.xxhash64("value").alias("line")
    parsed = classify_lines(text_lines, keep=("file_path", "line_no", "value"))
    return parsed.select("file_path", "line_no", line, "first", "second").distinct()


def pairs_per_file(text_lines: DataFrame) -> DataFrame:
    """Per file and pair the number of distinct lines that give it; rejected lines are under null."""
    return distinct_lines(text_lines).groupBy("file_path", "first", "second").agg(F.count(F.lit(1)).alias("lines"))


def load_arrivals(
    store: KeyedStore, landing_files: DataFrame, load_runs: DataFrame, text_lines: DataFrame, log: str, target: TableSpec = PAIRS
) -> DataFrame:
    """Upserts the pairs of every newly arrived file into ``target``; returns the files of this run.

    The result has ``file_path``, ``lines`` (distinct ones) and ``pairs`` (distinct ones), both 0 for a
    file without lines. The same rows are appended to the folder ``log`` with the arrival they cover,
    their status and the time. A load that fails is logged as ``failed``, and the next run repeats it.
    """
    spark, name = store.spark, (target.keyspace, target.table)
    store.require_fit(*name)
    files = new_arrivals(landing_files, load_runs, *name)
    if path_exists(spark, log):
        logged = spark.read.parquet(log).where("status = 'succeeded'").groupBy("file_path").agg(F.max("arrived").alias("had"))
        files = files.join(logged, "file_path", "left").where("had IS NULL OR arrived > had").drop("had")
    todo, found = fresh_dir(spark, "arrivals"), fresh_dir(spark, "parsed-arrivals")
    files.write.parquet(todo)
    files = spark.read.parquet(todo)
    pairs_per_file(text_lines.join(files, "file_path", "left_semi")).write.parquet(found)
    found = spark.read.parquet(found)
    counts = found.groupBy("file_path").agg(F.sum("lines").alias("lines"), F.count("first").alias("pairs"))
    rows = files.join(counts, "file_path", "left").na.fill(0, ["lines", "pairs"])
    status = "failed"
    try:
        store.upsert(*name, stamp_writes(found.where("first IS NOT NULL").select("first", "second")))
        status = "succeeded"
    finally:
        rows.withColumns({"status": F.lit(status), "loaded_at": F.current_timestamp()}).write.mode("append").parquet(log)
    return rows.select("file_path", "lines", "pairs")


def load_new_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brings ``ingest.pairs`` up to date with every file that no successful load into it has read."""
    store = open_store(spark, "arrivals")
    store.create(PAIRS)
    tables = (read_table(spark, base_dir, name) for name in ("landing_files", "load_runs"))
    return load_arrivals(store, *tables, read_lines(spark, base_dir), fresh_dir(spark, "file-log"))


ARRIVED_FILES_SQL = """
WITH fresh AS (
  SELECT DISTINCT file_path FROM landing_files f
  WHERE NOT regexp_matches(file_path, '(^|/)[_.]') AND NOT EXISTS (
    SELECT 1 FROM load_runs r WHERE r.keyspace_name = 'ingest' AND r.table_name = 'pairs' AND r.status = 'succeeded'
      AND r.input_path = regexp_extract(f.file_path, '^(.*/)[^/]*$', 1) AND r.started_at >= f.modified_at)
), all_lines AS (SELECT DISTINCT file_path, line_no, value FROM text_lines
), """ + PARSED_LINES_CTE.replace("WITH ", "", 1).replace("FROM text_lines", "FROM all_lines").strip() + """
SELECT f.file_path, count(p.file_path) AS lines,
       count(DISTINCT CASE WHEN p."first" IS NOT NULL THEN (p."first", p."second") END) AS pairs
FROM fresh f LEFT JOIN parsed_lines p ON p.file_path = f.file_path GROUP BY 1"""
