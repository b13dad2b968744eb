"""Loads and layouts that cut a table into parts: by day, by key range, by staged file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyway.operators.parse import parse_pairs
from keyway.operators.stamp import stamp_writes
from keyway.plans import writes as W
from keyway.plans.ingest import _store_with, create_catalog_tables, load_records, open_store
from keyway.plans.parse_sql import PARSED_LINES_CTE
from keyway.session import fresh_dir, path_exists
from keyway.sources.store import KeyedStore
from keyway.sources.tables import read_lines, read_table

BY_DAY = ("ingest", "pairs_by_day")


def day_of(path: Column) -> Column:
    """What follows ``dt=`` in the last directory of a file path named ``dt=YYYY-MM-DD``, or null."""
    found = F.regexp_extract(path, "^(?:.*/)?dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(found != "", found)


def load_by_day(store: KeyedStore, lines: DataFrame, target: tuple[str, str] = BY_DAY) -> DataFrame:
    """Upserts the pairs of ``lines`` (``file_path, value``) under the day in their file's path.

    Returns the ``file_path`` of every file that has pairs but no day; these are not loaded. Days that
    the lines do not name keep their rows.
    """
    path = fresh_dir(store.spark, "by-day")
    # A file's path is searched once per distinct pair, not on every line.
    pairs = parse_pairs(lines, keep=("file_path",)).distinct()
    pairs.withColumn("day", day_of(F.col("file_path"))).write.parquet(path)
    pairs = store.spark.read.parquet(path)
    store.upsert(*target, stamp_writes(pairs.where("day IS NOT NULL").select("day", "first", "second")))
    return pairs.where("day IS NULL").select("file_path").distinct()


def load_pairs_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair under each day of its files, in the table that is keyed on the day first."""
    store = open_store(spark, "byday")
    create_catalog_tables(store, read_table(spark, base_dir, "target_columns"), only=[BY_DAY])
    load_by_day(store, read_lines(spark, base_dir, ("file_path", "value")))
    return store.rows(*BY_DAY).select("day", "first", "second")


PAIRS_BY_DAY_SQL = PARSED_LINES_CTE + """
SELECT DISTINCT regexp_extract(file_path, '^(.*/)?dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS day, "first", "second"
FROM parsed_lines WHERE "first" IS NOT NULL AND regexp_matches(file_path, '(^|/)dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/')"""


def write_key_ranges(records: DataFrame, path: str, files: int = 16) -> DataFrame:
    """Writes distinct ``(first, second)`` records into files of consecutive key ranges.

    Ranges are cut on the whole key, so a hot ``first`` spans several files. Returns one row per file,
    in key order: ``file_no``, ``file``, ``pairs``, and its least and greatest record (``low``, ``high``).
    """
    ranges = records.repartitionByRange(files, "first", "second").sortWithinPartitions("first", "second")
    ranges.write.parquet(path)
    back = records.sparkSession.read.parquet(path)
    key = F.struct("first", "second")
    found = back.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("pairs"), F.min(key).alias("low"), F.max(key).alias("high")
    )
    # One row per file: a single task numbers them.
    return found.select(F.row_number().over(Window.orderBy("low")).alias("file_no"), "*")


def find_record(ranges: DataFrame, first: int, second: int) -> DataFrame:
    """The record, if stored, read from the files alone whose range holds it."""
    spark, key = ranges.sparkSession, F.struct(F.lit(first).alias("first"), F.lit(second).alias("second"))
    files = [r.file for r in ranges.where((F.col("low") <= key) & (F.col("high") >= key)).select("file").collect()]
    if not files:
        return spark.createDataFrame([], "first int, second int")
    return spark.read.parquet(*files).where((F.col("first") == first) & (F.col("second") == second))


def cluster_by_key_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct records in files of consecutive key ranges, described file by file."""
    ranges = write_key_ranges(load_records(spark, base_dir).distinct(), fresh_dir(spark, "key-ranges"))
    ends = [F.col(f"{end}.{c}").alias(f"{name}_{c}") for end, name in (("low", "min"), ("high", "max")) for c in ("first", "second")]
    return ranges.select("file_no", "pairs", *ends)


def stage_parts(records: DataFrame, path: str, parts: int = 16) -> None:
    """Stages distinct ``(first, second)`` records below ``path``, in one folder per ``first`` modulo ``parts``."""
    staged = stamp_writes(records.distinct()).withColumn("file_no", F.pmod("first", F.lit(parts)))
    staged.hint("rebalance", "file_no").sortWithinPartitions("file_no", "first", "second").write.partitionBy("file_no").parquet(path)


def load_parts(store: KeyedStore, keyspace: str, table: str, path: str, attempt: int, at_once: int = 8, most: int | None = None) -> int:
    """Loads the staged parts that no earlier attempt has marked as loaded; returns how many.

    Parts are loaded ``at_once`` at a time and marked only then, in the folder ``<path>-marks``, so an
    attempt that stops repeats at most that many, and repeating them adds nothing. ``most`` ends an
    attempt early, after that many parts.
    """
    spark, marks, spec = store.spark, f"{path}-marks", store.describe(keyspace, table)
    parts = spark.read.parquet(path)
    todo = parts.select("file_no").distinct()
    if path_exists(spark, marks):
        todo = todo.join(spark.read.parquet(marks), "file_no", "left_anti")
    numbers = sorted(r.file_no for r in todo.collect())[:most]
    for k in range(0, len(numbers), at_once):
        # A filter on the folder's number: the other parts are not read.
        batch = parts.where(F.col("file_no").isin(numbers[k : k + at_once]))
        new = store.unseen_rows(spec, batch).groupBy("file_no").agg(F.count(F.lit(1)).alias("new_pairs"))
        counts = batch.groupBy("file_no").agg(F.count(F.lit(1)).alias("staged_pairs")).join(new, "file_no", "left")
        rows = counts.na.fill(0).withColumn("attempt", F.lit(attempt)).collect()  # one row per part
        store.upsert(keyspace, table, batch.drop("file_no"), staged=True)
        schema = "file_no int, staged_pairs long, new_pairs long, attempt int"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(marks)
    return len(numbers)


def resume_bulk_load(spark: SparkSession, base_dir: str, parts: int = 16) -> DataFrame:
    """A bulk load into ``ingest.pairs`` that stops after half of its staged parts and is finished."""
    store = _store_with(spark, base_dir, "resumebulk", restore=[W.PAIRS])
    path = fresh_dir(spark, "staged-parts")
    stage_parts(load_records(spark, base_dir), path, parts)
    found = spark.read.parquet(path).where(F.col("file_no") < parts // 2).select("file_no").distinct().count()
    load_parts(store, *W.PAIRS, path, attempt=1, most=found)
    load_parts(store, *W.PAIRS, path, attempt=2)
    empty = F.when(F.col("id") < parts // 2, 1).otherwise(2)
    marks = spark.range(parts).join(spark.read.parquet(f"{path}-marks"), F.col("id") == F.col("file_no"), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("staged_pairs", "new_pairs")]
    return marks.select(F.col("id").cast("int").alias("file_no"), *counts, F.coalesce("attempt", empty).cast("int").alias("attempt"))


RESUMED_PARTS_SQL = PARSED_LINES_CTE + """
, staged AS (SELECT DISTINCT "first", "second", (("first" % 16) + 16) % 16 AS file_no FROM parsed_lines WHERE "first" IS NOT NULL)
SELECT CAST(n.file_no AS INTEGER) AS file_no, count(s."first") AS staged_pairs,
       count(s."first") FILTER (WHERE t."first" IS NULL) AS new_pairs, CASE WHEN n.file_no < 8 THEN 1 ELSE 2 END AS attempt
FROM range(16) n(file_no) LEFT JOIN staged s ON s.file_no = n.file_no
LEFT JOIN (SELECT * FROM table_rows WHERE keyspace_name = 'ingest' AND table_name = 'pairs') t
  ON t."first" = s."first" AND t."second" = s."second"
GROUP BY n.file_no"""
