"""Reports over the load log (``load_runs``), the landing folder log (``landing_files``) and the
bulk staging area (``staging_files``): what each load read, how batches fared, what is late,
unloaded, duplicated or left behind.

The logs grow with the number of files and attempts, not with the data volume, but the joins
against ``text_lines`` are keyed equi-joins (``file_path`` or directory) so they scale with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.functions import paths as P
from keyway.operators.parse import classify_lines
from keyway.plans.parse_sql import PARSED_LINES_CTE
from keyway.sources.catalog import target_summary
from keyway.sources.tables import read_lines, read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def load_input_files(load_runs: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per (load_id, file_path): data files directly in the load's input directory that had
    arrived by the time it started, with the size of the latest such arrival."""
    files = landing_files.where(~P.is_hidden_name(P.file_name(F.col("file_path")))).select(
        "file_path", "size_bytes", "modified_at", P.parent_dir(F.col("file_path")).alias("input_path")
    )
    loads = load_runs.select("load_id", "input_path", "started_at")
    seen = files.join(loads, "input_path").where(F.col("modified_at") <= F.col("started_at"))
    latest = seen.groupBy("load_id", "file_path").agg(F.max(F.struct("modified_at", "size_bytes")).alias("l"))
    return latest.select("load_id", "file_path", F.col("l.size_bytes").alias("size_bytes"))


def select_input_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each load attempt, the files its scan reads."""
    return load_input_files(_t(spark, base_dir, "load_runs"), _t(spark, base_dir, "landing_files"))


_LOAD_FILES_CTE = """
WITH files AS (
  SELECT file_path, size_bytes, modified_at, regexp_extract(file_path, '^(.*/)[^/]*$', 1) AS dir
  FROM landing_files
  WHERE NOT (regexp_extract(file_path, '([^/]*)$', 1) LIKE '\\_%' ESCAPE '\\'
             OR regexp_extract(file_path, '([^/]*)$', 1) LIKE '.%')
), seen AS (
  SELECT r.load_id, f.file_path, f.size_bytes, f.modified_at FROM files f
  JOIN load_runs r ON r.input_path = f.dir AND f.modified_at <= r.started_at
), load_files AS (
  SELECT load_id, file_path, arg_max(size_bytes, modified_at) AS size_bytes FROM seen GROUP BY 1, 2
)"""

LOAD_INPUT_FILES_SQL = _LOAD_FILES_CTE + "\nSELECT load_id, file_path, size_bytes FROM load_files"


def load_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load attempt: files and lines in its input, lines parsed, distinct records, duration."""
    load_runs = _t(spark, base_dir, "load_runs")
    files = load_input_files(load_runs, _t(spark, base_dir, "landing_files")).select("load_id", "file_path")
    lines = read_lines(spark, base_dir).groupBy("file_path", "line_no").agg(F.min("value").alias("value"))
    classified = classify_lines(lines, keep=("file_path",))
    # Lines per (file, record), rejected lines under a null record: the join with the loads then
    # runs on distinct records, not on every line once per attempt that read it.
    per_record = classified.groupBy("file_path", "first", "second").agg(F.count(F.lit(1)).alias("n"))
    per_file = files.groupBy("load_id").agg(F.count(F.lit(1)).alias("files"))
    parsed_n = F.when(F.col("first").isNotNull(), F.col("n"))
    per_line = files.join(per_record, "file_path").groupBy("load_id").agg(
        F.sum("n").alias("lines"),
        F.sum(parsed_n).alias("parsed"),
        F.count_distinct(F.when(F.col("first").isNotNull(), F.struct("first", "second"))).alias("distinct_pairs"),
    )
    duration = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    out = load_runs.select("load_id", duration.alias("duration_s")).join(per_file, "load_id", "left")
    out = out.join(per_line, "load_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "load_id",
        F.coalesce("files", zero).alias("files"),
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("parsed", zero).alias("parsed"),
        F.coalesce("distinct_pairs", zero).alias("distinct_pairs"),
        "duration_s",
    )


LOAD_RUN_SUMMARY_SQL = (
    _LOAD_FILES_CTE
    + """, text_lines AS (SELECT file_path, line_no, min(value) AS value FROM text_lines GROUP BY 1, 2)"""
    + PARSED_LINES_CTE.replace("WITH tokenized", ", tokenized", 1)
    + """
, per_file AS (SELECT load_id, count(*) AS files FROM load_files GROUP BY 1)
, per_line AS (
  SELECT f.load_id, count(*) AS lines, count(p."first") AS parsed,
         count(DISTINCT CASE WHEN p."first" IS NOT NULL THEN (p."first", p."second") END) AS distinct_pairs
  FROM load_files f JOIN parsed_lines p ON p.file_path = f.file_path GROUP BY 1
)
SELECT r.load_id, coalesce(pf.files, 0) AS files, coalesce(pl.lines, 0) AS lines,
       coalesce(pl.parsed, 0) AS parsed, coalesce(pl.distinct_pairs, 0) AS distinct_pairs,
       (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS duration_s
FROM load_runs r LEFT JOIN per_file pf ON pf.load_id = r.load_id LEFT JOIN per_line pl ON pl.load_id = r.load_id"""
)


def batch_load_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per input directory: attempts, how the latest ended and when it first succeeded."""
    runs = _t(spark, base_dir, "load_runs")
    return runs.groupBy("input_path").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("started_at", "load_id", "status")).alias("latest"),
        F.min(F.when(F.col("status") == "succeeded", F.col("finished_at"))).alias("first_success"),
    ).select("input_path", "attempts", F.col("latest.status").alias("last_status"), "first_success")


BATCH_STATUS_SQL = """
SELECT input_path, count(*) AS attempts, arg_max(status, (started_at, load_id)) AS last_status,
       min(finished_at) FILTER (WHERE status = 'succeeded') AS first_success
FROM load_runs GROUP BY 1"""


def late_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch directories whose first file arrived after the end of the UTC day in their path."""
    files = _t(spark, base_dir, "landing_files").where(P.is_data_path(F.col("file_path")))
    files = files.select(
        P.parent_dir_no_slash(F.col("file_path")).alias("input_dir"),
        P.date_in_path(F.col("file_path")).alias("dt"),
        "modified_at",
    ).where(F.col("dt").isNotNull())
    first = files.groupBy("input_dir", "dt").agg(F.min("modified_at").alias("first_arrival"))
    end_of_day = (F.unix_date("dt") + 1).cast("bigint") * F.lit(86_400_000_000)
    late_us = F.unix_micros("first_arrival") - end_of_day
    return first.where(late_us >= 0).select(
        "input_dir", "dt", "first_arrival", (late_us / F.lit(3.6e9)).alias("hours_late")
    )


LATE_BATCHES_SQL = """
WITH files AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS input_dir,
         CAST(nullif(regexp_extract(file_path, '(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2), '') AS DATE) AS dt,
         modified_at
  FROM landing_files WHERE NOT regexp_matches(file_path, '(^|/)[_.]')
), firsts AS (
  SELECT input_dir, dt, min(modified_at) AS first_arrival FROM files WHERE dt IS NOT NULL GROUP BY 1, 2
)
SELECT input_dir, dt, first_arrival,
       (epoch_us(first_arrival) - epoch_us(CAST(dt + 1 AS TIMESTAMP))) / 3.6e9 AS hours_late
FROM firsts WHERE epoch_us(first_arrival) >= epoch_us(CAST(dt + 1 AS TIMESTAMP))"""


def unloaded_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals of data files that no successful load has read yet."""
    files = _t(spark, base_dir, "landing_files").where(P.is_data_path(F.col("file_path")))
    files = files.select("file_path", "modified_at", P.parent_dir(F.col("file_path")).alias("input_path"))
    done = _t(spark, base_dir, "load_runs").where(F.col("status") == "succeeded").select(
        F.col("input_path").alias("done_path"), "started_at"
    )
    cond = (F.col("input_path") == F.col("done_path")) & (F.col("started_at") >= F.col("modified_at"))
    return files.join(done, cond, "left_anti").select("file_path", "modified_at")


UNLOADED_FILES_SQL = """
SELECT f.file_path, f.modified_at FROM landing_files f
WHERE NOT regexp_matches(f.file_path, '(^|/)[_.]') AND NOT EXISTS (
  SELECT 1 FROM load_runs r WHERE r.status = 'succeeded'
    AND r.input_path = regexp_extract(f.file_path, '^(.*/)[^/]*$', 1) AND r.started_at >= f.modified_at)"""


def duplicate_file_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """File contents delivered more than once, by checksum."""
    files = _t(spark, base_dir, "landing_files").where(F.col("checksum").isNotNull())
    return files.groupBy("checksum").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_path").alias("paths"),
        F.min("modified_at").alias("first_arrival"),
        F.max("modified_at").alias("last_arrival"),
    ).where(F.col("deliveries") >= 2)


DUPLICATE_DELIVERIES_SQL = """
SELECT checksum, count(*) AS deliveries, count(DISTINCT file_path) AS paths,
       min(modified_at) AS first_arrival, max(modified_at) AS last_arrival
FROM landing_files WHERE checksum IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""


def staging_cleanup_plan(staging_files: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per staging directory: files, bytes, the load that names it and 'delete' or 'keep'.

    A directory can go when its load succeeded or no load names it; failed, stopped and
    unreported loads keep theirs so they can be retried from it.
    """
    dirs = staging_files.select(P.parent_dir_no_slash(F.col("file_path")).alias("staging_dir"), "size_bytes")
    sizes = dirs.groupBy("staging_dir").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")
    )
    owners = load_runs.where(F.col("staging_dir").isNotNull()).groupBy("staging_dir").agg(
        F.max(F.struct("started_at", "load_id", "status")).alias("o")
    )
    out = sizes.join(owners, "staging_dir", "left")
    action = F.when(
        F.col("o").isNull() | (F.col("o.status") == "succeeded"), F.lit("delete")
    ).otherwise(F.lit("keep"))
    return out.select("staging_dir", "files", "bytes", F.col("o.load_id").alias("load_id"), action.alias("action"))


def clean_staging_dirs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which leftover bulk staging directories can be deleted, and how much space that frees."""
    return staging_cleanup_plan(_t(spark, base_dir, "staging_files"), _t(spark, base_dir, "load_runs"))


STAGING_CLEANUP_SQL = """
WITH dirs AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS staging_dir, count(*) AS files, sum(size_bytes) AS bytes
  FROM staging_files GROUP BY 1
), owners AS (
  SELECT staging_dir, arg_max(load_id, (started_at, load_id)) AS load_id,
         arg_max(status, (started_at, load_id)) AS status
  FROM load_runs WHERE staging_dir IS NOT NULL GROUP BY 1
)
SELECT d.staging_dir, d.files, d.bytes, o.load_id,
       CASE WHEN o.staging_dir IS NULL OR o.status = 'succeeded' THEN 'delete' ELSE 'keep' END AS action
FROM dirs d LEFT JOIN owners o ON o.staging_dir = d.staging_dir"""


def load_target_checks(load_runs: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Per load: does its named target exist, can it take (first, second), and what is its key."""
    summary = target_summary(target_columns).select(
        "keyspace_name", "table_name", "fits", "key_columns", F.lit(True).alias("_exists")
    )
    out = load_runs.select("load_id", "keyspace_name", "table_name").join(
        summary, ["keyspace_name", "table_name"], "left"
    )
    return out.select(
        "load_id",
        F.coalesce("_exists", F.lit(False)).alias("target_exists"),
        F.coalesce("fits", F.lit(False)).alias("fits"),
        "key_columns",
    )


def check_load_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each load's named target checked before any work."""
    return load_target_checks(_t(spark, base_dir, "load_runs"), _t(spark, base_dir, "target_columns"))


_TARGET_FIT_CTE = """
WITH cols AS (SELECT DISTINCT keyspace_name, table_name, column_name, kind, position FROM target_columns),
fit AS (
  SELECT keyspace_name, table_name,
         bool_or(column_name = 'first') AND bool_or(column_name = 'second')
         AND coalesce(bool_and(column_name IN ('first', 'second')) FILTER (WHERE kind IN ('partition_key', 'clustering')), true) AS fits,
         string_agg(column_name, ',' ORDER BY CASE kind WHEN 'partition_key' THEN 0 ELSE 1 END, position)
           FILTER (WHERE kind IN ('partition_key', 'clustering')) AS key_columns
  FROM cols GROUP BY 1, 2
)"""

LOAD_TARGET_CHECKS_SQL = _TARGET_FIT_CTE + """
SELECT r.load_id, f.keyspace_name IS NOT NULL AS target_exists, coalesce(f.fits, false) AS fits,
       CASE WHEN f.keyspace_name IS NOT NULL THEN coalesce(f.key_columns, '') END AS key_columns
FROM load_runs r LEFT JOIN fit f ON f.keyspace_name = r.keyspace_name AND f.table_name = r.table_name"""


def new_pairs_per_load(
    load_runs: DataFrame, text_lines: DataFrame, existing: DataFrame, keyspace: str, table: str
) -> DataFrame:
    """Per load into ``keyspace.table``: distinct parsed records of its input the table lacked.

    Records are reduced to distinct ``(directory, first, second)`` before they meet the loads, so a
    file read by several attempts is parsed once and a repeated record is shuffled once per task.
    """
    from keyway.operators.parse import parse_pairs

    loads = load_runs.where((F.col("keyspace_name") == keyspace) & (F.col("table_name") == table)).select(
        "load_id", "input_path"
    )
    lines = text_lines.select(P.parent_dir(F.col("file_path")).alias("input_path"), "value")
    per_dir = parse_pairs(lines, keep=("input_path",)).dropDuplicates(["input_path", "first", "second"])
    per_load = per_dir.join(loads, "input_path").select("load_id", "first", "second")
    new = per_load.join(existing.select("first", "second"), ["first", "second"], "left_anti")
    return new.select("load_id", "first", "second")


def new_pairs_in_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each load into ``ingest.pairs``, the parsed records the table did not already hold."""
    rows = _t(spark, base_dir, "table_rows")
    existing = rows.where((F.col("keyspace_name") == "ingest") & (F.col("table_name") == "pairs"))
    return new_pairs_per_load(
        _t(spark, base_dir, "load_runs"), read_lines(spark, base_dir, ("file_path", "value")), existing, "ingest", "pairs"
    )


NEW_PAIRS_PER_LOAD_SQL = PARSED_LINES_CTE + """
SELECT DISTINCT r.load_id, p."first", p."second"
FROM parsed_lines p JOIN load_runs r
  ON r.input_path = regexp_extract(p.file_path, '^(.*/)[^/]*$', 1)
WHERE p."first" IS NOT NULL AND r.keyspace_name = 'ingest' AND r.table_name = 'pairs'
  AND NOT EXISTS (SELECT 1 FROM table_rows t WHERE t.keyspace_name = 'ingest' AND t.table_name = 'pairs'
                  AND t."first" = p."first" AND t."second" = p."second")"""
