"""Reports over raw text lines: tokens, parsed records, rejects and per-key counts.

Every job reads the whole ``text_lines`` table (``file_path``, ``line_no``, ``value``) and parses
each line with the rule in :mod:`keyway.functions.parse`. Aggregations are plain ``groupBy`` so that
Spark combines map-side before the shuffle; a hot partition key then costs one partial row per
task instead of a third of the data in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyway.operators import parse as ops
from keyway.operators.keys import dedup_primary_key
from keyway.operators.stamp import stamp_writes as stamp
from keyway.plans.parse_sql import PARSED_LINES_CTE
from keyway.session import fresh_dir
from keyway.sources.tables import read_lines

POSITION = ("file_path", "line_no")


def _lines(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = (*POSITION, "value")) -> DataFrame:
    return read_lines(spark, base_dir, columns)


def _values(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_lines(spark, base_dir, ("value",))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line trimmed and split: file_path, line_no, n_tokens, tokens joined by one space."""
    return ops.tokenize_lines(_lines(spark, base_dir), keep=POSITION)


TOKENIZED_LINES_SQL = PARSED_LINES_CTE + """
SELECT file_path, line_no, n_tokens, array_to_string(tokens, ' ') AS tokens FROM parsed_lines"""


def filter_min_fields(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Lines with at least two tokens, as in :func:`tokenize_lines`."""
    return ops.filter_min_fields(_lines(spark, base_dir), n=n, keep=POSITION)


LINES_WITH_TWO_FIELDS_SQL = TOKENIZED_LINES_SQL + " WHERE n_tokens >= 2"


def project_trailing_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last two tokens of each line with two or more, unchanged, as strings."""
    return ops.project_trailing_fields(_lines(spark, base_dir), keep=POSITION)


TRAILING_FIELDS_SQL = PARSED_LINES_CTE + """
SELECT file_path, line_no, tok_a AS first_token, tok_b AS second_token FROM parsed_lines WHERE n_tokens >= 2"""


def cast_strict_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose last two tokens both convert to int32, with their position in the file."""
    fields = ops.project_trailing_fields(_lines(spark, base_dir), keep=POSITION)
    return ops.cast_strict_int(fields, keep=POSITION)


STRICT_INT_FIELDS_SQL = PARSED_LINES_CTE + """
SELECT file_path, line_no, "first", "second" FROM parsed_lines WHERE "first" IS NOT NULL"""


def parse_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero or one (first, second) record per line, duplicates kept."""
    return ops.parse_pairs(_values(spark, base_dir))


PARSED_PAIRS_SQL = PARSED_LINES_CTE + """
SELECT "first", "second" FROM parsed_lines WHERE "first" IS NOT NULL"""


def dedup_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct (first, second) records: what a table keyed on both columns holds."""
    return dedup_primary_key(ops.parse_pairs(_values(spark, base_dir)), ["first", "second"])


DISTINCT_PAIRS_SQL = PARSED_LINES_CTE + """
SELECT DISTINCT "first", "second" FROM parsed_lines WHERE "first" IS NOT NULL"""


def pair_multiplicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records carried by two or more lines, with how many lines carry each."""
    pairs = ops.parse_pairs(_values(spark, base_dir))
    counted = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") >= 2)


REPEATED_PAIRS_SQL = PARSED_LINES_CTE + """
SELECT "first", "second", count(*) AS occurrences FROM parsed_lines WHERE "first" IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""


def top_partitions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` partition keys that receive the most parsed lines; ties go to the smaller key.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of ``k`` rows per task,
    so no task ever sorts the per-key counts. The final rank is numbered over those ``k`` rows.
    """
    pairs = ops.parse_pairs(_values(spark, base_dir))
    per_key = pairs.groupBy("first").agg(F.count(F.lit(1)).alias("lines"))
    top = per_key.orderBy(F.col("lines").desc(), F.col("first").asc()).limit(k)
    w = Window.orderBy(F.col("lines").desc(), F.col("first").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "first", "lines")


TOP_PARTITIONS_SQL = PARSED_LINES_CTE + """
, per_key AS (SELECT "first", count(*) AS lines FROM parsed_lines WHERE "first" IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, "first") AS INTEGER) AS rank, "first", lines
FROM per_key ORDER BY lines DESC, "first" LIMIT 10"""


def quarantine_bad_lines(spark: SparkSession, base_dir: str, side_table: str | None = None) -> DataFrame:
    """Every line that gives no pair, unchanged, with reason ``too_few_fields`` or ``bad_field``.

    The lines are written to a side table (a new folder below the work folder unless given) and
    read back from it, so nothing a load skips is lost.
    """
    path = side_table or fresh_dir(spark, "quarantine")
    ops.quarantine_bad_lines(_lines(spark, base_dir), keep=POSITION).write.mode("append").parquet(path)
    return spark.read.parquet(path)


BAD_LINES_SQL = PARSED_LINES_CTE + """
SELECT file_path, line_no, value,
       CASE WHEN n_tokens < 2 THEN 'too_few_fields' ELSE 'bad_field' END AS reason
FROM parsed_lines WHERE "first" IS NULL"""


def reconcile_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines on disk, lines parsed, lines rejected and distinct records.

    A line is a distinct ``(file_path, line_no)``: a file delivered twice under one path shows
    its rows twice in the table but once on disk. When copies disagree on the text, the least
    value stands for the line, so the counts stay deterministic and ``lines = parsed + rejected``.
    """
    lines = _lines(spark, base_dir).groupBy(*POSITION).agg(F.min("value").alias("value"))
    classified = ops.classify_lines(lines, keep=POSITION)
    pair = F.when(F.col("first").isNotNull(), F.struct("first", "second"))
    return classified.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col("first")).alias("parsed"),
        F.count_if(F.col("first").isNull()).alias("rejected"),
        F.count_distinct(pair).alias("distinct_pairs"),
    )


LINE_COUNTS_PER_FILE_SQL = """
WITH text_lines AS (
  SELECT file_path, line_no, min(value) AS value FROM text_lines GROUP BY file_path, line_no
)""" + PARSED_LINES_CTE.replace("WITH tokenized", ", tokenized", 1) + """
SELECT file_path, count(*) AS lines, count("first") AS parsed, count(*) - count("first") AS rejected,
       count(DISTINCT CASE WHEN "first" IS NOT NULL THEN ("first", "second") END) AS distinct_pairs
FROM parsed_lines GROUP BY file_path"""


# The load time stamped on every record when the caller passes one: 2026-12-01T00:00:00Z.
DEFAULT_LOAD_TIME_MICROS = 1796083200000000


def stamp_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parsed record with a write time in microseconds and a time to live of zero."""
    pairs = ops.parse_pairs(_values(spark, base_dir))
    return stamp(pairs, write_ts=DEFAULT_LOAD_TIME_MICROS, ttl=0)


STAMPED_PAIRS_SQL = PARSED_LINES_CTE + f"""
SELECT "first", "second", CAST({DEFAULT_LOAD_TIME_MICROS} AS BIGINT) AS write_ts, CAST(0 AS INTEGER) AS ttl
FROM parsed_lines WHERE "first" IS NOT NULL"""
