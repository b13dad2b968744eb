"""Reading the Parquet input tables of a load: its text lines, landing log, load log and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_lines(
    spark: SparkSession, base_dir: str, columns: tuple[str, ...] = ("file_path", "line_no", "value")
) -> DataFrame:
    """The ``text_lines`` columns a job needs."""
    return read_table(spark, base_dir, "text_lines").select(*columns)
