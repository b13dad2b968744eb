"""Load-log and table reports against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from keyway.plans import loadlog as G
from keyway.plans import tables as T
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = [
    (G.select_input_files, G.LOAD_INPUT_FILES_SQL),
    (G.load_run_summary, G.LOAD_RUN_SUMMARY_SQL),
    (G.batch_load_status, G.BATCH_STATUS_SQL),
    (G.late_batches, G.LATE_BATCHES_SQL),
    (G.unloaded_files, G.UNLOADED_FILES_SQL),
    (G.duplicate_file_deliveries, G.DUPLICATE_DELIVERIES_SQL),
    (G.clean_staging_dirs, G.STAGING_CLEANUP_SQL),
    (G.check_load_targets, G.LOAD_TARGET_CHECKS_SQL),
    (G.new_pairs_in_load, G.NEW_PAIRS_PER_LOAD_SQL),
    (T.partition_sizes, T.PARTITION_SIZES_SQL),
    (T.compare_tables, T.COMPARE_PAIRS_SQL),
    (T.encode_key_values, T.ENCODED_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, query, sql):
    base = scale_dir(scale)
    assert_same_rows(query(spark, base), duck(base), sql)


def test_encoding_examples(spark):
    from keyway.operators.encode import int32_hex, int64_hex
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(0,), (256,), (-1,), (2147483647,), (-2147483648,)], "x int")
    assert [r[0] for r in df.select(int32_hex(F.col("x"))).collect()] == [
        "00000000", "00000100", "FFFFFFFF", "7FFFFFFF", "80000000"]
    big = spark.createDataFrame([(1420070400000000,), (-1,)], "x long")
    assert [r[0] for r in big.select(int64_hex(F.col("x"))).collect()] == ["00050B8BE7BF8000", "FFFFFFFFFFFFFFFF"]


def test_bucket_sizes_match_bucket_files(spark):
    from pyspark.sql import functions as F

    from keyway.plans import ingest as I

    base = scale_dir("sf0.01")
    predicted = {r.bucket: r.rows for r in T.bucket_sizes(spark, base, 8).where(
        "keyspace_name = 'ingest' AND table_name = 'pairs'").collect()}
    store = I._store_with(spark, base, "buckets", restore=[("ingest", "pairs")], buckets=8)
    files = store.table("ingest", "pairs").groupBy(F.col("_metadata.file_name").alias("f")).count().collect()
    actual = {int(r.f.split("_")[-1].split(".")[0]): r["count"] for r in files}
    assert actual == predicted
    assert abs(sum(r.share for r in T.bucket_sizes(spark, base, 8).where(
        "keyspace_name = 'archive' AND table_name = 'pairs'").collect()) - 1.0) < 1e-9
