"""Upserts into bucket folders: against a DuckDB statement, and which files they leave alone."""

from __future__ import annotations

import pytest

from keyway.plans import changes as C
from keyway.session import fresh_dir
from tests.conftest import assert_same_rows, duck, scale_dir

WRITES = "first int, second int, write_ts long, ttl int"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    base = scale_dir(scale)
    assert_same_rows(C.upsert_changed_buckets(spark, base), duck(base), C.CHANGED_ROWS_SQL)


def test_only_buckets_with_a_change_are_rewritten(spark):
    path = fresh_dir(spark, "bucketed")
    C.store_buckets(spark.range(200).selectExpr("cast(id AS int) first", "1 second", "10L write_ts", "0 ttl"), path, ["first"], 8)

    def files():
        rows = spark.read.parquet(path).selectExpr("bucket", "_metadata.file_path f").distinct().collect()
        return {(r.bucket, r.f) for r in rows}

    before = files()
    # 5 is newer, 6 older than what is stored, 7 equal to it.
    batch = spark.createDataFrame([(5, 2, 20, None), (5, 9, 15, 0), (6, 9, 5, 0), (7, 1, 10, 0)], WRITES)
    assert [tuple(r) for r in C.upsert_buckets(batch, path, ["first"], 8).collect()] == [(5, 2, 20, None, "changed")]
    after = files()
    assert len({bucket for bucket, _ in before ^ after}) == 1
    assert C.upsert_buckets(batch, path, ["first"], 8).isEmpty() and files() == after
    stored = {r["first"]: r.second for r in spark.read.parquet(path).collect()}
    assert len(stored) == spark.read.parquet(path).count() == 200 and stored[5] == 2 and stored[6] == 1
