"""Stored tables as any reader finds them: few files, current expiry, old rows kept by a failed
write, and tables that another application opens by their root alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from keyway.session import fresh_dir
from keyway.sources.catalog import TableSpec
from keyway.sources.store import KeyedStore

PAIRS = TableSpec("ingest", "pairs", (("first", "int"), ("second", "int")), ("first",), (("second", "asc"),))
WRITES = "first int, second int, write_ts long, ttl int"


def _store(spark, label, buckets=8):
    store = KeyedStore(spark, root=fresh_dir(spark, label), namespace=f"{label}_", buckets=buckets)
    store.create(PAIRS)
    return store


def _rows(store):
    return sorted(map(tuple, store.spark.table(store.ident("ingest", "pairs")).collect()))


def test_an_upsert_leaves_one_file_per_bucket(spark):
    store = _store(spark, "fewfiles")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        writes = spark.range(20000).selectExpr("cast(id % 500 AS int) first", "cast(id AS int) second", "1L write_ts", "0 ttl")
        store.upsert("ingest", "pairs", writes)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    table = store.table("ingest", "pairs")
    assert table.select("_metadata.file_path").distinct().count() <= 8
    assert table.count() == 20000


def test_a_newer_write_decides_when_a_row_expires(spark):
    store = _store(spark, "expiry")
    for batch in ([(1, 2, 10, 60), (3, 4, 10, 0)], [(1, 2, 20, 0), (3, 4, 20, 0)], [(1, 2, 15, 5)]):
        for _ in range(3):
            store.upsert("ingest", "pairs", spark.createDataFrame(batch, WRITES))
    assert _rows(store)[0] == (1, 2, 20, 0)
    assert [r[:2] for r in _rows(store)] == [(1, 2), (3, 4)]
    store.upsert("ingest", "pairs", spark.createDataFrame([(3, 4, 30, 9)], WRITES))
    assert _rows(store) == [(1, 2, 20, 0), (3, 4, 30, 9)]


def test_a_failed_rewrite_keeps_the_old_rows(spark):
    store = _store(spark, "failed")
    store.restore("ingest", "pairs", spark.createDataFrame([(1, 2, 10, 0)], WRITES))
    bad = spark.createDataFrame([(5, 6, 10, 0)], WRITES).withColumn("ttl", F.raise_error(F.lit("made up for the test")).cast("int"))
    for write in (store.restore, store.merge):
        with pytest.raises(Exception, match="made up"):
            write("ingest", "pairs", bad)
    assert _rows(store) == [(1, 2, 10, 0)]


def test_another_session_opens_and_follows_a_table(spark):
    store = _store(spark, "shared")
    store.upsert("ingest", "pairs", spark.createDataFrame([(1, 2, 10, 0)], WRITES))
    spark.sql(f"DROP TABLE {store.ident('ingest', 'pairs')}")  # as in a new application's catalog
    other = KeyedStore(spark, root=store.root, namespace="shared_", buckets=3)
    assert other.describe("ingest", "pairs") == PAIRS
    assert other.rows("ingest", "pairs").collect() == [(1, 2)]
    other.merge("ingest", "pairs", spark.createDataFrame([(7, 8, 10, 0)], WRITES))
    assert sorted(map(tuple, store.rows("ingest", "pairs").collect())) == [(1, 2), (7, 8)]


def _with_expiring_rows(spark, rows: int):
    store, ids = _store(spark, f"expiring{rows}"), spark.range(rows)
    store.upsert("ingest", "pairs", ids.selectExpr("int(id % 3) first", "int(id) second", "1L write_ts", "int(id % 2) * 60 ttl"))
    return store, ids.selectExpr("int(id % 3) first", "int(id + 99) second")


def test_a_rewrite_shuffles_rows_once(spark, monkeypatch):
    store, records = _with_expiring_rows(spark, 400)
    replace, plans = store._replace, []
    monkeypatch.setattr(
        store, "_replace", lambda spec, df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or replace(spec, df)
    )
    store.upsert_records("ingest", "pairs", records)
    assert [plan.count("Exchange ") for plan in plans] == [1]


@pytest.mark.parametrize("task_rows", [100, 500_000])
def test_tasks_write_parts_of_a_large_bucket(spark, monkeypatch, task_rows):
    monkeypatch.setattr("keyway.sources.store.TASK_ROWS", task_rows)
    store, records = _with_expiring_rows(spark, 3000)
    for _ in range(2):  # a replay adds nothing
        store.upsert_records("ingest", "pairs", records.union(records))
    rows = store.table("ingest", "pairs")
    want = {(i % 3, i) for i in range(3000)} | {(i % 3, i + 99) for i in range(3000)}
    assert rows.count() == len(want) and {(r.first, r.second) for r in rows.select("first", "second").collect()} == want
    assert rows.where("second >= 99 AND ttl > 0").isEmpty() and rows.where("ttl > 0").count() == 49
    largest = rows.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < 400 if task_rows == 100 else largest >= 1000


def test_tasks_write_parts_of_a_bucket_of_an_empty_table(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("keyway.sources.store.TASK_ROWS", 100)
    store, path = _store(spark, "parts"), f"{tmp_path}/staged"
    spark.range(3000).selectExpr("int(id % 3) first", "int(id) second", "1L write_ts", "0 ttl").write.parquet(path)
    assert store.upsert("ingest", "pairs", spark.read.parquet(path), staged=True).rows == 3000
    per_file = store.table("ingest", "pairs").groupBy(F.input_file_name()).count().agg(F.sum("count"), F.max("count")).first()
    assert per_file[0] == 3000 and per_file[1] < 400


@pytest.mark.parametrize("task_rows,more", [(100, 0), (500_000, 7)])
def test_an_upsert_counts_rows_once(spark, monkeypatch, task_rows, more):
    monkeypatch.setattr("keyway.sources.store.TASK_ROWS", task_rows)
    store, records = _with_expiring_rows(spark, 400 + more)
    counted, count = [], DataFrame.count
    monkeypatch.setattr(DataFrame, "count", lambda df: counted.append(df) or count(df))
    store.upsert_records("ingest", "pairs", records)
    assert len(counted) == 1
    monkeypatch.undo()
    rows = {(i % 3, i) for i in range(400 + more)} | {(i % 3, i + 99) for i in range(400 + more)}
    assert {r[:2] for r in _rows(store)} == rows and len(_rows(store)) == len(rows)


def test_an_empty_batch_changes_nothing(spark):
    store, records = _with_expiring_rows(spark, 40)
    before = _rows(store)
    for nothing in (records.where("first > 5"), records.limit(0)):
        assert store.upsert_records("ingest", "pairs", nothing).rows == 0 and _rows(store) == before
