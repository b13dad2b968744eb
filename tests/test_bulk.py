"""Bulk and row loads over small files the tests write: same rows either way, staged layout,
staging kept on failure and deleted only on request, replays add nothing."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from keyway.operators.bulk import bulk_load
from keyway.plans import ingest as I
from keyway.sources.catalog import TableSpec

PAIRS = TableSpec("ingest", "pairs", (("first", "int"), ("second", "int")), ("first",), (("second", "asc"),))


def _landing(tmp_path):
    root = tmp_path / "landing"
    batch = root / "feed" / "dt=2026-11-05" / "batch-1"
    batch.mkdir(parents=True)
    (batch / "part-0.txt").write_text("1 2\n1 2\n  3\t4 \n1,2\n7 8 9\n\n")
    with gzip.open(batch / "part-1.txt.gz", "wt") as g:
        g.write("5 6\r\n-1 +2\r\n2147483648 1\r\n3 1\n")
    (batch / "_SUCCESS").write_text("")
    return root


EXPECTED = [(-1, 2), (1, 2), (3, 1), (3, 4), (5, 6), (8, 9)]


def _store(spark, label):
    store = I.open_store(spark, label, buckets=4)
    store.create(PAIRS)
    return store


def test_row_and_bulk_agree_and_replays_add_nothing(spark, tmp_path):
    root = _landing(tmp_path)
    row, bulk = _store(spark, "row"), _store(spark, "bulk")
    for _ in range(2):
        assert I.run_load(spark, [str(root)], "h", "ingest", "pairs", store=row).status == 0
        report = I.run_load(
            spark, [str(root)], "h", "ingest", "pairs", bulk=True, store=bulk, staging_root=str(tmp_path / "stage")
        )
        assert report.status == 0
    assert sorted(map(tuple, row.rows("ingest", "pairs").collect())) == EXPECTED
    assert sorted(map(tuple, bulk.rows("ingest", "pairs").collect())) == EXPECTED


def test_staged_layout_and_cleanup(spark, tmp_path):
    store = _store(spark, "stage")
    records = spark.createDataFrame([(f, s) for f in range(20) for s in (3, 1, 2)], "first int, second int")
    kept = bulk_load(store, "ingest", "pairs", records, str(tmp_path / "stage"))
    assert kept.staging_dir.startswith(str(tmp_path / "stage") + "/ingest/pairs-")
    assert os.path.isdir(kept.staging_dir) and not kept.staged_deleted
    staged = spark.read.parquet(kept.staging_dir).select(
        "first", "second", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
    assert staged.groupBy("first").agg(F.count_distinct("f").alias("n")).where("n > 1").count() == 0
    pdf = staged.toPandas().sort_values(["f", "i"])
    for _, part in pdf.groupby("f"):
        keys = list(zip(part["first"], part["second"]))
        assert keys == sorted(keys)
    again = bulk_load(store, "ingest", "pairs", records, str(tmp_path / "stage"), delete_staged=True)
    assert again.staged_deleted and not os.path.exists(again.staging_dir)
    assert store.rows("ingest", "pairs").count() == 60


def test_failed_bulk_load_keeps_staged_files(spark, tmp_path, monkeypatch):
    store = _store(spark, "fail")
    records = spark.createDataFrame([(1, 2)], "first int, second int")

    def broken(*a, **k):
        raise RuntimeError("load step failed")  # made up for the test

    monkeypatch.setattr(store, "upsert", broken)
    with pytest.raises(RuntimeError):
        bulk_load(store, "ingest", "pairs", records, str(tmp_path / "stage"), delete_staged=True)
    dirs = os.listdir(tmp_path / "stage" / "ingest")
    assert len(dirs) == 1 and dirs[0].startswith("pairs-")
    assert store.rows("ingest", "pairs").count() == 0


def test_row_load_sets_bad_lines_aside(spark, tmp_path):
    root = _landing(tmp_path)
    store = _store(spark, "quarantine")
    side = str(tmp_path / "side")
    report = I.run_load(spark, [str(root)], "h", "ingest", "pairs", store=store, root=str(root), quarantine_dir=side)
    assert report.status == 0 and report.quarantine_path == side
    bad = sorted((r.value, r.reason) for r in spark.read.parquet(side).collect())
    assert bad == [("", "too_few_fields"), ("1,2", "too_few_fields"), ("2147483648 1", "bad_field")]
    assert sorted(map(tuple, store.rows("ingest", "pairs").collect())) == EXPECTED


def test_staged_files_grow_in_number_with_the_partitions_of_a_shuffle(spark, tmp_path):
    store = _store(spark, "parts")
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # would leave one file of so few rows
    spark.conf.set(joined, "false")
    records = spark.range(4000).selectExpr("cast(id as int) first", "cast(id % 7 as int) second")
    try:
        done = bulk_load(store, "ingest", "pairs", records, str(tmp_path / "stage"))
    finally:
        spark.conf.unset(joined)
    files = [f for f in os.listdir(done.staging_dir) if f.startswith("part-")]
    assert len(files) == int(spark.conf.get("spark.sql.shuffle.partitions")) > store.buckets


def test_an_empty_table_takes_records_without_a_comparison(spark, monkeypatch):
    store = _store(spark, "first")
    unseen, asked = store.unseen_rows, []
    monkeypatch.setattr(store, "unseen_rows", lambda *a: asked.append(a) or unseen(*a))
    records = spark.createDataFrame([(1, 2, 5, 0), (1, 2, 9, 0), (3, 4, 5, 0)], "first int, second int, write_ts long, ttl int")
    assert store.upsert("ingest", "pairs", records.limit(0)).rows == 0
    assert store.upsert("ingest", "pairs", records).rows == 2 and not asked
    assert not store.upsert("ingest", "pairs", records).rows and asked
    assert sorted(map(tuple, store.current("ingest", "pairs").collect())) == [(1, 2, 9, 0), (3, 4, 5, 0)]
