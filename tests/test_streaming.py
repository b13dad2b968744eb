"""Streaming jobs on small files the tests write: restarts neither skip nor repeat a file, late
files still count, and the merged table does not depend on arrival order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyway.operators.stamp import stamp_writes
from keyway.plans import ingest as I
from keyway.sources.catalog import TableSpec
from keyway.streaming import jobs

PAIRS = TableSpec("ingest", "pairs", (("first", "int"), ("second", "int")), ("first",), (("second", "asc"),))
LATEST = TableSpec("ingest", "latest_by_first", (("first", "int"), ("second", "int")), ("first",), (), ("second",))


def test_file_ingest_restarts(spark, tmp_path):
    store = I.open_store(spark, "streamtest")
    store.create(PAIRS)
    store.upsert("ingest", "pairs", stamp_writes(spark.createDataFrame([(9, 9)], "first int, second int")))
    watch, ck = tmp_path / "watch", str(tmp_path / "ck")
    (watch / "feed" / "b1").mkdir(parents=True)
    (watch / "feed" / "b1" / "part-0.txt").write_text("1 2\n1 2\nnot a pair\n3 4\n")
    (watch / "feed" / "b1" / "_SUCCESS").write_text("")
    jobs.start_file_ingest(jobs.landing_stream(spark, str(watch)), store, "ingest", "pairs", ck).awaitTermination()
    (watch / "feed" / "b2").mkdir()
    (watch / "feed" / "b2" / "part-0.txt").write_text("\t5 6 \n3 4\n1,2\n")
    jobs.start_file_ingest(jobs.landing_stream(spark, str(watch)), store, "ingest", "pairs", ck).awaitTermination()
    jobs.start_file_ingest(jobs.landing_stream(spark, str(watch)), store, "ingest", "pairs", ck).awaitTermination()
    got = sorted(map(tuple, store.rows("ingest", "pairs").collect()))
    assert got == [(1, 2), (3, 4), (5, 6), (9, 9)]


def test_latest_merge_any_order(spark, tmp_path):
    rows = [(1, 9, 10, 0), (1, 5, 20, 0), (2, 9, 10, 0), (2, 5, 10, 0), (3, None, 30, 0), (3, 1, 5, None), (3, 1, 5, 7)]
    schema = "first int, second int, write_ts long, ttl int"
    results = []
    for order in (rows, list(reversed(rows))):
        store = I.open_store(spark, "mergetest")
        store.create(LATEST)
        folder = tmp_path / f"w{len(results)}"
        folder.mkdir()
        for i, r in enumerate(order):
            spark.createDataFrame([r], schema).write.parquet(str(folder / f"batch-{i:02d}"))
        stream = jobs.parquet_stream(spark, str(folder / "*"), spark.createDataFrame([], schema).schema, 2)
        ck = str(tmp_path / f"ck{len(results)}")
        jobs.start_latest_merge(stream, store, "ingest", "latest_by_first", ck).awaitTermination()
        results.append(sorted(map(tuple, store.current("ingest", "latest_by_first").select(
            "first", "second", "write_ts", "ttl").collect())))
    assert results[0] == results[1] == [(1, 5, 20, 0), (2, 9, 10, 0), (3, 1, 5, 7)]


def test_line_counts_accept_late_files(spark, tmp_path):
    schema = "feed string, modified_at timestamp, value string"
    folder = tmp_path / "arrivals"
    hour = dt.datetime(2026, 11, 5, 10, 15)
    spark.createDataFrame([("amber", hour, "1 2"), ("amber", hour, "x")], schema).write.parquet(str(folder / "a"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = lambda: jobs.parquet_stream(spark, str(folder / "*"), spark.createDataFrame([], schema).schema)
    jobs.start_line_counts(stream(), out, ck).awaitTermination()
    # a file for the same hour arriving much later still lands in its window
    spark.createDataFrame([("amber", hour + dt.timedelta(minutes=30), "3 4")], schema).write.parquet(str(folder / "b"))
    spark.createDataFrame([("amber", hour + dt.timedelta(days=3), "5 6")], schema).write.parquet(str(folder / "c"))
    jobs.start_line_counts(stream(), out, ck).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(
        F.date_format("window_start", "yyyy-MM-dd HH").alias("w"), "lines", "parsed", "rejected").collect())
    assert got == [("2026-11-05 10", 3, 2, 1), ("2026-11-08 10", 1, 1, 0)]


def test_old_files_are_read(spark, tmp_path):
    import os
    import time

    from keyway.streaming.jobs import landing_stream

    for name, days in (("new.txt", 0), ("old.txt", 10)):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text(f"{name}\n")
        os.utime(tmp_path / "in" / name, (time.time() - days * 86400,) * 2)
    lines = landing_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    query = lines.writeStream.format("parquet").option("path", str(tmp_path / "out"))
    query.option("checkpointLocation", str(tmp_path / "check")).trigger(availableNow=True).start().awaitTermination()
    assert {r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {"new.txt", "old.txt"}
