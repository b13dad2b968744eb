"""Jobs that write keyed tables: results read back, compared with DuckDB statements, plus layout
and replay properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyway.plans import ingest as I
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = [
    (I.upsert_pairs, I.PAIRS_AFTER_UPSERT_SQL),
    (I.upsert_writes, I.MERGED_TABLES_SQL),
    (I.bulk_stage_and_load, I.PAIRS_AFTER_LOAD_SQL),
    (I.compact_keyed_table, I.PAIRS_ROWS_SQL),
    (I.export_table_as_text, I.EXPORTED_LINES_SQL),
    (I.create_keyed_table, I.TABLE_DEFINITIONS_SQL),
    (I.conform_to_target, I.CONFORMED_RECORDS_SQL),
    (I.rebuild_tables_from_load_log, I.REBUILT_TABLES_SQL),
    (I.resume_stopped_loads, I.RESUME_PLAN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sink_matches_sql(spark, query, sql):
    base = scale_dir("sf0.01")
    assert_same_rows(query(spark, base), duck(base), sql)


def test_clustered_layout(spark):
    base = scale_dir("sf0.01")
    df = I.cluster_by_partition_key(spark, base)
    assert_same_rows(df, duck(base), I.CLUSTERED_RECORDS_SQL)


def test_compaction_layout(spark):
    base = scale_dir("sf0.01")
    store = I._store_with(spark, base, "compactcheck", restore=[("ingest", "pairs")], buckets=16)
    rows = I.read_table(spark, base, "table_rows").where("keyspace_name = 'ingest' AND table_name = 'pairs'")
    more = rows.select("first", "second", "write_ts", "ttl")
    store.upsert("ingest", "pairs", more)  # a replay appends nothing
    store.compact("ingest", "pairs")
    back = store.table("ingest", "pairs").select(
        "first", "second", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
    files = back.groupBy("f").count().collect()
    assert 1 <= len(files) <= 16
    assert back.groupBy("first").agg(F.count_distinct("f").alias("n")).where("n > 1").count() == 0
    ordered = back.toPandas().sort_values(["f", "i"])
    for _, part in ordered.groupby("f"):
        keys = list(zip(part["first"], part["second"]))
        assert keys == sorted(keys)
    assert back.count() == rows.count()


def test_export_round_trip(spark, tmp_path):
    from keyway.operators.parse import parse_pairs

    base = scale_dir("sf0.01")
    rows = I.read_table(spark, base, "table_rows").where("keyspace_name = 'ingest' AND table_name = 'pairs'")
    path = str(tmp_path / "export")
    I.export_as_text(rows, path)
    back = parse_pairs(spark.read.text(path))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.select("first", "second").collect()))
    # lines ascend across files in name order
    import glob

    got = []
    for f in sorted(glob.glob(path + "/part-*")):
        got += [tuple(int(x) for x in line.split()) for line in open(f)]
    assert got == sorted(got)


def test_missing_target_fails_before_reading(spark, tmp_path):
    from keyway.sources.store import TargetNotFound

    store = I.open_store(spark, "missing")
    with pytest.raises(TargetNotFound):
        I.run_load(spark, [str(tmp_path / "nowhere")], "host", "nokeyspace", "pairs", store=store)
    with pytest.raises(ValueError):
        I.run_load(spark, None, "host", "ingest", "pairs", store=store)


def test_unfit_target_and_null_keys_rejected(spark):
    from keyway.operators.conform import SchemaMismatch

    base = scale_dir("sf0.01")
    store = I.open_store(spark, "unfit")
    I.create_catalog_tables(store, I.read_table(spark, base, "target_columns"))
    with pytest.raises(SchemaMismatch):
        store.require_fit("ingest", "renamed")
    bad = spark.createDataFrame([(1, None)], "first int, second int")
    with pytest.raises(Exception):
        store.upsert("ingest", "pairs", bad)


@pytest.fixture(params=["-1", "10m"])
def broadcast_bytes(spark, request):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_append_new_keys_both_join_paths(spark, broadcast_bytes):
    from keyway.operators.stamp import stamp_writes
    from keyway.sources.catalog import TableSpec

    spec = TableSpec("ingest", "pairs", (("first", "int"), ("second", "int")), ("first",), (("second", "asc"),))
    store = I.open_store(spark, "paths")
    store.create(spec)
    first = spark.createDataFrame([(1, 3), (1, 2), (1, 2)], "first int, second int")
    second = spark.createDataFrame([(1, 2), (2, 1), (2, 1)], "first int, second int")
    assert store.upsert("ingest", "pairs", stamp_writes(first)).rows == 2
    assert store.upsert("ingest", "pairs", stamp_writes(second)).rows == 1
    assert store.upsert("ingest", "pairs", stamp_writes(second.union(first))).rows in (0, None)
    assert sorted(map(tuple, store.rows("ingest", "pairs").collect())) == [(1, 2), (1, 3), (2, 1)]


def test_second_resume_changes_nothing(spark):
    from keyway.session import fresh_dir

    base = scale_dir("sf0.01")
    target_columns = I.read_table(spark, base, "target_columns")
    store = I.open_store(spark, "resume2")
    specs = I.create_catalog_tables(store, target_columns)
    log = fresh_dir(spark, "attempts")
    runs = I.read_table(spark, base, "load_runs")
    dirs = [r.input_path for r in runs.select("input_path").distinct().orderBy("input_path").take(2)]
    # Two made-up later attempts: a stopped load into a fitting table and a failed one into a
    # table keyed on other columns.
    extra = spark.createDataFrame(
        [(1, "ingest", "pairs", "row", dirs[0], "stopped"), (2, "ingest", "renamed", "bulk", dirs[1], "failed")],
        "load_id long, keyspace_name string, table_name string, mode string, input_path string, status string",
    ).select(
        "load_id", "keyspace_name", "table_name", "mode", "input_path",
        F.lit("2027-01-05 00:00:00").cast("timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("finished_at"), "status",
        F.lit(None).cast("string").alias("staging_dir"), F.lit(None).cast("boolean").alias("delete_staged"),
        F.lit("node-01.example.invalid").alias("host"),
    )
    runs = runs.unionByName(extra)
    args = (spark, runs, I.read_lines(spark, base), target_columns, store, log)
    first = I.resume_loads(*args).collect()
    snapshot = {k: sorted(map(tuple, store.rows(*k).collect())) for k in specs}
    second = I.resume_loads(*args).collect()
    assert any(r.outcome == "loaded" for r in first)
    assert all(r.outcome == "rejected" for r in second)
    assert {r.input_path for r in second} == {r.input_path for r in first if r.outcome == "rejected"}
    assert {k: sorted(map(tuple, store.rows(*k).collect())) for k in specs} == snapshot


def test_small_upsert_never_shuffles_the_table(spark, broadcast_bytes):
    from keyway.operators.stamp import stamp_writes
    from keyway.session import fresh_dir

    base = scale_dir("sf0.01")
    store = I._store_with(spark, base, "probe", restore=[("ingest", "pairs")])
    spec = store.describe("ingest", "pairs")
    path = fresh_dir(spark, "incoming")
    stamp_writes(spark.createDataFrame([(1, 2), (3, 4)], "first int, second int")).write.parquet(path)
    plan = store.unseen_rows(spec, spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    if broadcast_bytes == "-1":
        assert "SortMergeJoin" in plan
    else:
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert "Exchange hashpartitioning" not in plan


def test_hot_key_is_written_by_several_tasks(spark):
    from keyway.operators.stamp import stamp_writes
    from keyway.sources.catalog import TableSpec

    spec = TableSpec("ingest", "pairs", (("first", "int"), ("second", "int")), ("first",), (("second", "asc"),))
    store = I.open_store(spark, "hot")
    store.create(spec)
    pairs = stamp_writes(spark.range(5000).selectExpr("7 AS first", "cast(id AS int) AS second"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert store.upsert("ingest", "pairs", pairs).rows == 5000
    finally:
        for name in settings:
            spark.conf.unset(name)
    files = store.table("ingest", "pairs").select("_metadata.file_path").distinct().count()
    assert files > 1
    assert store.upsert("ingest", "pairs", pairs).rows in (0, None)
    assert store.rows("ingest", "pairs").count() == 5000


def test_replay_skips_unfit_targets_with_a_reason(spark):
    base = scale_dir("sf0.01")
    got = {(r.keyspace_name, r.table_name): r.reason for r in I.skipped_loads(
        I.read_table(spark, base, "load_runs"), I.read_table(spark, base, "target_columns")).collect()}
    assert got[("ingest", "pairs_v0")] == "missing_target"
    assert got[("ingest", "pairs_by_day")] == "unfit_target"
    assert ("ingest", "pairs") not in got


def test_value_table_merges_append_and_resolve_on_read(spark):
    from keyway.sources.catalog import TableSpec

    spec = TableSpec("ingest", "latest_by_first", (("first", "int"), ("second", "int")), ("first",), (), ("second",))
    store = I.open_store(spark, "lsm", buckets=4)
    store.create(spec)
    schema = "first int, second int, write_ts long, ttl int"
    batches = [[(1, 9, 10, 0), (2, 5, 10, 0)], [(1, 5, 20, 0), (2, 9, 10, 0)], [(1, 7, 15, 0), (1, 5, 20, 0)]]
    for b in batches:
        store.merge("ingest", "latest_by_first", spark.createDataFrame(b, schema))
    want = [(1, 5, 20, 0), (2, 9, 10, 0)]
    assert store.table("ingest", "latest_by_first").count() == 5  # one winner per key per batch
    assert sorted(map(tuple, store.current("ingest", "latest_by_first").collect())) == want
    store.compact("ingest", "latest_by_first")
    assert sorted(map(tuple, store.table("ingest", "latest_by_first").select(
        "first", "second", "write_ts", "ttl").collect())) == want


ODD_CASES = [
    (I.upsert_pairs, I.PAIRS_AFTER_UPSERT_SQL),
    (I.upsert_writes, I.MERGED_TABLES_SQL),
    (I.rebuild_tables_from_load_log, I.REBUILT_TABLES_SQL),
    (I.bulk_stage_and_load, I.PAIRS_AFTER_LOAD_SQL),
]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_sink_on_odd_rows(spark, query, sql):
    base = scale_dir("odd")
    assert_same_rows(query(spark, base), duck(base), sql)


def test_only_valid_writes_are_merged(spark):
    from keyway.session import fresh_dir

    columns = I.read_table(spark, scale_dir("sf0.01"), "target_columns")
    store = I.open_store(spark, "checked")
    I.create_catalog_tables(store, columns)
    loads = spark.createDataFrame([(1, "ingest", "pairs"), (2, "ingest", "renamed")], "load_id long, keyspace_name string, table_name string")
    log = [(1, 1, 2, 10, 0), (1, None, 2, 10, 0), (1, 3, 4, 10, -1), (2, 5, 6, 10, 0), (9, 7, 8, 10, 0)]
    writes = spark.createDataFrame(log, "load_id long, first int, second int, write_ts long, ttl int")
    rejected = I.apply_valid_writes(store, writes, loads, columns, fresh_dir(spark, "side"))
    assert sorted(r.reason for r in rejected.collect()) == ["bad_ttl", "null_key", "unfit_target", "unknown_load"]
    assert sorted(map(tuple, store.rows("ingest", "pairs").collect())) == [(1, 2)]


def test_a_resumed_bulk_load_is_a_bulk_load(spark, monkeypatch):
    from keyway.session import fresh_dir

    columns = I.read_table(spark, scale_dir("sf0.01"), "target_columns")
    store = I.open_store(spark, "modes")
    I.create_catalog_tables(store, columns)
    lines = spark.createDataFrame([("/a/1", 1, "1 2"), ("/b/1", 1, "3 4")], "file_path string, line_no long, value string")
    runs = spark.createDataFrame(
        [(1, "ingest", "pairs", "row", "/a/", "stopped"), (2, "ingest", "pairs", "bulk", "/b/", "failed")],
        "load_id long, keyspace_name string, table_name string, mode string, input_path string, status string",
    ).selectExpr("*", "timestamp'2026-10-01' started_at", "cast(null AS timestamp) finished_at")
    staged, bulk = [], I.bulk_load
    monkeypatch.setattr(I, "bulk_load", lambda *a, **k: staged.append(bulk(*a, **k)))
    I.resume_loads(spark, runs, lines, columns, store, fresh_dir(spark, "attempts"))
    assert [tuple(r)[:2] for r in spark.read.parquet(staged[0].staging_dir).collect()] == [(3, 4)] and len(staged) == 1
    assert sorted(map(tuple, store.rows("ingest", "pairs").collect())) == [(1, 2), (3, 4)]


def test_a_replay_shuffles_only_lines_of_the_directories_it_reads(spark):
    rows = [("/a/1/x.txt", 1, "1 2"), ("/a/1/x.txt", 1, "1 2"), ("/a/2/y.txt", 1, "3 4")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    wanted = spark.createDataFrame([("/a/1/",)], "input_path string")
    found = I._load_lines(lines, only=wanted).select("file_path", "line_no", "value", "input_path")
    assert [tuple(r) for r in found.collect()] == [("/a/1/x.txt", 1, "1 2", "/a/1/")]


def test_resumed_loads_read_the_lines_once(spark):
    from keyway.session import fresh_dir

    columns = I.read_table(spark, scale_dir("sf0.01"), "target_columns")
    store = I.open_store(spark, "once")
    I.create_catalog_tables(store, columns)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up lines: a repeated one, one whose copies differ, a directory that has none and one that succeeded.
    schema = "file_path string, line_no long, value string"
    rows = [("/a/1", 1, "1 2"), ("/a/1", 1, "1 2"), ("/a/1", 2, "x"), ("/b/1", 1, "3 4"), ("/b/1", 1, "3 5"), ("/c/1", 1, "6 7"), ("/e/1", 1, "8 9")]
    lines = spark.createDataFrame(rows, schema).coalesce(1).mapInArrow(counted, schema)
    loads = [
        (1, "ingest", "pairs", "row", "/a/", "stopped"),
        (2, "archive", "pairs", "bulk", "/b/", None),
        (3, "ingest", "renamed", "row", "/c/", "failed"),
        (4, "ingest", "pairs", None, "/d/", "failed"),
        (5, "ingest", "pairs", "row", "/e/", "succeeded"),
    ]
    runs = spark.createDataFrame(
        loads, "load_id long, keyspace_name string, table_name string, mode string, input_path string, status string"
    ).selectExpr("*", "timestamp'2026-10-01' started_at", "cast(null AS timestamp) finished_at")
    plan = I.resume_loads(spark, runs, lines, columns, store, fresh_dir(spark, "attempts"))
    assert sorted((r.input_path, r.lines, r.pairs, r.outcome) for r in plan.collect()) == [
        ("/a/", 2, 1, "loaded"), ("/b/", 1, 1, "loaded"), ("/c/", 1, 1, "rejected"), ("/d/", 0, 0, "loaded")]
    assert store.rows("ingest", "pairs").collect() == [(1, 2)] and store.rows("archive", "pairs").collect() == [(3, 4)]
    assert read.value == len(rows)
