"""Value periods, rollbacks, archiving and incremental loads: against DuckDB statements and rows
written by hand."""

from __future__ import annotations

import pytest

from keyway.plans import arrivals as A
from keyway.plans import history as H
from keyway.plans import ingest as I
from keyway.session import fresh_dir
from keyway.sources.catalog import TableSpec
from tests.conftest import assert_same_rows, duck, scale_dir

LATEST = TableSpec("ingest", "latest_by_first", (("first", "int"), ("second", "int")), ("first",), (), ("second",))
OLD = TableSpec("archive", "pairs", (("first", "bigint"), ("second", "bigint")), ("first",), (("second", "asc"),))
WRITES = "first int, second int, write_ts long, ttl int"
CASES = [
    (A.load_new_arrivals, A.ARRIVED_FILES_SQL),
    (H.stored_value_history, H.VALUE_PERIODS_SQL),
    (H.roll_back_failed_loads, H.ROLLED_BACK_RECORDS_SQL),
    (H.archive_old_pairs, H.ARCHIVED_PAIRS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    assert_same_rows(query(spark, scale_dir(scale)), duck(scale_dir(scale)), sql)


def test_a_value_that_returns_starts_a_new_period(spark):
    day = H.DAY
    writes = [(1, 5, 10), (1, 5, 20), (1, 7, 30), (1, 7, day + 1), (1, 5, day + 2), (1, 5, 9 * day), (1, 4, 30), (2, 1, 5)]
    got = H.value_periods(spark.createDataFrame(writes * 2, "first int, second int, write_ts long"))
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[2])) == [
        (1, 5, 10, 30), (1, 7, 30, day + 2), (1, 5, day + 2, None), (2, 1, 5, None)]


def test_a_rollback_brings_replaced_values_back_once(spark):
    store = I.open_store(spark, "undo")
    store.create(LATEST)
    name = (LATEST.keyspace, LATEST.table)
    loads = spark.createDataFrame(
        [(1, *name, "row", "succeeded"), (2, *name, "bulk", "failed"), (3, *name, "row", None), (4, *name, "row", "stopped")],
        "load_id long, keyspace_name string, table_name string, mode string, status string")
    writes = spark.createDataFrame(
        [(1, 1, 10, 5000, 0), (2, 1, 11, 6, 0), (3, 2, 20, 7000, 0), (4, 2, 21, 8000, 0), (4, 3, 30, 1, 0)], f"load_id long, {WRITES}")
    before = spark.createDataFrame([(1, 9, 1, 0)], WRITES)
    store.restore(*name, spark.createDataFrame([(1, 11, 6000, 0), (2, 21, 8000, 0), (3, 30, 1, 0)], WRITES))
    changes = H.roll_back_loads(store, writes, loads, before, *name)
    assert sorted(map(tuple, changes.collect())) == [
        (1, 10, "restored"), (1, 11, "removed"), (2, 20, "restored"), (2, 21, "removed"), (3, 30, "removed")]
    assert sorted(map(tuple, store.rows(*name).collect())) == [(1, 10), (2, 20)]
    where = store.location(*name)
    assert H.roll_back_loads(store, writes, loads, before, *name).isEmpty()
    assert store.location(*name) == where


def test_a_stop_while_archiving_loses_no_row(spark, monkeypatch):
    store = I.open_store(spark, "move")
    store.create(A.PAIRS)
    store.create(OLD)
    live, archive = ("ingest", "pairs"), ("archive", "pairs")
    store.restore(*live, spark.createDataFrame([(1, 1, 5, 0), (2, 2, 50, 0), (3, 3, 7, 1), (4, 4, None, None)], WRITES))
    store.restore(*archive, spark.createDataFrame([(3, 3, 9, 0), (8, 8, 99, 0)], WRITES))

    def stop(*args):
        raise RuntimeError("stopped between the two writes")  # made up for the test

    with monkeypatch.context() as patch:
        patch.setattr(store, "restore", stop)
        with pytest.raises(RuntimeError):
            H.move_old_rows(store, live, archive, 10)
    held = {tuple(r) for t in (live, archive) for r in store.rows(*t).collect()}
    assert held == {(1, 1), (2, 2), (3, 3), (4, 4), (8, 8)}
    assert H.move_old_rows(store, live, archive, 10)
    assert not H.move_old_rows(store, live, archive, 10)
    assert sorted(r[:2] for r in map(tuple, store.rows(*live).collect())) == [(2, 2), (4, 4)]
    kept = store.current(*archive).select("first", "write_ts", "ttl")
    assert sorted(map(tuple, kept.collect())) == [(1, 5, 0), (3, 9, 0), (8, 99, 0)]


def test_a_file_delivered_again_is_loaded_once_more(spark):
    store = I.open_store(spark, "again")
    store.create(A.PAIRS)
    log = fresh_dir(spark, "file-log")
    times = "file_path string, modified_at string"

    def landing(*rows):
        return spark.createDataFrame(rows, times).selectExpr("file_path", "cast(modified_at AS timestamp) modified_at")

    runs = spark.createDataFrame(
        [("ingest", "pairs", "/a/", "2026-10-02", "succeeded"), ("ingest", "pairs", "/b/", "2026-10-09", "failed")],
        "keyspace_name string, table_name string, input_path string, started_at string, status string",
    ).selectExpr("keyspace_name", "table_name", "input_path", "cast(started_at AS timestamp) started_at", "status")
    lines = spark.createDataFrame(
        [("/a/1", 1, "1 2"), ("/b/1", 1, "3 4"), ("/b/1", 1, "3 4"), ("/b/1", 2, "x"), ("/b/_tmp/1", 1, "5 6")],
        "file_path string, line_no long, value string")
    first = [("/a/1", "2026-10-01"), ("/b/1", "2026-10-01"), ("/b/2", "2026-10-01"), ("/b/_tmp/1", "2026-10-01")]
    run = lambda *rows: sorted(map(tuple, A.load_arrivals(store, landing(*rows), runs, lines, log).collect()))
    assert run(*first) == [("/b/1", 2, 1), ("/b/2", 0, 0)]
    assert run(*first) == []
    again = [*first, ("/b/1", "2026-10-03"), ("/a/1", "2026-10-03")]
    assert run(*again) == [("/a/1", 1, 1), ("/b/1", 2, 1)]
    assert run(*again) == []
    assert sorted(map(tuple, store.rows("ingest", "pairs").collect())) == [(1, 2), (3, 4)]
