"""Side tables, repaired lines, loads by day, key ranges and resumed bulk loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyway.plans import ingest as I
from keyway.plans import layouts as L
from keyway.plans import rejects as R
from keyway.session import fresh_dir
from tests.conftest import assert_same_rows, duck, scale_dir

LINES = "file_path string, line_no long, value string"
CASES = [
    (R.load_quarantine_side_table, R.SIDE_TABLE_COUNTS_SQL),
    (R.reload_comma_lines, R.COMMA_LINES_SQL),
    (L.load_pairs_by_day, L.PAIRS_BY_DAY_SQL),
    (L.resume_bulk_load, L.RESUMED_PARTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    assert_same_rows(query(spark, scale_dir(scale)), duck(scale_dir(scale)), sql)


def _store(spark, label):
    store = I.open_store(spark, label, buckets=4)
    store.create(R.PAIRS)
    return store


def test_comma_lines_are_repaired_once(spark):
    store = _store(spark, "comma")
    good = ["1,2", "1, 2", "x 1 ,2", "3\t,\t4"]
    bad = ["1,5 2", "1 2,", "1,2,3", "1.5,2", "", ",", "9\x01,9"]
    lines = spark.createDataFrame([("/f", i, v) for i, v in enumerate([*good, *bad, "7 8", "7,7 8"])], LINES)
    counts = R.load_lines(store, lines)
    assert R.load_lines(store, lines) == counts == {"loaded_lines": 1, "rejected_lines": 12, "target_rows": 1, "side_rows": 12}
    assert sorted(map(tuple, R.repair_comma_lines(store).collect())) == [
        ("/f", 0, 1, 2), ("/f", 1, 1, 2), ("/f", 2, 1, 2), ("/f", 3, 3, 4)]
    assert R.repair_comma_lines(store).isEmpty()
    assert {r.value for r in store.rows("ingest", "rejected_lines").collect()} == {*bad, "7,7 8"}
    assert sorted(map(tuple, store.rows("ingest", "pairs").collect())) == [(1, 2), (3, 4), (7, 8)]


def test_files_without_a_day_are_reported(spark):
    base = scale_dir("sf0.01")
    store = I.open_store(spark, "days")
    I.create_catalog_tables(store, I.read_table(spark, base, "target_columns"), only=[L.BY_DAY])
    paths = ["/a/dt=2026-01-01/dt=2026-01-02/x", "/a/dt=2026-01-03", "/a/xdt=2026-01-04/y", "dt=2026-01-05/z"]
    lines = spark.createDataFrame([(p, 1, "1 2") for p in paths], LINES)
    for _ in range(2):
        assert {r.file_path for r in L.load_by_day(store, lines).collect()} == {paths[1], paths[2]}
        assert sorted(r.day for r in store.rows(*L.BY_DAY).collect()) == ["2026-01-02", "2026-01-05"]


def test_key_ranges_split_a_hot_key(spark):
    base = scale_dir("sf0.01")
    n = duck(base).execute(f'SELECT count(*) FROM ({I.CLUSTERED_RECORDS_SQL})').fetchone()[0]
    files = L.cluster_by_key_range(spark, base).orderBy("file_no").collect()
    assert [f.file_no for f in files] == list(range(1, len(files) + 1)) and len(files) <= 16
    assert sum(f.pairs for f in files) == n and max(f.pairs for f in files) <= -(-n // 8)
    ends = [end for f in files for end in ((f.min_first, f.min_second), (f.max_first, f.max_second))]
    assert ends == sorted(ends)
    hot = spark.createDataFrame([(7, k) for k in range(400)] + [(k, 0) for k in range(100)], "first int, second int").distinct()
    ranges = L.write_key_ranges(hot, fresh_dir(spark, "ranges"))
    assert ranges.where("low.first = 7 AND high.first = 7").count() > 8
    assert [tuple(r) for r in L.find_record(ranges, 7, 399).collect()] == [(7, 399)]
    assert L.find_record(ranges, 7, 399).select("_metadata.file_path").distinct().count() == 1
    assert L.find_record(ranges, 5000, 1).isEmpty()


def test_a_stopped_bulk_load_reads_only_what_is_left(spark, monkeypatch):
    store = _store(spark, "halfway")
    path = fresh_dir(spark, "parts")
    L.stage_parts(spark.range(-40, 40).selectExpr("cast(id AS int) first", "1 second"), path, 4)
    asked, upsert = [], store.upsert

    def second_fails(keyspace, table, rows, staged):
        asked.append(sorted({r["first"] % 4 for r in rows.collect()}))
        if len(asked) == 2:
            raise RuntimeError("made up for the test")
        return upsert(keyspace, table, rows, staged=staged)

    monkeypatch.setattr(store, "upsert", second_fails)
    with pytest.raises(RuntimeError):
        L.load_parts(store, "ingest", "pairs", path, attempt=1, at_once=1)
    assert L.load_parts(store, "ingest", "pairs", path, attempt=2, at_once=2) == 3
    assert L.load_parts(store, "ingest", "pairs", path, attempt=3) == 0
    assert asked == [[0], [1], [1, 2], [3]]
    assert store.rows("ingest", "pairs").count() == 80


def test_comma_lines_are_tried_once(spark, monkeypatch):
    """However the result is filtered later, each rejected line is split and converted one time."""
    tried = spark.sparkContext.accumulator(0)

    def repaired(value):
        tried.add(1)
        return value.replace(",", " ")

    monkeypatch.setattr(R, "comma_repaired", F.udf(repaired))
    store = _store(spark, "triedonce")
    R.load_lines(store, spark.createDataFrame([("/a", n, f"{n},{n}") for n in range(5)] + [("/a", 5, "x")], LINES))
    assert R.repair_comma_lines(store).count() == 5
    assert tried.value == 6


def test_copies_of_lines_are_looked_for_after_the_shuffle(spark):
    # Made-up lines: copies, one position with two texts, and texts without a pair.
    rows = [("/a", 1, "1 2"), ("/a", 1, "1 2"), ("/a", 1, "1 3"), ("/b", 1, "1 2"), ("/b", 2, ""), ("/b", 2, ""), ("/b", 3, "x y")]
    found = R.lines_or_rejects(spark.createDataFrame(rows, LINES))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.rindex("Aggregate") < plan.index("Exchange ")
    pairs = sorted((r.first, r.second) for r in found.where("rejected IS NULL").select("first", "second").collect())
    assert pairs == [(1, 2), (1, 2), (1, 3)]
    assert sorted(map(tuple, found.where("first IS NULL").select("rejected.*").collect())) == [
        ("/b", 2, "", "too_few_fields"), ("/b", 3, "x y", "bad_field")]


def test_parts_grow_with_the_lines():
    assert [R.parts_for(n) for n in (0, 99_999, 5_000_000, 90_000_000, 500_000_000)] == [1, 1, 51, 200, 1000]
