"""Aligned table copies: against a DuckDB statement, and which rows are compared one by one."""

from __future__ import annotations

import pytest

from keyway.plans import copies as C
from keyway.plans import ingest as I
from keyway.sources.catalog import TableSpec
from tests.conftest import assert_same_rows, duck, scale_dir

PAIRS = TableSpec("ingest", "pairs", (("first", "int"), ("second", "int")), ("first",), (("second", "asc"),))
WRITES = "first int, second int, write_ts long, ttl int"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    base = scale_dir(scale)
    assert_same_rows(C.align_row_and_bulk_copies(spark, base), duck(base), C.ALIGNED_PAIRS_SQL)


def test_copies_are_equal_after_one_run(spark):
    left, right = (I.open_store(spark, side) for side in ("left", "right"))
    name = ("ingest", "pairs")
    both = [(1, 1, 10, 0), (2, 5, 10, None), (2**31 - 1, 0, 10, 0), (-(2**31), 0, 10, 0)]
    for store, own in ((left, [(2, 6, 20, 60)]), (right, [(1, 2, 30, 0), (1, 3, 30, 0)])):
        store.create(PAIRS)
        store.restore(*name, spark.createDataFrame(both + own, WRITES))
    found = C.align_copies(left, right, *name)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, 2, 0), (2, 2, 1, 0, 1)]
    rows = [sorted(map(str, store.current(*name).collect())) for store in (left, right)]
    assert rows[0] == rows[1] and len(rows[0]) == 7
    assert C.align_copies(left, right, *name).isEmpty()


def test_empty_copies_are_equal(spark):
    left, right = (I.open_store(spark, side) for side in ("left", "right"))
    for store in (left, right):
        store.create(PAIRS)
    assert C.align_copies(left, right, "ingest", "pairs").isEmpty()


def test_only_ranges_that_differ_are_compared_by_row(spark):
    rows = spark.range(10000).selectExpr("cast(id * 1000 AS int) first", "cast(id % 7 AS int) second")
    both = rows.selectExpr("*", "-1 side").unionByName(rows.selectExpr("*", "1 side"))
    assert C.in_differing_ranges(both).isEmpty()
    # Equal in number, but one pair is another.
    changed = rows.selectExpr("first", "CASE WHEN first = 5000000 THEN 9 ELSE second END second", "1 side")
    left = C.in_differing_ranges(rows.selectExpr("*", "-1 side").unionByName(changed)).collect()
    assert {r["first"] for r in left} == {5000000} and len(left) == 2
