"""Write-log merges and checks against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from keyway.plans import writes as W
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = [
    (W.merge_latest_writes, W.LATEST_PER_FIRST_SQL),
    (W.merge_latest_bulk_normalized, W.LATEST_PER_FIRST_IN_MICROS_SQL),
    (W.table_as_of_time, W.TABLE_AS_OF_SQL),
    (W.tied_write_conflicts, W.TIED_WRITES_SQL),
    (W.superseded_writes, W.SUPERSEDED_WRITES_SQL),
    (W.live_rows_at_time, W.LIVE_PAIRS_SQL),
    (W.normalize_write_timestamps, W.WRITES_IN_MICROS_SQL),
    (W.bind_insert_columns, W.BOUND_WRITES_SQL),
    (W.validate_writes, W.REJECTED_WRITES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_write_query_matches_sql(spark, scale, query, sql):
    base = scale_dir(scale)
    assert_same_rows(query(spark, base), duck(base), sql)


def test_latest_wins_examples(spark):
    from keyway.operators.keys import latest_per_key

    rows = [(1, 9, 10, 0), (1, 5, 20, 0), (2, 9, 10, 0), (2, 5, 10, 0), (3, 1, 5, None), (3, 1, 5, 7)]
    df = spark.createDataFrame(rows, "first int, second int, write_ts long, ttl int")
    got = sorted(tuple(r) for r in latest_per_key(df, ["first"]).collect())
    assert got == [(1, 5, 20, 0), (2, 9, 10, 0), (3, 1, 5, 7)]
    # arrival order and repeats do not matter
    again = spark.createDataFrame(list(reversed(rows)) * 3, df.schema)
    assert sorted(tuple(r) for r in latest_per_key(again, ["first"]).collect()) == got


def test_valid_and_rejected_writes_partition_the_log(spark):
    base = scale_dir("odd")
    from keyway.sources.tables import read_table

    rw, lr, tc = (read_table(spark, base, n) for n in ("row_writes", "load_runs", "target_columns"))
    assert W.valid_writes(rw, lr, tc).count() + W.rejected_writes(rw, lr, tc).count() == rw.count()


def test_newer_bulk_write_wins_after_repair(spark, tmp_path):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    table("load_runs", [(1, "ingest", "latest_by_first", "row"), (2, "ingest", "latest_by_first", "bulk")],
          "load_id long, keyspace_name string, table_name string, mode string")
    table("row_writes", [(1, 1, 9, 1796083200000000, 0), (2, 1, 5, 1796083200001, None)],
          "load_id long, first int, second int, write_ts long, ttl int")
    table("table_rows", [("ingest", "latest_by_first", 1, 7, 5, 0), ("ingest", "latest_by_first", 2, 8, 5, 60)],
          "keyspace_name string, table_name string, first int, second int, write_ts long, ttl int")
    got = sorted(map(tuple, W.merge_latest_bulk_normalized(spark, str(tmp_path)).collect()))
    assert got == [(1, 5, 1796083200001000, None), (2, 8, 5, 60)]
