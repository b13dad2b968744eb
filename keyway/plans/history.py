"""What the stored tables held over time: past values, undone loads and archived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyway.operators.keys import latest_per_key
from keyway.plans import writes as W
from keyway.plans.ingest import MERGED_TABLES, _store_with, create_catalog_tables, open_store
from keyway.session import fresh_dir
from keyway.sources.store import KeyedStore
from keyway.sources.tables import read_table

DAY = 86_400_000_000
# Start of October 2026 in UTC, in microseconds: pairs last written before it are archived.
ARCHIVE_BEFORE = 1790812800000000


def in_micros(row_writes: DataFrame, load_runs: DataFrame, keyspace: str, table: str) -> DataFrame:
    """The applicable writes to a table with their load's ``status``; bulk stamps, which are
    milliseconds, are turned into microseconds."""
    named = (F.col("keyspace_name") == keyspace) & (F.col("table_name") == table)
    loads = load_runs.where(named).select("load_id", "status", (F.col("mode") == "bulk").alias("bulk"))
    found = row_writes.where("first IS NOT NULL AND second IS NOT NULL").join(loads, "load_id")
    micros = F.when(F.col("bulk"), F.col("write_ts") * 1000).otherwise(F.col("write_ts"))
    return found.withColumn("write_ts", micros).select(*W.WRITE_COLUMNS, "status")


def value_periods(writes: DataFrame) -> DataFrame:
    """The periods in which each ``first`` held a value: ``first, second, valid_from, valid_to``.

    ``writes`` has ``first``, ``second`` and ``write_ts``. Of several writes at one time the greatest
    value counts. Writes are put in order per key and day, and days then per key, so that a key with a
    large share of all writes is no single task's work.
    """
    day = F.floor(F.col("write_ts") / F.lit(DAY)).alias("day")
    steps = writes.groupBy("first", "write_ts").agg(F.max("second").alias("second")).select("*", day)
    in_day, days = Window.partitionBy("first", "day").orderBy("write_ts"), Window.partitionBy("first").orderBy("day")
    last = steps.groupBy("first", "day").agg(F.max_by("second", "write_ts").alias("last"))
    before = last.select("first", "day", F.lag("last").over(days).alias("before"))
    steps = steps.withColumn("previous", F.lag("second").over(in_day)).join(before, ["first", "day"])
    changes = steps.where(~F.col("second").eqNullSafe(F.coalesce("previous", "before")))
    begun = changes.groupBy("first", "day").agg(F.min("write_ts").alias("begun"))
    after = begun.select("first", "day", F.lead("begun").over(days).alias("after"))
    ends = changes.withColumn("next", F.lead("write_ts").over(in_day)).join(after, ["first", "day"])
    return ends.select("first", "second", F.col("write_ts").alias("valid_from"), F.coalesce("next", "after").alias("valid_to"))


def stored_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that a key of the single-key table has held, and for how long."""
    row_writes, load_runs, table_rows = (read_table(spark, base_dir, t) for t in ("row_writes", "load_runs", "table_rows"))
    columns = ["first", "second", "write_ts"]
    writes = in_micros(row_writes, load_runs, *W.LATEST).select(columns)
    return value_periods(writes.unionByName(W.stored_rows(table_rows, *W.LATEST).select(columns)))


VALUE_PERIODS_SQL = """
WITH writes AS (
  SELECT w."first", w."second", CASE WHEN r.mode = 'bulk' THEN w.write_ts * 1000 ELSE w.write_ts END AS write_ts
  FROM row_writes w JOIN load_runs r ON r.load_id = w.load_id
  WHERE w."first" IS NOT NULL AND w."second" IS NOT NULL AND r.keyspace_name = 'ingest' AND r.table_name = 'latest_by_first'
  UNION ALL
  SELECT "first", "second", write_ts FROM table_rows WHERE keyspace_name = 'ingest' AND table_name = 'latest_by_first'
), steps AS (SELECT "first", write_ts, max("second") AS "second" FROM writes GROUP BY 1, 2
), changes AS (
  SELECT * FROM steps
  QUALIFY "second" IS DISTINCT FROM lag("second") OVER (PARTITION BY "first" ORDER BY write_ts)
)
SELECT "first", "second", write_ts AS valid_from, lead(write_ts) OVER (PARTITION BY "first" ORDER BY write_ts) AS valid_to
FROM changes"""


def switch_rows(store: KeyedStore, keyspace: str, table: str, rows: DataFrame) -> DataFrame:
    """Makes ``rows`` (one per key) the table's contents, if records differ; returns those that do.

    The result has ``first``, ``second`` and ``change``: ``removed`` or ``restored``. It is computed, and
    written to the shared work folder, before the table is touched.
    """
    now = store.rows(keyspace, table).select("first", "second", F.lit(-1).alias("side"))
    both = now.unionByName(rows.select("first", "second", F.lit(1).alias("side")))
    side = both.groupBy("first", "second").agg(F.sum("side").alias("side")).where("side <> 0")
    change = F.when(F.col("side") < 0, "removed").otherwise("restored")
    path = fresh_dir(store.spark, "changes")
    side.select("first", "second", change.alias("change")).write.parquet(path)
    changes = store.spark.read.parquet(path)
    if not changes.isEmpty():
        store.restore(keyspace, table, rows)
    return changes


def roll_back_loads(
    store: KeyedStore, row_writes: DataFrame, load_runs: DataFrame, before: DataFrame, keyspace: str, table: str
) -> DataFrame:
    """Takes the writes of failed and stopped loads out of a table; returns the records that changed.

    What these writes had replaced comes back from ``before``, the rows that the table held before the
    write log began, and from the log's other writes. Loads without a status may still be running, so
    their writes stay. Done again, it finds nothing to change.
    """
    remains = in_micros(row_writes, load_runs, keyspace, table).where("status IS NULL OR status NOT IN ('failed', 'stopped')")
    remains = remains.select(*W.WRITE_COLUMNS).unionByName(before.select(*W.WRITE_COLUMNS))
    return switch_rows(store, keyspace, table, _stored(store, remains, keyspace, table))


def _stored(store: KeyedStore, writes: DataFrame, keyspace: str, table: str) -> DataFrame:
    spec = store.describe(keyspace, table)
    return latest_per_key(writes, list(spec.key), values=[c for c in ("second",) if c not in spec.key])


def roll_back_failed_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """All writes applied to the three stored tables, then those of failed and stopped loads undone."""
    row_writes, load_runs, table_rows = (read_table(spark, base_dir, t) for t in ("row_writes", "load_runs", "table_rows"))
    store, out = open_store(spark, "rollback"), None
    create_catalog_tables(store, read_table(spark, base_dir, "target_columns"), only=MERGED_TABLES)
    for name in MERGED_TABLES:
        before = W.stored_rows(table_rows, *name).select(*W.WRITE_COLUMNS)
        writes = in_micros(row_writes, load_runs, *name).select(*W.WRITE_COLUMNS)
        store.restore(*name, _stored(store, writes.unionByName(before), *name))
        changes = roll_back_loads(store, row_writes, load_runs, before, *name)
        ints = [F.col(c).cast("int").alias(c) for c in ("first", "second")]
        changes = changes.select(F.lit(name[0]).alias("keyspace_name"), F.lit(name[1]).alias("table_name"), *ints, "change")
        out = changes if out is None else out.unionByName(changes)
    return out


ROLLED_BACK_RECORDS_SQL = """
WITH writes AS (
  SELECT r.keyspace_name, r.table_name, w."first", w."second", coalesce(r.status, '') NOT IN ('failed', 'stopped') AS stays,
         CASE WHEN r.mode = 'bulk' THEN w.write_ts * 1000 ELSE w.write_ts END AS write_ts
  FROM row_writes w JOIN load_runs r ON r.load_id = w.load_id WHERE w."first" IS NOT NULL AND w."second" IS NOT NULL
    AND (r.keyspace_name, r.table_name) IN (('ingest', 'pairs'), ('archive', 'pairs'), ('ingest', 'latest_by_first'))
  UNION ALL
  SELECT keyspace_name, table_name, "first", "second", true, write_ts FROM table_rows
), before AS (
  SELECT DISTINCT keyspace_name, table_name, "first", "second" FROM writes WHERE table_name = 'pairs'
  UNION ALL
  SELECT keyspace_name, table_name, "first", arg_max("second", (write_ts, "second")) FROM writes
  WHERE table_name = 'latest_by_first' GROUP BY 1, 2, 3
), afterwards AS (
  SELECT DISTINCT keyspace_name, table_name, "first", "second" FROM writes WHERE table_name = 'pairs' AND stays
  UNION ALL
  SELECT keyspace_name, table_name, "first", arg_max("second", (write_ts, "second")) FROM writes
  WHERE table_name = 'latest_by_first' AND stays GROUP BY 1, 2, 3
)
SELECT *, 'removed' AS change FROM (SELECT * FROM before EXCEPT SELECT * FROM afterwards)
UNION ALL
SELECT *, 'restored' FROM (SELECT * FROM afterwards EXCEPT SELECT * FROM before)"""


def move_old_rows(store: KeyedStore, live: tuple[str, str], archive: tuple[str, str], before: int) -> bool:
    """Moves the rows of ``live`` written before ``before`` to ``archive``; tells whether there were any.

    They are merged into the archive first and leave the live table only then. A stop between the two
    leaves them in both; the next run merges the same rows again, which changes nothing, and goes on.
    """
    rows = store.current(*live)
    old = F.coalesce(F.col("write_ts") < before, F.lit(False))
    moved = rows.where(old)
    if moved.isEmpty():
        return False
    store.merge(*archive, moved)
    store.restore(*live, rows.where(~old))
    return True


def archive_old_pairs(spark: SparkSession, base_dir: str, before: int = ARCHIVE_BEFORE) -> DataFrame:
    """Both pairs tables after the old pairs of the live one have moved to the archive."""
    store = _store_with(spark, base_dir, "archive", restore=[W.PAIRS, W.ARCHIVE])
    move_old_rows(store, W.PAIRS, W.ARCHIVE, before)
    longs = [F.col(c).cast("long").alias(c) for c in ("first", "second")]
    live, archive = (store.current(*t).select(F.lit(t[0]).alias("keyspace_name"), *longs, "write_ts", "ttl") for t in (W.PAIRS, W.ARCHIVE))
    return live.unionByName(archive)


ARCHIVED_PAIRS_SQL = f"""
WITH placed AS (
  SELECT CASE WHEN write_ts < {ARCHIVE_BEFORE} THEN 'archive' ELSE keyspace_name END AS keyspace_name,
         CAST("first" AS BIGINT) AS "first", CAST("second" AS BIGINT) AS "second", write_ts, ttl
  FROM table_rows WHERE table_name = 'pairs' AND keyspace_name IN ('ingest', 'archive')
)
SELECT * FROM placed
QUALIFY row_number() OVER (PARTITION BY keyspace_name, "first", "second" ORDER BY write_ts DESC, ttl DESC) = 1"""
