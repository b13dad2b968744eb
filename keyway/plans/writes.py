"""Jobs over the write log (``row_writes``): repair, validation and latest-write-wins merges.

A write is ``(load_id, first, second, write_ts, ttl)``; its target table is the one its load names
in ``load_runs``. Table names compare exactly, so ``Ingest.Pairs`` is not ``ingest.pairs``.
``table_rows`` holds what the targets stored before these writes.

The merges are aggregations of ``max(struct(write_ts, second, ttl))`` per key: partial on each
task, so a key that receives a tenth of all writes is combined before the shuffle. ``load_runs``
is joined by ``load_id``; Spark broadcasts it only while its measured size stays under the
broadcast threshold and falls back to a shuffled join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.operators.keys import latest_per_key
from keyway.sources.catalog import target_summary
from keyway.session import fresh_dir
from keyway.sources.tables import read_table

PAIRS = ("ingest", "pairs")
LATEST = ("ingest", "latest_by_first")
ARCHIVE = ("archive", "pairs")
WRITE_COLUMNS = ("first", "second", "write_ts", "ttl")


def writes_to(row_writes: DataFrame, load_runs: DataFrame, keyspace: str, table: str) -> DataFrame:
    """Writes whose load names ``keyspace.table`` exactly; nulls in the record are kept."""
    loads = load_runs.where((F.col("keyspace_name") == keyspace) & (F.col("table_name") == table)).select("load_id")
    return row_writes.join(loads, "load_id", "left_semi")


def applicable_writes(row_writes: DataFrame, load_runs: DataFrame, keyspace: str, table: str) -> DataFrame:
    """Writes to ``keyspace.table`` with both key columns set."""
    w = writes_to(row_writes, load_runs, keyspace, table)
    return w.where(F.col("first").isNotNull() & F.col("second").isNotNull())


def stored_rows(table_rows: DataFrame, keyspace: str, table: str) -> DataFrame:
    """Rows a target held before the writes, with ``load_id`` null."""
    rows = table_rows.where((F.col("keyspace_name") == keyspace) & (F.col("table_name") == table))
    return rows.select(F.lit(None).cast("bigint").alias("load_id"), *WRITE_COLUMNS)


def _inputs(spark: SparkSession, base_dir: str):
    return (
        read_table(spark, base_dir, "row_writes"),
        read_table(spark, base_dir, "load_runs"),
        read_table(spark, base_dir, "table_rows"),
    )


def single_key_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every write to ``ingest.latest_by_first`` plus its stored rows (``load_id`` null for those)."""
    row_writes, load_runs, table_rows = _inputs(spark, base_dir)
    incoming = applicable_writes(row_writes, load_runs, *LATEST).select("load_id", *WRITE_COLUMNS)
    return incoming.unionByName(stored_rows(table_rows, *LATEST))


_SINGLE_KEY_WRITES_CTE = """
WITH writes AS (
  SELECT w.load_id, w."first", w."second", w.write_ts, w.ttl FROM row_writes w
  WHERE w."first" IS NOT NULL AND w."second" IS NOT NULL AND w.load_id IN (
    SELECT load_id FROM load_runs WHERE keyspace_name = 'ingest' AND table_name = 'latest_by_first')
  UNION ALL
  SELECT NULL, "first", "second", write_ts, ttl FROM table_rows
  WHERE keyspace_name = 'ingest' AND table_name = 'latest_by_first'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "first"
      ORDER BY write_ts DESC, "second" DESC, ttl DESC NULLS LAST) AS rn
  FROM writes
)"""


def merge_latest_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single-key table after all its writes: per first, the latest write wins."""
    return latest_per_key(single_key_writes(spark, base_dir), ["first"])


LATEST_PER_FIRST_SQL = _SINGLE_KEY_WRITES_CTE + """
SELECT "first", "second", write_ts, ttl FROM ranked WHERE rn = 1"""


def merge_latest_bulk_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single-key table after all its writes, with the stamps of bulk loads repaired first.

    Bulk loads stamp milliseconds. Taken as microseconds these are decades old and always lose; as
    what they are, a newer bulk write wins.
    """
    row_writes, load_runs, table_rows = _inputs(spark, base_dir)
    bulk = load_runs.select("load_id", (F.col("mode") == "bulk").alias("bulk"))
    writes = applicable_writes(row_writes, load_runs, *LATEST).join(bulk, "load_id", "left")
    micros = F.when(F.col("bulk"), F.col("write_ts") * 1000).otherwise(F.col("write_ts"))
    writes = writes.withColumn("write_ts", micros).select("load_id", *WRITE_COLUMNS)
    return latest_per_key(writes.unionByName(stored_rows(table_rows, *LATEST)), ["first"])


LATEST_PER_FIRST_IN_MICROS_SQL = """
WITH writes AS (
  SELECT w."first", w."second", CASE WHEN r.mode = 'bulk' THEN w.write_ts * 1000 ELSE w.write_ts END AS write_ts, w.ttl
  FROM row_writes w JOIN load_runs r ON r.load_id = w.load_id
  WHERE w."first" IS NOT NULL AND w."second" IS NOT NULL
    AND r.keyspace_name = 'ingest' AND r.table_name = 'latest_by_first'
  UNION ALL
  SELECT "first", "second", write_ts, ttl FROM table_rows
  WHERE keyspace_name = 'ingest' AND table_name = 'latest_by_first'
)
SELECT "first", "second", write_ts, ttl FROM writes
QUALIFY row_number() OVER (PARTITION BY "first" ORDER BY write_ts DESC, "second" DESC, ttl DESC NULLS LAST) = 1"""

# The past time a table is reconstructed at: 2026-11-15T00:00:00Z in microseconds.
AS_OF_MICROS = 1794700800000000


def table_as_of_time(spark: SparkSession, base_dir: str, as_of: int = AS_OF_MICROS) -> DataFrame:
    """The single-key table as it stood at ``as_of``: only writes stamped at or before it count."""
    writes = single_key_writes(spark, base_dir).where(F.col("write_ts") <= F.lit(as_of))
    return latest_per_key(writes, ["first"])


TABLE_AS_OF_SQL = _SINGLE_KEY_WRITES_CTE.replace(
    "FROM writes\n)", f"FROM writes WHERE write_ts <= {AS_OF_MICROS}\n)"
) + """
SELECT "first", "second", write_ts, ttl FROM ranked WHERE rn = 1"""


def tied_write_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose latest timestamp carries two or more different values.

    Three combinable aggregations (per value, per timestamp, per key) rather than a join back to
    the per-key maximum, so the hot key never lands whole in one task.
    """
    w = single_key_writes(spark, base_dir)
    per_value = w.select("first", "write_ts", "second").dropDuplicates()
    per_ts = per_value.groupBy("first", "write_ts").agg(
        F.count(F.lit(1)).alias("candidates"), F.max("second").alias("winner")
    )
    latest = per_ts.groupBy("first").agg(F.max(F.struct("write_ts", "candidates", "winner")).alias("l"))
    return latest.select("first", "l.write_ts", "l.candidates", "l.winner").where(F.col("candidates") >= 2)


TIED_WRITES_SQL = _SINGLE_KEY_WRITES_CTE + """
, top AS (SELECT "first", max(write_ts) AS write_ts FROM writes GROUP BY 1)
SELECT t."first", t.write_ts, count(DISTINCT w."second") AS candidates, max(w."second") AS winner
FROM top t JOIN writes w ON w."first" = t."first" AND w.write_ts = t.write_ts
GROUP BY 1, 2 HAVING count(DISTINCT w."second") >= 2"""


def superseded_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load, its writes to the single-key table and how many a later or tie-winning write replaced.

    Each write is compared with its key's winner; the join is on ``first`` and AQE splits the hot
    key's side of it.
    """
    w = single_key_writes(spark, base_dir)
    winners = latest_per_key(w, ["first"]).select(
        "first",
        F.col("second").alias("w_second"),
        F.col("write_ts").alias("w_ts"),
        F.col("ttl").alias("w_ttl"),
    )
    counted = w.where(F.col("load_id").isNotNull()).join(winners, "first")
    same = (
        F.col("second").eqNullSafe(F.col("w_second"))
        & F.col("write_ts").eqNullSafe(F.col("w_ts"))
        & F.col("ttl").eqNullSafe(F.col("w_ttl"))
    )
    return counted.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("writes"), F.count_if(~same).alias("superseded")
    )


SUPERSEDED_WRITES_SQL = _SINGLE_KEY_WRITES_CTE + """
, winners AS (SELECT "first", "second", write_ts, ttl FROM ranked WHERE rn = 1)
SELECT w.load_id, count(*) AS writes,
       count(*) FILTER (WHERE w."second" IS DISTINCT FROM v."second" OR w.write_ts IS DISTINCT FROM v.write_ts
                        OR w.ttl IS DISTINCT FROM v.ttl) AS superseded
FROM writes w JOIN winners v ON w."first" = v."first" WHERE w.load_id IS NOT NULL GROUP BY 1"""

# The time at which liveness is judged: 2026-12-01T00:00:00Z in microseconds.
LIVE_AT_MICROS = 1796083200000000


def live_rows_at_time(spark: SparkSession, base_dir: str, at: int = LIVE_AT_MICROS) -> DataFrame:
    """Keys of ``ingest.pairs`` still live at ``at`` once each key's latest time to live applies."""
    row_writes, load_runs, table_rows = _inputs(spark, base_dir)
    incoming = applicable_writes(row_writes, load_runs, *PAIRS).select(*WRITE_COLUMNS)
    rows = incoming.unionByName(stored_rows(table_rows, *PAIRS).drop("load_id"))
    latest = rows.groupBy("first", "second").agg(F.max(F.struct("write_ts", "ttl")).alias("l"))
    ttl = F.col("l.ttl")
    live = ttl.isNull() | (ttl == 0) | (F.col("l.write_ts") + ttl.cast("bigint") * F.lit(1_000_000) > F.lit(at))
    return latest.where(live).select("first", "second")


LIVE_PAIRS_SQL = f"""
WITH rows AS (
  SELECT "first", "second", write_ts, ttl FROM row_writes
  WHERE "first" IS NOT NULL AND "second" IS NOT NULL AND load_id IN (
    SELECT load_id FROM load_runs WHERE keyspace_name = 'ingest' AND table_name = 'pairs')
  UNION ALL
  SELECT "first", "second", write_ts, ttl FROM table_rows WHERE keyspace_name = 'ingest' AND table_name = 'pairs'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "first", "second" ORDER BY write_ts DESC, ttl DESC NULLS LAST) AS rn
  FROM rows
)
SELECT "first", "second" FROM ranked
WHERE rn = 1 AND (ttl IS NULL OR ttl = 0 OR write_ts + CAST(ttl AS BIGINT) * 1000000 > {LIVE_AT_MICROS})"""


def normalize_write_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every write with ``write_ts`` in microseconds: bulk loads stamped milliseconds, so x1000."""
    row_writes, load_runs, _ = _inputs(spark, base_dir)
    modes = load_runs.select("load_id", "mode")
    joined = row_writes.join(modes, "load_id", "left")
    ts = F.when(F.col("mode") == "bulk", F.col("write_ts") * F.lit(1000)).otherwise(F.col("write_ts"))
    return joined.select("load_id", "first", "second", ts.alias("write_ts"), "ttl")


WRITES_IN_MICROS_SQL = """
SELECT w.load_id, w."first", w."second",
       CASE WHEN r.mode = 'bulk' THEN w.write_ts * 1000 ELSE w.write_ts END AS write_ts, w.ttl
FROM row_writes w LEFT JOIN load_runs r ON r.load_id = w.load_id"""


def bind_insert_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each write's ordered values bound to the insert list (first, second) with its time and ttl."""
    from keyway.operators.conform import bind_positional

    values = read_table(spark, base_dir, "row_writes").select("first", "second", "write_ts", "ttl")
    return bind_positional(values, ["first", "second"], extra=["write_ts", "ttl"])


BOUND_WRITES_SQL = 'SELECT "first", "second", write_ts, ttl FROM row_writes'


def validate_writes(spark: SparkSession, base_dir: str, side_table: str | None = None) -> DataFrame:
    """Writes that cannot be applied, each with the first failing check, set aside in a side table.

    Checks in order: ``unknown_load``, ``null_key``, ``unfit_target``, ``bad_ttl``. The rejected
    writes are written to ``side_table`` (a new folder below the work folder unless given) and
    read back; :func:`valid_writes` gives the rest, which a merge may apply.
    """
    row_writes, load_runs, _ = _inputs(spark, base_dir)
    path = side_table or fresh_dir(spark, "rejected-writes")
    rejected = rejected_writes(row_writes, load_runs, read_table(spark, base_dir, "target_columns"))
    rejected.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def classify_writes(row_writes: DataFrame, load_runs: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Every write with ``reason`` (null when it can be applied) and its target's names."""
    fits = target_summary(target_columns).select("keyspace_name", "table_name", "fits")
    loads = load_runs.select("load_id", "keyspace_name", "table_name", F.lit(True).alias("_known"))
    loads = loads.join(fits, ["keyspace_name", "table_name"], "left")
    w = row_writes.join(loads, "load_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_load")
        .when(F.col("first").isNull() | F.col("second").isNull(), "null_key")
        .when(~F.coalesce(F.col("fits"), F.lit(False)), "unfit_target")
        .when(F.col("ttl").isNull() | (F.col("ttl") < 0), "bad_ttl")
    )
    return w.select("load_id", "keyspace_name", "table_name", *WRITE_COLUMNS, reason.alias("reason"))


def rejected_writes(row_writes: DataFrame, load_runs: DataFrame, target_columns: DataFrame) -> DataFrame:
    c = classify_writes(row_writes, load_runs, target_columns)
    return c.where(F.col("reason").isNotNull()).select("load_id", *WRITE_COLUMNS, "reason")


def valid_writes(row_writes: DataFrame, load_runs: DataFrame, target_columns: DataFrame) -> DataFrame:
    c = classify_writes(row_writes, load_runs, target_columns)
    return c.where(F.col("reason").isNull()).drop("reason")


REJECTED_WRITES_SQL = """
WITH cols AS (SELECT DISTINCT keyspace_name, table_name, column_name, kind FROM target_columns),
fit AS (
  SELECT keyspace_name, table_name,
         bool_or(column_name = 'first') AND bool_or(column_name = 'second')
         AND coalesce(bool_and(column_name IN ('first', 'second')) FILTER (WHERE kind IN ('partition_key', 'clustering')), true) AS fits
  FROM cols GROUP BY 1, 2
)
SELECT w.load_id, w."first", w."second", w.write_ts, w.ttl,
  CASE WHEN r.load_id IS NULL THEN 'unknown_load'
       WHEN w."first" IS NULL OR w."second" IS NULL THEN 'null_key'
       WHEN NOT coalesce(f.fits, false) THEN 'unfit_target'
       WHEN w.ttl IS NULL OR w.ttl < 0 THEN 'bad_ttl' END AS reason
FROM row_writes w LEFT JOIN load_runs r ON r.load_id = w.load_id
LEFT JOIN fit f ON f.keyspace_name = r.keyspace_name AND f.table_name = r.table_name
WHERE r.load_id IS NULL OR w."first" IS NULL OR w."second" IS NULL OR NOT coalesce(f.fits, false)
   OR w.ttl IS NULL OR w.ttl < 0"""
