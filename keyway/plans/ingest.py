"""The ingest job and the jobs that maintain keyed target tables.

``run_load`` is the entry point: scan text files, parse each line into an int pair, and write
the pairs to a keyed table, row by row (an upsert) or in bulk (staged, sorted, then loaded).
The other jobs create the target tables from the schema catalog, fit records to them, upsert
and merge write logs, compact and lay out tables, export them back to text, and rebuild or
resume tables from the load log.

Jobs that need target tables open a :class:`~keyway.sources.store.KeyedStore` below the shared
work folder with a namespace of their own, so concurrent runs never share tables.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from keyway.functions import paths as P
from keyway.operators.bulk import bulk_load
from keyway.operators.conform import conform_by_name
from keyway.operators.keys import cluster_by_key, dedup_primary_key
from keyway.operators.parse import classify_lines, parse_pairs
from keyway.operators.stamp import stamp_writes
from keyway.plans import writes as W
from keyway.plans.parse_sql import PARSED_LINES_CTE
from keyway.session import fresh_dir, path_exists, remove_own_dir, unique_suffix, work_dir
from keyway.sources.catalog import SPARK_TYPES, TableSpec, table_specs, target_summary
from keyway.sources.store import KeyedStore, TargetNotFound
from keyway.sources.tables import read_lines, read_table
from keyway.sources.text import scan_text_lines


@dataclass
class LoadReport:
    status: int
    keyspace: str
    table: str
    mode: str
    rows_written: int
    staging_dir: str | None = None
    quarantine_path: str | None = None


def run_load(
    spark: SparkSession,
    input_paths: str | Sequence[str] | None,
    host: str | None,
    keyspace: str | None,
    table: str | None,
    bulk: bool = False,
    store: KeyedStore | None = None,
    staging_root: str | None = None,
    delete_staged: bool = False,
    root: str | None = None,
    write_ts: int | None = None,
    quarantine_dir: str | None = None,
) -> LoadReport:
    """Loads text files into ``keyspace.table`` and returns status 0 on success.

    Input, host, keyspace and table are required. The target is checked before any input is
    read: a missing keyspace or table raises :class:`TargetNotFound`, a table without ``first``
    and ``second`` (or keyed on other columns) raises :class:`SchemaMismatch`. Malformed lines
    never fail the load; with ``quarantine_dir`` they are written there with a reason.
    ``host`` names the store's contact point; the catalog store records it only.
    """
    missing = [n for n, v in (("input", input_paths), ("host", host), ("keyspace", keyspace), ("table", table)) if not v]
    if missing:
        raise ValueError(f"missing required options: {', '.join(missing)}")
    store = store or KeyedStore(spark)
    store.require_fit(keyspace, table)
    lines = scan_text_lines(spark, input_paths, root=root)
    records = parse_pairs(lines)
    if quarantine_dir:
        from keyway.operators.parse import quarantine_bad_lines

        quarantine_bad_lines(lines, keep=("file_path",)).write.mode("append").parquet(quarantine_dir)
    if bulk:
        res = bulk_load(
            store, keyspace, table, records, staging_root or f"{work_dir(spark)}/staging", delete_staged, write_ts
        )
        return LoadReport(0, keyspace, table, "bulk", res.loaded_rows, res.staging_dir, quarantine_dir)
    res = store.upsert_records(keyspace, table, records, write_ts)
    return LoadReport(0, keyspace, table, "row", res.rows, None, quarantine_dir)


# ---------------------------------------------------------------------------------------------
# Stores built from the schema catalog


def open_store(spark: SparkSession, label: str, buckets: int = 16) -> KeyedStore:
    """An empty store with a namespace of its own below the shared work folder."""
    return KeyedStore(spark, namespace=f"{label}_{unique_suffix()}_", buckets=buckets)


def create_catalog_tables(
    store: KeyedStore, target_columns: DataFrame, only: Sequence[tuple[str, str]] | None = None
) -> dict[tuple[str, str], TableSpec]:
    """Creates the tables of the schema catalog (all, or those named in ``only``) in ``store``."""
    specs = table_specs(target_columns)
    for name, spec in specs.items():
        if only is None or name in only:
            store.create(spec)
    return specs


def restore_rows(store: KeyedStore, table_rows: DataFrame, keyspace: str, table: str) -> None:
    """Replaces a table's contents with its rows from a ``table_rows`` snapshot."""
    rows = table_rows.where((F.col("keyspace_name") == keyspace) & (F.col("table_name") == table))
    store.restore(keyspace, table, rows.select("first", "second", "write_ts", "ttl"))


def _store_with(spark, base_dir, label, restore: Sequence[tuple[str, str]] = (), buckets: int = 16):
    """A fresh store holding the catalog tables named in ``restore``, filled from ``table_rows``."""
    store = open_store(spark, label, buckets)
    create_catalog_tables(store, read_table(spark, base_dir, "target_columns"), only=list(restore))
    rows = read_table(spark, base_dir, "table_rows")
    for ks, tb in restore:
        restore_rows(store, rows, ks, tb)
    return store


def create_keyed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates every catalog table and reads each definition back from the Spark catalog."""
    store = open_store(spark, "create")
    specs = create_catalog_tables(store, read_table(spark, base_dir, "target_columns"))
    create_catalog_tables(store, read_table(spark, base_dir, "target_columns"))  # again: a no-op
    out = []
    for ks, tb in sorted(specs):
        spec = store.describe(ks, tb)
        out.append(
            (
                spec.keyspace,
                spec.table,
                ",".join(spec.partition_key),
                ",".join(f"{c} {o}" for c, o in spec.clustering),
                ",".join(spec.regular),
            )
        )
    schema = "keyspace_name string, table_name string, partition_key string, clustering string, regular string"
    return spark.createDataFrame(out, schema)


TABLE_DEFINITIONS_SQL = """
WITH cols AS (SELECT DISTINCT keyspace_name, table_name, column_name, kind, position, clustering_order FROM target_columns)
SELECT keyspace_name, table_name,
  coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (WHERE kind = 'partition_key'), '') AS partition_key,
  coalesce(string_agg(column_name || ' ' || coalesce(clustering_order, 'asc'), ',' ORDER BY position)
           FILTER (WHERE kind = 'clustering'), '') AS clustering,
  coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (WHERE kind = 'regular'), '') AS regular
FROM cols GROUP BY 1, 2"""


_TYPES = {"INT": IntegerType(), "BIGINT": LongType(), "STRING": StringType(), "TIMESTAMP": TimestampType()}


def schema_of(spec: TableSpec) -> StructType:
    """The Spark schema of a table's own columns, in table order."""
    return StructType([StructField(n, _TYPES[SPARK_TYPES[t]], True) for n, t in spec.columns])


def conform_to_target(spark: SparkSession, base_dir: str, keyspace: str = "ingest", table: str = "pair_notes") -> DataFrame:
    """Parsed records fitted by name to a target's columns, order and types."""
    store = open_store(spark, "conform")
    specs = create_catalog_tables(store, read_table(spark, base_dir, "target_columns"), only=[(keyspace, table)])
    if (keyspace, table) not in specs:
        raise TargetNotFound(f"table {keyspace}.{table} does not exist")
    spec = store.describe(keyspace, table)
    records = parse_pairs(read_lines(spark, base_dir, ("value",)))
    return conform_by_name(records, schema_of(spec), key=spec.key, target_name=f"{keyspace}.{table}")


CONFORMED_RECORDS_SQL = PARSED_LINES_CTE + """
SELECT "first", "second", CAST(NULL AS VARCHAR) AS note, CAST(NULL AS TIMESTAMP WITH TIME ZONE) AS noted_at
FROM parsed_lines WHERE "first" IS NOT NULL"""


def load_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_pairs(read_lines(spark, base_dir, ("value",)))


# ---------------------------------------------------------------------------------------------
# Upserts and merges


def upsert_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adds the pairs written to ``ingest.pairs`` to its stored rows; the table stays a set."""
    store = _store_with(spark, base_dir, "upsert", restore=[W.PAIRS])
    row_writes = read_table(spark, base_dir, "row_writes")
    load_runs = read_table(spark, base_dir, "load_runs")
    incoming = W.applicable_writes(row_writes, load_runs, *W.PAIRS).select(*W.WRITE_COLUMNS)
    store.upsert(*W.PAIRS, incoming)
    store.upsert(*W.PAIRS, incoming)  # a replay adds nothing
    return store.rows(*W.PAIRS).select("first", "second")


PAIRS_AFTER_UPSERT_SQL = """
SELECT DISTINCT "first", "second" FROM (
  SELECT "first", "second" FROM table_rows WHERE keyspace_name = 'ingest' AND table_name = 'pairs'
  UNION ALL
  SELECT "first", "second" FROM row_writes
  WHERE "first" IS NOT NULL AND "second" IS NOT NULL AND load_id IN (
    SELECT load_id FROM load_runs WHERE keyspace_name = 'ingest' AND table_name = 'pairs'))"""

MERGED_TABLES = (W.PAIRS, W.ARCHIVE, W.LATEST)


def upsert_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stamped writes merged into the three stored tables; per key the latest write wins."""
    store = _store_with(spark, base_dir, "merge", restore=MERGED_TABLES)
    row_writes = read_table(spark, base_dir, "row_writes")
    load_runs = read_table(spark, base_dir, "load_runs")
    out = None
    for ks, tb in MERGED_TABLES:
        incoming = W.applicable_writes(row_writes, load_runs, ks, tb).select(*W.WRITE_COLUMNS)
        store.merge(ks, tb, incoming)
        if (ks, tb) == W.LATEST:  # fold the appended winners into the rows they replace
            store.compact(ks, tb)
        rows = store.current(ks, tb).select(
            F.lit(ks).alias("keyspace_name"),
            F.lit(tb).alias("table_name"),
            F.col("first").cast("int").alias("first"),
            F.col("second").cast("int").alias("second"),
            "write_ts",
            "ttl",
        )
        out = rows if out is None else out.unionByName(rows)
    return out


MERGED_TABLES_SQL = """
WITH w AS (
  SELECT r.keyspace_name, r.table_name, w."first", w."second", w.write_ts, w.ttl
  FROM row_writes w JOIN load_runs r ON r.load_id = w.load_id
  WHERE w."first" IS NOT NULL AND w."second" IS NOT NULL
    AND (r.keyspace_name, r.table_name) IN (('ingest', 'pairs'), ('archive', 'pairs'), ('ingest', 'latest_by_first'))
  UNION ALL
  SELECT keyspace_name, table_name, "first", "second", write_ts, ttl FROM table_rows
  WHERE (keyspace_name, table_name) IN (('ingest', 'pairs'), ('archive', 'pairs'), ('ingest', 'latest_by_first'))
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY keyspace_name, table_name, "first", CASE WHEN table_name = 'latest_by_first' THEN NULL ELSE "second" END
    ORDER BY write_ts DESC, "second" DESC, ttl DESC NULLS LAST) AS rn
  FROM w
)
SELECT keyspace_name, table_name, "first", "second", write_ts, ttl FROM ranked WHERE rn = 1"""


def apply_valid_writes(
    store: KeyedStore, row_writes: DataFrame, load_runs: DataFrame, target_columns: DataFrame, side_table: str
) -> DataFrame:
    """Merges the writes that pass every check into their targets, which ``store`` must hold.

    The others are appended to the folder ``side_table`` with the first check that fails, and returned.
    """
    spark, path = store.spark, fresh_dir(store.spark, "checked-writes")
    W.classify_writes(row_writes, load_runs, target_columns).write.parquet(path)
    checked = spark.read.parquet(path)
    checked.where("reason IS NOT NULL").select("load_id", *W.WRITE_COLUMNS, "reason").write.mode("append").parquet(side_table)
    valid = checked.where("reason IS NULL")
    for t in valid.select("keyspace_name", "table_name").distinct().collect():  # one row per table
        named = (F.col("keyspace_name") == t.keyspace_name) & (F.col("table_name") == t.table_name)
        store.merge(t.keyspace_name, t.table_name, valid.where(named).select(*W.WRITE_COLUMNS))
    return spark.read.parquet(side_table)


def merge_valid_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The write log merged into the catalog's tables; returns the writes that could not be applied."""
    target_columns = read_table(spark, base_dir, "target_columns")
    store = open_store(spark, "valid")
    create_catalog_tables(store, target_columns)
    tables = (read_table(spark, base_dir, name) for name in ("row_writes", "load_runs"))
    return apply_valid_writes(store, *tables, target_columns, fresh_dir(spark, "rejected-writes"))


def bulk_stage_and_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed records bulk-loaded into ``ingest.pairs``: stamped, staged sorted, then loaded."""
    store = _store_with(spark, base_dir, "bulk", restore=[W.PAIRS])
    records = load_records(spark, base_dir)
    staging_root = fresh_dir(spark, "staging")
    bulk_load(store, *W.PAIRS, records, staging_root)
    return store.rows(*W.PAIRS).select("first", "second")


PAIRS_AFTER_LOAD_SQL = PARSED_LINES_CTE + """
SELECT DISTINCT "first", "second" FROM (
  SELECT "first", "second" FROM parsed_lines WHERE "first" IS NOT NULL
  UNION ALL
  SELECT "first", "second" FROM table_rows WHERE keyspace_name = 'ingest' AND table_name = 'pairs')"""


# ---------------------------------------------------------------------------------------------
# Layout: clustering, compaction and export


def cluster_by_partition_key(spark: SparkSession, base_dir: str, files: int = 8) -> DataFrame:
    """Distinct records laid out in ``files`` files, each key in one file, sorted by key.

    Read back with each row's position among the rows of its key in its file. The position comes
    from ``_metadata.row_index``: the least index per (file, key) is found by a combinable
    aggregation and joined back, so a hot key is not numbered by a single task.
    """
    records = dedup_primary_key(load_records(spark, base_dir), ["first", "second"])
    path = fresh_dir(spark, "clustered")
    cluster_by_key(records, ["first"], ["second"], files).write.parquet(path)
    back = spark.read.parquet(path).select(
        "first", "second", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("idx")
    )
    starts = back.groupBy("file", "first").agg(F.min("idx").alias("start"))
    pos = (F.col("idx") - F.col("start") + 1).cast("int")
    return back.join(starts, ["file", "first"]).select("first", "second", pos.alias("pos"))


CLUSTERED_RECORDS_SQL = PARSED_LINES_CTE + """
, records AS (SELECT DISTINCT "first", "second" FROM parsed_lines WHERE "first" IS NOT NULL)
SELECT "first", "second", CAST(row_number() OVER (PARTITION BY "first" ORDER BY "second") AS INTEGER) AS pos
FROM records"""


def compact_keyed_table(spark: SparkSession, base_dir: str, buckets: int = 16) -> DataFrame:
    """Rewrites ``ingest.pairs`` into ``buckets`` sorted bucket files and reads it back."""
    store = _store_with(spark, base_dir, "compact", restore=[W.PAIRS], buckets=buckets)
    store.compact(*W.PAIRS)
    return store.current(*W.PAIRS).select(
        F.col("first").cast("int"), F.col("second").cast("int"), "write_ts", "ttl"
    )


PAIRS_ROWS_SQL = """
SELECT "first", "second", write_ts, ttl FROM table_rows WHERE keyspace_name = 'ingest' AND table_name = 'pairs'"""


def export_as_text(df: DataFrame, path: str) -> None:
    """Writes ``first second`` lines, ordered by first then second across files in name order.

    ``orderBy`` range-partitions on sampled boundaries and sorts each range, so part files in
    name order hold ascending keys without a single-task sort.
    """
    line = F.concat_ws(" ", F.col("first").cast("string"), F.col("second").cast("string"))
    df.select("first", "second").orderBy("first", "second").select(line.alias("value")).write.text(path)


def export_table_as_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ingest.pairs`` dumped to text lines that the loader reads back into the same table."""
    rows = read_table(spark, base_dir, "table_rows")
    pairs = rows.where((F.col("keyspace_name") == "ingest") & (F.col("table_name") == "pairs"))
    path = fresh_dir(spark, "export")
    export_as_text(pairs, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


EXPORTED_LINES_SQL = """
SELECT CAST("first" AS VARCHAR) || ' ' || CAST("second" AS VARCHAR) AS line
FROM table_rows WHERE keyspace_name = 'ingest' AND table_name = 'pairs'"""


# ---------------------------------------------------------------------------------------------
# Replays of the load log


def _load_lines(text_lines: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Each (file_path, line_no) once, with the directory that holds the file.

    ``only`` names the directories wanted by ``input_path``, one short row each; lines of others are left
    out before the shuffle.
    """
    if only is not None:
        found = text_lines.withColumn("input_path", P.parent_dir(F.col("file_path")))
        text_lines = found.join(F.broadcast(only.select("input_path")), "input_path", "left_semi")
    lines = text_lines.groupBy("file_path", "line_no").agg(F.min("value").alias("value"))
    return lines.withColumn("input_path", P.parent_dir(F.col("file_path")))


def fitting_loads(load_runs: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Load attempts with their target's fit and key columns."""
    summary = target_summary(target_columns).select("keyspace_name", "table_name", "fits", "key_columns")
    return load_runs.join(summary, ["keyspace_name", "table_name"], "left").withColumn(
        "fits", F.coalesce("fits", F.lit(False))
    )


def replayed_rows(load_runs: DataFrame, text_lines: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Rows of every fitting table rebuilt from its successful loads.

    Tables keyed on (first, second) hold every distinct pair of their loads; tables keyed on first
    keep per first the pairs of the latest load (by started_at, then load_id), then the greatest
    second. Records are reduced to distinct (directory, pair) before they meet the loads.
    """
    loads = fitting_loads(load_runs, target_columns).where((F.col("status") == "succeeded") & F.col("fits"))
    loads = loads.select("load_id", "keyspace_name", "table_name", "input_path", "started_at", "key_columns")
    pairs = parse_pairs(_load_lines(text_lines), keep=("input_path",))
    per_dir = pairs.dropDuplicates(["input_path", "first", "second"])
    joined = per_dir.join(loads, "input_path")
    set_rows = joined.where(F.col("key_columns") != "first").select(
        "keyspace_name", "table_name", "first", "second"
    ).dropDuplicates()
    latest = joined.where(F.col("key_columns") == "first").groupBy("keyspace_name", "table_name", "first").agg(
        F.max(F.struct("started_at", "load_id", "second")).alias("w")
    ).select("keyspace_name", "table_name", "first", F.col("w.second").alias("second"))
    return set_rows.unionByName(latest)


def rebuild_tables_from_load_log(spark: SparkSession, base_dir: str, skipped_path: str | None = None) -> DataFrame:
    """Every target table rebuilt from scratch by replaying the successful loads of the log.

    Loads whose target does not fit are skipped and reported in ``skipped_path``, a new folder (see
    :func:`skipped_loads`); without it, below the work folder. Each rebuilt table is written to a fresh store; replaying again
    overwrites it with the same rows.
    """
    load_runs = read_table(spark, base_dir, "load_runs")
    target_columns = read_table(spark, base_dir, "target_columns")
    skipped_loads(load_runs, target_columns).write.parquet(skipped_path or fresh_dir(spark, "skipped-loads"))
    rows = replayed_rows(load_runs, read_lines(spark, base_dir), target_columns)
    staged_path = fresh_dir(spark, "replayed")
    rows.write.parquet(staged_path)
    rows = spark.read.parquet(staged_path)
    store = open_store(spark, "rebuild")
    specs = create_catalog_tables(store, target_columns)
    out = None
    for (ks, tb), spec in sorted(specs.items()):
        if not spec.fits_records():
            continue
        table_rows = rows.where((F.col("keyspace_name") == ks) & (F.col("table_name") == tb))
        store.restore(ks, tb, stamp_writes(table_rows.select("first", "second"), write_ts=0))
        back = store.current(ks, tb).select(
            F.lit(ks).alias("keyspace_name"),
            F.lit(tb).alias("table_name"),
            F.col("first").cast("int").alias("first"),
            F.col("second").cast("int").alias("second"),
        )
        out = back if out is None else out.unionByName(back)
    return out


def skipped_loads(load_runs: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Successful loads a replay skips because their target does not fit, with the reason."""
    loads = fitting_loads(load_runs, target_columns).where((F.col("status") == "succeeded") & ~F.col("fits"))
    reason = F.when(F.col("key_columns").isNull(), F.lit("missing_target")).otherwise(F.lit("unfit_target"))
    return loads.select("load_id", "keyspace_name", "table_name", reason.alias("reason"))


def latest_attempts(load_runs: DataFrame) -> DataFrame:
    """Per input directory, its latest attempt (greatest started_at, then load_id)."""
    latest = load_runs.groupBy("input_path").agg(
        F.max(F.struct("started_at", "load_id", "keyspace_name", "table_name", "mode", "status")).alias("l")
    )
    return latest.select("input_path", "l.*")


def stopped_loads(load_runs: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Latest attempts, one per input directory, that did not succeed, with their target's fit."""
    return fitting_loads(latest_attempts(load_runs), target_columns).where(
        F.coalesce(F.col("status"), F.lit("")) != "succeeded"
    )


def resume_plan(todo: DataFrame, lines: DataFrame) -> DataFrame:
    """The loads of ``todo`` with the lines and pairs of their directories and their outcome.

    ``lines`` has ``input_path`` and ``value``, one row per line of those directories.
    """
    classified = classify_lines(lines, keep=("input_path",))
    stats = classified.groupBy("input_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("first").isNotNull(), F.struct("first", "second"))).alias("pairs"),
    )
    zero = F.lit(0).cast("bigint")
    return todo.join(stats, "input_path", "left").select(
        "input_path",
        "keyspace_name",
        "table_name",
        "mode",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("pairs", zero).alias("pairs"),
        F.when(F.col("fits"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"),
        "load_id",
    )


LOG_COLUMNS = ("load_id", "keyspace_name", "table_name", "mode", "input_path", "started_at", "finished_at", "status")


def resume_loads(
    spark: SparkSession,
    load_runs: DataFrame,
    text_lines: DataFrame,
    target_columns: DataFrame,
    store: KeyedStore,
    attempt_log: str,
) -> DataFrame:
    """Re-runs every input directory whose latest attempt did not succeed; returns the plan.

    Attempts already appended to ``attempt_log`` count as part of the load log, so a second
    resume over the same log loads nothing again. Each loaded directory's pairs are upserted
    into its target (idempotent), and every re-run is appended to ``attempt_log`` with its
    status: 'succeeded' when loaded, 'failed' when its target does not fit.

    The input is read once, however many targets there are: the lines of the directories to re-run
    are staged, and their pairs are staged by target, so that each load reads only its own.
    """
    log = load_runs.select(*LOG_COLUMNS)
    if path_exists(spark, attempt_log):
        log = log.unionByName(spark.read.parquet(attempt_log).select(*LOG_COLUMNS))
    todo_path, lines_path = fresh_dir(spark, "stopped-loads"), fresh_dir(spark, "resumed-lines")
    stopped_loads(log, target_columns).write.parquet(todo_path)
    todo = spark.read.parquet(todo_path)
    _load_lines(text_lines, only=todo).select("input_path", "value").write.parquet(lines_path)
    lines, plan_path = spark.read.parquet(lines_path), fresh_dir(spark, "resume-plan")
    resume_plan(todo, lines).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    started, staging_root = int(time.time() * 1_000_000), fresh_dir(spark, "staging")
    to_load = plan.where(F.col("outcome") == "loaded").select("input_path", "keyspace_name", "table_name", "mode")
    targets = to_load.select("keyspace_name", "table_name", "mode").distinct().collect()
    numbers = [(*t, number) for number, t in enumerate(targets)]
    numbered = spark.createDataFrame(numbers, "keyspace_name string, table_name string, mode string, target int")
    target_of = to_load.join(numbered, ["keyspace_name", "table_name", "mode"]).select("input_path", "target")
    records_path = fresh_dir(spark, "resumed-pairs")
    wanted = lines.join(F.broadcast(target_of), "input_path")
    parse_pairs(wanted, keep=("target",)).write.partitionBy("target").parquet(records_path)
    records = spark.read.schema("first int, second int, target int").parquet(records_path)
    for number, t in enumerate(targets):
        per_target = records.where(F.col("target") == number).select("first", "second")
        if t.mode == "bulk":
            bulk_load(store, t.keyspace_name, t.table_name, per_target, staging_root, write_ts=started)
        else:
            store.upsert(t.keyspace_name, t.table_name, stamp_writes(per_target, write_ts=started))
    for path in (todo_path, lines_path, records_path):
        remove_own_dir(spark, path)
    next_id = (log.agg(F.max("load_id")).first()[0] or 0) + 1
    attempts = plan.select(
        (F.lit(next_id) + F.monotonically_increasing_id()).alias("load_id"),
        "keyspace_name",
        "table_name",
        "mode",
        "input_path",
        F.timestamp_micros(F.lit(started)).alias("started_at"),
        F.current_timestamp().alias("finished_at"),
        F.when(F.col("outcome") == "loaded", F.lit("succeeded")).otherwise(F.lit("failed")).alias("status"),
    )
    attempts.write.mode("append").parquet(attempt_log)
    return plan.drop("load_id")


def resume_stopped_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart after a stop: re-run every input directory whose latest attempt did not succeed,
    into its named target and mode, logging each re-run as a new attempt."""
    target_columns = read_table(spark, base_dir, "target_columns")
    store = open_store(spark, "resume")
    create_catalog_tables(store, target_columns)
    return resume_loads(
        spark,
        read_table(spark, base_dir, "load_runs"),
        read_lines(spark, base_dir),
        target_columns,
        store,
        fresh_dir(spark, "load-log"),
    )


# The parse rule continuing an earlier WITH clause.
_PARSED_AFTER_CTES = PARSED_LINES_CTE.replace("WITH tokenized", ", tokenized", 1)

RESUME_PLAN_SQL = """
WITH latest AS (
  SELECT input_path, arg_max(keyspace_name, (started_at, load_id)) AS keyspace_name,
         arg_max(table_name, (started_at, load_id)) AS table_name, arg_max(mode, (started_at, load_id)) AS mode,
         arg_max(coalesce(status, ''), (started_at, load_id)) AS status
  FROM load_runs GROUP BY 1
), cols AS (SELECT DISTINCT keyspace_name, table_name, column_name, kind FROM target_columns),
fit AS (
  SELECT keyspace_name, table_name,
         bool_or(column_name = 'first') AND bool_or(column_name = 'second')
         AND coalesce(bool_and(column_name IN ('first', 'second')) FILTER (WHERE kind IN ('partition_key', 'clustering')), true) AS fits
  FROM cols GROUP BY 1, 2
), todo AS (
  SELECT l.*, coalesce(f.fits, false) AS fits FROM latest l
  LEFT JOIN fit f ON f.keyspace_name = l.keyspace_name AND f.table_name = l.table_name
  WHERE l.status <> 'succeeded'
), text_lines AS (
  SELECT file_path, line_no, min(value) AS value FROM text_lines GROUP BY 1, 2
)""" + _PARSED_AFTER_CTES + """
, stats AS (
  SELECT regexp_extract(file_path, '^(.*/)[^/]*$', 1) AS input_path, count(*) AS lines,
         count(DISTINCT CASE WHEN "first" IS NOT NULL THEN ("first", "second") END) AS pairs
  FROM parsed_lines GROUP BY 1
)
SELECT t.input_path, t.keyspace_name, t.table_name, t.mode, coalesce(s.lines, 0) AS lines,
       coalesce(s.pairs, 0) AS pairs, CASE WHEN t.fits THEN 'loaded' ELSE 'rejected' END AS outcome
FROM todo t LEFT JOIN stats s ON s.input_path = t.input_path"""

REBUILT_TABLES_SQL = """
WITH cols AS (SELECT DISTINCT keyspace_name, table_name, column_name, kind, position FROM target_columns),
fit AS (
  SELECT keyspace_name, table_name,
         bool_or(column_name = 'first') AND bool_or(column_name = 'second')
         AND coalesce(bool_and(column_name IN ('first', 'second')) FILTER (WHERE kind IN ('partition_key', 'clustering')), true) AS fits,
         string_agg(column_name, ',' ORDER BY CASE kind WHEN 'partition_key' THEN 0 ELSE 1 END, position)
           FILTER (WHERE kind IN ('partition_key', 'clustering')) AS key_columns
  FROM cols GROUP BY 1, 2
), loads AS (
  SELECT r.load_id, r.keyspace_name, r.table_name, r.input_path, r.started_at, f.key_columns
  FROM load_runs r JOIN fit f ON f.keyspace_name = r.keyspace_name AND f.table_name = r.table_name
  WHERE r.status = 'succeeded' AND f.fits
), text_lines AS (
  SELECT file_path, line_no, min(value) AS value FROM text_lines GROUP BY 1, 2
)""" + _PARSED_AFTER_CTES + """
, per_load AS (
  SELECT DISTINCT l.load_id, l.keyspace_name, l.table_name, l.started_at, l.key_columns, p."first", p."second"
  FROM parsed_lines p JOIN loads l ON l.input_path = regexp_extract(p.file_path, '^(.*/)[^/]*$', 1)
  WHERE p."first" IS NOT NULL
)
SELECT DISTINCT keyspace_name, table_name, "first", "second" FROM per_load WHERE key_columns <> 'first'
UNION ALL
SELECT keyspace_name, table_name, "first", arg_max("second", (started_at, load_id, "second"))
FROM per_load WHERE key_columns = 'first' GROUP BY 1, 2, 3"""
