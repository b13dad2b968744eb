"""Keyed target tables kept as Spark catalog tables.

Each target table of the schema catalog becomes a Parquet table, uncompressed, bucketed by its
partition key and sorted by partition key and ascending clustering columns, so rows of one
partition key sit together and later joins on the key can reuse the layout. The key, the
clustering order and the original (case-sensitive) names live in the table properties, where
:meth:`KeyedStore.describe` reads them back.

Every table also stores ``write_ts BIGINT`` (microseconds) and ``ttl INT`` with each row, as a
wide-column store keeps a write time and time to live per cell. Writes follow the store's rules:

- a table whose columns are all key columns is a set: new keys are appended, known keys add
  nothing (:meth:`KeyedStore.upsert`), so a replayed load changes nothing. Where a newer write
  changes when a known row expires, the table is rewritten with the newest write time and ttl per key;
- any other table keeps the latest write per key (:meth:`KeyedStore.merge`): like the store's own
  log-structured tables, a merge appends the batch's winning writes and reads resolve the latest
  write per key (:meth:`KeyedStore.current`); :meth:`KeyedStore.compact` folds the appends into one
  sorted file per bucket.

Catalog identifiers are case-insensitive, so names are encoded losslessly: a capital letter
becomes ``_`` plus the letter and ``_`` becomes ``__`` (``Ingest`` -> ``_ingest``). A store can
carry a namespace prefix so that separate runs never share tables.

A table's definition and the folder of its files are also kept below the store's root, one small
file per change. Any application that opens a store on the same root finds the tables there, whatever
its own catalog holds. A rewrite goes to a new folder beside the old one, and the table is switched to
it once it is complete, so a failed write leaves the old rows readable.

All write paths assume one writer per table at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyway.operators.conform import SchemaMismatch, conform_by_name
from keyway.operators.keys import dedup_primary_key, latest_per_key, require_non_null_key
from keyway.operators.stamp import stamp_writes
from keyway.session import (
    list_names,
    make_dirs,
    path_exists,
    qualified,
    read_small_file,
    remove_own_dir,
    work_dir,
    write_small_file,
)
from keyway.sources.catalog import SPARK_TYPES, TableSpec

META_COLUMNS = (("write_ts", "BIGINT"), ("ttl", "INT"))
PROP = "keyway."
# Rows of a bucket that one task sorts when the number of rows is known before they are written.
TASK_ROWS = 500_000


class TargetNotFound(LookupError):
    """The named keyspace or table does not exist."""


def encode_name(name: str) -> str:
    """A lower-case catalog identifier that keeps ``name`` apart from names differing only in case."""
    out = []
    for ch in name:
        if ch == "_":
            out.append("__")
        elif ch.isupper():
            out.append("_" + ch.lower())
        else:
            out.append(ch)
    return "".join(out)


def _quote(ident: str) -> str:
    return "`" + ident.replace("`", "``") + "`"


@dataclass
class WriteResult:
    """What a write did: rows appended or rows in the rewritten table."""

    table: str
    rows: int | None


class KeyedStore:
    """Keyed tables below ``root``, one catalog database per keyspace.

    ``buckets`` applies to the tables that this store creates; others keep their own number.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        namespace: str = "",
        buckets: int = 16,
    ):
        self.spark = spark
        self.root = qualified(spark, root or f"{work_dir(spark)}/store").rstrip("/")
        self.namespace = namespace
        self.buckets = int(buckets)
        # Per table: the number of the definition this session uses, its bucket count, and the folders
        # made by this object, oldest first.
        self._version: dict[str, int] = {}
        self._buckets: dict[str, int] = {}
        self._made: dict[str, list[str]] = {}

    # names -------------------------------------------------------------------------------
    def database(self, keyspace: str) -> str:
        return encode_name(self.namespace + keyspace)

    def ident(self, keyspace: str, table: str) -> str:
        return f"{_quote(self.database(keyspace))}.{_quote(encode_name(table))}"

    # definitions -------------------------------------------------------------------------
    def create_keyspace(self, keyspace: str) -> None:
        db = self.database(keyspace)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)} LOCATION '{self.root}/{db}'")

    def _definitions(self, keyspace: str, table: str) -> str:
        # A keyspace name has no dot, so this folder never meets a keyspace's own.
        return f"{self.root}/definitions.d/{self.database(keyspace)}/{encode_name(table)}"

    def exists(self, keyspace: str, table: str) -> bool:
        """Whether the store holds the table. One that another application created or rewrote is
        registered in this session's catalog as it stands now."""
        folder = self._definitions(keyspace, table)
        found = [int(name.removesuffix(".json")) for name in list_names(self.spark, folder) if name.endswith(".json")]
        if not found:
            return False
        ident = self.ident(keyspace, table)
        if self._version.get(ident) != max(found):
            record = json.loads(read_small_file(self.spark, f"{folder}/{max(found)}.json"))
            columns = {k: tuple(tuple(c) for c in record[k]) for k in ("columns", "clustering")}
            keys = {k: tuple(record[k]) for k in ("partition_key", "regular")}
            spec = TableSpec(record["keyspace"], record["table"], **columns, **keys)
            self._register(spec, record["buckets"], record["location"])
            self._version[ident] = max(found)
        return True

    def create(self, spec: TableSpec) -> None:
        """Creates the keyspace and table; a no-op when the same definition already exists."""
        if self.exists(spec.keyspace, spec.table):
            have = self.describe(spec.keyspace, spec.table)
            if have != spec:
                raise SchemaMismatch(f"{spec.keyspace}.{spec.table} exists with another definition")
            return
        location = self._new_folder(spec)
        make_dirs(self.spark, location)
        self._register(spec, self.buckets, location)
        self._publish(spec, location)

    def _new_folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{self.database(spec.keyspace)}/{encode_name(spec.table)}-{uuid.uuid4().hex[:12]}"

    def _register(self, spec: TableSpec, buckets: int, location: str) -> None:
        """Makes this session's catalog hold the table with its files in ``location``."""
        ident = self.ident(spec.keyspace, spec.table)
        self.create_keyspace(spec.keyspace)
        cols = [f"{_quote(n)} {SPARK_TYPES[t]}" for n, t in spec.columns]
        cols += [f"{_quote(n)} {t}" for n, t in META_COLUMNS if n not in spec.column_names]
        props = {
            "keyspace": spec.keyspace,
            "table": spec.table,
            "columns": ",".join(f"{n}:{t}" for n, t in spec.columns),
            "partition_key": ",".join(spec.partition_key),
            "clustering": ",".join(f"{n} {o}" for n, o in spec.clustering),
            "regular": ",".join(spec.regular),
        }
        tblprops = ", ".join(f"'{PROP}{k}' = '{v}'" for k, v in props.items())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ident} ({', '.join(cols)}) "
            f"USING parquet OPTIONS (compression 'none') "
            f"CLUSTERED BY ({', '.join(_quote(c) for c in spec.partition_key)}) "
            f"SORTED BY ({', '.join(_quote(c) for c in _sort_columns(spec))}) INTO {buckets} BUCKETS "
            f"LOCATION '{location}' TBLPROPERTIES ({tblprops})"
        )
        self.spark.sql(f"ALTER TABLE {ident} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(ident)
        self._buckets[ident] = buckets

    def _publish(self, spec: TableSpec, location: str) -> None:
        """Notes the table's definition and folder where other applications look for them.

        Of the folders made by this object the one before stays, for readers that still use it;
        older ones are removed.
        """
        ident = self.ident(spec.keyspace, spec.table)
        number = self._version.get(ident, 0) + 1
        folder = self._definitions(spec.keyspace, spec.table)
        make_dirs(self.spark, folder)
        record = asdict(spec) | {"buckets": self._buckets[ident], "location": location}
        write_small_file(self.spark, f"{folder}/{number}.json", json.dumps(record))
        self._version[ident] = number
        made = self._made.setdefault(ident, [])
        made.append(location)
        while len(made) > 2:
            remove_own_dir(self.spark, made.pop(0))

    def describe(self, keyspace: str, table: str) -> TableSpec:
        """The definition stored with the table; raises :class:`TargetNotFound` when absent."""
        if not self.exists(keyspace, table):
            if not list_names(self.spark, self._definitions(keyspace, table).rpartition("/")[0]):
                raise TargetNotFound(f"keyspace {keyspace!r} does not exist")
            raise TargetNotFound(f"table {keyspace}.{table} does not exist")
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.ident(keyspace, table)}").collect()
        props = {r.key[len(PROP):]: r.value for r in rows if r.key.startswith(PROP)}

        def split(v: str) -> list[str]:
            return [x for x in v.split(",") if x] if v else []

        return TableSpec(
            keyspace=props["keyspace"],
            table=props["table"],
            columns=tuple(tuple(c.split(":", 1)) for c in split(props.get("columns", ""))),
            partition_key=tuple(split(props.get("partition_key", ""))),
            clustering=tuple(tuple(c.split(" ", 1)) for c in split(props.get("clustering", ""))),
            regular=tuple(split(props.get("regular", ""))),
        )

    def require_fit(self, keyspace: str, table: str) -> TableSpec:
        """The target's definition, checked to take ``(first, second)`` records, before any input is read."""
        spec = self.describe(keyspace, table)
        if not spec.fits_records():
            raise SchemaMismatch(
                f"{keyspace}.{table} cannot take (first, second) records: columns {spec.column_names}, key {spec.key}"
            )
        return spec

    # reads -------------------------------------------------------------------------------
    def table(self, keyspace: str, table: str) -> DataFrame:
        """The table as stored now. The file listing is refreshed first: writes from another
        session (a streaming micro-batch runs in a clone of the session) do not update this
        session's cached listing."""
        ident = self.ident(keyspace, table)
        self.spark.catalog.refreshTable(ident)
        return self.spark.table(ident)

    def current(self, keyspace: str, table: str) -> DataFrame:
        """The table as readers see it, with write time and ttl.

        Tables with value columns are merged on read: merges append each batch's winning writes,
        and the latest write per key wins here (a combinable aggregation on the key). Key-only
        tables never hold a key twice and are read as stored.
        """
        spec = self.describe(keyspace, table)
        if self.is_key_only(spec):
            return self.table(keyspace, table)
        stored = self.unbucketed(keyspace, table)
        values = [c for c in spec.column_names if c not in spec.key]
        cols = [*spec.column_names, *[c for c, _ in META_COLUMNS if c not in spec.column_names]]
        return latest_per_key(stored, list(spec.key), values=values).select(*cols)

    def location(self, keyspace: str, table: str) -> str:
        """Where the table's files live now (compaction moves them)."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.ident(keyspace, table)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def unbucketed(self, keyspace: str, table: str) -> DataFrame:
        """The table's files read without its bucket layout.

        A bucketed scan hands each bucket to one task; a partition key holding a third of the
        rows would then be read and aggregated by a single task. Read as plain files, the hot
        bucket splits across tasks and aggregations combine it before their shuffle.
        """
        schema = self.table(keyspace, table).schema
        where = self.location(keyspace, table)
        if not path_exists(self.spark, where):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(where)

    def rows(self, keyspace: str, table: str) -> DataFrame:
        """The table's own columns as readers see them, without the stored write time and ttl."""
        spec = self.describe(keyspace, table)
        return self.current(keyspace, table).select(*spec.column_names)

    # writes ------------------------------------------------------------------------------
    def _fit(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        target = self.table(spec.keyspace, spec.table).schema
        with_meta = df
        for name, typ in META_COLUMNS:
            if name not in df.columns:
                with_meta = with_meta.withColumn(name, F.lit(None).cast(typ))
        fitted = conform_by_name(with_meta, target, key=spec.key, target_name=f"{spec.keyspace}.{spec.table}")
        return require_non_null_key(fitted, spec.key)

    def _by_bucket(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """``df`` with the rows of a bucket in one task, so that a write leaves few files.

        Spark splits a bucket that outgrows the advisory partition size, as a hot partition key's
        does, and joins small ones.
        """
        count = self._buckets[self.ident(spec.keyspace, spec.table)]
        bucket = F.pmod(F.hash(*spec.partition_key), F.lit(count))
        return df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")

    def _in_slots(self, spec: TableSpec, df: DataFrame, rows: int) -> DataFrame:
        """``df`` of about ``rows`` rows with a column ``_slot``, the rows of a slot in one task.

        A slot is a bucket or, in a large table, a part of one. A key lies in one slot, so rows can be
        grouped by slot and key where they are.
        """
        count = self._buckets[self.ident(spec.keyspace, spec.table)]
        parts = -(-max(rows, 1) // (count * TASK_ROWS))
        bucket = F.pmod(F.hash(*spec.partition_key), F.lit(count))
        slot = bucket * parts + F.pmod(F.xxhash64(*spec.key), F.lit(parts))
        return df.withColumn("_slot", slot.cast("int")).repartitionById(count * parts, F.col("_slot"))

    def is_key_only(self, spec: TableSpec) -> bool:
        return set(spec.column_names) <= set(spec.key)

    def upsert(self, keyspace: str, table: str, records: DataFrame, staged: bool = False) -> WriteResult:
        """Applies records the way the store would: set semantics or latest write wins.

        ``staged`` says that ``records`` are read from files that hold each key once, so they need
        not be reduced and staged again.
        """
        spec = self.describe(keyspace, table)
        if self.is_key_only(spec):
            return self._append_new_keys(spec, records, staged, staged)
        return self.merge(keyspace, table, records)

    def upsert_records(self, keyspace: str, table: str, records: DataFrame, write_ts: int | None = None) -> WriteResult:
        """Upserts parsed ``(first, second)`` records, all with one write time and without a ttl.

        As their writes tie, the records of a key-only table are reduced to different ones before they
        are stamped, which takes a hash table where choosing between writes takes a sort.
        """
        spec = self.describe(keyspace, table)
        if self.is_key_only(spec):
            different = stamp_writes(dedup_primary_key(records, spec.key), write_ts=write_ts, ttl=0)
            return self._append_new_keys(spec, different, True, False)
        return self.merge(keyspace, table, stamp_writes(records, write_ts=write_ts, ttl=0))

    def _append_new_keys(self, spec: TableSpec, records: DataFrame, unique: bool, staged: bool) -> WriteResult:
        """Appends keys the table lacks, so a replay appends nothing.

        Records are reduced to the latest write per key (combinable, map-side) unless they are
        ``unique``, and staged, which fixes their size. The table is then probed only for those keys (see :meth:`unseen_rows`).
        An empty table has nothing to compare them with and takes them at once. The table's rows are
        counted once, and the staged ones while they are written.
        """
        fitted, path = self._fit(spec, records), None
        if not unique:
            fitted = latest_per_key(fitted, list(spec.key), values=()).select(*fitted.columns)
        held, incoming = self.table(spec.keyspace, spec.table).count(), None
        if not held:
            result = self._append(spec, fitted, records.count() if staged else None)
            return WriteResult(result.table, result.rows or 0)
        if not staged:
            path = f"{work_dir(self.spark)}/staged/{uuid.uuid4().hex}"
            seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
            fitted.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
            fitted, incoming = self.spark.read.parquet(path), _observed_rows(seen)
        name, incoming = f"{spec.keyspace}.{spec.table}", fitted.count() if incoming is None else incoming
        if not incoming:
            result = WriteResult(name, 0)
        elif self._renews(spec, fitted, incoming, held):
            result = self._renew(spec, fitted, incoming + held)
        else:
            result = self._append(spec, self.unseen_rows(spec, fitted).select(*fitted.columns), incoming)
        if path:
            remove_own_dir(self.spark, path)
        return result

    def _renews(self, spec: TableSpec, incoming: DataFrame, count: int, held: int) -> bool:
        """Whether the table of ``held`` rows is to be rewritten with the ``count`` rows of ``incoming`` rather than appended to.

        It is when a stored row expires at another time after the newer write. To look for such a row
        shuffles a large batch, and to find its unseen keys shuffles both sides again. So where a batch is a
        quarter of the table or more and the table holds rows that expire, it is rewritten at once.
        """
        expiring = self.table(spec.keyspace, spec.table).where("ttl > 0")
        if count >= TASK_ROWS and 4 * count >= held and not expiring.isEmpty():
            return True
        return not self.outdated_rows(spec, incoming).isEmpty()

    def _renew(self, spec: TableSpec, incoming: DataFrame, rows: int) -> WriteResult:
        """Rewrites a key-only table with the latest write of each key, its own or that of ``incoming``.

        Both hold a key once, ``rows`` in all, so there is nothing to combine before the shuffle: rows go
        straight to the task that writes them.
        """
        stored = self.table(spec.keyspace, spec.table).select(*incoming.columns)
        both = self._in_slots(spec, stored.unionByName(incoming), rows)
        latest = latest_per_key(both, ["_slot", *spec.key], values=())
        return self._replace(spec, latest.select(*incoming.columns))

    def outdated_rows(self, spec: TableSpec, incoming: DataFrame) -> DataFrame:
        """Keys of ``incoming`` (one row each) whose newer write changes when a stored row expires.

        Between two writes without a ttl nothing changes that a reader could see, and these are
        most: both filters reach the scans, which skip what holds no ttl.
        """
        key = list(spec.key)
        new = incoming.select(*key, F.col("write_ts").alias("_ts"), F.col("ttl").alias("_ttl"))
        stored = self.table(spec.keyspace, spec.table).select(*key, "write_ts", "ttl")
        met = stored.where("ttl > 0").join(new, key)
        if not new.where("_ttl > 0").isEmpty():  # else the whole table would be shuffled to meet no row
            met = met.unionByName(stored.join(new.where("_ttl > 0"), key))
        return met.where("_ts > write_ts").select(*key)

    def unseen_rows(self, spec: TableSpec, incoming: DataFrame) -> DataFrame:
        """Rows of ``incoming`` (staged, one per key) whose key the table does not hold.

        The table is probed for the incoming keys, and the matches are taken from the batch. Spark
        broadcasts the keys and the matches while their measured size allows, so a small batch
        leaves the table in place; beyond that both sides are shuffled on the full key.
        """
        key = list(spec.key)
        hits = self.table(spec.keyspace, spec.table).select(*key).join(incoming.select(*key), key, "left_semi")
        return incoming.join(hits, key, "left_anti")

    def merge(self, keyspace: str, table: str, records: DataFrame) -> WriteResult:
        """Applies writes so that per key the latest write wins, whatever the arrival order.

        Tables with value columns take an append of the batch's winner per key, so a merge costs
        the size of the batch, not of the table; :meth:`current` resolves keys on read and
        :meth:`compact` folds the appends. A key-only table holds one row per key, so its rows
        are rewritten through a staged copy with the latest write time and ttl per key.
        """
        spec = self.describe(keyspace, table)
        fitted = self._fit(spec, records)
        values = [c for c in spec.column_names if c not in spec.key]
        if not self.is_key_only(spec):
            winners = latest_per_key(fitted, list(spec.key), values=values)
            return self._append(spec, winners.select(*fitted.columns))
        stored = self.table(keyspace, table).select(*fitted.columns)
        merged = latest_per_key(stored.unionByName(fitted), list(spec.key), values=values)
        return self._replace(spec, self._by_bucket(spec, merged.select(*fitted.columns)))

    def restore(self, keyspace: str, table: str, rows: DataFrame) -> WriteResult:
        """Replaces the table's contents with ``rows`` (a snapshot with write time and ttl)."""
        spec = self.describe(keyspace, table)
        return self._replace(spec, self._by_bucket(spec, self._fit(spec, rows)))

    def compact(self, keyspace: str, table: str) -> str:
        """Rewrites the table into exactly one sorted file per bucket; returns its new location."""
        spec = self.describe(keyspace, table)
        count = self._buckets[self.ident(keyspace, table)]
        self._replace(spec, self.current(keyspace, table).repartition(count, *spec.partition_key))
        return self.location(keyspace, table)

    def _append(self, spec: TableSpec, df: DataFrame, at_most: int | None = None) -> WriteResult:
        """Adds ``df`` to the table's files; they appear only when the whole job has succeeded.

        ``at_most`` is the greatest number of rows that ``df`` can have, if known.
        """
        ident = self.ident(spec.keyspace, spec.table)
        seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        laid = self._by_bucket(spec, counted) if at_most is None else self._in_slots(spec, counted, at_most).drop("_slot")
        laid.write.insertInto(ident)
        for session in {id(self.spark): self.spark, id(df.sparkSession): df.sparkSession}.values():
            session.catalog.refreshTable(ident)
        return WriteResult(f"{spec.keyspace}.{spec.table}", _observed_rows(seen))

    def _replace(self, spec: TableSpec, df: DataFrame) -> WriteResult:
        """Makes ``df`` the table's contents: written to a new folder, to which the table then switches.

        ``df`` may read the rows it replaces, and until the switch every reader sees these.
        """
        ident = self.ident(spec.keyspace, spec.table)
        location = self._new_folder(spec)
        holder = f"{_quote(self.database(spec.keyspace))}.{_quote('writing__' + uuid.uuid4().hex)}"
        seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        (
            df.observe(seen, F.count(F.lit(1)).alias("rows"))
            .write.format("parquet")
            .option("compression", "none")
            .option("path", location)
            .bucketBy(self._buckets[ident], *spec.partition_key)
            .sortBy(*_sort_columns(spec))
            .saveAsTable(holder)
        )
        self.spark.sql(f"DROP TABLE {holder}")
        self.spark.sql(f"ALTER TABLE {ident} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(ident)
        self._publish(spec, location)
        return WriteResult(f"{spec.keyspace}.{spec.table}", _observed_rows(seen))


def _sort_columns(spec: TableSpec) -> list[str]:
    """The leading part of the key that ascends: Spark sorts the files of a bucket in no other order."""
    ascending = list(spec.partition_key)
    for name, order in spec.clustering:
        if order != "asc":
            break
        ascending.append(name)
    return ascending


def buckets_for(expected_bytes: int, target_file_bytes: int = 512 * 1024 * 1024) -> int:
    """A bucket count (a power of two) that keeps each bucket file near ``target_file_bytes``.

    Size it from the table as it will be after its largest loads; the bucket holding the hottest
    partition key is larger by that key's share (see the ``bucket_sizes`` report).
    """
    need = max(1, -(-int(expected_bytes) // int(target_file_bytes)))
    return 1 << (need - 1).bit_length()


def create_keyed_table(
    spark: SparkSession,
    name: str,
    columns: Sequence[tuple[str, str]],
    partition_key: Sequence[str],
    clustering: Sequence[tuple[str, str]] = (),
    buckets: int = 16,
    root: str | None = None,
) -> KeyedStore:
    """Creates ``keyspace.table`` with catalog-typed ``columns`` (``int``, ``bigint``, ``text``,
    ``timestamp``), its partition key and clustering order; returns the store holding it."""
    keyspace, table = parse_ident(name)
    key = set(partition_key) | {c for c, _ in clustering}
    spec = TableSpec(
        keyspace=keyspace,
        table=table,
        columns=tuple((c, t) for c, t in columns),
        partition_key=tuple(partition_key),
        clustering=tuple((c, o) for c, o in clustering),
        regular=tuple(c for c, _ in columns if c not in key),
    )
    store = KeyedStore(spark, root=root, buckets=buckets)
    store.create(spec)
    return store


def write_upsert(store: KeyedStore, df: DataFrame, name: str) -> WriteResult:
    """Writes stamped records to ``keyspace.table`` with the store's key rules (see :meth:`KeyedStore.upsert`)."""
    return store.upsert(*parse_ident(name), df)


def _observed_rows(seen: Observation) -> int | None:
    """Rows counted while writing, or None when Spark pruned the counting step from the plan
    (it does so when the written data is empty at run time)."""
    try:
        return int(seen.get.get("rows", 0))
    except Exception:  # the metrics row is absent when the observed plan was pruned
        return None


def parse_ident(name: str) -> tuple[str, str]:
    """``'keyspace.table'`` -> ``('keyspace', 'table')``."""
    m = re.fullmatch(r"([^.]+)\.([^.]+)", name)
    if not m:
        raise ValueError(f"expected keyspace.table, got {name!r}")
    return m.group(1), m.group(2)
