"""Bulk mode: stamp, stage sorted files, then load the staged data into the target.

Unlike row mode, a bulk load first writes every distinct record to a staging folder of its own,
``<staging_root>/<keyspace>/<table>-<unique id>``, clustered by the partition key (each key in one
file) and sorted by the full key, the layout a store's bulk loader streams most cheaply. Only when
the whole dataset is staged is it loaded, so a failure while staging leaves the table untouched
and a failure while loading leaves the staged files to retry from. The staged files are deleted
after a successful load only when the caller asks for it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from keyway.operators.keys import cluster_by_key
from keyway.operators.stamp import stamp_writes
from keyway.session import remove_own_dir


@dataclass
class BulkLoadResult:
    staging_dir: str
    staged_rows: int
    loaded_rows: int
    staged_deleted: bool


def staging_dir_for(staging_root: str, keyspace: str, table: str) -> str:
    return f"{staging_root.rstrip('/')}/{keyspace}/{table}-{uuid.uuid4()}"


def stage_sorted(df: DataFrame, path: str, partition_key, clustering) -> DataFrame:
    """Writes ``df`` clustered by ``partition_key`` and sorted by key.

    A task sorts one file, so the number of files follows the size of the data.
    """
    cluster_by_key(df, partition_key, clustering).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bulk_load(
    store,
    keyspace: str,
    table: str,
    records: DataFrame,
    staging_root: str,
    delete_staged: bool = False,
    write_ts: int | Column | None = None,
) -> BulkLoadResult:
    """Bulk-loads ``(first, second)`` records into ``keyspace.table`` of ``store``.

    Writes are stamped in microseconds with ttl 0. Returns the staging path and row counts.
    """
    spec = store.require_fit(keyspace, table)
    stamped = stamp_writes(records.select("first", "second").distinct(), write_ts=write_ts, ttl=0)
    path = staging_dir_for(staging_root, keyspace, table)
    clustering = [c for c, _ in spec.clustering if c in stamped.columns]
    staged = stage_sorted(stamped, path, spec.partition_key, clustering)
    staged_rows = staged.count()
    result = store.upsert(keyspace, table, staged, staged=True)
    deleted = False
    if delete_staged:
        remove_own_dir(store.spark, path)
        deleted = True
    return BulkLoadResult(path, staged_rows, result.rows, deleted)
