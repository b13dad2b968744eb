"""Key semantics of a wide-column table, done in Spark.

- A table whose columns are all in its key holds a set: :func:`dedup_primary_key`.
- A table keyed on fewer columns keeps, per key, the write with the greatest timestamp:
  :func:`latest_per_key`. Ties go to the greater value columns, then the greater ttl, with null
  lowest, so the result does not depend on arrival order or repeats.
- Rows of one partition key sit together in ascending clustering order: :func:`cluster_by_key`.

All three are combinable aggregations or a single exchange; a hot key is reduced map-side before
it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key. For key-only tables the row is the key itself."""
    return df.dropDuplicates(list(key))


def require_non_null_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Raises inside the job when a key column is null; a keyed store cannot take such a row."""
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull()
    msg = F.concat(F.lit("null key column in row: "), F.to_json(F.struct(*[F.col(k) for k in key])))
    return df.where(F.when(cond, F.raise_error(msg)).otherwise(F.lit(True)))


def winner_struct(order: Sequence[str], payload: Sequence[str] = ()) -> Column:
    """A struct whose ``max`` is the winning write: ordered by ``order`` (nulls lowest)."""
    cols = list(order) + [c for c in payload if c not in order]
    return F.struct(*[F.col(c) for c in cols])


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    values: Sequence[str] = ("second",),
    ts: str = "write_ts",
    ttl: str = "ttl",
) -> DataFrame:
    """The winning write per key: greatest ``ts``, then greatest ``values``, then greatest ``ttl``.

    Planned as a hash aggregate of ``max(struct)``: partial on each task, so a key that holds a
    third of the writes is reduced to one row per task before the shuffle.
    """
    order = [ts, *[v for v in values if v not in key], ttl]
    win = F.max(winner_struct(order)).alias("_w")
    agg = df.groupBy(*key).agg(win)
    return agg.select(*key, *[F.col(f"_w.{c}").alias(c) for c in order]).select(
        *key, *[v for v in values if v not in key], ts, ttl
    )


def cluster_by_key(
    df: DataFrame,
    partition_key: Sequence[str],
    clustering: Sequence[str],
    n: int | None = None,
) -> DataFrame:
    """``n`` partitions, each partition key in exactly one, rows sorted by key then clustering.

    Without ``n`` their number follows the size of the data.
    """
    dealt = df.repartition(n, *partition_key) if n else df.repartition(*partition_key)
    return dealt.sortWithinPartitions(*partition_key, *clustering)


def merge_latest(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    values: Sequence[str] = ("second",),
    ts: str = "write_ts",
    ttl: str = "ttl",
) -> DataFrame:
    """The rows a table keyed on ``key`` holds after ``incoming`` writes reach ``existing``.

    Both sides carry ``key``, ``values``, ``ts`` and ``ttl``; per key the latest write wins, so
    applying the same writes again, or in another order, gives the same rows.
    """
    cols = [*key, *[v for v in values if v not in key], ts, ttl]
    both = existing.select(*cols).unionByName(incoming.select(*cols))
    return latest_per_key(both, key, values=values, ts=ts, ttl=ttl)
