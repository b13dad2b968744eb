"""Fitting records to a target table's schema.

Matching is by column name, never by position: ``insertInto`` itself matches by position, so
every write path runs :func:`conform_by_name` just before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """The records cannot be written to the target table."""


def conform_by_name(
    df: DataFrame,
    target: StructType,
    key: Sequence[str] = (),
    target_name: str = "target",
) -> DataFrame:
    """Columns of ``target`` in its order and types, taken from ``df`` by name.

    Raises :class:`SchemaMismatch` when a record column has no place in the target, or when a key
    column is absent from the records. Target columns the records lack are filled with null.
    """
    have = set(df.columns)
    names = [f.name for f in target.fields]
    extra = [c for c in df.columns if c not in names]
    if extra:
        raise SchemaMismatch(f"{target_name} has no column for {extra}; its columns are {names}")
    missing_key = [k for k in key if k not in have]
    if missing_key:
        raise SchemaMismatch(f"records cannot fill key columns {missing_key} of {target_name}")
    out = []
    for f in target.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        out.append(c.cast(f.dataType).alias(f.name))
    return df.select(*out)


def bind_positional(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Names ``df``'s columns, in order, after an insert column list (plus trailing ``extra``).

    The values are not converted; follow with :func:`conform_by_name` to fit a table.
    """
    names = list(columns) + list(extra)
    if len(names) != len(df.columns):
        raise SchemaMismatch(f"{len(df.columns)} values bound to {len(names)} columns {names}")
    return df.toDF(*names)
