"""The schema catalog of target tables (``target_columns``) and what it says about each target.

A catalog row describes one column of one table: its type, whether it is part of the partition
key, a clustering column or a regular column, its position within that kind and, for clustering
columns, the sort order. Names are case-sensitive: ``Ingest.Pairs`` and ``ingest.pairs`` differ.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE = ("keyspace_name", "table_name")
KIND_ORDER = {"partition_key": 0, "clustering": 1, "regular": 2}

# Catalog column types and the Spark SQL type each is stored as.
SPARK_TYPES = {"int": "INT", "bigint": "BIGINT", "text": "STRING", "timestamp": "TIMESTAMP", "counter": "BIGINT"}

# Columns a parsed record carries.
RECORD_COLUMNS = ("first", "second")


def catalog_columns(target_columns: DataFrame) -> DataFrame:
    """Catalog rows with copies removed (a column is identified by keyspace, table and name)."""
    return target_columns.dropDuplicates(["keyspace_name", "table_name", "column_name"])


def _kind_rank() -> F.Column:
    return (
        F.when(F.col("kind") == "partition_key", 0)
        .when(F.col("kind") == "clustering", 1)
        .otherwise(2)
    )


def _joined(kinds: tuple[str, ...], with_order: bool = False) -> F.Column:
    """Names of the columns of ``kinds``, by kind then position, joined by ','."""
    entry = F.struct(
        _kind_rank().alias("r"),
        F.col("position").alias("p"),
        (
            F.concat_ws(" ", F.col("column_name"), F.coalesce(F.col("clustering_order"), F.lit("asc")))
            if with_order
            else F.col("column_name")
        ).alias("n"),
    )
    picked = F.collect_list(F.when(F.col("kind").isin(*kinds), entry))
    return F.array_join(F.transform(F.array_sort(picked), lambda e: e["n"]), ",")


def target_summary(target_columns: DataFrame) -> DataFrame:
    """One row per catalog table: whether it can take ``(first, second)`` records and its key.

    ``fits`` holds when the table has columns first and second and every partition-key or
    clustering column is first or second. The aggregation is per table, so its size is the
    schema's, not the data's.
    """
    cols = catalog_columns(target_columns)
    is_key = F.col("kind").isin("partition_key", "clustering")
    in_record = F.col("column_name").isin(*RECORD_COLUMNS)
    return cols.groupBy(*TABLE).agg(
        F.max(F.col("column_name") == "first").alias("has_first"),
        F.max(F.col("column_name") == "second").alias("has_second"),
        F.coalesce(F.min(F.when(is_key, in_record)), F.lit(True)).alias("key_in_record"),
        _joined(("partition_key", "clustering")).alias("key_columns"),
        _joined(("partition_key",)).alias("partition_key"),
        _joined(("clustering",), with_order=True).alias("clustering"),
        _joined(("regular",)).alias("regular"),
    ).withColumn("fits", F.col("has_first") & F.col("has_second") & F.col("key_in_record"))


@dataclass(frozen=True)
class TableSpec:
    """Definition of one keyed target table."""

    keyspace: str
    table: str
    columns: tuple[tuple[str, str], ...]  # (name, catalog type) in table order
    partition_key: tuple[str, ...]
    clustering: tuple[tuple[str, str], ...] = ()  # (name, 'asc' | 'desc')
    regular: tuple[str, ...] = field(default=())

    @property
    def key(self) -> tuple[str, ...]:
        return self.partition_key + tuple(c for c, _ in self.clustering)

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.columns)

    def fits_records(self) -> bool:
        names = set(self.column_names)
        return set(RECORD_COLUMNS) <= names and set(self.key) <= set(RECORD_COLUMNS)

    def spark_type(self, name: str) -> str:
        return SPARK_TYPES[dict(self.columns)[name]]


def table_specs(target_columns: DataFrame) -> dict[tuple[str, str], TableSpec]:
    """Definitions of every catalog table, read to the driver.

    The catalog is a schema (a few rows per table), like the DDL a store hands its clients.
    """
    rows = catalog_columns(target_columns).collect()
    by_table: dict[tuple[str, str], list] = {}
    for r in rows:
        by_table.setdefault((r.keyspace_name, r.table_name), []).append(r)
    specs = {}
    for (ks, tb), rs in by_table.items():
        rs = sorted(rs, key=lambda r: (KIND_ORDER.get(r.kind, 3), r.position, r.column_name))
        specs[(ks, tb)] = TableSpec(
            keyspace=ks,
            table=tb,
            columns=tuple((r.column_name, r.column_type) for r in rs),
            partition_key=tuple(r.column_name for r in rs if r.kind == "partition_key"),
            clustering=tuple((r.column_name, r.clustering_order or "asc") for r in rs if r.kind == "clustering"),
            regular=tuple(r.column_name for r in rs if r.kind == "regular"),
        )
    return specs
