"""Reports and exports over stored keyed-table contents (``table_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.operators.encode import encode_key_values as encode
from keyway.sources.tables import read_table


def table_contents(table_rows: DataFrame, keyspace: str, table: str) -> DataFrame:
    rows = table_rows.where((F.col("keyspace_name") == keyspace) & (F.col("table_name") == table))
    return rows.select("first", "second", "write_ts", "ttl")


def partition_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per partition key in each stored table, with the clustering range it spans."""
    rows = read_table(spark, base_dir, "table_rows")
    return rows.groupBy("keyspace_name", "table_name", "first").agg(
        F.count(F.lit(1)).alias("rows"), F.min("second").alias("min_second"), F.max("second").alias("max_second")
    )


PARTITION_SIZES_SQL = """
SELECT keyspace_name, table_name, "first", count(*) AS rows, min("second") AS min_second, max("second") AS max_second
FROM table_rows GROUP BY 1, 2, 3"""


def compare_key_sets(left: DataFrame, right: DataFrame, key: tuple[str, ...] = ("first", "second")) -> DataFrame:
    """Keys present on one side only, tagged ``left_only`` or ``right_only``.

    One aggregation over the union of both key sets (combinable, so repeats and a hot key are
    reduced before the shuffle) instead of a full outer join.
    """
    k = [F.col(c).cast("int").alias(c) for c in key]
    tagged = left.select(*k, F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(*k, F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    sides = tagged.groupBy(*key).agg(F.max("l").alias("l"), F.max("r").alias("r"))
    side = F.when(F.col("l") == 1, F.lit("left_only")).otherwise(F.lit("right_only"))
    return sides.where(F.col("l") != F.col("r")).select(*key, side.alias("side"))


def compare_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of ``ingest.pairs`` and ``archive.pairs`` that only one of them holds."""
    rows = read_table(spark, base_dir, "table_rows")
    return compare_key_sets(table_contents(rows, "ingest", "pairs"), table_contents(rows, "archive", "pairs"))


COMPARE_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT "first", "second" FROM table_rows WHERE keyspace_name = 'ingest' AND table_name = 'pairs'),
r AS (SELECT DISTINCT "first", "second" FROM table_rows WHERE keyspace_name = 'archive' AND table_name = 'pairs')
SELECT "first", "second", 'left_only' AS side FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT "first", "second", 'right_only' AS side FROM (SELECT * FROM r EXCEPT SELECT * FROM l)"""


def encode_key_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ingest.pairs`` rows as big-endian key and value buffers, shown as upper-case hex."""
    rows = table_contents(read_table(spark, base_dir, "table_rows"), "ingest", "pairs")
    return encode(rows)


ENCODED_ROWS_SQL = """
SELECT "first", "second", printf('%08X', CAST("first" AS BIGINT) & 4294967295) AS key_hex,
       concat_ws(',', printf('%08X', CAST("first" AS BIGINT) & 4294967295),
                      printf('%08X', CAST("second" AS BIGINT) & 4294967295),
                      printf('%016X', write_ts), printf('%08X', CAST(ttl AS BIGINT) & 4294967295)) AS values_hex
FROM table_rows WHERE keyspace_name = 'ingest' AND table_name = 'pairs'"""


def bucket_of(key_cols, buckets: int):
    """The bucket a key lands in when a table is bucketed into ``buckets`` on ``key_cols``
    (Spark's bucketing: Murmur3 hash of the key, modulo the bucket count)."""
    return F.pmod(F.hash(*[F.col(c) for c in key_cols]), F.lit(buckets))


def bucket_sizes(spark: SparkSession, base_dir: str, buckets: int = 16) -> DataFrame:
    """Rows per bucket of each stored table if it were bucketed into ``buckets`` on ``first``.

    One row per (table, bucket) holding rows: ``rows``, its ``share`` of the table and ``skew``,
    the bucket's rows over the mean bucket's. A hot partition key shows as one bucket far above
    1; sizing buckets by the largest one keeps every writer and bucketed scan within memory.
    """
    rows = read_table(spark, base_dir, "table_rows")
    # A BIGINT hashes unlike the INT of the same value, so the key takes the type its table has.
    wide = read_table(spark, base_dir, "target_columns").where("column_name = 'first' AND column_type = 'bigint'")
    wide = wide.select("keyspace_name", "table_name", F.lit(True).alias("wide")).distinct()
    typed = rows.join(wide, ["keyspace_name", "table_name"], "left").withColumn("long", F.col("first").cast("bigint"))
    bucket = F.when(F.col("wide"), bucket_of(["long"], buckets)).otherwise(bucket_of(["first"], buckets))
    per_bucket = typed.groupBy("keyspace_name", "table_name", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    totals = rows.groupBy("keyspace_name", "table_name").agg(F.count(F.lit(1)).alias("total"))
    out = per_bucket.join(totals, ["keyspace_name", "table_name"])
    return out.select(
        "keyspace_name",
        "table_name",
        F.col("bucket").cast("int").alias("bucket"),
        "rows",
        (F.col("rows") / F.col("total")).alias("share"),
        (F.col("rows") * F.lit(buckets) / F.col("total")).alias("skew"),
    )
