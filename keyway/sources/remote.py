"""Writing to and reading from a live wide-column store cluster through its Spark connector.

This is a thin adapter over the connector's DataFrame source
(``org.apache.spark.sql.cassandra``): the connector jar must be on the classpath and the cluster
reachable at ``host`` (native protocol port 9042 by default). The connector appends by key, so a
replayed load adds nothing; its bulk path streams sorted data per writer. Records are parsed,
stamped and fitted by this package before they reach the connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORMAT = "org.apache.spark.sql.cassandra"


def connection_options(host: str, keyspace: str, table: str, port: int = 9042) -> dict[str, str]:
    return {
        "keyspace": keyspace,
        "table": table,
        "spark.cassandra.connection.host": host,
        "spark.cassandra.connection.port": str(port),
    }


def read_external(spark: SparkSession, host: str, keyspace: str, table: str, port: int = 9042) -> DataFrame:
    """The remote table as a DataFrame; fails clearly when the keyspace or table is unknown."""
    return spark.read.format(FORMAT).options(**connection_options(host, keyspace, table, port)).load()


def write_external(
    df: DataFrame, host: str, keyspace: str, table: str, port: int = 9042, ttl: int | None = None
) -> None:
    """Appends ``df`` to the remote table; rows with an existing key replace it in the store."""
    opts = connection_options(host, keyspace, table, port)
    if ttl:
        opts["ttl"] = str(ttl)
    df.write.format(FORMAT).options(**opts).mode("append").save()
