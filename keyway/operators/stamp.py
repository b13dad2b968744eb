"""Write stamps: every record sent to a keyed table carries a write time and a time to live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stamp_writes(df: DataFrame, write_ts: int | Column | None = None, ttl: int = 0) -> DataFrame:
    """Adds ``write_ts BIGINT`` (microseconds since the epoch) and ``ttl INT`` (0: no expiry).

    Without ``write_ts`` the query's start time is used, the same for every row of the load, so
    rows of one load tie and the tie rule (greater value wins) decides between them.
    """
    if write_ts is None:
        ts = F.unix_micros(F.current_timestamp())
    elif isinstance(write_ts, Column):
        ts = write_ts
    else:
        ts = F.lit(int(write_ts))
    return df.withColumns({"write_ts": ts.cast("bigint"), "ttl": F.lit(int(ttl)).cast("int")})
