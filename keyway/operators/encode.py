"""Binary key/value export: each row as a key buffer and a list of value buffers.

INT values take 4 bytes and BIGINT values 8, big-endian two's complement, as a wide-column store's
bulk writer expects them. Bytes are built with ``hex``/``unhex`` so everything stays a built-in
expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def int32_hex(c: Column) -> Column:
    """Upper-case hex of a 4-byte big-endian two's complement INT (8 digits)."""
    return F.lpad(F.hex(c.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")


def int64_hex(c: Column) -> Column:
    """Upper-case hex of an 8-byte big-endian two's complement BIGINT (16 digits)."""
    return F.lpad(F.hex(c.cast("bigint")), 16, "0")


def int32_bytes(c: Column) -> Column:
    return F.unhex(int32_hex(c))


def int64_bytes(c: Column) -> Column:
    return F.unhex(int64_hex(c))


def key_value_buffers(
    df: DataFrame, key: str = "first", values: Sequence[tuple[str, str]] = (
        ("first", "int"), ("second", "int"), ("write_ts", "bigint"), ("ttl", "int"))
) -> DataFrame:
    """``key BINARY`` and ``values ARRAY<BINARY>`` per row."""
    enc = {"int": int32_bytes, "bigint": int64_bytes}
    return df.select(
        int32_bytes(F.col(key)).alias("key"),
        F.array(*[enc[t](F.col(c)) for c, t in values]).alias("values"),
    )


def encode_key_values(df: DataFrame) -> DataFrame:
    """Rows with ``key_hex`` (first) and ``values_hex`` (first, second, write_ts, ttl joined by ',')."""
    return df.select(
        "first",
        "second",
        int32_hex(F.col("first")).alias("key_hex"),
        F.concat_ws(
            ",",
            int32_hex(F.col("first")),
            int32_hex(F.col("second")),
            int64_hex(F.col("write_ts")),
            int32_hex(F.col("ttl")),
        ).alias("values_hex"),
    )
