"""Line parsing as DataFrame operators.

Each operator keeps any caller-named columns (``keep``) next to what it computes, so that file
and line positions can travel with a record. The tokenizer runs once per line: the tokens are
projected first and everything else reads that column. Where rows are dropped, the drop goes
through a generator (``inline`` over a zero- or one-element array) rather than a ``where``,
because Catalyst would otherwise push the filter below the projection and evaluate the
tokenizer again inside the filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyway.functions import parse as P

TOKENS = "_tokens"


def _keep(keep: Sequence[str]) -> list:
    return [F.col(c) for c in keep]


def _tokenized(df: DataFrame, value_col: str, keep: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """``keep`` and ``carry`` columns with the line's tokens, the tokenizer run once."""
    return df.select(*_keep(keep), *_keep(carry), P.tokens(F.col(value_col)).alias(TOKENS))


def tokenize_lines(df: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line: ``keep`` columns plus ``n_tokens INT`` and ``tokens STRING`` (joined by one space)."""
    t = _tokenized(df, value_col, keep)
    return t.select(
        *_keep(keep),
        F.size(TOKENS).cast("int").alias("n_tokens"),
        F.array_join(TOKENS, " ").alias("tokens"),
    )


def filter_min_fields(
    df: DataFrame, n: int = 2, value_col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """Lines with at least ``n`` tokens, in the shape of :func:`tokenize_lines`."""
    t = _tokenized(df, value_col, keep)
    row = F.struct(
        F.size(TOKENS).cast("int").alias("n_tokens"),
        F.array_join(TOKENS, " ").alias("tokens"),
    )
    kept = F.filter(F.array(row), lambda r: r["n_tokens"] >= F.lit(n))
    return t.select(*_keep(keep), F.inline(kept))


def project_trailing_fields(
    df: DataFrame,
    names: Sequence[str] = ("first_token", "second_token"),
    value_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The last two tokens, as strings, of each line with two or more tokens."""
    t = _tokenized(df, value_col, keep)
    row = F.struct(P.second_to_last(F.col(TOKENS)).alias(names[0]), P.last(F.col(TOKENS)).alias(names[1]))
    kept = F.filter(F.array(row), lambda r: F.size(F.col(TOKENS)) >= 2)
    return t.select(*_keep(keep), F.inline(kept))


def cast_strict_int(
    df: DataFrame,
    cols: Sequence[str] = ("first_token", "second_token"),
    names: Sequence[str] = ("first", "second"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Converts two token columns to INT; a row is dropped when either does not convert."""
    row = F.struct(P.strict_int(F.col(cols[0])).alias(names[0]), P.strict_int(F.col(cols[1])).alias(names[1]))
    kept = F.filter(F.array(row), lambda r: r[names[0]].isNotNull() & r[names[1]].isNotNull())
    return df.select(*_keep(keep), F.inline(kept))


def _fields(df: DataFrame, value_col: str, keep: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """``keep`` and ``carry`` columns, the token count and the two trailing fields as nullable INT.

    Tokens are projected once, then each field is converted once; Catalyst keeps the two
    projections apart rather than repeat the tokenizer or the conversions.
    """
    t = _tokenized(df, value_col, keep, carry)
    mapped = t.select(
        *_keep(keep),
        *_keep(carry),
        F.size(TOKENS).cast("int").alias("_n"),
        P.ascii_digits(P.second_to_last(F.col(TOKENS))).alias("_ta"),
        P.ascii_digits(P.last(F.col(TOKENS))).alias("_tb"),
    )
    return mapped.select(
        *_keep(keep),
        *_keep(carry),
        "_n",
        P.strict_ascii_int(F.col("_ta")).alias("_a"),
        P.strict_ascii_int(F.col("_tb")).alias("_b"),
    )


def _pair_or_null():
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    return F.when(both, F.struct(F.col("_a").alias("first"), F.col("_b").alias("second")))


def parse_pairs(df: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Zero or one ``(first INT, second INT)`` record per line; duplicates are kept."""
    f = _fields(df, value_col, keep)
    return f.select(*_keep(keep), F.inline(F.array_compact(F.array(_pair_or_null()))))


def classify_lines(df: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line with ``n_tokens INT`` and nullable ``first``/``second``.

    ``first`` and ``second`` are both set exactly when the line gives a pair. Use this where
    parsed and rejected lines are counted together, so the tokenizer runs once for both.
    """
    f = _fields(df, value_col, keep)
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    return f.select(
        *_keep(keep),
        F.col("_n").alias("n_tokens"),
        F.when(both, F.col("_a")).alias("first"),
        F.when(both, F.col("_b")).alias("second"),
    )


def quarantine_bad_lines(df: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Lines that give no pair, unchanged, with ``reason``: ``too_few_fields`` or ``bad_field``."""
    f = _fields(df.withColumn("_value", F.col(value_col)), value_col, keep, carry=("_value",))
    reason = F.when(F.col("_n") < 2, F.lit("too_few_fields")).when(
        F.col("_a").isNull() | F.col("_b").isNull(), F.lit("bad_field")
    )
    row = F.struct(F.col("_value").alias(value_col), reason.alias("reason"))
    return f.select(*_keep(keep), F.inline(F.filter(F.array(row), lambda r: r["reason"].isNotNull())))
