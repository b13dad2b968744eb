"""The line-parsing rule written as DuckDB SQL, used as an independent statement of what the
Spark parser computes. Query modules build their own SQL on top of :data:`PARSED_LINES_CTE`.

DuckDB's ``try_cast`` accepts fractions, exponents, hex and underscores, so fields are guarded by
a full-match regex; its ``\\s`` omits the vertical tab, so the separator class is spelled out.
"""

from __future__ import annotations

from keyway.functions.parse import unicode_digit_map

_ND_SRC, _ND_DST = unicode_digit_map()


def _field(tok: str) -> str:
    norm = f"translate({tok}, '{_ND_SRC}', '{_ND_DST}')"
    return (
        f"CASE WHEN regexp_full_match({tok}, '[+-]?[0-9]+') THEN try_cast({tok} AS INTEGER) "
        f"WHEN regexp_matches({tok}, '[^\\x00-\\x7F]') AND regexp_full_match({norm}, '[+-]?[0-9]+') "
        f"THEN try_cast({norm} AS INTEGER) END"
    )


# One row per text_lines row: tokens, n_tokens and nullable first/second (both set when the line
# gives a pair). Follow with ", next AS (...)" or a SELECT.
PARSED_LINES_CTE = f"""
WITH tokenized AS (
  SELECT *, regexp_split_to_array(
      regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[ \\t\\n\\x0B\\f\\r]+') AS tokens
  FROM text_lines
), fields AS (
  SELECT *, CAST(len(tokens) AS INTEGER) AS n_tokens,
         CASE WHEN len(tokens) >= 2 THEN tokens[-2] END AS tok_a,
         CASE WHEN len(tokens) >= 2 THEN tokens[-1] END AS tok_b
  FROM tokenized
), casted AS (
  SELECT *, {_field('tok_a')} AS first_raw, {_field('tok_b')} AS second_raw FROM fields
), parsed_lines AS (
  SELECT *, CASE WHEN first_raw IS NOT NULL AND second_raw IS NOT NULL THEN first_raw END AS "first",
            CASE WHEN first_raw IS NOT NULL AND second_raw IS NOT NULL THEN second_raw END AS "second"
  FROM casted
)"""
