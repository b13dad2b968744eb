"""Column expressions that turn a raw text line into an int32 (first, second) record.

The rules:

1. Strip every character from U+0000 to U+0020 (controls included) from both ends.
2. Split on runs of space, tab, LF, VT, FF or CR. Nothing else separates: not a comma, not a
   no-break space, not U+2028. An empty stripped line gives one empty token.
3. Only the last two tokens count; any prefix is ignored.
4. A field is an optional sign and one or more decimal digits within the int32 range. Any
   Unicode decimal digit (category Nd) counts by its value; fractions, exponents, hex,
   underscores and overflow do not convert.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a line: U+0000 through U+0020.
STRIP_CHARS = "".join(chr(c) for c in range(0x21))
# Token separators: space, tab, LF, VT, FF, CR.
SEPARATOR_PATTERN = r"[ \t\n\x0B\f\r]+"
# A strict integer field once non-ASCII digits are mapped to ASCII.
INT_PATTERN = r"\A[+-]?[0-9]+\z"


@functools.lru_cache(maxsize=1)
def unicode_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII equivalent, from the Unicode database.

    Returns two equally long strings suitable for ``translate``.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def stripped(value: Column) -> Column:
    """The line with U+0000..U+0020 removed from both ends (a linear trim, not a regex)."""
    return F.trim(value, F.lit(STRIP_CHARS))


def tokens(value: Column) -> Column:
    """ARRAY<STRING> of whitespace-separated tokens; never empty (a blank line gives [''])."""
    return F.split(stripped(value), SEPARATOR_PATTERN)


def ascii_digits(token: Column) -> Column:
    """The token with every Unicode decimal digit replaced by its ASCII digit.

    ASCII tokens (as many bytes as characters) skip the mapping.
    """
    src, dst = unicode_digit_map()
    return F.when(F.octet_length(token) == F.length(token), token).otherwise(F.translate(token, src, dst))


def strict_ascii_int(token: Column) -> Column:
    """An ASCII token as INT when it is a signed decimal within int32, else null."""
    return F.when(token.rlike(INT_PATTERN), token.try_cast("int"))


def strict_int(token: Column) -> Column:
    """The token as INT when it is a signed decimal within int32, else null."""
    return strict_ascii_int(ascii_digits(token))


def second_to_last(toks: Column) -> Column:
    return F.try_element_at(toks, F.lit(-2))


def last(toks: Column) -> Column:
    return F.try_element_at(toks, F.lit(-1))
