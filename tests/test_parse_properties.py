"""Property test: the Spark parser against a plain Python statement of the same rule, on lines
generated from separators, digits of several scripts, signs, junk and prefixes."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyway.operators.parse import parse_pairs

SEPARATORS = " \t\n\x0b\x0c\r"
STRIPPED = "".join(chr(c) for c in range(0x21))


def python_parse(line: str):
    """The rule, written directly: strip U+0000..U+0020, split on separator runs, last two fields."""
    tokens = re.split("[" + re.escape(SEPARATORS) + "]+", line.strip(STRIPPED))
    if len(tokens) < 2:
        return None

    def field(tok: str):
        sign, digits = "", tok
        if tok[:1] in "+-":
            sign, digits = tok[0], tok[1:]
        if not digits or not all(unicodedata.category(c) == "Nd" for c in digits):
            return None
        value = int(sign + "".join(str(unicodedata.decimal(c)) for c in digits))
        return value if -(2**31) <= value < 2**31 else None

    a, b = field(tokens[-2]), field(tokens[-1])
    return None if a is None or b is None else (a, b)


digit = st.sampled_from("0123456789" + "٠١٢٣٤٥٦٧٨٩" + "０１２３４５６７８９" + "\U0001D7CE\U0001D7CF")
number = st.builds(lambda s, d: s + d, st.sampled_from(["", "+", "-", "--"]), st.text(digit, min_size=0, max_size=12))
junk = st.sampled_from(["x", "1.5", "1e3", "0x10", "1_000", "#", "1,2", "\xa0", " ", "\x01", "a b", ""])
sep = st.text(st.sampled_from(SEPARATORS + "\x00\x01\x1f"), min_size=1, max_size=3)
token = st.one_of(number, junk)
line = st.builds(
    lambda pre, toks, seps, post: pre + "".join(t + s for t, s in zip(toks, seps)) + post,
    st.text(st.sampled_from(" \t\x00\x1f"), max_size=2),
    st.lists(token, min_size=0, max_size=5),
    st.lists(sep, min_size=5, max_size=5),
    st.text(st.sampled_from(" \r\x0b\x20"), max_size=2),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_parser_matches_python_statement(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    got = {r.line_no: (r.first, r.second) for r in parse_pairs(df, keep=("line_no",)).collect()}
    want = {i: p for i, v in enumerate(lines) if (p := python_parse(v)) is not None}
    assert got == want
