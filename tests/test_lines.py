"""Line reports against the DuckDB statements of the same rules, at two scales and on odd rows."""

from __future__ import annotations

import pytest

from keyway.plans import lines as L
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = [
    (L.tokenize_lines, L.TOKENIZED_LINES_SQL),
    (L.filter_min_fields, L.LINES_WITH_TWO_FIELDS_SQL),
    (L.project_trailing_fields, L.TRAILING_FIELDS_SQL),
    (L.cast_strict_int, L.STRICT_INT_FIELDS_SQL),
    (L.parse_pairs, L.PARSED_PAIRS_SQL),
    (L.dedup_pairs, L.DISTINCT_PAIRS_SQL),
    (L.pair_multiplicity, L.REPEATED_PAIRS_SQL),
    (L.top_partitions, L.TOP_PARTITIONS_SQL),
    (L.quarantine_bad_lines, L.BAD_LINES_SQL),
    (L.reconcile_line_counts, L.LINE_COUNTS_PER_FILE_SQL),
    (L.stamp_writes, L.STAMPED_PAIRS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_line_query_matches_sql(spark, scale, query, sql):
    base = scale_dir(scale)
    assert_same_rows(query(spark, base), duck(base), sql)
