"""Rejected lines kept beside a target table, and those among them that can be repaired.

The side table is a keyed table like any other: every column is part of its key, so a line that a
replayed load rejects again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.functions import parse as P
from keyway.operators.parse import classify_lines
from keyway.operators.stamp import stamp_writes
from keyway.plans import writes as W
from keyway.plans.arrivals import PAIRS
from keyway.plans.ingest import _store_with, open_store
from keyway.plans.parse_sql import PARSED_LINES_CTE
from keyway.session import fresh_dir
from keyway.sources.catalog import TableSpec
from keyway.sources.store import KeyedStore
from keyway.sources.tables import read_lines

REJECTED = TableSpec(
    "ingest",
    "rejected_lines",
    (("file_path", "text"), ("line_no", "bigint"), ("value", "text"), ("reason", "text")),
    ("file_path",),
    (("line_no", "asc"), ("value", "asc"), ("reason", "asc")),
)


def parts_for(lines: int) -> int:
    """Tasks that look for copies among so many lines: 100,000 lines each, or up to 500,000 where they would be over 200.

    Up to 200 partitions, Spark's shuffle holds no rows on its writing side.
    """
    return max(min(1 + lines // 100_000, 200), -(-lines // 500_000))


def lines_or_rejects(lines: DataFrame) -> DataFrame:
    """Every distinct line as its pair ``first``, ``second``, or as ``rejected``: where it stood, its text and the reason.

    Each line is parsed once for both, and only rejected lines carry their text through the shuffle.
    Lines are dealt out before copies are looked for: few lines have one, so a task that looked for
    them in the part of the input that it reads would hold nearly all of that part.
    """
    bad = F.col("first").isNull()
    reason = F.when(F.col("n_tokens") < 2, "too_few_fields").otherwise("bad_field")
    parsed = classify_lines(lines, keep=("file_path", "line_no", "value")).select(
        "file_path",
        "line_no",
        F.xxhash64("value").alias("line"),
        "first",
        "second",
        F.when(bad, F.col("value")).alias("value"),
        F.when(bad, reason).alias("reason"),
    )
    rejected = F.when(F.col("reason").isNotNull(), F.struct("file_path", "line_no", "value", "reason"))
    dealt = parsed.repartition(parts_for(lines.count()), "file_path", "line_no", "line")
    return dealt.distinct().select("first", "second", rejected.alias("rejected"))


def load_lines(store: KeyedStore, lines: DataFrame, target: TableSpec = PAIRS, side: TableSpec = REJECTED) -> dict[str, int]:
    """Upserts the pairs of ``lines`` into ``target`` and puts every line without one into ``side``.

    ``lines`` has ``file_path``, ``line_no`` and ``value``, none of them null; equal rows count once. The
    side table is created if it is missing and takes a line unchanged, with the reason. Returns the
    number of lines loaded and rejected, and of rows that both tables then hold. A load that stopped
    between its two writes is completed by running it again.
    """
    store.require_fit(target.keyspace, target.table)
    store.create(side)
    path = fresh_dir(store.spark, "parsed")
    lines_or_rejects(lines).write.parquet(path)
    parsed = store.spark.read.parquet(path)
    store.upsert(side.keyspace, side.table, parsed.where("rejected IS NOT NULL").select("rejected.*"), staged=True)
    store.upsert(target.keyspace, target.table, stamp_writes(parsed.where("first IS NOT NULL").select("first", "second")))
    given = F.col("first").isNotNull()
    loaded, rejected = parsed.agg(F.count_if(given), F.count_if(~given)).first()
    return {
        "loaded_lines": loaded,
        "rejected_lines": rejected,
        "target_rows": store.rows(target.keyspace, target.table).count(),
        "side_rows": store.rows(side.keyspace, side.table).count(),
    }


def load_quarantine_side_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """All lines loaded into ``ingest.pairs`` with their rejects beside it; one row of counts."""
    store = _store_with(spark, base_dir, "sidetable", restore=[W.PAIRS])
    counts = load_lines(store, read_lines(spark, base_dir))
    return spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} long" for name in counts))


_DISTINCT_LINES_CTE = (
    "WITH all_lines AS (SELECT DISTINCT file_path, line_no, value FROM text_lines), "
    + PARSED_LINES_CTE.replace("WITH ", "", 1).replace("FROM text_lines", "FROM all_lines").strip()
)

SIDE_TABLE_COUNTS_SQL = _DISTINCT_LINES_CTE + """
SELECT count("first") AS loaded_lines, count(*) - count("first") AS rejected_lines,
       (SELECT count(*) FROM (
          SELECT "first", "second" FROM parsed_lines WHERE "first" IS NOT NULL
          UNION SELECT "first", "second" FROM table_rows WHERE keyspace_name = 'ingest' AND table_name = 'pairs')) AS target_rows,
       count(*) - count("first") AS side_rows
FROM parsed_lines"""


def comma_repaired(value: Column) -> Column:
    """The line with a space for its comma, or null unless its only comma has one last field after it."""
    rest = F.substring_index(value, ",", -1)
    after = (F.size(P.tokens(rest)) == 1) & (P.stripped(rest) != "")
    single = F.length(value) - F.length(F.replace(value, F.lit(","), F.lit(""))) == 1
    return F.when(single & after, F.replace(value, F.lit(","), F.lit(" ")))


def repair_comma_lines(store: KeyedStore, target: TableSpec = PAIRS, side: TableSpec = REJECTED) -> DataFrame:
    """Loads rejected lines that only have a comma between their two numbers; returns them.

    The result has ``file_path``, ``line_no``, ``first`` and ``second``. Repaired lines leave the side table
    once their pairs are in the target, so a stop between the two only repeats the upsert.
    """
    rejected = store.current(side.keyspace, side.table)
    tried = rejected.withColumn("repaired", comma_repaired(F.col("value")))
    path = fresh_dir(store.spark, "repaired")
    # Written before it is filtered: a filter on the pair would parse each line again for every use of its fields.
    classify_lines(tried, "repaired", keep=rejected.columns).write.parquet(path)
    tried = store.spark.read.parquet(path)
    repaired = tried.where("first IS NOT NULL")
    if not repaired.isEmpty():
        store.upsert(target.keyspace, target.table, stamp_writes(repaired.select("first", "second")))
        store.restore(side.keyspace, side.table, tried.where("first IS NULL").select(rejected.columns))
    return repaired.select("file_path", "line_no", "first", "second")


def reload_comma_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of the form ``X,Y`` that a load had rejected, loaded after all."""
    store = open_store(spark, "commas")
    store.create(PAIRS)
    load_lines(store, read_lines(spark, base_dir))
    return repair_comma_lines(store)


COMMA_LINES_SQL = (
    "WITH given AS (SELECT DISTINCT file_path, line_no, value FROM text_lines), whole AS ("
    + PARSED_LINES_CTE.replace("FROM text_lines", "FROM given").strip()
    + """ SELECT file_path, line_no, value FROM parsed_lines WHERE "first" IS NULL
), single AS (
  SELECT file_path, line_no, replace(value, ',', ' ') AS value FROM whole
  WHERE len(value) - len(replace(value, ',', '')) = 1
    AND regexp_full_match(regexp_replace(split_part(value, ',', 2), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[^ \\t\\n\\x0B\\f\\r]+')
), """
    + PARSED_LINES_CTE.replace("WITH ", "", 1).replace("FROM text_lines", "FROM single").strip()
    + """
SELECT file_path, line_no, "first", "second" FROM parsed_lines WHERE "first" IS NOT NULL"""
)
