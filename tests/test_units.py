"""Hand-written parsing cases, schema fitting, key rules, remote-writer options and the text scan."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from keyway.operators import parse as ops
from keyway.operators.conform import SchemaMismatch, bind_positional, conform_by_name
from keyway.operators.keys import dedup_primary_key
from keyway.sources.store import encode_name

# Lines and the record each should give (None: the line gives nothing).
PARSE_CASES = [
    ("1 2", (1, 2)),
    ("  3\t 4  ", (3, 4)),
    ("a b 5 6", (5, 6)),
    ("7 8 9", (8, 9)),
    ("# 1 2", (1, 2)),
    ("-1 +2", (-1, 2)),
    ("007 -0", (7, 0)),
    ("000000000001 2", (1, 2)),
    ("2147483647 -2147483648", (2147483647, -2147483648)),
    ("1\x0b2", (1, 2)),
    ("1\x0c2\r", (1, 2)),
    ("\x011 2\x01", (1, 2)),
    ("\N{ARABIC-INDIC DIGIT ONE} \N{FULLWIDTH DIGIT TWO}", (1, 2)),
    ("\N{MATHEMATICAL BOLD DIGIT THREE} 4", (3, 4)),
    ("", None),
    ("   ", None),
    ("42", None),
    ("1,2", None),
    ("1\xa02", None),
    ("1, 2", None),
    ("1 2 x", None),
    ("1.5 2", None),
    ("1e3 2", None),
    ("0x10 2", None),
    ("1_000 2", None),
    ("2147483648 1", None),
    ("1 -2147483649", None),
    ("+ 1", None),
    ("1\x01 2", None),
    ("1 2\N{LINE SEPARATOR}", None),
    ("１٢ 3", (12, 3)),
]


@pytest.fixture()
def lines(spark):
    rows = [(i, v) for i, (v, _) in enumerate(PARSE_CASES)]
    return spark.createDataFrame(rows, "line_no long, value string")


def test_parse_cases(spark, lines):
    got = {r.line_no: (r.first, r.second) for r in ops.parse_pairs(lines, keep=("line_no",)).collect()}
    want = {i: exp for i, (_, exp) in enumerate(PARSE_CASES) if exp is not None}
    assert got == want


def test_four_steps_equal_one(spark, lines):
    fields = ops.project_trailing_fields(lines, keep=("line_no",))
    chained = ops.cast_strict_int(fields, keep=("line_no",))
    one = ops.parse_pairs(lines, keep=("line_no",))
    assert sorted(map(tuple, chained.collect())) == sorted(map(tuple, one.collect()))


def test_quarantine_plus_parsed_is_everything(spark, lines):
    bad = ops.quarantine_bad_lines(lines, keep=("line_no",))
    good = ops.parse_pairs(lines, keep=("line_no",))
    assert bad.count() + good.count() == lines.count()
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons[14] == "too_few_fields" and reasons[16] == "too_few_fields" and reasons[17] == "too_few_fields"
    assert reasons[22] == "bad_field"


def test_tokens_keep_blank_line_as_one_empty_token(spark, lines):
    t = {r.line_no: (r.n_tokens, r.tokens) for r in ops.tokenize_lines(lines, keep=("line_no",)).collect()}
    assert t[14] == (1, "") and t[15] == (1, "") and t[3] == (3, "7 8 9")


def test_one_tokenizer_and_no_python_in_plan(spark, lines):
    plan = ops.parse_pairs(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_is_order_and_split_independent(spark):
    rows = [(1, 3), (1, 2), (1, 2), (2, 1)]
    a = spark.createDataFrame(rows, "first int, second int")
    b = spark.createDataFrame(list(reversed(rows)) * 2, "first int, second int").repartition(3)
    want = [(1, 2), (1, 3), (2, 1)]
    assert sorted(map(tuple, dedup_primary_key(a, ["first", "second"]).collect())) == want
    assert sorted(map(tuple, dedup_primary_key(b, ["first", "second"]).collect())) == want


def test_conform_by_name(spark):
    from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

    target = StructType([StructField("second", LongType()), StructField("first", IntegerType()),
                         StructField("note", StringType())])
    df = spark.createDataFrame([(1, 2)], "first int, second int")
    out = conform_by_name(df, target, key=("first",))
    assert out.columns == ["second", "first", "note"] and tuple(out.first()) == (2, 1, None)
    with pytest.raises(SchemaMismatch):
        conform_by_name(df.withColumn("extra", F.lit(1)), target)
    with pytest.raises(SchemaMismatch):
        conform_by_name(df.select("second"), target, key=("first",))
    bound = bind_positional(spark.createDataFrame([(5, 6)], "a int, b int"), ["first", "second"])
    assert bound.columns == ["first", "second"]


def test_names_keep_case_apart():
    assert encode_name("Ingest") != encode_name("ingest")
    assert encode_name("pairs_v0") != encode_name("pairsV0")


def test_remote_writer_options(monkeypatch, spark):
    from pyspark.sql.readwriter import DataFrameWriter

    from keyway.sources import remote

    seen = {}

    def fake_save(self, *a, **k):
        seen["jwrite"] = self._jwrite.toString()

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    df = spark.createDataFrame([(1, 2)], "first int, second int")
    remote.write_external(df, "node-01.example.invalid", "ingest", "pairs")
    opts = remote.connection_options("node-01.example.invalid", "ingest", "pairs")
    assert opts["spark.cassandra.connection.port"] == "9042" and opts["keyspace"] == "ingest"
    assert "jwrite" in seen


def test_scan_skips_markers_and_reads_gzip(spark, tmp_path):
    from keyway.sources.text import scan_text_lines

    root = tmp_path / "landing"
    batch = root / "feed" / "dt=2026-01-01" / "batch-1"
    (batch / "_temporary" / "0").mkdir(parents=True)
    (batch / "part-0.txt").write_bytes(b"\xef\xbb\xbf1 2\r\n3 4\r5 6\n7 8")
    (batch / "_SUCCESS").write_bytes(b"")
    (batch / "_temporary" / "0" / "part-9.txt").write_bytes(b"99 99\n")
    (batch / "empty.txt").write_bytes(b"")
    with gzip.open(batch / "part-1.txt.gz", "wb") as g:
        g.write(b"9 10\n11 12\n")
    got = scan_text_lines(spark, [str(root)], root=str(root)).collect()
    values = sorted((r.file_path, r.value) for r in got)
    # LF, CRLF and CR all end a line, the byte-order mark is dropped, a last line without a
    # terminator counts, gzip is read by name, and _SUCCESS and _temporary give nothing.
    assert values == sorted(
        [("/feed/dt=2026-01-01/batch-1/part-0.txt", v) for v in ("1 2", "3 4", "5 6", "7 8")]
        + [("/feed/dt=2026-01-01/batch-1/part-1.txt.gz", v) for v in ("9 10", "11 12")]
    )
    one_file = scan_text_lines(spark, str(batch / "part-1.txt.gz"), root=str(root)).count()
    as_list = scan_text_lines(spark, [str(batch / "part-0.txt"), str(batch / "part-1.txt.gz")], root=str(root))
    assert one_file == 2 and as_list.count() == 6
    glob_rows = scan_text_lines(spark, [str(root / "*" / "*" / "*")], root=str(root)).count()
    assert glob_rows == 6
    assert os.path.exists(batch / "_SUCCESS")


def test_binary_buffers_match_hex(spark):
    from keyway.operators.encode import encode_key_values, key_value_buffers

    rows = [(1, -1, 1420070400000000, 0), (-2147483648, 256, -5, 7)]
    df = spark.createDataFrame(rows, "first int, second int, write_ts long, ttl int")
    buffers = key_value_buffers(df).collect()
    hexes = encode_key_values(df).collect()
    for b, h in zip(buffers, hexes):
        assert bytes(b.key).hex().upper() == h.key_hex
        assert ",".join(bytes(v).hex().upper() for v in b["values"]) == h.values_hex
        assert [len(v) for v in b["values"]] == [4, 4, 8, 4]


def test_merge_latest_and_named_table_api(spark):
    from keyway.operators.keys import merge_latest
    from keyway.operators.stamp import stamp_writes
    from keyway.sources.store import create_keyed_table, write_upsert

    schema = "first int, second int, write_ts long, ttl int"
    existing = spark.createDataFrame([(1, 9, 10, 0), (2, 5, 20, 0)], schema)
    incoming = spark.createDataFrame([(1, 5, 20, 0), (2, 9, 10, 0), (3, 1, 1, 0)], schema)
    got = sorted(map(tuple, merge_latest(existing, incoming, ["first"]).collect()))
    assert got == [(1, 5, 20, 0), (2, 5, 20, 0), (3, 1, 1, 0)]

    store = create_keyed_table(spark, "demo.Pairs", [("first", "int"), ("second", "int")], ["first"], [("second", "asc")])
    spec = store.describe("demo", "Pairs")
    assert spec.key == ("first", "second") and not store.exists("demo", "pairs")
    write_upsert(store, stamp_writes(spark.createDataFrame([(1, 2), (1, 2)], "first int, second int")), "demo.Pairs")
    assert sorted(map(tuple, store.rows("demo", "Pairs").collect())) == [(1, 2)]


def test_cli_requires_the_four_options():
    from keyway.cli import parse_args

    args = parse_args(["-i", "/a", "-i", "/b", "-H", "h", "-k", "ks", "-t", "t", "--bulk"])
    assert args.input == ["/a", "/b"] and args.bulk and args.keyspace == "ks"
    with pytest.raises(SystemExit):
        parse_args(["-i", "/a", "-k", "ks", "-t", "t"])


def test_path_parts(spark):
    from keyway.functions import paths as P

    rows = [
        ("/landing/amber/dt=2026-10-10/batch-7/part-0.txt",),
        ("/landing/amber/dt=2026-10-10/batch-7/_SUCCESS",),
        ("/landing/amber/dt=2026-10-10/batch-7/_temporary/0/part-9.txt",),
        ("/landing/amber/dt=2026-10-10/batch-7/.part-0.txt.crc",),
        ("part-0.txt",),
        ("/landing/dune/dt=2026-13-40/b/part-1.txt",),
        ("/landing/x/notdt=2026-10-10/b/p.txt",),
    ]
    df = spark.createDataFrame(rows, "p string").select(
        P.file_name(F.col("p")).alias("name"),
        P.parent_dir(F.col("p")).alias("dir"),
        P.parent_dir_no_slash(F.col("p")).alias("dir0"),
        P.is_data_path(F.col("p")).alias("data"),
        P.date_in_path(F.col("p")).cast("string").alias("dt"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got[0] == ("part-0.txt", "/landing/amber/dt=2026-10-10/batch-7/", "/landing/amber/dt=2026-10-10/batch-7", True, "2026-10-10")
    assert [g[3] for g in got] == [True, False, False, False, True, True, True]
    assert got[4][:3] == ("part-0.txt", "", "")
    assert got[5][4] is None and got[6][4] is None


def test_bucket_count_from_size():
    from keyway.sources.store import buckets_for

    assert buckets_for(0) == 1 and buckets_for(1) == 1
    assert buckets_for(512 * 1024**2) == 1 and buckets_for(512 * 1024**2 + 1) == 2
    assert buckets_for(100 * 1024**4) == 262144
