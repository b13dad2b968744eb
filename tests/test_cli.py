"""The command line: creating, loading and reading a table, and what it says when a call is wrong."""

from __future__ import annotations

import pytest

from keyway import cli


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)  # commands share the tests' session
    return cli.main


def test_create_load_read(spark, command, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("1 2\n1 2\nx\n3 4\n")
    target = ["--store-root", str(tmp_path / "root"), "--keyspace", "cli", "--table", "pairs"]
    assert command(["create", *target, "--columns", "first:int,second:int", "--clustering", "second asc"]) == 0
    load = ["--input", str(tmp_path / "in"), "--host", "node-01.example.invalid"]
    assert command([*target, *load]) == 0  # load is meant when no command is named
    assert "node-01.example.invalid was not contacted" in capsys.readouterr().out
    assert command(["load", *target, *load, "--bulk", "--staging-root", str(tmp_path / "staging")]) == 0
    assert command(["read", *target, "--output", str(tmp_path / "out")]) == 0
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())) == [(1, 2), (3, 4)]


def test_wrong_calls(command, tmp_path, capsys):
    root = ["--store-root", str(tmp_path / "root")]
    with pytest.raises(SystemExit) as left:
        command(["load", *root, "--keyspace", "k", "--table", "t", "--input", "x"])
    said = capsys.readouterr().err
    assert left.value.code == 2 and "usage:" in said and "--host" in said
    load = ["load", *root, "--input", str(tmp_path), "--host", "h"]
    assert command([*load, "--keyspace", "nowhere", "--table", "t"]) == 1
    assert "keyspace 'nowhere' does not exist" in capsys.readouterr().err
    create = ["create", *root, "--keyspace", "known", "--table", "odd", "--columns", "a:int,b:int", "--partition-key", "a"]
    assert command(create) == 0
    assert command([*load, "--keyspace", "known", "--table", "t"]) == 1
    assert "table known.t does not exist" in capsys.readouterr().err
    assert command([*load, "--keyspace", "known", "--table", "odd"]) == 1
    assert "cannot take" in capsys.readouterr().err
