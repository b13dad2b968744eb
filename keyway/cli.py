"""Command line: create a keyed table, load text files into it, read it back.

    python -m keyway create --store-root DIR --keyspace KS --table T
        (--catalog PATH | --columns first:int,second:int --partition-key first [--clustering "second asc"]) [--buckets N]
    python -m keyway load --store-root DIR --input PATH [--input PATH ...] --host HOST --keyspace KS --table T
        [--bulk] [--staging-root DIR] [--delete-staged] [--quarantine DIR]
    python -m keyway read --store-root DIR --keyspace KS --table T --output DIR

Every command is a process of its own; they share nothing but the store's root. ``load`` is meant when
no command is named. Without ``--store-root`` the tables live below ``spark.checkpoint.dir``. The exit
status is 0 on success, 1 when the target does not exist or does not fit, and 2 for a wrong call.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keyway.operators.conform import SchemaMismatch
from keyway.plans.ingest import run_load
from keyway.session import build_session
from keyway.sources.catalog import table_specs
from keyway.sources.store import KeyedStore, TargetNotFound, create_keyed_table

COMMANDS = ("create", "load", "read")


def _pairs(text: str, between: str, default: str) -> list[tuple[str, str]]:
    parts = [p.strip().partition(between) for p in text.split(",") if p.strip()]
    return [(name.strip(), kind.strip() or default) for name, _, kind in parts]


def parser() -> argparse.ArgumentParser:
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument("-k", "--keyspace", required=True)
    target.add_argument("-t", "--table", required=True)
    target.add_argument("--store-root", help="shared folder that holds the tables")
    target.add_argument("--buckets", type=int, default=16, help="files per table that a new table is cut into")
    top = argparse.ArgumentParser(prog="keyway", description="Keyed tables of whitespace-separated int pairs.")
    commands = top.add_subparsers(dest="command", required=True)

    create = commands.add_parser("create", parents=[target], help="create a table, and its keyspace if missing")
    how = create.add_mutually_exclusive_group(required=True)
    how.add_argument("--catalog", help="Parquet table that lists the columns of every table")
    how.add_argument("--columns", help="name:type, separated by commas")
    create.add_argument("--partition-key", default="first", help="column names, separated by commas")
    create.add_argument("--clustering", default="", help="'name asc' or 'name desc', separated by commas")

    load = commands.add_parser("load", parents=[target], help="load text files into a table")
    load.add_argument("-i", "--input", action="append", required=True, help="file, folder or glob; repeatable")
    load.add_argument("-H", "--host", required=True, help="contact host of the store; noted, not contacted")
    load.add_argument("-b", "--bulk", action="store_true", help="stage sorted files, then load them")
    load.add_argument("--staging-root")
    load.add_argument("--delete-staged", action="store_true")
    load.add_argument("--quarantine", help="folder for the lines that give no pair")

    read = commands.add_parser("read", parents=[target], help="write a table's rows as Parquet")
    read.add_argument("-o", "--output", required=True, help="new folder for the rows")
    return top


def create_table(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.catalog:
        name = (args.keyspace, args.table)
        rows = spark.read.parquet(args.catalog).where(
            (F.col("keyspace_name") == args.keyspace) & (F.col("table_name") == args.table)
        )
        specs = table_specs(rows)
        if name not in specs:
            raise TargetNotFound(f"{args.catalog} has no table {args.keyspace}.{args.table}")
        KeyedStore(spark, root=args.store_root, buckets=args.buckets).create(specs[name])
    else:
        create_keyed_table(
            spark,
            f"{args.keyspace}.{args.table}",
            _pairs(args.columns, ":", "int"),
            [name for name, _ in _pairs(args.partition_key, ":", "")],
            _pairs(args.clustering, " ", "asc"),
            args.buckets,
            args.store_root,
        )
    print(f"{args.keyspace}.{args.table} is there")


def load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    store = KeyedStore(spark, root=args.store_root, buckets=args.buckets)
    report = run_load(
        spark,
        args.input,
        args.host,
        args.keyspace,
        args.table,
        bulk=args.bulk,
        store=store,
        staging_root=args.staging_root,
        delete_staged=args.delete_staged,
        quarantine_dir=args.quarantine,
    )
    print(f"{report}\nRows are in the tables below {store.root}; {args.host} was not contacted.")


def read_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    store = KeyedStore(spark, root=args.store_root, buckets=args.buckets)
    store.rows(args.keyspace, args.table).write.parquet(args.output)
    print(f"{args.keyspace}.{args.table} is in {args.output}")


def parse_args(argv: list[str]) -> argparse.Namespace:
    """The options of a call; ``load`` is meant when no command is named."""
    named = not argv or argv[0] in (*COMMANDS, "-h", "--help")
    return parser().parse_args(argv if named else ["load", *argv])


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    run = {"create": create_table, "load": load_files, "read": read_rows}[args.command]
    try:
        run(build_session(f"keyway-{args.command}"), args)
    except (TargetNotFound, SchemaMismatch) as error:
        print(f"keyway: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
