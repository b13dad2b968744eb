"""Structured Streaming versions of the ingest, the latest-write merge and the line counts.

All three keep their progress in a checkpoint folder, so a stopped query restarts where it left
off: the file source records which files it has read, stateful aggregations keep their state in
the state store, and every sink write is idempotent, so a micro-batch replayed after a failure
changes nothing.

- :func:`start_file_ingest`: text files arriving in a landing folder are parsed and upserted into
  a keyed table, micro-batch by micro-batch.
- :func:`start_latest_merge`: a stream of stamped writes is reduced to the latest write per key in
  the state store; each micro-batch's changed keys are merged into the table.
- :func:`start_line_counts`: lines of arriving files are counted per feed and one-hour window of
  arrival, with no watermark, so files that arrive days late still count in their window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keyway.operators.keys import winner_struct
from keyway.operators.parse import classify_lines, parse_pairs
from keyway.sources.store import KeyedStore

# A renamed file keeps its old time, and batches arrive days late: no file is ever too old to be read.
MAX_FILE_AGE = "36500d"


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files as they arrive anywhere below ``folder``; ``_``/``.`` names are skipped."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.col("_metadata.file_path").alias("file_path"), "value")


def start_file_ingest(
    lines: DataFrame,
    store: KeyedStore,
    keyspace: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Parses each micro-batch of lines and upserts its pairs into ``keyspace.table``.

    The target is checked before the query starts. The upsert appends only keys the table lacks,
    so a micro-batch that is replayed after a restart adds nothing.
    """
    store.require_fit(keyspace, table)
    pairs = parse_pairs(lines)

    def write(batch: DataFrame, _epoch: int) -> None:
        store.upsert_records(keyspace, table, batch)

    writer = pairs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_latest_merge(
    writes: DataFrame,
    store: KeyedStore,
    keyspace: str,
    table: str,
    checkpoint: str,
    key: Sequence[str] = ("first",),
    available_now: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Keeps the latest write per key of a stream of ``(first, second, write_ts, ttl)`` writes.

    The winner per key (greatest write_ts, then second, then ttl, null lowest) is a streaming
    ``max(struct)`` aggregation whose state lives in the state store across restarts. In update
    mode each micro-batch emits only the keys whose winner changed; they are merged into the
    table, which keeps the greater of stored and incoming, so order and replays do not matter.
    Every ``compact_every`` batches the table is rewritten with one row per key.
    """
    spec = store.require_fit(keyspace, table)
    values = [c for c in spec.column_names if c not in key]
    order = ["write_ts", *values, "ttl"]
    valid = writes.where(F.col("first").isNotNull() & F.col("second").isNotNull())
    latest = valid.groupBy(*key).agg(F.max(winner_struct(order)).alias("_w"))
    flat = latest.select(*key, *[F.col(f"_w.{c}").alias(c) for c in order])

    def write(batch: DataFrame, epoch: int) -> None:
        store.merge(keyspace, table, batch)
        if (epoch + 1) % compact_every == 0:
            store.compact(keyspace, table)

    writer = flat.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def line_counts_by_window(arrivals: DataFrame, window: str = "1 hour") -> DataFrame:
    """Lines, parsed lines and rejected lines per feed and tumbling window of arrival time.

    ``arrivals`` has ``feed``, ``modified_at`` and ``value``, one row per line of each arrival.
    """
    classified = classify_lines(arrivals, keep=("feed", "modified_at"))
    counts = classified.groupBy("feed", F.window("modified_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("first").alias("parsed")
    )
    return counts.select(
        "feed",
        F.col("w.start").alias("window_start"),
        "lines",
        "parsed",
        (F.col("lines") - F.col("parsed")).alias("rejected"),
    )


def start_line_counts(
    arrivals: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps per-window line counts in a Parquet folder, rewritten by each micro-batch.

    No watermark is set, so late arrivals update their window. Complete mode hands each
    micro-batch the full (small) table of windows, which replaces the folder's contents.
    """
    counts = line_counts_by_window(arrivals)

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(folder)
    )
