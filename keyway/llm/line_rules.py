"""Line-first cleaning: judge every line, drop the failing ones, reject documents that lose too much.

Everything is built-in column functions, so a document is judged inside one scan of the table with
no shuffle: the plan is a chain of projections, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
SPACE = "[\\x20\\x09-\\x0D]"
NOT_SPACE = "[^\\x20\\x09-\\x0D]"
SYMBOL = "[#*$%&|<>]"
# Phrases of licence, consent and navigation lines that carry no prose.
BOILERPLATE = (
    "(?i)all rights reserved|licensed under|released under|copyright|cookie|javascript"
    "|privacy policy|terms of service|terms of use|subscribe|sign in|sign up"
)
# A sentence end somewhere in the line, with closing quotes or brackets after it.
SENTENCE_END = "[.!?:;…。]['\"”’»)\\]]*(?:" + SPACE + "|$)"


def line_passes(line: Column, max_marks_percent: int = 5, boilerplate_chars: int = 200) -> Column:
    """Whether a line reads as prose.

    Punctuation: it holds a sentence end and few of its characters are marks. Navigation: fewer
    than three menu separators. Boilerplate: no short line with one of the known phrases.
    """
    marks = F.regexp_count(line, F.lit("[#*$%&<>{}|·•»]|!!"))
    return (
        line.rlike(SENTENCE_END)
        & ((marks == 0) | (marks * 100 <= F.char_length(line) * max_marks_percent))
        & ((marks == 0) | (F.regexp_count(line, F.lit("[|·•»]")) < 3))
        & ((F.char_length(line) > boilerplate_chars) | ~line.rlike(BOILERPLATE))
    )


def _with_repeated_words(df: DataFrame, few: int = 32) -> DataFrame:
    """Adds ``n_repeat_words``, the words in three-word windows that occur twice or more.

    ``_windows`` holds a 64-bit hash per window; equal neighbours in sorted order are the repeated
    ones. Up to ``few`` of them are looked up window by window, which needs no second sort; beyond
    that the windows are sorted with their positions. Both ways give the same positions.
    """

    def equal(array: str, i: Column, j: Column) -> Column:
        return F.coalesce(F.get(array, i)["h"] == F.get(array, j)["h"], F.lit(False))

    df = df.withColumn("_sorted", F.sort_array("_windows"))
    df = df.withColumn(
        "_repeated",
        F.array_distinct(
            F.array_compact(F.transform("_sorted", lambda h, i: F.when(h == F.get("_sorted", i + 1), h)))
        ),
    )
    df = df.withColumn(
        "_placed",
        F.when(
            F.size("_repeated") > few,
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    df = df.withColumn(
        "_starts",
        F.when(F.size("_repeated") == 0, F.array().cast("array<int>"))
        .when(
            F.size("_repeated") <= few,
            F.array_compact(F.transform("_windows", lambda h, i: F.when(F.array_contains("_repeated", h), i))),
        )
        .otherwise(
            F.sort_array(
                F.array_compact(
                    F.transform(
                        "_placed", lambda p, i: F.when(equal("_placed", i, i - 1) | equal("_placed", i, i + 1), p["i"])
                    )
                )
            )
        ),
    )
    # Each repeated window adds its three words, less those the next repeated window covers as well.
    covered = F.transform("_starts", lambda p, i: F.coalesce(F.least(F.get("_starts", i + 1) - p, F.lit(3)), F.lit(3)))
    return df.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x))


def clean_lines(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, max_lost_percent: int = 30
) -> DataFrame:
    """Judges every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns per row the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` (too few words, or too many in repeated windows); ``kept``,
    false when ``base_failed`` or when failing lines held more than ``max_lost_percent`` of the
    characters; and ``clean_text``, the lines that passed. A null text counts as empty: zero
    everywhere and not kept. Repeated rows are judged each on its own.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = df.select(
        "doc_id",
        "text",
        F.array_remove(F.split("text", SPACE + "+"), "").alias("_words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(NOT_SPACE)).alias("_lines"),
    )
    df = df.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.char_length(F.array_join("_lines", "")).alias("_chars"),
        F.array_join(F.filter("_lines", lambda line: line_passes(line)), "\n").alias("clean_text"),
        F.slice(
            F.transform("_words", lambda x, i: F.xxhash64(x, F.get("_words", i + 1), F.get("_words", i + 2))),
            F.lit(1),
            F.greatest(F.size("_words") - 2, F.lit(0)),
        ).alias("_windows"),
    )
    df = _with_repeated_words(df)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    lost = F.col("_chars") - F.char_length("clean_text")
    return df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (lost * 100 <= F.col("_chars") * max_lost_percent)).alias("kept"),
        "clean_text",
    )


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict and counts of line-first cleaning for every document of the corpus."""
    return clean_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("clean_text")
