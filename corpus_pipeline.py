"""From crawled documents to token ids: the filters of ``keyway.llm`` in the order a training run needs.

Each stage takes the documents that the one before it left and returns a DataFrame; ``run`` writes it to
the shared work folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.llm import near_copies, pieces, repeats, tilings, toxicity
from keyway.llm.id_filter import maybe_in
from keyway.session import fresh_dir

PASSAGE_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are likelier toxic than not, as the labelled ones show."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, the one with the smallest id.

    Ids may repeat, so a row is known by its id and text; of rows that are equal in both, one stays.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_copies.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    path = fresh_dir(spark, "copy-groups")
    groups.select(F.col("doc_id").alias("_row"), "component_id").write.parquet(path)
    groups = spark.read.parquet(path)
    copied = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    members = groups.distinct().join(copied, "component_id")
    smallest = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    # Texts without a copy, the most by far, stay where they are.
    maybe = maybe_in(members, "_row")
    rows = keyed.where(maybe)
    kept = members.join(rows.select("_row", "doc_id").distinct(), "_row").groupBy("component_id").agg(smallest.alias("_row"))
    alone = groups.join(copied, "component_id", "left_anti").select("_row").where(maybe)
    left = rows.join(kept.select("_row").union(alone), "_row", "left_semi").dropDuplicates(["_row"])
    return keyed.where(~maybe).union(left.select(keyed.columns)).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of over 50 words that occur more than once; every document stays, with what is left
    of its text."""
    left = repeats.drop_repeats(docs, PASSAGE_WORDS, "word")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold an item of the benchmark."""
    return tilings.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left, with an end id."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    return pieces.encode_pieces(docs, model).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a corpus; returns what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
