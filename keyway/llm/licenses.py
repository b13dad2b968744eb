"""License notices in documents, found by diagonal voting.

The runs of ``GRAM`` words of every text are joined to the places where the notices below have the same
words. A place in the text less the place in the notice is a diagonal; a notice that stands in a text
gives many votes to one diagonal, and to its neighbours where a word was added or left out. Neighbouring
diagonals become one span, and a span counts if it holds enough of its notice within little more room.

All of it is built-in column functions, and only runs that occur in a notice are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
# ASCII that is neither letter nor digit separates words.
SEPARATOR = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
# Phrases that label a document wherever their words follow each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices as projects and publishers print them, short forms and opening sentences.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)


def words_of(text: Column) -> Column:
    """The words of a text in lower case; null has none. Letters beyond A-Z are folded too, but none into a letter of a phrase."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATOR), "")


def _run(words: Column | str, at: Column) -> list[Column]:
    return [F.get(words, at + k) for k in range(GRAM)]


def notice_places(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Every run of words of every notice: ``notice``, ``label``, ``runs`` (how many it has), ``place``, ``run`` and its ``hash``."""
    listed = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, label string, text string")
    words = listed.select("notice", "label", words_of(F.col("text")).alias("words")).withColumn("runs", F.size("words") - GRAM + 1)
    places = words.select("*", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)).alias("place")).select("*", F.array(*_run("words", F.col("place"))).alias("run"))
    return places.select("notice", "label", "runs", "place", "run", F.xxhash64(*(F.col("run")[k] for k in range(GRAM))).alias("hash"))


def find_notices(texts: DataFrame, key: list[str], places: DataFrame, min_share: float = 0.6, max_shift: int = 2) -> DataFrame:
    """Spans of notices in ``texts`` (``key`` columns and ``words``, rows all different).

    Returns ``key``, ``label``, ``first`` and ``last`` (the span's words) and ``share`` (of the notice's runs that it
    holds). Diagonals at most ``max_shift`` apart are one span. A span needs ``min_share`` of the runs, and no
    more than half as many words again as the notice.
    """
    # With the outer form no filter on the split texts is inferred, which would split them twice.
    runs = texts.select(*key, "words", F.posexplode_outer("words").alias("at", "word")).withColumn("hash", F.xxhash64(*_run("words", F.col("at"))))
    # The notices are a constant of this module, so their side is small. Where hashes meet, the words are compared;
    # written as two bounds, the comparison stays out of the keys of the join.
    own = [(x, F.col("run")[k]) for k, x in enumerate(_run("words", F.col("at")))]
    met = runs.join(F.broadcast(places), "hash").where(reduce(lambda a, b: a & b, [(x >= y) & (x <= y) for x, y in own]))
    votes = met.groupBy(*key, "notice", "label", "runs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("places")
    )
    order = Window.partitionBy(*key, "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > max_shift, F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
    spans = spans.groupBy(*key, "notice", "label", "runs", "span").agg(
        F.min("first").alias("first"),
        (F.max("last") + GRAM - 1).alias("last"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("runs")).alias("share"),
    )
    room = (F.col("runs") + GRAM - 1) * 1.5
    return spans.where((F.col("share") >= min_share) & (F.col("last") - F.col("first") < room)).select(*key, "label", "first", "last", "share")


def _phrase_starts(phrase: str) -> Column:
    first, *rest = phrase.split()
    here = lambda w, i: reduce(lambda a, b: a & b, [F.get("words", i + k + 1) == x for k, x in enumerate(rest)], w == first)
    return F.array_compact(F.transform("words", lambda w, i: F.when(here(w, i), i)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licence labels of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (how often phrases of ``PHRASES``
    stand in the text, and the first and last place, null without any); ``base_labels`` (theirs), ``labels``
    (theirs and those of notices), both distinct, sorted and joined by commas; and ``score``, the largest share
    of a notice that the text holds, 1 with a phrase and 0 without anything. A null text counts as empty;
    rows that are equal in id and text get equal results.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text")
    words = keyed.select("doc_id", "_text", words_of(F.col("text")).alias("words"))
    none = F.array().cast("array<int>")
    may = {p: F.array_contains("words", max(p.split(), key=len)) for p in PHRASES}
    starts = {label: F.when(may[p], _phrase_starts(p)).otherwise(none) for p, label in PHRASES.items()}
    base = words.select("doc_id", "_text", F.size("words").cast("long").alias("n_words"), *(s.alias(f"_{label}") for label, s in starts.items()))
    every = F.concat(*(F.col(f"_{label}") for label in starts))
    found = F.array_compact(F.array(*(F.when(F.size(f"_{label}") > 0, F.lit(label)) for label in starts)))
    base = base.select("doc_id", "_text", "n_words", every.alias("_starts"), found.alias("_base"))
    spans = find_notices(words, ["doc_id", "_text"], notice_places(docs.sparkSession))
    own = spans.groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_own")).agg(
        F.collect_set("label").alias("_labels"), F.max("share").alias("_share")
    )
    joined = base.join(own, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_own")), "left")
    labels = F.array_union("_base", F.coalesce("_labels", F.array().cast("array<string>")))
    return joined.select(
        "doc_id",
        "n_words",
        F.size("_starts").cast("long").alias("n_base"),
        F.array_min("_starts").cast("long").alias("first_word"),
        F.array_max("_starts").cast("long").alias("last_word"),
        F.array_join(F.array_sort("_base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("_base") > 0, F.lit(1.0)).otherwise(F.least(F.coalesce("_share", F.lit(0.0)), F.lit(1.0))).alias("score"),
    )


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence labels of every document of the corpus."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
