"""Accept or reject web addresses: host and path rules first, character language models for the rest.

Two smoothed variable-order Markov models, one of addresses the rules allow and one of those they
block, score an address by its log-likelihood difference per character. All steps are DataFrame
operations; the models live in one table of four-character grams, whose size is bound by the
alphabet and not by the number of pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# (host, path, verdict); a rule holds for the host and its subdomains below the path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
START, END = "^^^", "$"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_shape(url: Column) -> Column:
    """What the models read of an address: all but the last label of its host and a port after it.

    Rules often decide by that label (``com``), so models that saw it would learn little else. Digits are
    alike, scheme and host are in ASCII lower case, and null is empty.
    """
    url = F.coalesce(url, F.lit(""))
    front = F.regexp_extract(url, "(?s)^.*?://[^/?#]*", 0)
    rest = F.substring(url, F.char_length(front) + 1, F.char_length(url))
    kept = F.regexp_replace(F.translate(front, UPPER, LOWER), r"\.[^.]*$", "")
    return F.regexp_replace(F.concat(kept, rest), "[0-9]", "0")


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, null where none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for h, p, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        found = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(shape: Column) -> Column:
    """Every character with the three before it."""
    padded = F.concat(F.lit(START), shape, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.char_length(padded) - 3), lambda i: F.substring(padded, i, F.lit(4)))


def gram_model(shapes: DataFrame, weight: float = 2.0, symbols: int = 64) -> DataFrame:
    """Log-probability difference of each four-character gram under the two models.

    ``shapes`` has ``shape``, ``n_allow`` and ``n_block`` (how many rule-decided addresses have it).
    A character's probability after three others leans on the one after two, and that on the one
    after one, in proportion to ``weight`` over the longer context's count, so rare contexts fall
    back to shorter ones. Grams seen only in undecided addresses get their backed-off value too.
    """
    counts = (
        shapes.select("n_allow", "n_block", F.explode(_grams(F.col("shape"))).alias("gram"))
        .groupBy("gram")
        .agg(F.sum("n_allow").alias("allow"), F.sum("n_block").alias("block"))
    )
    c1, c2, c3, c4 = (F.substring("gram", i, 1) for i in (1, 2, 3, 4))
    counts = counts.select("gram", "allow", "block", c1.alias("c1"), c2.alias("c2"), c3.alias("c3"), c4.alias("c4"))
    out: dict[str, Column] = {}
    for side in ("allow", "block"):
        p: Column = F.lit(1.0 / symbols)
        for context in (["c3"], ["c3", "c2"], ["c3", "c2", "c1"]):
            seen = F.sum(side).over(Window.partitionBy(*context))
            here = F.sum(side).over(Window.partitionBy(*context, "c4"))
            p = (here + weight * p) / (seen + weight)
        out[side] = p
    return counts.select("gram", (F.log(out["allow"]) - F.log(out["block"])).alias("gain"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``; other columns are ignored).

    Returns ``page_id, host, path, rule, verdict, score``. Rules decide where one fits; elsewhere an
    address is allowed when its score (log-likelihood difference per character) reaches the
    threshold that separates the rule-decided addresses best if both groups' scores are normal. If
    the rules decide only one way, or nothing, the threshold is 0. Scores are of the address without
    its host's last label, query and fragment included. A null address, or one without ``://``, has an empty host and path; null
    is scored as an empty string. Repeated rows get equal verdicts, and an empty table gives an empty result.
    """
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), url_shape(F.col("url")).alias("shape"))
    parsed = parsed.withColumn("hit", match_rule(F.col("host"), F.col("path"), rules))
    # One row per distinct shape, so that a host with many alike addresses is scored once.
    shapes = parsed.groupBy("shape").agg(
        F.count_if(F.col("hit.verdict") == "allow").alias("n_allow"),
        F.count_if(F.col("hit.verdict") == "block").alias("n_block"),
    )
    scored = (
        shapes.select("shape", "n_allow", "n_block", F.explode(_grams(F.col("shape"))).alias("gram"))
        .join(gram_model(shapes), "gram")
        .groupBy("shape")
        .agg(F.avg("gain").alias("score"), F.first("n_allow").alias("n_allow"), F.first("n_block").alias("n_block"))
    )

    def moments(n: str) -> tuple[Column, Column]:
        total = F.sum(n)
        mean = F.sum(F.col("score") * F.col(n)) / total
        return mean, F.sqrt(F.greatest(F.sum(F.col("score") ** 2 * F.col(n)) / total - mean**2, F.lit(1e-6)))

    (ma, sa), (mb, sb) = moments("n_allow"), moments("n_block")
    threshold = scored.agg(F.coalesce((ma * sb + mb * sa) / (sa + sb), F.lit(0.0)).alias("threshold"))
    judged = F.when(F.col("score") >= threshold.scalar(), "allow").otherwise("block")
    return parsed.join(scored.select("shape", "score"), "shape").select(
        "page_id",
        "host",
        "path",
        F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", judged).alias("verdict"),
        "score",
    )


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
