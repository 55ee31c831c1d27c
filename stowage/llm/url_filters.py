"""Allow or block web pages by their address alone.

A short list of rules by host and path comes first.  What it judges serves as labels for
the rest: Spark's FP-growth finds words of addresses that go together with a verdict.  Of
these associations, those stay that are frequent and certain enough and that no shorter
one makes needless.  They lie in an index under their rarest word, where each address
meets only rules that can apply to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.session import work_dir

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.5
_LABEL = "verdict "


class HostRule(NamedTuple):
    """A verdict on a host and its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


HOST_RULES = (HostRule(BLOCK, "net"), HostRule(ALLOW, "example.net", "/en/"),
              HostRule(BLOCK, "example.com", "/de/"), HostRule(ALLOW, "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of an address; both empty without ``://``."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), capitals, capitals.lower()), F.regexp_extract(url, pattern, 2)


def url_words(host: Column, path: Column) -> Column:
    """Distinct words: labels of the host, and runs of letters in the path."""
    labels = F.filter(F.split(host, r"\."), lambda label: label != "")
    words = F.regexp_extract_all(F.lower(path), F.lit(r"(\p{L}+)"))
    return F.array_sort(F.array_distinct(F.concat(
        F.transform(labels, lambda word: F.concat(F.lit("host "), word)),
        F.transform(words, lambda word: F.concat(F.lit("path "), word)))))


def _listed(rules: Sequence[HostRule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of rule and verdict."""
    longest_first = sorted(rules, key=lambda rule: len(rule.host + rule.path), reverse=True)
    fitting = [F.when(((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in longest_first]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``words`` -> ``verdict`` with ``confidence`` and ``support``, from ``words`` and ``verdict`` of addresses.

    An address without a verdict speaks against every rule that fits it, so that a few judged
    pages don't decide on a host or word that is mostly unjudged.  A rule is dropped if leaving out one of its words gives one at least as certain.
    """
    label = F.concat(F.lit(_LABEL), "verdict")
    items = labelled.select(F.when(label.isNull(), F.col("words")).otherwise(F.array_append("words", label)).alias("items"))
    found = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    path = work_dir(labelled.sparkSession, "url-rules")
    (found.where(F.col("consequent")[0].startswith(_LABEL) & ~F.exists("antecedent", lambda w: w.startswith(_LABEL)))
     .select(F.array_sort("antecedent").alias("words"), F.substring(F.col("consequent")[0], len(_LABEL) + 1, 99)
             .alias("verdict"), "confidence", "support").write.parquet(path))
    rules = labelled.sparkSession.read.parquet(path)
    shorter = rules.select("words", "verdict", F.explode("words").alias("word"), "confidence").select(
        "words", "verdict", "confidence", F.array_remove("words", F.col("word")).alias("fewer"))
    known = rules.select(F.col("words").alias("fewer"), "verdict", F.col("confidence").alias("certain"))
    needless = shorter.join(known, ["fewer", "verdict"]).where("certain >= confidence").select("words", "verdict")
    return rules.join(needless, ["words", "verdict"], "left_anti")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The most certain rule for each distinct ``words`` that has all of its words."""
    counts = addresses.select(F.explode("words").alias("word")).groupBy("word").count()
    rarest = (rules.withColumn("word", F.explode("words")).join(counts, "word")
              .groupBy("words", "verdict", "confidence", "support").agg(F.min_by("word", F.struct("count", "word")).alias("word")))
    index = rarest.withColumnRenamed("words", "needed")
    sets = addresses.select("words").distinct()
    met = sets.withColumn("word", F.explode("words")).join(index, "word")
    fitting = met.where(F.size(F.array_except("needed", "words")) == 0)
    best = F.max(F.struct("confidence", "support", "needed", "verdict")).alias("best")
    return fitting.groupBy("words").agg(best).select(
        "words", F.col("best.verdict").alias("mined_verdict"), F.col("best.needed").alias("mined_words"),
        F.col("best.confidence").alias("confidence"))


def judge_pages(pages: DataFrame, host_rules: Sequence[HostRule] = HOST_RULES, min_support: float = MIN_SUPPORT,
                min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_words`` and ``confidence`` to ``page_id``.

    ``rule`` is null where no listed rule fits; ``mined_words`` then are those of the mined
    one.  Addresses that no rule fits, null or malformed ones too, are allowed.  Repeated
    rows stay.
    """
    host, path = host_and_path(F.col("url"))
    read = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumns({"words": url_words(F.col("host"), F.col("path")), "listed": _listed(host_rules)})
            .select("page_id", "host", "path", "words", "listed.rule", "listed.verdict"))
    judged, open_ones = read.where("verdict is not null"), read.where("verdict is null")
    rules = mine_rules(read.select("words", "verdict"), min_support, min_confidence)
    mined = match_rules(open_ones.select("words"), rules)
    joined = judged.unionByName(open_ones.join(mined, "words", "left"), allowMissingColumns=True)
    return joined.select("page_id", "host", "path", "rule", F.coalesce("verdict", "mined_verdict", F.lit(ALLOW)).alias("verdict"),
                         "mined_words", "confidence")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page of the ``pages`` table."""
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
