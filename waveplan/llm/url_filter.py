"""Allowing or blocking pages by rules and, where none fits, by their host's place in the link graph.

Trust spreads from trusted hosts along links (personalised PageRank); distrust
spreads from blocked hosts against them, to hosts that link there.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.storage import landed, stored

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.6
SETTLED = 0.001  # the largest part of a score that may still change
ROUNDS_PER_WRITE = 5

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Holds for a host and its subdomains where the url's path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (Rule("net", "/", BLOCK), Rule("example.net", "/en/", ALLOW), Rule("example.com", "/de/", BLOCK),
         Rule("org", "/fr/", ALLOW))


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def with_rule(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, or null) and ``ruled`` (its verdict)."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    split = pages.withColumns({"host": _lower(F.regexp_extract(url, _AFTER_SCHEME, 1)),
                               "path": F.regexp_extract(url, _AFTER_SCHEME, 2)})
    rule = ruled = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{r.host}")) & F.startswith(F.col("path"), F.lit(r.path))
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        ruled = F.when(fits, r.verdict).otherwise(ruled)
    return split.withColumns({"rule": rule, "ruled": ruled})


def host_links(pages: DataFrame) -> DataFrame:
    """(``source``, ``target``, ``weight``) between different hosts.

    A link weighs as many as there are. A host and the domain one level
    above it count as linked once each way, as they share an owner.
    """
    linked = (pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
                           .alias("target"))
              .select("source", _lower(F.col("target")).alias("target"))
              .groupBy("source", "target").agg(F.count("*").alias("weight")))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    owned = pages.select("host", parent.alias("parent")).distinct().where("parent <> ''")
    both = owned.select(F.explode(F.array(F.struct(F.col("host").alias("source"), F.col("parent").alias("target")),
                                          F.struct(F.col("parent").alias("source"), F.col("host").alias("target"))))
                        .alias("l")).select("l.*", F.lit(1).alias("weight"))
    return (linked.unionByName(both).where("source <> target")
            .groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of trust along ``links`` and of distrust against them.

    ``seeds``: (``kind``, ``host``, ``score``) with kind ``allow`` or ``block``. Returns the
    same columns for every host that seeds can reach, however far: rounds go on until none is new and all scores settle.
    """
    both = links.select(F.lit(ALLOW).alias("kind"), "source", "target", "weight").unionByName(
        links.select(F.lit(BLOCK).alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight"))
    totals = both.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    shares = stored(both.join(totals, ["kind", "source"])
                    .select("kind", "source", "target", (F.col("weight") / F.col("total")).alias("share")), "link-shares")
    start = stored(seeds.select("kind", "host", (F.col("score") * (1 - damping)).alias("score")), "seeds")
    scores = start
    while True:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(ROUNDS_PER_WRITE):
            passed = scores.withColumnRenamed("host", "source").join(shares, ["kind", "source"]).select(
                "kind", F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
            scores = start.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = stored(scores, "host-scores")
        change = F.abs(F.col("score") - F.coalesce("before", F.lit(0.0)))
        if scores.join(before, ["kind", "host"], "left").where(change > SETTLED * F.col("score")).isEmpty():
            return scores


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    Where no rule fits, a page is blocked if distrust makes up more than
    ``threshold`` of its host's score. Seeds are the hosts most of whose pages a rule
    allows, or blocks. Reads ``page_id``, ``url`` and ``html``. A url that is null or
    has no ``://`` has an empty host and path; hosts that no score reaches
    are allowed, and a null ``html`` has no links. Repeated rows are judged alike.
    """
    ruled = with_rule(pages.select("page_id", "url", "html"), rules)
    hosts = ruled.where("host <> ''").groupBy("host").agg(
        *(F.avg(F.when(F.col("ruled") == v, 1.0).otherwise(0.0)).alias(v) for v in (ALLOW, BLOCK)))
    seeds = hosts.select("host", F.explode(F.create_map(F.lit(ALLOW), ALLOW, F.lit(BLOCK), BLOCK)).alias("kind", "score"))
    scores = spread(host_links(ruled), seeds.where("score > 0.5"))
    distrust = F.sum(F.when(F.col("kind") == BLOCK, F.col("score")).otherwise(0.0)) / F.sum("score")
    bad = stored(scores.groupBy("host").agg(distrust.alias("distrust")).where(F.col("distrust") > threshold)
                 .select("host", F.lit(BLOCK).alias("spread")), "blocked-hosts")
    return ruled.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "spread", F.lit(ALLOW)).alias("verdict"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which landed pages may be used."""
    return judge_pages(landed(spark, base_dir, "pages"))
