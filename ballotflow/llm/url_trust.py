"""Allow or block web pages by URL rules, and by trust that flows between hosts where no rule fits.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they block
are distrusted ones. Trust runs along links, distrust against them: a host that
links to bad hosts is suspect itself. Both are personalised PageRanks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotflow.operators.lineage import cut_lineage

# (verdict, host and path prefix); a rule covers its host, all subdomains and every path that starts like it.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
# Rounds of trust between two cuts of lineage; each cut also checks whether scores still change.
ROUNDS_PER_CUT = 4
LINK = r"""(?i)href\s*=\s*["']?[a-z]+://([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        inside = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fits.append(F.when(inside, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted edges between different hosts: (source, target, n).

    A link in a page's ``html`` is an edge. A host and the same name with ``www.`` before it are one site, so
    they are tied both ways. No other names are tied: sites below ``co.uk`` or ``github.io`` have different owners.
    """
    linked = (pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
              .select(F.col("host").alias("source"), F.lower("target").alias("target"))
              .groupBy("source", "target").agg(F.count("*").cast("double").alias("n")))
    named = linked.select(F.explode(F.array("source", "target")).alias("host")).union(pages.select("host")).distinct()
    ties = named.filter(F.col("host").startswith("www.")).select(F.col("host").alias("low"), F.substring("host", 5, 1 << 30).alias("high")).select(
        F.explode(F.array(F.struct(F.col("low").alias("source"), F.col("high").alias("target")),
                          F.struct(F.col("high").alias("source"), F.col("low").alias("target")))).alias("e")).select("e.*", F.lit(1.0).alias("n"))
    return (linked.union(ties).filter("source <> target AND source <> '' AND target <> ''")
            .groupBy("source", "target").agg(F.sum("n").alias("n")))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = 1e-4, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank of two kinds at once: (host, trust, distrust).

    ``seeds`` holds host, trust and distrust, scaled here so that all of them sum to 1.
    Trust follows links, distrust goes against them. Rounds go on until no score changes by more than
    ``tolerance`` of itself, so every host that a seed reaches has a score, however far away it is.
    """
    def shares(start: str, end: str, kind: str) -> DataFrame:
        out = links.groupBy(start).agg(F.sum("n").alias("out"))
        return links.join(out, start).select(F.lit(kind).alias("kind"), F.col(start).alias("host"),
                                             F.col(end).alias("next"), (F.col("n") / F.col("out")).alias("share"))

    # Scores are small next to pages: one partition per core spares the many rounds their tiny tasks and files.
    width = links.sparkSession.sparkContext.defaultParallelism
    edges = cut_lineage(shares("source", "target", "trust").union(shares("target", "source", "distrust")).coalesce(width))
    total = seeds.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 1.0
    begin = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust") / total, F.lit("distrust"), F.col("distrust") / total)).alias("kind", "score"))
    begin = begin.filter("score > 0")
    begin = cut_lineage(begin.coalesce(width))
    kept = begin.withColumn("score", (1 - damping) * F.col("score"))
    scores, moving = begin, True
    while moving:
        before = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        for _ in range(ROUNDS_PER_CUT):
            passed = (scores.join(edges, ["kind", "host"])
                      .select("kind", F.col("next").alias("host"), (damping * F.col("score") * F.col("share")).alias("score")))
            arrived = passed.unionByName(kept)
            scores = arrived.groupBy("kind", "host").agg(F.sum("score").alias("score")).coalesce(width)
        compared = cut_lineage(arrived.withColumn("before", F.lit(0.0)).unionByName(before).groupBy("kind", "host").agg(
            F.sum("score").alias("score"), F.sum("before").alias("before")).coalesce(width))
        moving = not compared.filter(F.abs(F.col("score") - F.col("before")) > tolerance * F.col("score")).isEmpty()
        scores = compared.filter("score > 0").select("kind", "host", "score")

    def of(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)

    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: tuple = RULES, threshold: float = 0.5) -> DataFrame:
    """Verdict of every page: that of the longest fitting rule, else of its host.

    Without a rule a page is blocked if more than ``threshold`` of what reached its host is
    distrust; a host that nothing reached is allowed, as are pages without a host. One row per
    input row, with page_id, host, path, rule, verdict, and the host's trust and distrust.
    """
    read = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = read.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("fit.verdict")
    seeds = ruled.filter("host <> ''").groupBy("host").agg(
        F.count_if(verdict == "allow").cast("double").alias("trust"),
        F.count_if(verdict == "block").cast("double").alias("distrust"))
    hosts = propagate(host_links(read), seeds)
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when(distrust > threshold * (trust + distrust), "block").otherwise("allow")
    return (ruled.drop("html").join(hosts, "host", "left")
            .select("page_id", "host", "path", "fit.rule", F.coalesce(verdict, by_host).alias("verdict"),
                    trust.alias("trust"), distrust.alias("distrust")))
