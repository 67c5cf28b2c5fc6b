"""URL filtering by written rules and, where none applies, by trust along links.

Hosts are seeds by the share of their pages that the rules allow or block.
Trust flows from allowed hosts along their links; distrust flows from blocked
hosts against the links, to those that point at them.  Both are personalised
PageRanks over host edges.  A host is judged by what reaches it over links, and
blocked where distrust outweighs trust.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s(?:[^>]*?\s)?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#"'\s>@]*@)?([^/?#"'\s>:]+)"""
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Allows or blocks a host with its subdomains, below a path that starts with ``/``."""

    verdict: str
    host: str
    path: str = "/"


def _lowered(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    part = lambda group: F.coalesce(F.regexp_extract(url, _URL, group), F.lit(""))
    return _lowered(part(1)), part(2)


def ruling(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does.

    Of rules with equal length and fit, a blocking one wins.  Rules become one
    expression, so a list may have some thousand of them.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r.host, r.path))
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in reversed(ordered):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """``src, dst, n``: pages of host ``src`` that link to another host ``dst``; needs ``host, html``."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1)), _lowered))
    return pages.select(F.col("host").alias("src"), F.explode(targets).alias("dst")).where("src != dst AND src != ''").groupBy("src", "dst").agg(F.count("*").alias("n"))


def _flow(edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """``host, score``: what reaches hosts over weighted edges ``src, dst, n`` in the personalised PageRank from ``seeds`` (``host, weight``).

    Ends when a round reaches no new host and adds at most ``tolerance`` of its score to any.
    """
    total = seeds.agg(F.sum("weight")).first()[0]
    if not total:
        return seeds.select("host", F.lit(0.0).alias("score")).limit(0)
    out = edges.groupBy("src").agg(F.sum("n").alias("out"))
    shares = cut_lineage(edges.join(out, "src").select(F.col("src").alias("host"), "dst", (F.col("n") / F.col("out")).alias("share")))
    # "last" is what the newest round brought, and all that the next one passes on.
    scores = seeds.select("host", F.lit(0.0).alias("score"), ((1 - damping) * F.col("weight") / total).alias("last"))
    for i in count():
        passed = scores.where("last > 0").join(shares, "host").select(F.col("dst").alias("host"), (damping * F.col("last") * F.col("share")).alias("last"))
        both = scores.select("host", "score", F.lit(0.0).alias("last")).unionAll(passed.select("host", F.col("last").alias("score"), "last"))
        scores = both.groupBy("host").agg(F.sum("score").alias("score"), F.sum("last").alias("last"))
        if i % 4 == 3:
            scores = cut_lineage(scores)
            # A host reached for the first time has all of its score from the newest round.
            if scores.where(F.col("last") > tolerance * F.col("score")).isEmpty():
                break
    return scores.where("score > 0").select("host", "score")


def distrusted_hosts(edges: DataFrame, trusted: DataFrame, blocked: DataFrame, *, damping: float = 0.85, tolerance: float = 1e-3, most_distrust: float = 0.5) -> DataFrame:
    """Hosts (``host``) that links bring more distrust than ``most_distrust`` of their trust and distrust together.

    ``trusted`` and ``blocked`` are seeds (``host, weight``).  Hosts that no
    seed reaches are not among them.
    """
    edges = cut_lineage(edges)
    if edges.isEmpty():
        return blocked.select("host").limit(0)
    trust = _flow(edges, trusted, damping, tolerance).withColumnRenamed("score", "trust")
    against = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    distrust = _flow(against, blocked, damping, tolerance).withColumnRenamed("score", "distrust")
    both = distrust.join(trust, "host", "left").withColumn("trust", F.coalesce("trust", F.lit(0.0)))
    return both.where(F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust"))).select("host")


def judge_urls(pages: DataFrame, rules: list[Rule], *, damping: float = 0.85, tolerance: float = 1e-3, most_distrust: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page (``page_id, url, html``).

    The longest fitting rule decides; a page without one is blocked if its host
    is distrusted, else allowed.  A host is a seed of trust and of distrust by the
    shares of its pages that rules allow and block.  Null urls and urls without ``://`` have empty host
    and path, no rule, and are allowed.
    """
    host, path = url_parts("url")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), "html").withColumn("r", ruling(F.col("host"), F.col("path"), rules))
    edges = host_edges(judged)
    judged = judged.drop("html")
    share = lambda verdict: F.avg(F.when(F.col("r.verdict") == verdict, 1.0).otherwise(0.0)).alias(verdict)
    hosts = cut_lineage(judged.where("host != ''").groupBy("host").agg(share("allow"), share("block")))
    seeds = lambda verdict: hosts.where(F.col(verdict) > 0).select("host", F.col(verdict).alias("weight"))
    distrusted = distrusted_hosts(edges, seeds("allow"), seeds("block"), damping=damping, tolerance=tolerance, most_distrust=most_distrust)
    marked = judged.join(distrusted.select("host", F.lit("block").alias("_flow")), "host", "left")
    return marked.select("page_id", "host", "path", "r.rule", F.coalesce("r.verdict", "_flow", F.lit("allow")).alias("verdict"))
