"""Judging URLs by rules, and by the links of their hosts where no rule fits.

Hosts whose pages the rules allow are trusted, those whose pages they block are
distrusted. Trust follows links forward, since good hosts link to good ones;
distrust follows them backward, since hosts that link to bad ones are suspect.
Both are personalised PageRanks over the graph of hosts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.store import stored

#: (verdict, host and path that a rule covers)
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
DAMPING = 0.85
#: Propagation ends when no new host is reached and all ranks together move by less than this.
TOLERANCE = 1e-3
#: Passes between two stored tables.
STORE_EVERY = 6
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _host(url: F.Column) -> F.Column:
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    return F.coalesce(_host(url), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: F.Column, path: F.Column, rules: tuple[tuple[str, str], ...]) -> F.Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``, or null.

    A rule fits its host and all subdomains, for paths that start with its own.
    """
    def fits(rule: str) -> F.Column:
        name, _, start = rule.partition("/")
        return ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))

    # Of rules that fit one URL, the longer host is the more specific; then the longer path.
    ordered = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    choices = [F.when(fits(r), F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule"))) for v, r in ordered]
    return F.coalesce(*choices, F.lit(None))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and ``links``, counted over all pages.

    A subdomain and its parent domain count as linked when both have pages: one
    owner runs both.
    """
    linked = pages.select(
        _host("url").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("_to")
    ).select("source", _host(F.regexp_replace("_to", "^//", "http://")).alias("target"))
    links = linked.filter("source <> '' AND target <> '' AND source <> target").groupBy("source", "target").agg(
        F.count("*").alias("links")
    )
    hosts = pages.select(_host("url").alias("source")).filter("source <> ''").distinct()
    parents = hosts.withColumn("target", F.regexp_extract("source", r"^[^.]*\.(.+)$", 1))
    owned = parents.join(hosts.select(F.col("source").alias("target")), "target", "left_semi").select("source", "target")
    both = owned.union(owned.select("target", "source")).withColumn("links", F.lit(1).cast("long"))
    return links.union(both).groupBy("source", "target").agg(F.sum("links").alias("links"))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust per host.

    ``links`` has ``source``, ``target`` and ``links``; ``seeds`` has ``host``, ``trust`` and
    ``distrust``, the shares that restart there (each adding up to 1, or 0 where
    there are no such seeds). Returns ``host``, ``trust`` and ``distrust`` of all
    hosts that either reaches, over any number of links. Every few passes are
    written to shared storage, and compared with the ones before.
    """
    directed = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links")
    directed = directed.union(links.select(F.lit("distrust"), "target", "source", "links"))
    out = directed.groupBy("kind", "host").agg(F.sum("links").alias("_all"))
    edges = stored(
        directed.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("_all")).alias("part")),
        "host-links",
    )
    start = seeds.selectExpr("host", "stack(2, 'trust', trust, 'distrust', distrust) AS (kind, rank)").filter("rank > 0")
    start = stored(start.select("kind", "host", "rank"), "host-links")
    ranks, settled = start, False
    while not settled:
        before = ranks.withColumnRenamed("rank", "_before")
        for _ in range(STORE_EVERY):
            moved = ranks.join(edges, ["kind", "host"]).select(
                "kind", F.col("to").alias("host"), (F.lit(DAMPING) * F.col("rank") * F.col("part")).alias("rank")
            )
            restarted = start.select("kind", "host", (F.lit(1 - DAMPING) * F.col("rank")).alias("rank"))
            ranks = moved.union(restarted).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = stored(ranks, "host-links")
        change = F.abs(F.col("rank") - F.coalesce("_before", F.lit(0.0)))
        new, moved_by = (
            ranks.join(before, ["kind", "host"], "left")
            .agg(F.count_if(F.col("_before").isNull()), F.coalesce(F.sum(change), F.lit(0.0)))
            .first()
        )
        settled = new == 0 and moved_by < tolerance
    kinds = {k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")}
    return ranks.groupBy("host").agg(*kinds.values())


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Verdict on the URL of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Returns ``page_id``, ``host``, ``path``,
    ``rule`` (the longest that fits, else null), ``verdict`` and the host's ``trust`` and
    ``distrust``. Without a rule, a URL is blocked when distrust makes up more
    than ``threshold`` of both on its host; hosts that neither reaches, and URLs
    without a host, are allowed.
    """
    host, path = split_url(F.col("url"))
    ruled = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "_rule", longest_rule(F.col("host"), F.col("path"), rules)
    )
    per_host = stored(
        ruled.filter("host <> '' AND _rule IS NOT NULL")
        .groupBy("host")
        .agg(F.count_if(F.col("_rule.verdict") == "allow").alias("good"), F.count_if(F.col("_rule.verdict") == "block").alias("bad")),
        "host-links",
    )
    sums = per_host.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).head()
    seeds = per_host.select(
        "host", (F.col("good") / (sums.good or 1)).alias("trust"), (F.col("bad") / (sums.bad or 1)).alias("distrust")
    )
    known = propagate(host_links(pages), seeds)
    judged = ruled.join(known, "host", "left").fillna(0.0, ["trust", "distrust"])
    suspect = F.col("distrust") > F.lit(threshold) * (F.col("trust") + F.col("distrust"))
    verdict = F.coalesce("_rule.verdict", F.when(suspect, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "trust", "distrust")
