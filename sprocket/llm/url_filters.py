"""Allow or block web pages by host: rules first, then trust spread over the link graph.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they block are
distrusted seeds. Personalised PageRank carries trust along host edges and distrust
against them: a host that trusted hosts link to gains trust, a host that links to
distrusted hosts gains distrust. Each host that no rule covers is judged by the share
of trust in what it has received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path)
RULES = (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
)
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


def _ascii_lower(value: Column) -> Column:
    return F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of an address with ``://``; both empty for any other value."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _ADDRESS, i), F.lit(""))
    return _ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Verdict and text of the longest rule that fits: its host or a subdomain, and the start of the path; else null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight`` of edges between hosts.

    A page's links to other hosts give an edge each, weighted by the number of pages
    with such a link. A host and its parent domain, of two labels or more, are linked
    both ways with weight 1, as one owner runs them.
    """
    host, _ = host_and_path(F.col("url"))
    linked = pages.select(host.alias("source"), F.explode(F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), _ascii_lower))).alias("target"))
    linked = linked.where("source != '' AND target != source").groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))
    hosts = pages.select(host.alias("source")).where(F.col("source").contains(".")).distinct()
    parents = hosts.select("source", F.regexp_replace("source", r"^[^.]*\.", "").alias("target")).where(F.col("target").contains("."))
    family = parents.unionByName(parents.select(F.col("target").alias("source"), F.col("source").alias("target"))).withColumn("weight", F.lit(1))
    return linked.unionByName(family).groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """Personalised PageRank of trust along the edges and of distrust against them.

    ``seeds`` has ``kind`` (trust or distrust), ``host`` and ``mass``. Returns the same
    columns with the mass received. Every round adds what moves one edge further, so hosts
    only gain. It ends when four rounds have reached no new host and have added less than
    ``tolerance`` of all mass; the lineage is cut as often.
    """
    ways = edges.select(F.lit("trust").alias("kind"), "source", "target", "weight").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight"))
    totals = ways.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    ways = ways.join(totals, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (damping * F.col("weight") / F.col("total")).alias("share")).checkpoint()
    start = seeds.select("kind", "host", ((1 - damping) * F.col("mass")).alias("mass")).checkpoint()
    ranks, reached, held = start, -1, 0.0
    while True:
        for _ in range(4):
            moved = ranks.join(ways, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("mass") * F.col("share")).alias("mass"))
            ranks = start.unionByName(moved).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        ranks = ranks.checkpoint()
        hosts, mass = ranks.agg(F.count(F.lit(1)), F.coalesce(F.sum("mass"), F.lit(0.0))).first()
        if hosts == reached and mass - held < tolerance:
            return ranks
        reached, held = hosts, mass


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, threshold: float = 0.5, unknown: str = "allow") -> DataFrame:
    """A verdict for every page.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null without one), ``verdict`` (the
    rule's, else ``allow`` if trust makes up at least ``threshold`` of what the host has
    received, else ``block``), ``trust`` and ``distrust``. Pages of hosts that received
    neither, and addresses without a host, get ``unknown`` unless a rule fits.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    kind = F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust")
    seeds = judged.where("found IS NOT NULL").groupBy(kind.alias("kind"), "host").agg(F.count(F.lit(1)).alias("pages"))
    totals = seeds.groupBy("kind").agg(F.sum("pages").alias("total"))
    seeds = seeds.join(totals, "kind").select("kind", "host", (F.col("pages") / F.col("total")).alias("mass"))
    mass = lambda k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("mass"))), F.lit(0.0)).alias(k)
    # grouped by a struct, the masses are not yet dealt out as the join needs them, so it can be split where a host has very many pages
    ranks = spread(seeds, host_edges(pages)).groupBy(F.struct("host").alias("k")).agg(mass("trust"), mass("distrust")).select("k.host", "trust", "distrust")
    trusted = F.when(F.col("trust") >= threshold * (F.col("trust") + F.col("distrust")), "allow").otherwise("block")
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.when(F.col("trust") + F.col("distrust") > 0, trusted), F.lit(unknown)).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
