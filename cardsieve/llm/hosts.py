"""URL filtering by rules, and by trust and distrust that spread over links between hosts.

Rules decide the pages they fit. For other pages the link graph decides: trust starts at the
hosts of allowed pages and follows their links (personalised PageRank), and distrust starts at
the hosts of blocked pages and follows links backwards, to those who link to them. Both start with
one unit for each page, and a host with far more distrust than trust is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.plans.runs import saved
from cardsieve.sources.tables import read_table

#: The share of a host's trust that it passes on in each step.
DAMPING = 0.85
#: Propagation ends when a step moves less than this share of all weight and reaches no new host.
TOLERANCE = 1e-3
#: Steps between two looks at what is still moving; each look saves the weights.
_STEPS_AT_ONCE = 4
#: A host is blocked when its distrust is over this many times its trust.
BLOCK_RATIO = 2.0


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """The host of a URL, A-Z in lower case; empty for NULL or where there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of a URL, with its first slash and without query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits; NULL where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): how often pages of one host link to another host.

    A host and its parent domain, where both have pages, count as linking to each other once.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1)))
    links = pages.select(url_host(F.col("url")).alias("source"), target.alias("link"))
    full = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    links = links.select("source", url_host(full).alias("target"))
    hosts = pages.select(url_host(F.col("url")).alias("host")).distinct()
    parents = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]*\.(.+)$", 1).alias("target"))
    parents = parents.join(hosts, parents["target"] == hosts["host"], "left_semi")
    links = links.union(parents).union(parents.select("target", "source")).where("source != '' AND target != '' AND source != target")
    return links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(kind, host, weight): what personalised PageRank makes of ``seeds`` (kind, host, weight).

    ``links`` are (kind, source, target, n); each kind of weight follows its own links, and all kinds
    are spread together. A host is reached however many links lie between it and the seeds.
    """
    out = links.groupBy("kind", "source").agg(F.sum("n").alias("all"))
    shares = links.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("n") / F.col("all")).alias("share"))
    shares = saved(shares, "host-links")
    weights = seeds.select("kind", "host", ((1 - DAMPING) * F.col("weight")).alias("weight")).withColumn("moving", F.col("weight"))
    weights = saved(weights, "host-weights")
    hosts, start = weights.agg(F.count(F.lit(1)), F.sum("moving")).first()
    while hosts:
        for _ in range(_STEPS_AT_ONCE):
            moved = DAMPING * F.col("moving") * F.col("share")
            arrived = weights.join(shares, ["kind", "host"]).select("kind", F.col("target").alias("host"), moved.alias("weight"), moved.alias("moving"))
            stayed = weights.select("kind", "host", "weight", F.lit(0.0).alias("moving"))
            weights = arrived.union(stayed).groupBy("kind", "host").agg(F.sum("weight").alias("weight"), F.sum("moving").alias("moving"))
        weights = saved(weights, "host-weights")
        before = hosts
        hosts, moving = weights.agg(F.count(F.lit(1)), F.sum("moving")).first()
        if hosts == before and moving <= tolerance * start:
            break
    return weights.drop("moving")


def judged_pages(pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, ratio: float = BLOCK_RATIO) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    ``rule`` is NULL where the link graph decided. Hosts that neither trust nor distrust reaches
    are allowed, as are pages without a host.
    """
    url = F.col("url")
    placed = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    placed = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    links = saved(host_links(pages), "host-links")
    by_host = placed.where("host != ''").groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == "allow").alias("allowed"), F.count_if(F.col("fit.verdict") == "block").alias("blocked")
    )
    by_host = saved(by_host, "host-verdicts")
    back = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "n")
    seeds = by_host.select(F.explode(F.create_map(F.lit("trust"), "allowed", F.lit("distrust"), "blocked")).alias("kind", "weight"), "host")
    reached = spread(links.select(F.lit("trust").alias("kind"), "source", "target", "n").union(back), seeds.where("weight > 0"))
    of = {kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("weight"))), F.lit(0.0)) for kind in ("trust", "distrust")}
    bad = reached.groupBy("host").agg((of["distrust"] > ratio * of["trust"]).alias("bad")).where("bad")
    return placed.join(bad, "host", "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict")
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every stored page's URL under the default rules."""
    return judged_pages(read_table(spark, tables_dir, "pages"))
