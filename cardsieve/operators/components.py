"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import join_unique
from cardsieve.operators.matching import broadcast_budget
from cardsieve.plans.runs import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the smallest node reachable.

    ``links`` has two columns of one orderable type, the ends of each link. Alternating star
    steps hang every node's neighbours on the smallest of them until nothing changes, which takes
    few rounds even for long chains. Each step is a join by node that spreads nodes with very
    many neighbours over several tasks, so no component is gathered in one place.
    """
    a, b = links.columns
    stars = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars = saved(stars.distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = saved(_small_star(saved(_large_star(stars), "links")), "links")
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.union(roots)


def _with_lowest(links: DataFrame, other: str) -> DataFrame:
    """``links`` with ``low``, the smallest ``other`` of each node."""
    low = links.groupBy("node").agg(F.min(other).alias("low"))
    return join_unique(links, low, ["node"], "inner", broadcast_budget(links.sparkSession))


def _large_star(stars: DataFrame) -> DataFrame:
    """Every node's larger neighbours hang on the smallest node it knows."""
    both = stars.union(stars.select("root", "node")).toDF("node", "other")
    larger = _with_lowest(both, "other").where("other > node")
    return larger.select(F.col("other").alias("node"), F.least("low", "node").alias("root")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours hang on the smallest of them."""
    known = _with_lowest(stars, "root")
    moved = known.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return known.select("node", F.col("low").alias("root")).union(moved).distinct()
