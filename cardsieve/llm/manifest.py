"""A Merkle manifest of a dataset: one digest for all of its rows, and a proof for each of them.

Rows are leaves. Each group's leaves form a binary tree, and the groups' roots form another on
top. Digests are written in hexadecimal where they are hashed, and stored as bytes.

Levels are built ``LEVELS`` at a time, in blocks of neighbouring nodes, so a group of any size takes
few steps and no task holds more than a block. Every node that is stored knows its parent,
``LEVELS`` higher, and the siblings on the way there. A recursive query climbs along these links:
it takes each leaf to the root, adds the siblings it passes to the leaf's proof and hashes them with
the digest that the leaf should have. The links that many leaves share are stored once for every
block of leaves, so no join has a key with more rows than a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.joins import join_unique
from cardsieve.operators.matching import broadcast_budget
from cardsieve.plans.runs import saved

#: Levels that one step builds or climbs; a block has two to this power nodes.
LEVELS = 10
_SIBLINGS = "array<struct<before: binary, after: binary>>"


def digest(text: Column) -> Column:
    """The SHA-256 of ``text`` as bytes."""
    return F.unhex(F.sha2(text, 256))


def written(digests: Column) -> Column:
    """One digest or several joined ones in lower-case hexadecimal."""
    return F.lower(F.hex(digests))


def leaf_digest(columns: Sequence[Column | str]) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and itself, or ``-`` if NULL."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)))


def _parent(before: Column, node: Column, after: Column) -> Column:
    return digest(written(F.concat(before, node, after)))


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``place``, each one's number in its ``tree`` from 0 by ``order``, and ``size``, the tree's nodes.

    Nodes are sorted in ranges. A node's place is its place in the range plus the nodes of its tree in earlier ranges.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = saved(ranges.withColumn("_row", F.monotonically_increasing_id()), "sorted-nodes")
    # A row's number has its range in the upper bits.
    ranges = ranges.withColumn("_range", F.shiftright("_row", 33))
    counts = ranges.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("_n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "_range", (F.col("_first") - earlier).alias("_offset"), F.sum("_n").over(tree).alias("size"))
    found = join_unique(ranges, counts, ["tree", "_range"], "inner", broadcast_budget(nodes.sparkSession))
    return found.withColumn("place", F.col("_row") - F.col("_offset")).drop("_range", "_row", "_offset")


def _levels(nodes: Column, height: Column) -> Column:
    """``nodes`` and the levels above them, lowest first: pairs become their digest, and so does a single last node."""

    def above(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        pairs = F.sequence(F.lit(0), F.floor((F.size(last) - 1) / 2).cast("int"))
        made = F.transform(pairs, lambda i: _parent(F.lit(b""), last[2 * i], F.coalesce(F.get(last, 2 * i + 1), F.lit(b""))))
        return F.concat(levels, F.array(made))

    steps = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    return F.reduce(steps, F.array(nodes), above)


def _siblings(levels: Column, place: Column, height: Column) -> Column:
    """What stands before and after the node and its ancestors in their pairs, lowest first."""

    def beside(level: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(2), level)).cast("int")
        other = lambda i: F.coalesce(F.get(levels[level], i), F.lit(b""))
        right = at % 2 == 1
        return F.struct(F.when(right, other(at - 1)).otherwise(F.lit(b"")).alias("before"), F.when(right, F.lit(b"")).otherwise(other(at + 1)).alias("after"))

    return F.when(height > 0, F.transform(F.sequence(F.lit(0), height - 1), beside)).otherwise(F.array().cast(_SIBLINGS))


def _climbed(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(links, parents) of ``nodes`` (tree, place, size, node, ...), ``LEVELS`` at a time.

    ``links`` are the nodes with their ``siblings`` up to the parent, ``parents`` the nodes one step up.
    """
    block = 1 << LEVELS
    held = F.sort_array(F.collect_list(F.struct("place", *(c for c in nodes.columns if c not in ("tree", "place", "size")))))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / block).alias("block"), "size").agg(held.alias("nodes"))
    # Pairs are formed until one node is left, which takes as many levels as the last place has bits.
    height = F.when(F.col("size") > 1, F.least(F.lit(LEVELS), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
    blocks = saved(blocks.withColumn("height", height).withColumn("levels", _levels(F.col("nodes.node"), F.col("height"))), "tree-levels")
    ways = F.transform("nodes", lambda n, i: F.struct(n.alias("n"), _siblings(F.col("levels"), i, F.col("height")).alias("siblings")))
    links = blocks.select("tree", F.explode(ways).alias("way")).select("tree", "way.n.*", "way.siblings")
    parents = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / block).alias("size"), F.element_at("levels", -1)[0].alias("node"))
    return links, parents


@dataclass(frozen=True)
class Manifest:
    """A dataset's stored tree.

    ``leaves`` have their columns in ``row``, their ``parent`` and ``siblings``; ``nodes`` are the links above them as
    (node, parent, siblings), without a parent at the root; ``subroots`` has each ``tree``'s root.
    """

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: bytes | None


def build_manifest(leaves: DataFrame, group: str, order: Sequence[str]) -> Manifest:
    """The manifest of ``leaves``: a column ``leaf`` with each row's digest, the ``group`` whose rows form a tree, and others.

    Leaves stand in ascending ``order`` in their tree, and equal ones by their digest; trees stand in
    ascending order of their group, NULL first. ``root`` is None where there are no leaves.
    """
    spark = leaves.sparkSession
    kept = [c for c in leaves.columns if c != group]
    # A NULL group sorts before the others, and no two groups get the same name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Leaves are stored first, since dealing them out by range reads them twice.
    nodes = saved(leaves.select(tree.alias("tree"), F.col("leaf").alias("node"), F.struct(*kept).alias("row")), "leaves")
    nodes = _numbered(nodes.select("*", *(F.col("row")[c].alias(f"_by_{i}") for i, c in enumerate(order))), [*(f"_by_{i}" for i in range(len(order))), "node"])
    nodes = saved(nodes.select("tree", "place", "size", "node", "row"), "leaves")
    steps, largest = [], 2
    while largest > 1:
        links, nodes = _climbed(nodes)
        steps.append(links)
        nodes = saved(nodes, "nodes")
        largest = nodes.agg(F.max("size")).first()[0] or 0
        # Finished trees wait at the top: a single node has no siblings.
    subroots = nodes.select("tree", "node")
    tops, top = [], _numbered(subroots.select(F.lit("").alias("tree"), "node", F.col("tree").alias("name")), ["name"])
    top = saved(top.select("tree", "place", "size", "node", "name"), "subroots")
    names, largest = top.select(F.col("name").alias("tree"), "place"), 2
    while largest > 1:
        links, top = _climbed(top.select("tree", "place", "size", "node"))
        tops.append(saved(links.select("place", "siblings"), "nodes"))
        top = saved(top, "nodes")
        largest = top.agg(F.max("size")).first()[0] or 0
    root = top.select("node").first()

    # One link for every step and block of leaves, however high it stands.
    budget = broadcast_budget(spark)
    blocks = saved(steps[0].select("tree", F.floor(F.col("place") / (1 << LEVELS)).alias("block")).distinct(), "blocks")
    above = []
    for step, links in enumerate(steps[1:], 1):
        up = blocks.withColumn("place", F.floor(F.col("block") / (1 << LEVELS * (step - 1))))
        ways = join_unique(up, links.select("tree", "place", "siblings"), ["tree", "place"], "inner", budget)
        above.append(ways.select("tree", "block", F.lit(step).alias("step"), "siblings"))
    for step, links in enumerate(tops):
        up = names.withColumn("place", F.floor(F.col("place") / (1 << LEVELS * step)))
        ways = join_unique(up, links, ["place"], "inner", budget).select("tree", "siblings")
        ways = join_unique(blocks, ways, ["tree"], "inner", budget)
        above.append(ways.select("tree", "block", F.lit(len(steps) + step).alias("step"), "siblings"))
    last = len(steps) + len(tops) - 1
    parent = F.when(F.col("step") < last, F.struct("tree", "block", (F.col("step") + 1).alias("step")))
    nodes = reduce(DataFrame.union, above).select(F.struct("tree", "block", "step").alias("node"), parent.alias("parent"), "siblings")
    block = F.floor(F.col("place") / (1 << LEVELS)).alias("block")
    found = steps[0].select("row", "tree", F.struct("tree", block, F.lit(1).alias("step")).alias("parent"), "siblings")
    return Manifest(found, saved(nodes, "nodes"), subroots, bytes(root[0]) if root else None)


#: Hashes the digest d with the siblings on its way up.
_FOLDED = "reduce({siblings}, {digest}, (d, s) -> unhex(sha2(lower(hex(concat(s.before, d, s.after))), 256)))"
_PASSED = "reduce({siblings}, {proof}, (p, s) -> concat(p, s.before, s.after))"
_CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT row, tree, parent,
           {_FOLDED.format(siblings="siblings", digest="row.{claimed}")} AS digest,
           {_PASSED.format(siblings="siblings", proof="X''")} AS proof
    FROM {{leaves}}
    UNION ALL
    SELECT row, climb.tree, node.parent,
           {_FOLDED.format(siblings="node.siblings", digest="climb.digest")},
           {_PASSED.format(siblings="node.siblings", proof="climb.proof")}
    FROM climb JOIN {{nodes}} AS node ON climb.parent = node.node
)
SELECT row, tree, digest, proof FROM climb WHERE parent IS NULL
"""
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def checked_leaves(manifest: Manifest, claimed: str) -> DataFrame:
    """Every leaf's columns with ``subroot``, ``proof``, ``folded_root`` and ``verified``.

    ``claimed`` names the column with the digest that the row has now. ``folded_root`` is the root
    that follows from it and the stored siblings; the row is ``verified`` if that is the manifest's
    own. ``proof`` has the siblings' digests from the leaf up, one after the other.
    """
    spark = manifest.leaves.sparkSession
    limit = spark.conf.get(_ROW_LIMIT)
    # Spark stops recursive queries at a million rows unless told otherwise.
    spark.conf.set(_ROW_LIMIT, -1)
    try:
        climbed = saved(spark.sql(_CLIMB.replace("{claimed}", claimed), leaves=manifest.leaves, nodes=manifest.nodes), "proofs")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    subroots = manifest.subroots.select("tree", F.col("node").alias("subroot"))
    found = join_unique(climbed, subroots, ["tree"], "inner", broadcast_budget(spark))
    return found.select("row.*", "subroot", "proof", F.col("digest").alias("folded_root"), (F.col("digest") == F.lit(manifest.root)).alias("verified"))
