"""Matching transactions against the watchlist of compromised (card, IP) pairs.

A match pairs a transaction with a watchlist row of equal card number **and** equal IP, compared
as exact strings; NULL equals nothing and the state is never a key. Repeats on either side
multiply, exactly as an inner join does; ``dedupe=True`` counts each transaction once instead.

Join strategy. The watchlist is usually far smaller than the transactions, but it grows with
them, so it is broadcast only after its size has been measured against the session's broadcast
budget (``spark.sql.autoBroadcastJoinThreshold``). A broadcast join never shuffles the
transactions, so a hot card cannot pile up in one task.

Beyond the budget the join is a sort-merge join against the watchlist pairs aggregated to one
row each, with hot keys spread over several tasks (see
:func:`~cardsieve.operators.joins.join_unique`). The counting reports pre-aggregate the
transactions per key and group before any shuffle, so a key holding a third of all rows becomes a
handful of rows.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import join_unique
from cardsieve.schemas import CARD, IP, WATCHLIST_KEYS

log = logging.getLogger(__name__)

KEYS = list(WATCHLIST_KEYS)

# Per-row overhead assumed for a broadcast hash relation on top of the key bytes.
_ROW_OVERHEAD_BYTES = 48


def watchlist_keys(watchlist: DataFrame) -> DataFrame:
    """The watchlist's (card, IP) key columns, rows with a NULL key removed (they match nothing)."""
    return watchlist.select(*KEYS).where(F.col(CARD).isNotNull() & F.col(IP).isNotNull())


def watchlist_pairs(watchlist: DataFrame) -> DataFrame:
    """Distinct watchlist pairs with ``n_listed``, the number of rows listing each."""
    return watchlist_keys(watchlist).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_listed"))


def _parse_bytes(text: str | None) -> int:
    if text is None:
        return 0
    m = re.fullmatch(r"\s*(-?\d+)\s*([kmgt]?)(i?b)?\s*", text.strip().lower())
    if not m:
        return 0
    value = int(m.group(1))
    scale = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}[m.group(2)]
    return value * scale


def broadcast_budget(spark) -> int:
    """Bytes a broadcast side may take, from ``spark.sql.autoBroadcastJoinThreshold`` (<=0: never)."""
    return max(_parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")), 0)


@dataclass(frozen=True)
class WatchlistJoin:
    """How the watchlist side of the match is joined, decided once per job."""

    broadcast: bool
    rows: int | None = None
    estimated_bytes: int | None = None

    @classmethod
    def measure(cls, watchlist: DataFrame, budget_bytes: int | None = None) -> WatchlistJoin:
        """Measure the watchlist keys (one scan, map-side aggregated) and pick the strategy."""
        budget = broadcast_budget(watchlist.sparkSession) if budget_bytes is None else budget_bytes
        if budget <= 0:
            return cls(broadcast=False)
        row = (
            watchlist_keys(watchlist)
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.coalesce(F.sum(F.octet_length(CARD) + F.octet_length(IP)), F.lit(0)).alias("b"),
            )
            .first()
        )
        rows, key_bytes = int(row["n"]), int(row["b"])
        estimate = key_bytes + _ROW_OVERHEAD_BYTES * rows
        choice = cls(broadcast=estimate <= budget, rows=rows, estimated_bytes=estimate)
        log.info("watchlist join: %s (%d keys, ~%d bytes, budget %d)",
                 "broadcast" if choice.broadcast else "shuffle", rows, estimate, budget)
        return choice

    def right_side(self, df: DataFrame) -> DataFrame:
        """``df`` marked for a broadcast join, or for a sort-merge join when it was found too big.

        The merge hint keeps the optimizer from broadcasting a side whose measured size exceeds
        the budget on the strength of a smaller file-size estimate.
        """
        return F.broadcast(df) if self.broadcast else df.hint("merge")


def resolve_join(watchlist: DataFrame, join: WatchlistJoin | bool | None) -> WatchlistJoin:
    """``None`` measures the watchlist; a bool forces broadcast (True) or shuffle (False)."""
    if join is None:
        return WatchlistJoin.measure(watchlist)
    if isinstance(join, bool):
        return WatchlistJoin(broadcast=join)
    return join


def match_watchlist(
    transactions: DataFrame,
    watchlist: DataFrame,
    dedupe: bool = False,
    join: WatchlistJoin | bool | None = None,
) -> DataFrame:
    """Transactions whose (card, IP) is on the watchlist, with all transaction columns.

    One row per (transaction, watchlist row) pair, so repeats on either side multiply; with
    ``dedupe=True`` a semi-join keeps each transaction row once however often its pair is listed.
    No watchlist column is carried over: the transaction's own state is kept.
    """
    plan = resolve_join(watchlist, join)
    how = "left_semi" if dedupe else "inner"
    if plan.broadcast:
        joined = transactions.join(plan.right_side(watchlist_keys(watchlist)), KEYS, how)
        return joined.select(*transactions.columns)
    if transactions.isStreaming:
        # Hot keys cannot be fetched from a stream up front; each micro-batch is a plain
        # shuffle join, whose skewed partitions adaptive execution splits.
        return transactions.join(plan.right_side(watchlist_keys(watchlist)), KEYS, how).select(*transactions.columns)
    return _shuffle_join(transactions, watchlist, dedupe)


def _repeat_by_listing(joined: DataFrame, columns: list[str], dedupe: bool) -> DataFrame:
    """One row per listing of the pair (``n_listed`` copies), or one row when deduplicating."""
    if dedupe:
        return joined.select(*columns)
    return joined.select(*columns, F.explode(F.sequence(F.lit(1), F.col("n_listed"))).alias("_copy")).select(
        *columns
    )


def _shuffle_join(transactions: DataFrame, watchlist: DataFrame, dedupe: bool) -> DataFrame:
    """Shuffle-path match; ``n_listed`` restores the multiplicity of repeated listings."""
    joined = join_unique(transactions, watchlist_pairs(watchlist), KEYS, "inner")
    return _repeat_by_listing(joined, list(transactions.columns), dedupe)


def _unique(names: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for name in names:
        if name not in seen:
            seen.append(name)
    return seen


def count_matches(
    transactions: DataFrame,
    watchlist: DataFrame,
    by: Sequence[str] = (),
    join: WatchlistJoin | bool | None = None,
) -> DataFrame:
    """Number of matches (repeats multiply) per ``by`` group, as ``*by, count``.

    With a broadcast watchlist the transactions are matched in place and only partial counts
    are shuffled. Otherwise the transactions are first counted per (card, IP, *by) with a
    map-side partial aggregate, joined to the per-pair listing counts, and the products summed,
    so neither side ships more than one row per distinct key and group.
    """
    plan = resolve_join(watchlist, join)
    by = list(by)
    if plan.broadcast:
        matched = match_watchlist(transactions.select(*_unique(KEYS + by)), watchlist, join=plan)
        counted = matched.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))
        return counted
    per_key = (
        transactions.select(*_unique(KEYS + by))
        .where(F.col(CARD).isNotNull() & F.col(IP).isNotNull())
        .groupBy(*_unique(KEYS + by))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = per_key.join(plan.right_side(watchlist_pairs(watchlist)), KEYS)
    return joined.groupBy(*by).agg(
        F.coalesce(F.sum(F.col("_n") * F.col("n_listed")), F.lit(0)).cast("long").alias("count")
    )


def hits_by_pair(
    transactions: DataFrame,
    watchlist: DataFrame,
    join: WatchlistJoin | bool | None = None,
) -> DataFrame:
    """Per watchlisted pair that was used: ``n_txns`` transaction rows and ``n_listed`` list rows.

    Both sides are aggregated to one row per pair before they meet, and both aggregates are
    hash-partitioned on the pair, so the join adds no shuffle of its own.
    """
    plan = resolve_join(watchlist, join)
    pairs = watchlist_pairs(watchlist)
    txns = transactions.select(*KEYS)
    if plan.broadcast:
        txns = txns.join(F.broadcast(watchlist_keys(watchlist)), KEYS, "left_semi")
    per_pair = txns.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_txns"))
    return per_pair.join(plan.right_side(pairs), KEYS).select(*KEYS, "n_txns", "n_listed")


def matched_distinct(
    transactions: DataFrame,
    watchlist: DataFrame,
    columns: Sequence[str],
    join: WatchlistJoin | bool | None = None,
) -> DataFrame:
    """Distinct values of ``columns`` among the matching transactions (multiplicity dropped).

    Used by distinct-count reports: the transactions are reduced to distinct (card, IP, *columns)
    with a map-side aggregate before the semi-join, so hot keys shrink to one row each.
    """
    plan = resolve_join(watchlist, join)
    cols = _unique(KEYS + list(columns))
    slim = transactions.select(*cols)
    if not plan.broadcast:
        slim = slim.where(F.col(CARD).isNotNull() & F.col(IP).isNotNull()).distinct()
    listed = watchlist_keys(watchlist) if plan.broadcast else watchlist_pairs(watchlist)
    return slim.join(plan.right_side(listed), KEYS, "left_semi").select(*columns)


def flag_listed(
    transactions: DataFrame,
    watchlist: DataFrame,
    join: WatchlistJoin | bool | None = None,
) -> DataFrame:
    """Every transaction row once, with ``on_watchlist``: whether its (card, IP) pair is listed."""
    plan = resolve_join(watchlist, join)
    pairs = watchlist_pairs(watchlist)
    if plan.broadcast:
        marked = transactions.join(F.broadcast(pairs), KEYS, "left")
    else:
        marked = join_unique(transactions, pairs, KEYS, "left")
    return marked.select(*transactions.columns, F.col("n_listed").isNotNull().alias("on_watchlist"))


def changed_listings(transactions: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Transactions that exactly one of two watchlists holds, with ``change``: ``added`` or ``removed``.

    The lists are compared first, so the transactions are joined once, with only the pairs that
    changed.
    """
    lists = watchlist_keys(old).withColumn("listed", F.lit(-1)).union(watchlist_keys(new).withColumn("listed", F.lit(1)))
    sides = lists.groupBy(*KEYS).agg(F.min("listed").alias("low"), F.max("listed").alias("high")).where("low = high")
    changed = sides.select(*KEYS, F.when(F.col("high") > 0, "added").otherwise("removed").alias("change"))
    return join_unique(transactions, changed, KEYS, "inner", broadcast_budget(transactions.sparkSession))


def flagged_share(
    transactions: DataFrame,
    watchlist: DataFrame,
    by: Sequence[str],
    join: WatchlistJoin | bool | None = None,
) -> DataFrame:
    """Per ``by`` group: ``n_txns`` transactions, ``n_flagged`` of them listed, and their share.

    A transaction is flagged when its (card, IP) pair is listed at least once, so the share
    lies between 0 and 1 however often a pair is listed. Groups without any flagged
    transaction are kept with 0. Broadcast watchlists are left-joined in place; otherwise the
    transactions are pre-aggregated per key and group before they meet the distinct pairs.
    """
    plan = resolve_join(watchlist, join)
    by = list(by)
    pairs = watchlist_pairs(watchlist).select(*KEYS, F.lit(1).alias("_listed"))
    if plan.broadcast:
        marked = transactions.select(*_unique(KEYS + by)).join(F.broadcast(pairs), KEYS, "left")
        counted = marked.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n_txns"), F.count("_listed").alias("n_flagged")
        )
    else:
        per_key = transactions.groupBy(*_unique(KEYS + by)).agg(F.count(F.lit(1)).alias("_n"))
        marked = per_key.join(pairs.hint("merge"), KEYS, "left")
        counted = marked.groupBy(*by).agg(
            F.sum("_n").alias("n_txns"),
            F.coalesce(F.sum(F.when(F.col("_listed").isNotNull(), F.col("_n"))), F.lit(0)).alias("n_flagged"),
        )
    return counted.select(
        *by,
        F.col("n_txns").cast("long"),
        F.col("n_flagged").cast("long"),
        (F.col("n_flagged") / F.col("n_txns")).cast("double").alias("flagged_share"),
    )
