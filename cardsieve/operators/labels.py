"""Vendor labelling, sanitizing and the audit set of rejected transactions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.vendors import card_vendor
from cardsieve.operators.joins import join_unique
from cardsieve.operators.matching import broadcast_budget
from cardsieve.schemas import CARD, VENDOR


def with_vendor(
    transactions: DataFrame,
    rules: Iterable[tuple[str, str]] | None = None,
    wildcards: bool = False,
) -> DataFrame:
    """Append ``vendor``: the card's vendor under ``rules`` (default rules when None), or NULL."""
    return transactions.withColumn(VENDOR, card_vendor(CARD, rules, wildcards))


def sanitize(
    transactions: DataFrame,
    rules: Iterable[tuple[str, str]] | None = None,
    wildcards: bool = False,
) -> DataFrame:
    """Transactions whose card has a recognised vendor, with ``vendor`` appended.

    Repeated rows stay repeated; values are not changed. The filter is a plain predicate, so
    Catalyst evaluates it in the scan's code-generated stage and pushes ``IsNotNull`` on the card
    down to the file reader.
    """
    return with_vendor(transactions, rules, wildcards).where(F.col(VENDOR).isNotNull())


def rejected(
    transactions: DataFrame,
    rules: Iterable[tuple[str, str]] | None = None,
    wildcards: bool = False,
) -> DataFrame:
    """Transactions no rule recognises, columns unchanged; with :func:`sanitize` it splits the input."""
    return transactions.where(card_vendor(CARD, rules, wildcards).isNull())


def card_vendors(
    transactions: DataFrame,
    rules: Iterable[tuple[str, str]] | None = None,
    wildcards: bool = False,
) -> DataFrame:
    """One row per distinct card number with its vendor (NULL when unrecognised).

    The vendor depends only on the card, so cards are deduplicated first (a map-side partial
    aggregate collapses a hot card before the shuffle) and labelled once each.
    """
    return transactions.select(CARD).distinct().withColumn(VENDOR, card_vendor(CARD, rules, wildcards))


# Rule tables up to this size are compiled into one expression; larger ones are joined.
COMPILE_RULES_UP_TO = 256


def with_vendor_from_table(
    transactions: DataFrame,
    rules: DataFrame,
    compile_up_to: int = COMPILE_RULES_UP_TO,
    broadcast_budget_bytes: int | None = None,
) -> DataFrame:
    """Append ``vendor`` from a ``prefix, vendor`` rule table; the longest fitting prefix wins.

    Small tables are fetched (at most ``compile_up_to + 1`` rows reach the driver) and compiled
    into one expression. Larger tables, such as issuer BIN tables with hundreds of thousands of
    prefixes, are never fetched: the card's first ``L`` characters are joined with the rules of
    length ``L``, one left join per distinct prefix length, and the longest match wins. Each
    level is broadcast when its measured size fits the budget; otherwise it is a shuffle join
    that spreads hot prefixes (such as ``4`` for half of all cards), see
    :func:`~cardsieve.operators.joins.join_unique`. No cap applies to the number of rules. A
    prefix listed twice keeps its smallest vendor label; rules without a prefix or a vendor
    label nothing.
    """
    known = rules.where(F.col("prefix").isNotNull() & F.col("vendor").isNotNull())
    unique = known.groupBy("prefix").agg(F.min("vendor").alias("vendor"))
    head = unique.limit(compile_up_to + 1).collect()
    if len(head) <= compile_up_to:
        return with_vendor(transactions, [(r["prefix"], r["vendor"]) for r in head])
    lengths = sorted(
        (r[0] for r in unique.select(F.length("prefix")).distinct().collect() if r[0] is not None), reverse=True
    )
    budget = broadcast_budget(transactions.sparkSession) if broadcast_budget_bytes is None else broadcast_budget_bytes
    labelled = transactions
    vendor_cols = []
    for n in lengths:
        key, label = f"_prefix_{n}", f"_vendor_{n}"
        level = unique.where(F.length("prefix") == n).select(F.col("prefix").alias(key), F.col("vendor").alias(label))
        start = F.left(F.col(CARD), F.lit(n)).alias(key)
        with_key = labelled.select("*", start)
        labelled = join_unique(with_key, level, [key], "left", budget, transactions.select(start)).drop(key)
        vendor_cols.append(label)
    vendor = F.coalesce(*[F.col(c) for c in vendor_cols]) if vendor_cols else F.lit(None).cast("string")
    return labelled.select(*transactions.columns, vendor.alias(VENDOR))


def sanitize_with_table(transactions: DataFrame, rules: DataFrame, **options) -> DataFrame:
    """:func:`sanitize` with vendors from a rule table (see :func:`with_vendor_from_table`)."""
    return with_vendor_from_table(transactions, rules, **options).where(F.col(VENDOR).isNotNull())


def card_vendors_from_table(transactions: DataFrame, rules: DataFrame, **options) -> DataFrame:
    """One row per distinct card number with its vendor from a rule table (NULL when none fits)."""
    return with_vendor_from_table(transactions.select(CARD).distinct(), rules, **options)
