"""Queries that label, split and mask the stored card transactions.

Each query takes ``(spark, tables_dir)`` and returns a lazy DataFrame over the tables stored
in ``tables_dir``. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.masking import mask_card
from cardsieve.operators.labels import card_vendors, card_vendors_from_table, rejected, sanitize
from cardsieve.plans.sql import DEFAULT_VENDOR_CASE, MASK_EXPR, WILDCARD_VENDOR_CASE
from cardsieve.schemas import CARD, MASKED
from cardsieve.sources.tables import read_table


def classify_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct card number with its vendor under the default rules (literal prefixes)."""
    return card_vendors(read_table(spark, tables_dir, "card_txns"))


CARD_VENDORS_SQL = f"SELECT credit_card_number, {DEFAULT_VENDOR_CASE} AS vendor FROM (SELECT DISTINCT credit_card_number FROM card_txns)"


def classify_vendor_wildcards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct card number with its vendor, honouring the rules' '#' and '%' wildcards."""
    return card_vendors(read_table(spark, tables_dir, "card_txns"), wildcards=True)


CARD_VENDORS_WILDCARD_SQL = (
    f"SELECT credit_card_number, {WILDCARD_VENDOR_CASE} AS vendor FROM (SELECT DISTINCT credit_card_number FROM card_txns)"
)


def classify_vendor_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct card number with its vendor under the stored rule table (longest prefix wins)."""
    rules = read_table(spark, tables_dir, "prefix_rules")
    return card_vendors_from_table(read_table(spark, tables_dir, "card_txns"), rules)


CARD_VENDORS_CUSTOM_SQL = """
SELECT c.credit_card_number, arg_max(r.vendor, length(r.prefix)) AS vendor
FROM (SELECT DISTINCT credit_card_number FROM card_txns) c
LEFT JOIN prefix_rules r ON starts_with(c.credit_card_number, r.prefix)
GROUP BY c.credit_card_number
"""


def sanitize_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose card has a recognised vendor, with the vendor; repeats kept."""
    return sanitize(read_table(spark, tables_dir, "card_txns"))


SANITIZED_SQL = f"""
SELECT * FROM (SELECT credit_card_number, ipv4, state, {DEFAULT_VENDOR_CASE} AS vendor FROM card_txns)
WHERE vendor IS NOT NULL
"""


def rejected_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose card no default rule recognises, unchanged, for audit."""
    return rejected(read_table(spark, tables_dir, "card_txns"))


REJECTED_SQL = f"SELECT credit_card_number, ipv4, state FROM card_txns WHERE ({DEFAULT_VENDOR_CASE}) IS NULL"


def mask_card_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct card number with its masked form (last nine characters starred)."""
    cards = read_table(spark, tables_dir, "card_txns").select(CARD).distinct()
    return cards.select(CARD, mask_card(CARD).alias(MASKED))


MASKED_CARDS_SQL = f"SELECT credit_card_number, {MASK_EXPR} AS masked_card_number FROM (SELECT DISTINCT credit_card_number FROM card_txns)"
