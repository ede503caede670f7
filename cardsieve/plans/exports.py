"""Queries over the masked export of watchlist matches.

Each query takes ``(spark, tables_dir)``; the ``*_SQL`` constants state the same results in
DuckDB SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.export import byte_total, masked_export, masked_projection, show_preview
from cardsieve.operators.labels import sanitize
from cardsieve.operators.matching import match_watchlist
from cardsieve.plans.sql import MASK_EXPR, MATCHES_CTE
from cardsieve.sources.tables import read_table


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    sanitized = sanitize(read_table(spark, tables_dir, "card_txns"))
    return match_watchlist(sanitized, read_table(spark, tables_dir, "watchlist"))


def masked_export_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match with its masked card number added (the raw card stays, as in the export)."""
    return masked_export(_matches(spark, tables_dir))


MASKED_EXPORT_SQL = f"WITH {MATCHES_CTE} SELECT *, {MASK_EXPR} AS masked_card_number FROM matches"


def masked_projection_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match as masked card, IP, state and UTF-8 row size, without the raw card."""
    return masked_projection(_matches(spark, tables_dir))


MASKED_PROJECTION_SQL = f"""
WITH {MATCHES_CTE}, m AS (SELECT {MASK_EXPR} AS masked_card_number, ipv4, state FROM matches)
SELECT masked_card_number, ipv4, state,
       CAST(strlen(masked_card_number) + strlen(ipv4) + strlen(state) AS BIGINT) AS num_of_bytes
FROM m
"""


def export_byte_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total UTF-8 bytes of masked card, IP and state over all matches."""
    return byte_total(masked_projection(_matches(spark, tables_dir)))


EXPORT_BYTE_TOTAL_SQL = f"""
WITH p AS ({MASKED_PROJECTION_SQL})
SELECT CAST(coalesce(sum(num_of_bytes), 0) AS BIGINT) AS total_bytes FROM p
"""


def preview_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty masked export rows in a fixed order, shown to the operator; never a raw card."""
    return show_preview(masked_projection(_matches(spark, tables_dir)), 20)


PREVIEW_SQL = f"""
WITH p AS ({MASKED_PROJECTION_SQL})
SELECT * FROM p
ORDER BY masked_card_number ASC NULLS FIRST, ipv4 ASC NULLS FIRST, state ASC NULLS FIRST
LIMIT 20
"""
