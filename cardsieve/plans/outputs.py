"""Queries that write reports and exports, then read what they wrote back.

Each query takes ``(spark, tables_dir)``, writes into a fresh run folder under the session's
shared folder (``spark.checkpoint.dir``) and returns the written data read back with a declared
schema, so the result shows exactly what a downstream reader gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.masking import mask_card
from cardsieve.operators.anonymity import anonymous_rows
from cardsieve.operators.export import masked_export
from cardsieve.operators.labels import sanitize
from cardsieve.operators.matching import count_matches, flag_listed, match_watchlist
from cardsieve.plans.runs import new_run_dir
from cardsieve.plans.screening import screen
from cardsieve.plans.sql import DEFAULT_VENDOR_CASE, MASK_EXPR, MATCHES_CTE
from cardsieve.schemas import (
    CARD,
    IP,
    MASKED,
    MASKED_EXPORT,
    REJECTED_LINES,
    SANITIZED,
    STATE,
    STATE_COUNTS,
    VENDOR,
    VENDOR_COUNTS,
)
from cardsieve.sinks.files import (
    read_csv,
    read_json_lines,
    read_parquet,
    write_csv,
    write_json_lines,
    write_parquet_by,
)
from cardsieve.sources.landed import quarantine_transaction_lines
from cardsieve.sources.tables import read_table


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    sanitized = sanitize(read_table(spark, tables_dir, "card_txns"))
    return match_watchlist(sanitized, read_table(spark, tables_dir, "watchlist"))


def write_matches_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unmasked matches as one headerless CSV file and read it back."""
    path = new_run_dir(spark, "matches_csv")
    write_csv(_matches(spark, tables_dir), path)
    return read_csv(spark, path, SANITIZED)


WRITTEN_MATCHES_SQL = f"WITH {MATCHES_CTE} SELECT * FROM matches"


def write_state_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write matches per state as one headerless CSV file and read it back."""
    path = new_run_dir(spark, "by_state_csv")
    sanitized = sanitize(read_table(spark, tables_dir, "card_txns"))
    write_csv(count_matches(sanitized, read_table(spark, tables_dir, "watchlist"), by=[STATE]), path)
    return read_csv(spark, path, STATE_COUNTS)


WRITTEN_STATE_REPORT_SQL = f"WITH {MATCHES_CTE} SELECT state, count(*) AS count FROM matches GROUP BY state"


def write_vendor_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write matches per vendor as one headerless CSV file and read it back."""
    path = new_run_dir(spark, "by_vendor_csv")
    sanitized = sanitize(read_table(spark, tables_dir, "card_txns"))
    write_csv(count_matches(sanitized, read_table(spark, tables_dir, "watchlist"), by=[VENDOR]), path)
    return read_csv(spark, path, VENDOR_COUNTS)


WRITTEN_VENDOR_REPORT_SQL = f"WITH {MATCHES_CTE} SELECT vendor, count(*) AS count FROM matches GROUP BY vendor"


def write_export_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the masked export as Parquet, one folder per state, and read it back."""
    path = new_run_dir(spark, "export_parquet")
    write_parquet_by(masked_export(_matches(spark, tables_dir)), path, STATE)
    return read_parquet(spark, path, MASKED_EXPORT).select(*MASKED_EXPORT.fieldNames())


# An empty state lands in the default partition with NULL and reads back as NULL.
WRITTEN_EXPORT_PARQUET_SQL = f"""
WITH {MATCHES_CTE}
SELECT credit_card_number, ipv4, nullif(state, '') AS state, vendor, {MASK_EXPR} AS masked_card_number
FROM matches
"""


def write_export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the masked export as JSON Lines and read it back."""
    path = new_run_dir(spark, "export_json")
    write_json_lines(masked_export(_matches(spark, tables_dir)), path)
    return read_json_lines(spark, path, MASKED_EXPORT)


WRITTEN_EXPORT_JSON_SQL = f"WITH {MATCHES_CTE} SELECT *, {MASK_EXPR} AS masked_card_number FROM matches"


def quarantine_transaction_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set malformed transaction lines aside as Parquet for operators, and read them back."""
    path = new_run_dir(spark, "quarantine")
    quarantine_transaction_lines(read_table(spark, tables_dir, "txn_lines")).write.mode("overwrite").parquet(path)
    return read_parquet(spark, path, REJECTED_LINES)


def export_flagged(transactions: DataFrame, watchlist: DataFrame, out_dir: str) -> DataFrame:
    """Export every transaction for analysts, marked as on the watchlist or not, its card number masked.

    The rows are computed and saved once under ``out_dir/_flagged``, then written as Parquet by
    state (``flagged_parquet/``) and as JSON Lines (``flagged_json/``). Each folder replaces what
    an earlier run left there, and none holds a full card number. Returns the saved rows.
    """
    root = out_dir.rstrip("/")
    flagged = flag_listed(transactions, watchlist).select(mask_card(CARD).alias(MASKED), IP, STATE, VENDOR, "on_watchlist")
    flagged.write.mode("overwrite").parquet(f"{root}/_flagged")
    rows = read_parquet(transactions.sparkSession, f"{root}/_flagged", flagged.schema)
    write_parquet_by(rows, f"{root}/flagged_parquet", STATE)
    write_json_lines(rows, f"{root}/flagged_json")
    return rows


def flagged_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored recognised transactions exported with a watchlist mark and masked card numbers."""
    sanitized = sanitize(read_table(spark, tables_dir, "card_txns"))
    return export_flagged(sanitized, read_table(spark, tables_dir, "watchlist"), new_run_dir(spark, "flagged_export"))


FLAGGED_EXPORT_SQL = f"""
WITH sanitized AS (SELECT credit_card_number, ipv4, state, {DEFAULT_VENDOR_CASE} AS vendor FROM card_txns)
SELECT {MASK_EXPR} AS masked_card_number, ipv4, state, vendor,
       EXISTS (SELECT 1 FROM watchlist w WHERE w.credit_card_number = t.credit_card_number AND w.ipv4 = t.ipv4) AS on_watchlist
FROM sanitized t WHERE vendor IS NOT NULL
"""


def export_anonymous(transactions: DataFrame, watchlist: DataFrame, out_dir: str) -> DataFrame:
    """Write the transactions that can be handed to outsiders to ``out_dir/anonymous_parquet``, and report how many are withheld.

    No row can be traced to fewer than ten cards (see :func:`~cardsieve.operators.anonymity.anonymous_rows`).
    """
    released, withheld = anonymous_rows(flag_listed(transactions, watchlist))
    print(f"transactions withheld: {withheld}")
    path = f"{out_dir.rstrip('/')}/anonymous_parquet"
    released.write.mode("overwrite").parquet(path)
    return read_parquet(transactions.sparkSession, path, released.schema)


def anonymous_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored recognised transactions as outside researchers get them."""
    sanitized = sanitize(read_table(spark, tables_dir, "card_txns"))
    return export_anonymous(sanitized, read_table(spark, tables_dir, "watchlist"), new_run_dir(spark, "anonymous_export"))


def _level_sql(level: int, shown: str, hidden: str) -> str:
    """Rows that earlier levels left, with the number of cards among those alike in ``shown``."""
    return f"""level_{level} AS (
    SELECT * EXCLUDE n_cards, len(list_distinct(list(credit_card_number) OVER (PARTITION BY {shown}))) AS n_cards
    FROM level_{level - 1} WHERE n_cards < 10
), released_{level} AS (
    SELECT * REPLACE ({hidden}), {level}::BIGINT AS level FROM level_{level} WHERE n_cards >= 10
)"""


ANONYMOUS_EXPORT_SQL = f"""
WITH level_0 AS (
    SELECT credit_card_number, {MASK_EXPR} AS masked_card_number, ipv4, state, {DEFAULT_VENDOR_CASE} AS vendor, 0 AS n_cards,
           EXISTS (SELECT 1 FROM watchlist w WHERE w.credit_card_number = t.credit_card_number AND w.ipv4 = t.ipv4) AS on_watchlist
    FROM card_txns t WHERE vendor IS NOT NULL
), {_level_sql(1, "masked_card_number, ipv4, state, vendor", "ipv4 AS ipv4")},
{_level_sql(2, "masked_card_number, state, vendor", "NULL AS ipv4")},
{_level_sql(3, "state, vendor", "NULL AS ipv4, NULL AS masked_card_number")},
{_level_sql(4, "vendor", "NULL AS ipv4, NULL AS masked_card_number, NULL AS state")}
SELECT masked_card_number, ipv4, state, vendor, on_watchlist, level
FROM (FROM released_1 UNION ALL FROM released_2 UNION ALL FROM released_3 UNION ALL FROM released_4)
"""


def screen_table_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole screening job over the stored tables; returns the masked export rows."""
    out = new_run_dir(spark, "screen_table_batch")
    result = screen(read_table(spark, tables_dir, "card_txns"), read_table(spark, tables_dir, "watchlist"), out)
    return result.export


SCREEN_TABLE_BATCH_SQL = WRITTEN_EXPORT_JSON_SQL


def screen_private_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screening job with an export that holds no raw card numbers."""
    out = new_run_dir(spark, "screen_private_export")
    result = screen(
        read_table(spark, tables_dir, "card_txns"), read_table(spark, tables_dir, "watchlist"), out, private=True
    )
    return result.export


SCREEN_PRIVATE_EXPORT_SQL = f"""
WITH {MATCHES_CTE}, m AS (SELECT {MASK_EXPR} AS masked_card_number, ipv4, state FROM matches)
SELECT masked_card_number, ipv4, state,
       CAST(strlen(masked_card_number) + strlen(ipv4) + strlen(state) AS BIGINT) AS num_of_bytes
FROM m
"""


def rerun_replaces_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job on every transaction, then on California's only, into the same folder.

    Returns the Parquet export read back after the second run: it holds the second run's rows
    alone, with no partition left from the first.
    """
    out = new_run_dir(spark, "rerun")
    txns = read_table(spark, tables_dir, "card_txns")
    watchlist = read_table(spark, tables_dir, "watchlist")
    screen(txns, watchlist, out, show=False)
    second = screen(txns.where(F.col(STATE) == "CA"), watchlist, out, show=False)
    return read_parquet(spark, second.paths.export_parquet, MASKED_EXPORT).select(*MASKED_EXPORT.fieldNames())


RERUN_EXPORT_SQL = f"""
WITH {MATCHES_CTE}
SELECT *, {MASK_EXPR} AS masked_card_number FROM matches WHERE state = 'CA'
"""
