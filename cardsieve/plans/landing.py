"""Loading landed transaction files into a stored table, each delivery once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.joins import join_unique
from cardsieve.operators.labels import sanitize
from cardsieve.operators.matching import broadcast_budget
from cardsieve.operators.trends import daily_trend, utc_date
from cardsieve.plans.runs import new_run_dir
from cardsieve.plans.sql import DEFAULT_VENDOR_CASE
from cardsieve.sources.landed import parse_transaction_lines, quarantine_transaction_lines, redelivered_files
from cardsieve.sources.tables import read_table


def load_landed(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load landed lines (``file_name, line_no, value, landed_at``) and return the stored transactions.

    Written under ``out_dir``, each folder replacing what an earlier run left there:

    - ``transactions/``: recognised transactions with their vendor, file and line number;
    - ``left_out/``: files that repeat an earlier file's lines exactly, with that file. None of
      their lines count, so a file that is sent again changes nothing;
    - ``quarantine/``: malformed lines of the files that count.
    """
    spark = lines.sparkSession
    left_out, quarantine, transactions = (f"{out_dir.rstrip('/')}/{name}" for name in ("left_out", "quarantine", "transactions"))
    redelivered_files(lines).write.mode("overwrite").parquet(left_out)
    copies = spark.read.parquet(left_out).select("file_name", F.lit(True).alias("_copy"))
    counted = join_unique(lines, copies, ["file_name"], "left", broadcast_budget(spark)).where("_copy IS NULL")
    quarantine_transaction_lines(counted).write.mode("overwrite").parquet(quarantine)
    loaded = sanitize(parse_transaction_lines(counted, keep=("file_name", "line_no")))
    loaded.write.mode("overwrite").parquet(transactions)
    return spark.read.schema(loaded.schema).parquet(transactions)


def load_landed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored transaction lines loaded as a table, each delivery once."""
    return load_landed(read_table(spark, tables_dir, "txn_lines"), new_run_dir(spark, "load_landed_transactions"))


def daily_fraud_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist matches for each day on which files landed, each delivery counted once."""
    lines = read_table(spark, tables_dir, "txn_lines")
    loaded = load_landed(lines, new_run_dir(spark, "daily_fraud_trend"))
    landed = lines.groupBy("file_name").agg(utc_date(F.min("landed_at")).alias("day"))
    dated = join_unique(loaded, landed, ["file_name"], "inner", broadcast_budget(spark))
    return daily_trend(dated, read_table(spark, tables_dir, "watchlist"))


_LOADED_CTES = f"""files AS (
    SELECT file_name, min(landed_at) AS landed_at, list((line_no, value) ORDER BY line_no) AS content
    FROM txn_lines GROUP BY file_name
), counted AS (
    SELECT arg_min(file_name, (landed_at, file_name)) AS file_name FROM files GROUP BY content
), fields AS (
    SELECT file_name, line_no,
           string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS parts
    FROM txn_lines SEMI JOIN counted USING (file_name)
), parsed AS (
    SELECT file_name, line_no, parts[1] AS credit_card_number, parts[2] AS ipv4, parts[3] AS state
    FROM fields WHERE len(parts) >= 3
), loaded AS (SELECT *, {DEFAULT_VENDOR_CASE} AS vendor FROM parsed WHERE vendor IS NOT NULL)"""

LOADED_TRANSACTIONS_SQL = f"WITH {_LOADED_CTES} SELECT * FROM loaded"

DAILY_TREND_SQL = f"""
WITH {_LOADED_CTES}, dated AS (
    SELECT loaded.*, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM loaded JOIN files USING (file_name)
), caught AS (
    SELECT d.credit_card_number AS card, day FROM dated d JOIN watchlist w ON d.credit_card_number = w.credit_card_number AND d.ipv4 = w.ipv4
), days AS (SELECT CAST(unnest(range(min(day), max(day) + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM dated)
SELECT day, (SELECT count(*) FROM dated d WHERE d.day = days.day) AS n_transactions,
       (SELECT count(*) FROM caught c WHERE c.day = days.day) AS n_matches,
       (SELECT count(DISTINCT card) FROM caught c WHERE c.day = days.day) AS n_cards,
       (SELECT count(*) FROM (SELECT min(day) AS first FROM caught GROUP BY card) f WHERE f.first = days.day) AS n_new_cards,
       (SELECT count(DISTINCT card) FROM caught c WHERE c.day BETWEEN days.day - 6 AND days.day) AS n_cards_7d
FROM days
"""
