"""Queries that match the stored transactions against the stored watchlist and count matches.

Each query takes ``(spark, tables_dir)``; the ``*_SQL`` constants state the same results in
DuckDB SQL over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.labels import sanitize, with_vendor_from_table
from cardsieve.operators.matching import changed_listings, count_matches, flagged_share, hits_by_pair, match_watchlist, matched_distinct
from cardsieve.operators.networks import fraud_networks
from cardsieve.operators.reports import (
    approx_distinct_cards_by_state,
    duplicate_pairs,
    report_total,
    top_matched_cards,
    top_shared_ips,
)
from cardsieve.operators.rings import card_rings
from cardsieve.operators.slips import cards_near_listed
from cardsieve.operators.suspects import suspect_cards
from cardsieve.plans.sql import DEFAULT_VENDOR_CASE, FEED_ROWS_CTE, MATCHES_CTE, WILDCARD_VENDOR_CASE
from cardsieve.schemas import CARD, IP, STATE, VENDOR
from cardsieve.sources.feed import check_feed, parse_feed_lines
from cardsieve.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str, **rules) -> tuple[DataFrame, DataFrame]:
    sanitized = sanitize(read_table(spark, tables_dir, "card_txns"), **rules)
    return sanitized, read_table(spark, tables_dir, "watchlist")


def match_watchlist_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sanitized transactions whose (card, IP) is listed; repeats on either side multiply."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    return match_watchlist(sanitized, watchlist)


MATCHES_SQL = f"WITH {MATCHES_CTE} SELECT * FROM matches"


def match_watchlist_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sanitized transactions whose pair is listed at least once, each transaction row once."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    return match_watchlist(sanitized, watchlist, dedupe=True)


MATCHES_DEDUPED_SQL = f"""
WITH sanitized AS (SELECT credit_card_number, ipv4, state, {DEFAULT_VENDOR_CASE} AS vendor FROM card_txns)
SELECT * FROM sanitized t
WHERE t.vendor IS NOT NULL AND EXISTS (
    SELECT 1 FROM watchlist w WHERE w.credit_card_number = t.credit_card_number AND w.ipv4 = t.ipv4)
"""


def watchlist_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist pairs listed more than once, with row and distinct-status counts."""
    return duplicate_pairs(read_table(spark, tables_dir, "watchlist"))


DUPLICATE_PAIRS_SQL = """
SELECT credit_card_number, ipv4, count(*) AS n_rows, count(DISTINCT status) AS n_status
FROM watchlist GROUP BY credit_card_number, ipv4 HAVING count(*) >= 2
"""


def watchlist_hits_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed pair that was used: transaction rows and listing rows."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    return hits_by_pair(sanitized, watchlist)


HITS_BY_PAIR_SQL = f"""
WITH sanitized AS (SELECT credit_card_number, ipv4, {DEFAULT_VENDOR_CASE} AS vendor FROM card_txns),
t AS (SELECT credit_card_number, ipv4, count(*) AS n_txns FROM sanitized
      WHERE vendor IS NOT NULL GROUP BY ALL),
w AS (SELECT credit_card_number, ipv4, count(*) AS n_listed FROM watchlist GROUP BY ALL)
SELECT t.credit_card_number, t.ipv4, n_txns, n_listed
FROM t JOIN w ON t.credit_card_number = w.credit_card_number AND t.ipv4 = w.ipv4
"""


def fraud_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of watchlist matches, reported to the operator and returned as one row."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    result = count_matches(sanitized, watchlist)
    return spark.createDataFrame([(report_total(result),)], result.schema)


FRAUD_COUNT_SQL = f"WITH {MATCHES_CTE} SELECT count(*) AS count FROM matches"


def fraud_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist matches per transaction state (exact strings, NULL its own group)."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    return count_matches(sanitized, watchlist, by=[STATE])


FRAUD_BY_STATE_SQL = f"WITH {MATCHES_CTE} SELECT state, count(*) AS count FROM matches GROUP BY state"


def fraud_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist matches per card vendor."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    return count_matches(sanitized, watchlist, by=[VENDOR])


FRAUD_BY_VENDOR_SQL = f"WITH {MATCHES_CTE} SELECT vendor, count(*) AS count FROM matches GROUP BY vendor"


def fraud_by_state_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist matches per state and vendor together."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    return count_matches(sanitized, watchlist, by=[STATE, VENDOR])


FRAUD_BY_STATE_VENDOR_SQL = (
    f"WITH {MATCHES_CTE} SELECT state, vendor, count(*) AS count FROM matches GROUP BY state, vendor"
)


def fraud_by_vendor_wildcards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist matches per vendor when the default rules' wildcards are honoured."""
    sanitized, watchlist = _inputs(spark, tables_dir, wildcards=True)
    return count_matches(sanitized, watchlist, by=[VENDOR])


FRAUD_BY_VENDOR_WILDCARDS_SQL = f"""
WITH sanitized AS (SELECT credit_card_number, ipv4, {WILDCARD_VENDOR_CASE} AS vendor FROM card_txns)
SELECT t.vendor, count(*) AS count
FROM sanitized t JOIN watchlist w ON t.credit_card_number = w.credit_card_number AND t.ipv4 = w.ipv4
WHERE t.vendor IS NOT NULL GROUP BY t.vendor
"""


def fraud_by_vendor_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist matches per vendor under the stored rule table (longest prefix wins).

    The vendor depends only on the card, so matches are first counted per card (pre-aggregated
    per key, whatever the skew) and only the matched cards are labelled; cards without a vendor
    are dropped there, exactly as sanitizing first would drop their transactions.
    """
    rules = read_table(spark, tables_dir, "prefix_rules")
    transactions = read_table(spark, tables_dir, "card_txns")
    per_card = count_matches(transactions, read_table(spark, tables_dir, "watchlist"), by=[CARD])
    labelled = with_vendor_from_table(per_card, rules).where(F.col(VENDOR).isNotNull())
    return labelled.groupBy(VENDOR).agg(F.sum("count").cast("long").alias("count"))


FRAUD_BY_VENDOR_CUSTOM_SQL = """
WITH cards AS (
    SELECT c.credit_card_number, arg_max(r.vendor, length(r.prefix)) AS vendor
    FROM (SELECT DISTINCT credit_card_number FROM card_txns) c
    JOIN prefix_rules r ON starts_with(c.credit_card_number, r.prefix)
    GROUP BY c.credit_card_number
)
SELECT c.vendor, count(*) AS count
FROM card_txns t JOIN cards c ON t.credit_card_number = c.credit_card_number
JOIN watchlist w ON t.credit_card_number = w.credit_card_number AND t.ipv4 = w.ipv4
GROUP BY c.vendor
"""


def top_matched_cards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty cards with the most matches, ranked (ties by card number)."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    return top_matched_cards(sanitized, watchlist, n=20)


TOP_MATCHED_CARDS_SQL = f"""
WITH {MATCHES_CTE}, per_card AS (
    SELECT credit_card_number, any_value(vendor) AS vendor, count(*) AS count FROM matches GROUP BY 1
)
SELECT row_number() OVER (ORDER BY count DESC, credit_card_number) AS rank, credit_card_number, vendor, count
FROM per_card ORDER BY count DESC, credit_card_number LIMIT 20
"""


def approx_distinct_fraud_cards_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct matched cards per state (HyperLogLog sketches, under 1% standard error)."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    return approx_distinct_cards_by_state(sanitized, watchlist, lg_config_k=14)


# The exact figures the estimate approximates (the estimate must stay within 5% of them).
EXACT_DISTINCT_CARDS_BY_STATE_SQL = (
    f"WITH {MATCHES_CTE} SELECT state, count(DISTINCT credit_card_number) AS cards FROM matches GROUP BY state"
)


def match_rate_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card vendor: sanitized transactions, how many are listed, and that share.

    Shows which card networks are most exposed to compromised cards, next to their volume.
    """
    sanitized, watchlist = _inputs(spark, tables_dir)
    return flagged_share(sanitized, watchlist, by=[VENDOR])


MATCH_RATE_BY_VENDOR_SQL = f"""
WITH sanitized AS (
    SELECT credit_card_number, ipv4, {DEFAULT_VENDOR_CASE} AS vendor FROM card_txns
), pairs AS (
    SELECT DISTINCT credit_card_number, ipv4 FROM watchlist
    WHERE credit_card_number IS NOT NULL AND ipv4 IS NOT NULL
)
SELECT t.vendor, count(*) AS n_txns, count(p.ipv4) AS n_flagged,
       CAST(count(p.ipv4) AS DOUBLE) / count(*) AS flagged_share
FROM sanitized t LEFT JOIN pairs p ON t.credit_card_number = p.credit_card_number AND t.ipv4 = p.ipv4
WHERE t.vendor IS NOT NULL
GROUP BY t.vendor
"""


def top_shared_ips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty IP addresses that the most distinct matched cards went through, ranked."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    return top_shared_ips(sanitized, watchlist, n=20)


TOP_SHARED_IPS_SQL = f"""
WITH {MATCHES_CTE}, per_ip AS (
    SELECT ipv4, count(DISTINCT credit_card_number) AS n_cards, count(*) AS n_matches
    FROM matches GROUP BY ipv4
)
SELECT row_number() OVER (ORDER BY n_cards DESC, ipv4) AS rank, ipv4, n_cards, n_matches
FROM per_ip ORDER BY n_cards DESC, ipv4 LIMIT 20
"""


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card the watchlist caught, with its ring: the caught cards linked by shared addresses.

    Investigators see connected fraud together, however long the chain of addresses.
    """
    sanitized, watchlist = _inputs(spark, tables_dir)
    return card_rings(read_table(spark, tables_dir, "card_txns"), match_watchlist(sanitized, watchlist, dedupe=True))


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE {MATCHES_CTE}, caught AS (SELECT DISTINCT credit_card_number AS card FROM matches),
addresses AS (
    SELECT DISTINCT credit_card_number AS card, ipv4 FROM card_txns
    WHERE credit_card_number IN (SELECT card FROM caught) AND ipv4 NOT IN ('', '0.0.0.0')
), links AS (SELECT DISTINCT a.card, b.card AS other FROM addresses a JOIN addresses b USING (ipv4)),
reached AS (
    SELECT card, card AS other FROM caught
    UNION
    SELECT r.card, l.other FROM reached r JOIN links l ON r.other = l.card
)
SELECT card AS credit_card_number, min(other) AS ring_id, count(*) AS n_cards FROM reached GROUP BY card
"""


def rescreen_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past transactions that the new watchlist feed lists newly (``added``) or no longer (``removed``).

    A malformed feed line fails the job, naming its file and line.
    """
    sanitized, watchlist = _inputs(spark, tables_dir)
    feed = read_table(spark, tables_dir, "watchlist_lines")
    check_feed(feed)
    return changed_listings(sanitized, watchlist, parse_feed_lines(feed))


RESCREENED_SQL = f"""
WITH {FEED_ROWS_CTE}, sanitized AS (
    SELECT credit_card_number, ipv4, state, {DEFAULT_VENDOR_CASE} AS vendor FROM card_txns
), held AS (
    SELECT *, EXISTS (SELECT 1 FROM watchlist w WHERE w.credit_card_number = t.credit_card_number AND w.ipv4 = t.ipv4) AS old,
              EXISTS (SELECT 1 FROM feed_rows f WHERE f.credit_card_number = t.credit_card_number AND f.ipv4 = t.ipv4) AS new
    FROM sanitized t WHERE vendor IS NOT NULL
)
SELECT credit_card_number, ipv4, state, vendor, CASE WHEN new THEN 'added' ELSE 'removed' END AS change
FROM held WHERE old <> new
"""


def cards_near_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Used card numbers that only a keying slip, a space or a hyphen keeps off the watchlist."""
    return cards_near_listed(read_table(spark, tables_dir, "card_txns"), read_table(spark, tables_dir, "watchlist"))


CARDS_NEAR_WATCHLIST_SQL = r"""
WITH listed AS (
    SELECT DISTINCT credit_card_number AS listed_card_number,
           regexp_replace(credit_card_number, '[\t\n\x0B\f\r\x85\p{Z}-]', '', 'g') AS b FROM watchlist
), used AS (
    SELECT credit_card_number, count(*) AS n_transactions,
           regexp_replace(credit_card_number, '[\t\n\x0B\f\r\x85\p{Z}-]', '', 'g') AS a
    FROM card_txns WHERE credit_card_number NOT IN (SELECT credit_card_number FROM watchlist WHERE credit_card_number IS NOT NULL)
    GROUP BY credit_card_number
), near AS (
    -- Damerau-Levenshtein distance counts a swap of neighbours as one step.
    SELECT credit_card_number, listed_card_number, n_transactions
    FROM used JOIN listed ON abs(length(a) - length(b)) <= 1 AND damerau_levenshtein(a, b) <= 1
    WHERE regexp_full_match(a, '[0-9]+') AND regexp_full_match(b, '[0-9]+')
)
SELECT credit_card_number, listed_card_number, n_transactions,
       (SELECT count(*) FROM card_txns t WHERE t.credit_card_number = near.credit_card_number AND t.ipv4 IN
            (SELECT ipv4 FROM watchlist w WHERE w.credit_card_number = near.listed_card_number AND w.ipv4 IS NOT NULL)) AS n_listed_ip
FROM near
"""


def networks_of_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest IP networks in which at least five different cards were caught."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    return fraud_networks(matched_distinct(sanitized, watchlist, [CARD, IP]))


#: Networks of each length from 32 to 8, less the addresses of those already reported.
FRAUD_NETWORKS_SQL = f"""
WITH RECURSIVE {MATCHES_CTE}, caught AS (
    SELECT DISTINCT credit_card_number AS card,
           (TRY_CAST(split_part(ipv4, '.', 1) AS BIGINT) << 24) + (TRY_CAST(split_part(ipv4, '.', 2) AS BIGINT) << 16)
             + (TRY_CAST(split_part(ipv4, '.', 3) AS BIGINT) << 8) + TRY_CAST(split_part(ipv4, '.', 4) AS BIGINT) AS address
    FROM matches
    WHERE regexp_full_match(ipv4, '(25[0-5]|2[0-4]\\d|1\\d\\d|[1-9]?\\d)(\\.(25[0-5]|2[0-4]\\d|1\\d\\d|[1-9]?\\d)){{3}}') AND ipv4 <> '0.0.0.0'
), steps AS (
    SELECT 33 AS p, card, address, NULL::BIGINT AS n_cards FROM caught
    UNION ALL
    SELECT p, card, address, CASE WHEN n >= 5 THEN n END FROM (
        SELECT p - 1 AS p, card, address,
               len(list_distinct(list(card) OVER (PARTITION BY address >> (33 - p)))) AS n
        FROM steps WHERE n_cards IS NULL AND p > 8)
)
SELECT DISTINCT concat_ws('.', base >> 24, (base >> 16) & 255, (base >> 8) & 255, base & 255) || '/' || p AS network, n_cards
FROM (SELECT p, n_cards, (address >> (32 - p)) << (32 - p) AS base FROM steps WHERE n_cards IS NOT NULL)
"""


def tied_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recognised cards not caught yet, scored by how closely shared addresses tie them to caught ones."""
    sanitized, watchlist = _inputs(spark, tables_dir)
    return suspect_cards(sanitized, matched_distinct(sanitized, watchlist, [CARD]))
