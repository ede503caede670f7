"""Shared fragments of the reference SQL that states what the screening queries return.

The SQL is written for DuckDB over the stored tables registered as views under their names
(``card_txns``, ``watchlist``, ``prefix_rules``, ``txn_lines``, ``watchlist_lines``). Tests run
it next to the Spark plans and compare the results as bags.
"""

from __future__ import annotations

# Vendor of credit_card_number under the default rules, prefixes compared literally.
DEFAULT_VENDOR_CASE = """CASE
    WHEN starts_with(credit_card_number, '5018') OR starts_with(credit_card_number, '5020')
      OR starts_with(credit_card_number, '5038') OR starts_with(credit_card_number, '56##') THEN 'maestro'
    WHEN starts_with(credit_card_number, '51') OR starts_with(credit_card_number, '52')
      OR starts_with(credit_card_number, '54') OR starts_with(credit_card_number, '55')
      OR starts_with(credit_card_number, '222%') THEN 'mastercard'
    WHEN starts_with(credit_card_number, '4') THEN 'visa'
    WHEN starts_with(credit_card_number, '34') OR starts_with(credit_card_number, '37') THEN 'amex'
    WHEN starts_with(credit_card_number, '6011') OR starts_with(credit_card_number, '65') THEN 'discover'
    WHEN starts_with(credit_card_number, '300') OR starts_with(credit_card_number, '301')
      OR starts_with(credit_card_number, '304') OR starts_with(credit_card_number, '305')
      OR starts_with(credit_card_number, '36') OR starts_with(credit_card_number, '38') THEN 'diners'
    WHEN starts_with(credit_card_number, '35') THEN 'jcb16'
    WHEN starts_with(credit_card_number, '2131') OR starts_with(credit_card_number, '1800') THEN 'jcb15'
END"""

# Vendor under the default rules with '#' as one ASCII digit and '%' as any remainder.
WILDCARD_VENDOR_CASE = """CASE
    WHEN starts_with(credit_card_number, '5018') OR starts_with(credit_card_number, '5020')
      OR starts_with(credit_card_number, '5038')
      OR regexp_matches(credit_card_number, '^56[0-9][0-9]') THEN 'maestro'
    WHEN starts_with(credit_card_number, '51') OR starts_with(credit_card_number, '52')
      OR starts_with(credit_card_number, '54') OR starts_with(credit_card_number, '55')
      OR starts_with(credit_card_number, '222') THEN 'mastercard'
    WHEN starts_with(credit_card_number, '4') THEN 'visa'
    WHEN starts_with(credit_card_number, '34') OR starts_with(credit_card_number, '37') THEN 'amex'
    WHEN starts_with(credit_card_number, '6011') OR starts_with(credit_card_number, '65') THEN 'discover'
    WHEN starts_with(credit_card_number, '300') OR starts_with(credit_card_number, '301')
      OR starts_with(credit_card_number, '304') OR starts_with(credit_card_number, '305')
      OR starts_with(credit_card_number, '36') OR starts_with(credit_card_number, '38') THEN 'diners'
    WHEN starts_with(credit_card_number, '35') THEN 'jcb16'
    WHEN starts_with(credit_card_number, '2131') OR starts_with(credit_card_number, '1800') THEN 'jcb15'
END"""

# Mask: the card without its last nine characters, then nine asterisks.
MASK_EXPR = "left(credit_card_number, greatest(length(credit_card_number) - 9, 0)) || '*********'"

# Sanitized transactions and their watchlist matches (repeats on either side multiply).
MATCHES_CTE = f"""sanitized AS (
    SELECT credit_card_number, ipv4, state, {DEFAULT_VENDOR_CASE} AS vendor FROM card_txns
), matches AS (
    SELECT t.credit_card_number, t.ipv4, t.state, t.vendor
    FROM sanitized t JOIN watchlist w
      ON t.credit_card_number = w.credit_card_number AND t.ipv4 = w.ipv4
    WHERE t.vendor IS NOT NULL
)"""

# Transaction lines cut into fields: one trailing carriage return dropped, split at commas.
TXN_FIELDS_CTE = """txn_fields AS (
    SELECT file_name, line_no, value,
           string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1)
                             ELSE value END, ',') AS parts
    FROM txn_lines
)"""

# Watchlist feed lines after the header, stripped of Unicode white space, blank ones skipped.
FEED_FIELDS_CTE = r"""feed_fields AS (
    SELECT file_name, line_no, value, string_split(stripped, ',') AS parts
    FROM (SELECT file_name, line_no, value,
                 regexp_replace(value, '^[\t\n\x0B\f\r\x85\p{Z}]+|[\t\n\x0B\f\r\x85\p{Z}]+\z', '', 'g') AS stripped
          FROM watchlist_lines WHERE line_no <> 1)
    WHERE stripped <> ''
)"""

# The feed's loadable rows: two fields give a NULL status, three give the third as status.
FEED_ROWS_CTE = f"""{FEED_FIELDS_CTE}, feed_rows AS (
    SELECT parts[1] AS credit_card_number, parts[2] AS ipv4,
           CASE WHEN len(parts) = 3 THEN parts[3] END AS status
    FROM feed_fields WHERE len(parts) IN (2, 3)
)"""
