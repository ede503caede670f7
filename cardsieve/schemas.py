"""Declared schemas for every relation the screening jobs read or produce.

Card numbers and IP addresses are opaque strings: they are compared as written and never
inferred as numbers, so leading zeros, dashes and padding survive every step.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType


def _strings(*names: str) -> StructType:
    return StructType([StructField(name, StringType(), True) for name in names])


CARD = "credit_card_number"
IP = "ipv4"
STATE = "state"
STATUS = "status"
VENDOR = "vendor"
MASKED = "masked_card_number"
NUM_BYTES = "num_of_bytes"

# The pair of columns that identifies a compromised card on the watchlist.
WATCHLIST_KEYS = (CARD, IP)

TRANSACTIONS = _strings(CARD, IP, STATE)
SANITIZED = _strings(CARD, IP, STATE, VENDOR)
WATCHLIST = _strings(CARD, IP, STATUS)
MASKED_EXPORT = _strings(CARD, IP, STATE, VENDOR, MASKED)
MASKED_PROJECTION = StructType(
    [
        StructField(MASKED, StringType(), True),
        StructField(IP, StringType(), True),
        StructField(STATE, StringType(), True),
        StructField(NUM_BYTES, LongType(), True),
    ]
)
STATE_COUNTS = StructType([StructField(STATE, StringType(), True), StructField("count", LongType(), True)])
VENDOR_COUNTS = StructType([StructField(VENDOR, StringType(), True), StructField("count", LongType(), True)])
PREFIX_RULES = _strings("prefix", VENDOR)

# Landed text, one row per physical line with where it came from.
TXN_LINES = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
        StructField("landed_at", TimestampType(), True),
    ]
)
FEED_LINES = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
    ]
)
REJECTED_LINES = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
        StructField("n_fields", LongType(), True),
    ]
)
CARD_ALERTS = StructType(
    [*SANITIZED, StructField("file_name", StringType(), True), StructField("line_no", LongType(), True)]
)

# Stored tables, by the name they carry in a tables folder (one Parquet dataset each).
TABLES = {
    "card_txns": TRANSACTIONS,
    "txn_lines": TXN_LINES,
    "watchlist": WATCHLIST,
    "watchlist_lines": FEED_LINES,
    "prefix_rules": PREFIX_RULES,
}
