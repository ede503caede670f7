"""Expressions that split delimited text lines into fields.

Transaction lines are ``card,ip,state`` with no quoting: a line is cut at every comma, the
first three fields are kept verbatim and later fields are ignored. Watchlist feed lines are
``card,ip`` or ``card,ip,status``, stripped of surrounding white space first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): separators plus the ASCII controls
# tab, line feed, vertical tab, form feed, carriage return, and next line.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x85\p{Z}]"
_STRIP_PATTERN = "^" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + r"+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(value: Column | str) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    v = _col(value)
    return F.when(v.endswith("\r"), F.left(v, F.length(v) - F.lit(1))).otherwise(v)


def transaction_fields(value: Column | str) -> Column:
    """Up to four comma-separated pieces of a transaction line: three fields and the rest.

    The fourth piece, when present, holds everything after the third comma unsplit, so a
    junk line with thousands of commas costs no more than a short one.
    """
    return F.split(drop_trailing_cr(value), ",", 4)


def strip_white_space(value: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and carriage returns included)."""
    return F.regexp_replace(_col(value), _STRIP_PATTERN, "")


def feed_fields(stripped: Column | str) -> Column:
    """All comma-separated fields of a stripped watchlist feed line."""
    return F.split(_col(stripped), ",", -1)
