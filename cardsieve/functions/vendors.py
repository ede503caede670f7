"""Card-vendor labelling from card-number prefixes, as native Spark expressions.

A rule set is a list of ``(prefix, vendor)`` pairs. The label of a card is the vendor of the
longest prefix that starts the card number; cards no prefix fits get NULL. Nothing is trimmed
or validated: there is no length, digit or check-digit test, so ``'4abc'`` is a visa card and
``' 4000'`` (leading space) is unrecognised.

The rules compile into one ``CASE WHEN`` that dispatches on the card's first character and then
runs ``startswith`` tests, longest prefix first, so labelling stays inside whole-stage code
generation and never leaves the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default vendor rules: each vendor with the card-number prefixes that identify it. '56##' and
# '222%' are compared literally unless wildcards are asked for, in which case '#' is one ASCII
# digit and '%' is any remainder.
DEFAULT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("maestro", ("5018", "5020", "5038", "56##")),
    ("mastercard", ("51", "52", "54", "55", "222%")),
    ("visa", ("4",)),
    ("amex", ("34", "37")),
    ("discover", ("6011", "65")),
    ("diners", ("300", "301", "304", "305", "36", "38")),
    ("jcb16", ("35",)),
    ("jcb15", ("2131", "1800")),
)



def default_rule_pairs() -> list[tuple[str, str]]:
    """The default rules flattened to ``(prefix, vendor)`` pairs."""
    return [(prefix, vendor) for vendor, prefixes in DEFAULT_RULES for prefix in prefixes]


def _fixed_length(prefix: str, wildcards: bool) -> int:
    """Characters of a rule that must match exactly; the precedence key (longest wins)."""
    if not wildcards:
        return len(prefix)
    head = prefix.split("%", 1)[0]
    return len(head)


def _wildcard_regex(prefix: str) -> str:
    """Anchored Java regex for a rule where '#' is one ASCII digit and '%' any remainder."""
    head, has_rest, _ = prefix.partition("%")
    body = "".join("[0-9]" if ch == "#" else re.escape(ch) for ch in head)
    return "^" + body + ("(?s:.*)" if has_rest else "")


def _match(card: Column, prefix: str, wildcards: bool) -> Column:
    if wildcards and ("#" in prefix or "%" in prefix):
        if "#" not in prefix:
            # Only a trailing remainder wildcard: a plain prefix test on the fixed head.
            return card.startswith(prefix.split("%", 1)[0])
        return card.rlike(_wildcard_regex(prefix))
    return card.startswith(prefix)


def card_vendor(
    card: Column | str,
    rules: Iterable[tuple[str, str]] | None = None,
    wildcards: bool = False,
) -> Column:
    """Vendor label of ``card`` under ``rules`` (default rules when None); NULL when none fits.

    The longest fitting prefix wins, so overlapping rule tables (``4`` and ``4026``) behave as
    issuers intend. With ``wildcards=True`` a ``#`` in a rule stands for one ASCII digit and a
    ``%`` for any remainder; otherwise both are ordinary characters.
    """
    card_col = F.col(card) if isinstance(card, str) else card
    pairs = list(default_rule_pairs() if rules is None else rules)
    if not pairs:
        return F.lit(None).cast("string")
    ordered = sorted(pairs, key=lambda rule: -_fixed_length(rule[0], wildcards))
    if any(_may_start_anywhere(prefix, wildcards) for prefix, _ in ordered):
        return _first_fit(card_col, ordered, wildcards)
    # Dispatch on the first character: a card is tested only against the rules that can fit it,
    # longest first, instead of walking the whole rule list.
    by_first: dict[str, list[tuple[str, str]]] = {}
    for prefix, vendor in ordered:
        by_first.setdefault(prefix[0], []).append((prefix, vendor))
    expr = None
    for ch, group in by_first.items():
        cond, value = card_col.startswith(ch), _first_fit(card_col, group, wildcards)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast("string"))


def _may_start_anywhere(prefix: str, wildcards: bool) -> bool:
    """Whether a rule can fit cards with different first characters."""
    return prefix == "" or (wildcards and prefix[0] in "#%")


def _first_fit(card: Column, ordered: list[tuple[str, str]], wildcards: bool) -> Column:
    """The vendor of the first rule in ``ordered`` that fits ``card``, else NULL."""
    expr = None
    for prefix, vendor in ordered:
        cond = _match(card, prefix, wildcards)
        expr = F.when(cond, F.lit(vendor)) if expr is None else expr.when(cond, F.lit(vendor))
    return expr.otherwise(F.lit(None).cast("string"))
