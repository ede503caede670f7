"""Property tests: the Spark expressions agree with plain brute-force versions on random input."""

# Card numbers, rule tables and text in these tests are randomly generated, made up for the tests.

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from cardsieve.functions.vendors import card_vendor
from cardsieve.operators.labels import card_vendors_from_table

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
cards = st.lists(
    st.one_of(st.text(alphabet="0123456789", max_size=20), st.text(alphabet="0123456789 -#%a", max_size=8)),
    min_size=1,
    max_size=30,
)
rule_tables = st.dictionaries(digits, st.sampled_from(["v1", "v2", "v3", "v4"]), min_size=1, max_size=12)


def longest_prefix(card: str | None, rules: dict[str, str]) -> str | None:
    """Brute force: the vendor of the longest rule prefix that starts the card."""
    if card is None:
        return None
    fits = [p for p in rules if card.startswith(p)]
    return rules[max(fits, key=len)] if fits else None


def wildcard_fit(card: str, prefix: str) -> bool:
    """Brute force: '#' is one ASCII digit, '%' any remainder, everything else literal."""
    for i, ch in enumerate(prefix):
        if ch == "%":
            return True
        if i >= len(card):
            return False
        if ch == "#":
            if card[i] not in "0123456789":
                return False
        elif card[i] != ch:
            return False
    return True


@SETTINGS
@given(rules=rule_tables, cards=cards)
def test_compiled_rules_pick_the_longest_prefix(spark, rules, cards):
    df = spark.createDataFrame([(c,) for c in cards], "credit_card_number string")
    got = df.select("credit_card_number", card_vendor("credit_card_number", list(rules.items()))).collect()
    for card, vendor in got:
        assert vendor == longest_prefix(card, rules), (card, rules)


@SETTINGS
@given(rules=rule_tables, cards=cards)
def test_joined_rule_table_matches_brute_force(spark, rules, cards):
    table = spark.createDataFrame(list(rules.items()), "prefix string, vendor string")
    df = spark.createDataFrame([(c, "ip", "st") for c in cards], "credit_card_number string, ipv4 string, state string")
    got = dict(card_vendors_from_table(df, table, compile_up_to=0).collect())
    for card in set(cards):
        assert got[card] == longest_prefix(card, rules), (card, rules)


@SETTINGS
@given(cards=st.lists(st.text(alphabet="0123456789#%a ", max_size=8), min_size=1, max_size=30))
def test_default_wildcards_match_brute_force(spark, cards):
    rules = {"5018": "maestro", "5020": "maestro", "5038": "maestro", "56##": "maestro", "51": "mastercard",
             "52": "mastercard", "54": "mastercard", "55": "mastercard", "222%": "mastercard", "4": "visa",
             "34": "amex", "37": "amex", "6011": "discover", "65": "discover", "300": "diners", "301": "diners",
             "304": "diners", "305": "diners", "36": "diners", "38": "diners", "35": "jcb16", "2131": "jcb15",
             "1800": "jcb15"}
    df = spark.createDataFrame([(c,) for c in cards], "credit_card_number string")
    got = df.select("credit_card_number", card_vendor("credit_card_number", wildcards=True)).collect()
    for card, vendor in got:
        fits = [v for p, v in rules.items() if wildcard_fit(card, p)]
        assert len(set(fits)) <= 1
        assert vendor == (fits[0] if fits else None), card


# The Unicode White_Space characters: tab to carriage return, space, next line, no-break space,
# ogham space, the en quad to hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def parse_feed_line(line_no: int, value: str):
    """Brute force of the feed rules: skip line 1 and blanks, strip, split, keep 2 or 3 fields."""
    if line_no == 1:
        return None
    start, end = 0, len(value)
    while start < end and value[start] in WHITE_SPACE:
        start += 1
    while end > start and value[end - 1] in WHITE_SPACE:
        end -= 1
    stripped = value[start:end]
    if not stripped:
        return None
    fields = stripped.split(",")
    if len(fields) not in (2, 3):
        return ("bad", len(fields))
    return (fields[0], fields[1], fields[2] if len(fields) == 3 else None)


pads = st.text(alphabet=WHITE_SPACE, max_size=3)
field = st.text(alphabet="0123456789.' \tab", max_size=6)
feed_values = st.lists(
    st.builds(lambda a, fs, b: a + ",".join(fs) + b, pads, st.lists(field, min_size=1, max_size=5), pads),
    min_size=1,
    max_size=25,
)
