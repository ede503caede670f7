"""Near cards, fraud networks, anonymous rows and the daily trend, compared with plain versions on small rows."""

# Card numbers and IP addresses in these tests are made up for the tests.

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve.operators.anonymity import LEVELS, anonymous_rows
from cardsieve.operators.networks import fraud_networks
from cardsieve.operators.slips import cards_near_listed, slips_of, within_a_slip
from cardsieve.operators.suspects import suspect_cards
from cardsieve.operators.trends import daily_trend
from tests.conftest import TXN_SCHEMA, WATCHLIST_SCHEMA, bag, rows_of


def test_slips_are_whole(spark):
    for number in ("7", "4011", "40012233"):
        n, digits = len(number), "0123456789"
        expected = {number, *(number[:i] + d + number[i:] for i in range(n + 1) for d in digits)}
        expected |= {number[:i] + d + number[i + 1 :] for i in range(n) for d in ["", *digits]}
        expected |= {number[:i] + number[i + 1] + number[i] + number[i + 2 :] for i in range(n - 1)}
        (got,) = spark.range(1).select(slips_of(F.lit(number))).first()
        assert len(got) == len(set(got)) and set(got) == expected


def test_near_cards(spark):
    transactions = [("4000 1234", "10.0.0.1", "CA")] * 3 + [("40001234", "10.0.0.1", "CA"), ("40001243", "10.0.0.2", "CA"), ("40001243", None, None)]
    transactions += [("4000-12345", "10.0.0.1", "CA"), ("40009934", "10.0.0.1", "CA"), ("4000123x", "10.0.0.1", "CA"), ("-", "10.0.0.1", "CA")]
    watchlist = [("40001234", "10.0.0.1", None), ("40001234", "10.0.0.1", "CA"), ("40001234", "10.0.0.2", None), ("-", None, None), (None, "10.0.0.1", None)]
    found = cards_near_listed(spark.createDataFrame(transactions, TXN_SCHEMA), spark.createDataFrame(watchlist, WATCHLIST_SCHEMA))
    assert rows_of(found) == bag([("4000 1234", "40001234", 3, 3), ("40001243", "40001234", 2, 1), ("4000-12345", "40001234", 1, 1)])


def test_slips_are_never_broadcast(spark, capsys):
    numbers = spark.range(40001234, 40001235).selectExpr("CAST(id AS string) AS _number")
    near = within_a_slip(numbers, spark.range(40001243, 40001246).selectExpr("CAST(id AS string) AS credit_card_number"))
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert rows_of(near) == [("40001234", "40001243"), ("40001234", "40001244")]


def test_networks(spark):
    rng = random.Random(3)
    caught = [(f"card {i}", "10.0.0.1") for i in range(2000)]
    caught += [(f"card {rng.randrange(60)}", f"{rng.choice([10, 10, 11])}.{rng.randrange(4) * 60}.{rng.randrange(3)}.{rng.randrange(256)}") for _ in range(400)]
    caught += [(f"card {i}", ip) for i in range(9) for ip in ("0.0.0.0", "10.0.0.01", " 10.0.0.9", "10.0.0.256", "10.0.0", "", None, "::1", "1.2.3.4\n")]
    left = {(card, sum(int(x) << 24 - 8 * i for i, x in enumerate(ip.split(".")))) for card, ip in caught[:2400]}
    expected = []
    for length in range(32, 7, -1):
        cards = defaultdict(set)
        for card, address in left:
            cards[address >> 32 - length].add(card)
        for network in [n for n, of in cards.items() if len(of) >= 5]:
            lowest = network << 32 - length
            expected.append((".".join(str(lowest >> 24 - 8 * i & 255) for i in range(4)) + f"/{length}", len(cards[network])))
            left = {(card, address) for card, address in left if address >> 32 - length != network}
    assert len(expected) > 10
    assert rows_of(fraud_networks(spark.createDataFrame(caught * 2, "credit_card_number string, ipv4 string"))) == bag(expected)


def test_anonymous_rows_look_like_enough_cards(spark):
    rng = random.Random(4)
    rows = [(f"4{rng.randrange(3)}0000000{i % 50:03}", rng.choice(["a", "b", None]), rng.choice(["CA", "", None]), "visa", i % 2 == 0) for i in range(400)]
    rows += [("510000000000", "a", "CA", "mastercard", True)] * 200 + [(f"37000000{i}", "a", "CA", "amex", False) for i in range(3)]
    flagged = spark.createDataFrame(rows, "credit_card_number string, ipv4 string, state string, vendor string, on_watchlist boolean")
    released, withheld = anonymous_rows(flagged, min_cards=7)
    left, expected = [(card, (card[:-9] + "*" * 9, ip, state, vendor), on) for card, ip, state, vendor, on in rows], []
    for level, shown in enumerate(LEVELS, 1):
        seen, cards = [c in shown for c in LEVELS[0]], defaultdict(set)
        hide = lambda values: tuple(v if s else None for v, s in zip(values, seen))
        for card, values, _ in left:
            cards[hide(values)].add(card)
        expected += [(*hide(values), on, level) for _, values, on in left if len(cards[hide(values)]) >= 7]
        left = [row for row in left if len(cards[hide(row[1])]) < 7]
    assert rows_of(released) == bag(expected)
    assert withheld == len(left) > 200


def test_daily_trend(spark):
    start, rng = date(2026, 2, 20), random.Random(5)
    rows = [(f"card {rng.randrange(12)}", "10.0.0.1", start + timedelta(days=rng.choice([0, 1, 2, 9, 10, 30]))) for _ in range(60)]
    listed = [(f"card {i}", "10.0.0.1", None) for i in range(0, 12, 2)] + [("card 0", "10.0.0.1", "CA")]
    times = Counter(card for card, *_ in listed)
    caught = {(card, day) for card, _, day in rows if times[card]}
    expected = []
    for i in range(31):
        day = start + timedelta(days=i)
        today = [card for card, _, d in rows if d == day]
        cards = {card for card, d in caught if d == day}
        new = [card for card in cards if not any(c == card and d < day for c, d in caught)]
        week = {card for card, d in caught if timedelta(0) <= day - d < timedelta(days=7)}
        expected.append((day, len(today), sum(times[card] for card in today), len(cards), len(new), len(week)))
    df = spark.createDataFrame(rows, "credit_card_number string, ipv4 string, day date")
    assert rows_of(daily_trend(df, spark.createDataFrame(listed, WATCHLIST_SCHEMA))) == bag(expected)
    assert daily_trend(df.limit(0), spark.createDataFrame(listed, WATCHLIST_SCHEMA)).count() == 0


def _exact_suspects(rows, caught):
    """The scores as the solution of their linear equations, and the caught neighbours as sets."""
    ties = sorted({(card, ip) for card, ip, _ in rows if ip not in (None, "", "0.0.0.0")})
    cards, addresses = sorted({c for c, _ in ties}), sorted({a for _, a in ties})
    uses = np.zeros((len(cards), len(addresses)))
    for card, ip in ties:
        uses[cards.index(card), addresses.index(ip)] = 1
    step = (uses / uses.sum(axis=0)) @ (uses / uses.sum(axis=1, keepdims=True)).T
    own = np.array([card in caught for card in cards], float)
    score = np.linalg.solve(np.eye(len(cards)) - 0.5 * step, 0.5 * own)
    near = (uses @ uses.T > 0) @ own
    return {card: (score[i], near[i]) for i, card in enumerate(cards) if not own[i] and score[i] > 1e-15}


def test_suspects(spark):
    rng = random.Random(6)
    rows = [(f"card {rng.randrange(90)}", f"10.0.0.{rng.randrange(70)}", "CA") for _ in range(150)]
    rows += [(f"gateway {i}", ip, "CA") for i in range(40) for ip in ("10.0.0.1", "10.0.0.2")[: 1 + i % 2]]
    rows += [(f"chain {i:02}", f"10.1.0.{i + j}", "CA") for i in range(12) for j in (0, 1)]
    rows += [("far 1", "10.2.0.1", "CA"), ("far 2", "10.2.0.1", None), ("alone", "10.3.0.1", "CA")]
    rows += [(card, ip, "CA") for card in ("card 1", "no host") for ip in ("", "0.0.0.0", None)]
    caught = ["chain 00", "gateway 1", "gateway 3", "alone", "never used", *(f"card {i}" for i in range(0, 90, 9))]
    expected = _exact_suspects(rows, caught)
    found = suspect_cards(spark.createDataFrame(rows * 2, TXN_SCHEMA), spark.createDataFrame([(c,) for c in [*caught, None, *caught]], "credit_card_number string"))
    found = {r["credit_card_number"]: (r["score"], r["n_caught"]) for r in found.collect()}
    assert found.keys() == expected.keys() and "chain 11" in found and "far 1" not in found
    for card, (score, near) in expected.items():
        assert found[card] == (pytest.approx(score, rel=1e-3), near)


def test_no_suspects_without_caught_cards(spark):
    rows = spark.createDataFrame([("a", "10.0.0.1", "CA"), ("b", "10.0.0.1", "CA")], TXN_SCHEMA)
    assert suspect_cards(rows, rows.select("credit_card_number").limit(0)).count() == 0
