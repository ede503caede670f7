"""Rings of caught cards linked by shared addresses."""

# Card numbers and IP addresses in these tests are made up for the tests.

from __future__ import annotations

import random

import pytest

from cardsieve.operators.rings import card_rings
from tests.conftest import TXN_SCHEMA, bag, rows_of


def _brute_rings(uses: set[tuple[str, str]], caught: set[str]) -> list[tuple]:
    ring = {card: card for card in caught}
    changed = True
    while changed:
        changed = False
        for a, ip in uses:
            for b, other in uses:
                if ip == other and {a, b} <= caught and ring[a] < ring[b]:
                    ring[b] = ring[a]
                    changed = True
    return bag((card, root, list(ring.values()).count(root)) for card, root in ring.items())


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_rings_follow_chains_of_addresses(spark, broadcast):
    chain = [(f"4{i:03}", f"10.0.0.{i + step}") for i in range(12) for step in (0, 1)]
    gateway = [(f"5{i:03}", "10.9.9.9") for i in range(40)]
    rng = random.Random(5)
    mixed = [(f"6{rng.randrange(30):03}", f"10.1.0.{rng.randrange(40)}") for _ in range(45)]
    no_host = [("3001", ""), ("3002", ""), ("3001", "0.0.0.0"), ("3002", "0.0.0.0"), ("3001", None), ("3002", None)]
    uncaught = [("9999", "10.9.9.9"), ("9999", "10.0.0.1")]
    rows = chain + gateway + mixed + no_host + uncaught
    caught = {card for card, _ in rows} - {"9999"}
    uses = {(card, ip) for card, ip in rows if ip not in (None, "", "0.0.0.0")}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        transactions = spark.createDataFrame([(card, ip, "CA") for card, ip in rows * 2], TXN_SCHEMA)
        cards = spark.createDataFrame([(card,) for card in [*caught, *caught]] + [(None,)], "credit_card_number string")
        assert rows_of(card_rings(transactions, cards)) == _brute_rings(uses, caught)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_no_caught_card_gives_no_ring(spark):
    transactions = spark.createDataFrame([("4000", "10.0.0.1", "CA")], TXN_SCHEMA)
    assert card_rings(transactions, transactions.limit(0)).count() == 0
