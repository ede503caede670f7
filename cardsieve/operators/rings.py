"""Rings of fraud: compromised cards that were used from common IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.components import connected_components
from cardsieve.operators.joins import join_unique
from cardsieve.operators.matching import broadcast_budget
from cardsieve.plans.runs import saved
from cardsieve.schemas import CARD, IP

#: Address values that name no host, so sharing them links nothing.
NO_HOST = ("", "0.0.0.0")


def card_rings(transactions: DataFrame, caught: DataFrame) -> DataFrame:
    """``credit_card_number, ring_id, n_cards``: each caught card with its ring and the ring's size.

    ``caught`` holds the caught card numbers, repeats allowed. Two of them are linked when any of
    their ``transactions`` came from the same address; a ring is everything reachable over
    links, and is named by its smallest card number. An address links its cards to the smallest
    of them instead of to each other, so a gateway that a million cards share gives a million
    links. A card that shares no address is a ring of its own.
    """
    budget = broadcast_budget(transactions.sparkSession)
    cards = saved(caught.select(CARD).where(F.col(CARD).isNotNull()).distinct(), "caught-cards")
    located = transactions.select(CARD, IP).where(~F.col(IP).isin(*NO_HOST))
    addresses = saved(join_unique(located, cards, [CARD], "inner", budget).distinct(), "card-addresses")
    first = addresses.groupBy(IP).agg(F.min(CARD).alias("first_card"))
    links = join_unique(addresses, first, [IP], "inner", budget).select(CARD, "first_card")
    roots = connected_components(links).toDF(CARD, "root")
    rings = join_unique(cards, roots, [CARD], "left", budget).select(CARD, F.coalesce("root", CARD).alias("ring_id"))
    sizes = rings.groupBy("ring_id").agg(F.count(F.lit(1)).alias("n_cards"))
    return join_unique(rings, sizes, ["ring_id"], "inner", budget)
