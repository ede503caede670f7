"""The smallest IP networks in which many different cards were caught."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import join_unique
from cardsieve.operators.matching import broadcast_budget
from cardsieve.plans.runs import saved
from cardsieve.schemas import CARD, IP

#: A network is reported when this many different cards were caught in it.
MIN_CARDS = 5
#: Lengths of the networks looked at, from single addresses up.
LONGEST, SHORTEST = 32, 8
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def address_number(ipv4: Column) -> Column:
    """The address as a number; NULL for ``0.0.0.0`` and whatever isn't written as four plain decimal numbers."""
    octets = F.split(ipv4, r"\.")
    number = sum((F.try_element_at(octets, F.lit(i + 1)).try_cast("long") * (1 << 24 - 8 * i) for i in range(4)), F.lit(0))
    return F.when(ipv4.rlike(rf"\A{_OCTET}(\.{_OCTET}){{3}}\z") & (ipv4 != "0.0.0.0"), number)


def _written(number: Column, length: int) -> Column:
    lowest = F.shiftleft(number, 32 - length)
    octets = [F.shiftright(lowest, 24 - 8 * i).bitwiseAND(255).cast("string") for i in range(4)]
    return F.concat(F.concat_ws(".", *octets), F.lit(f"/{length}"))


def _raised(networks: DataFrame, length: int) -> DataFrame:
    """``networks`` one bit shorter, as (top, network, cards, found), with what was reported so far in ``found``.

    A network has two halves, each with fewer cards than it takes to be reported, so every row stays small.
    """
    halves = networks.groupBy("top", F.shiftright("network", 1).alias("network"))
    both = halves.agg(F.array_distinct(F.flatten(F.collect_list("cards"))).alias("cards"), F.flatten(F.collect_list("found")).alias("found"))
    many = F.size("cards") >= MIN_CARDS
    report = F.struct(_written(F.col("network"), length).alias("network"), F.size("cards").cast("long").alias("n_cards"))
    found = F.when(many, F.array_append("found", report)).otherwise(F.col("found"))
    return both.select("top", "network", F.when(many, F.array().cast("array<string>")).otherwise(F.col("cards")).alias("cards"), found.alias("found"))


def fraud_networks(caught: DataFrame) -> DataFrame:
    """(network, n_cards) of the smallest networks in which at least ``MIN_CARDS`` different cards were caught.

    ``caught`` has the ``credit_card_number`` and ``ipv4`` of the matches. From single addresses up
    to networks of length ``SHORTEST``, a network is reported for the cards caught at those of its
    addresses that lie in no smaller reported one.

    Rows are brought together by their network of length 16, where 16 lengths are done without
    moving them again, and then by that of length 8.
    """
    number = address_number(F.col(IP))
    pairs = saved(caught.select(CARD, number.alias("network")).where("network IS NOT NULL").distinct(), "caught-addresses")
    counts = pairs.groupBy("network").agg(F.count(CARD).alias("n_cards"))
    reported = [counts.where(F.col("n_cards") >= MIN_CARDS).select(_written(F.col("network"), LONGEST).alias("network"), "n_cards")]
    few = join_unique(pairs, counts.where(F.col("n_cards") < MIN_CARDS), ["network"], "inner", broadcast_budget(caught.sparkSession))
    networks = few.groupBy("network").agg(F.collect_set(CARD).alias("cards"))
    length = LONGEST
    for within in (16, SHORTEST):
        nothing = F.array().cast("array<struct<network: string, n_cards: bigint>>")
        networks = networks.select(F.shiftright("network", length - within).alias("top"), "network", "cards", nothing.alias("found")).repartition("top")
        while length > within:
            length -= 1
            networks = _raised(networks, length)
        networks = saved(networks, "networks")
        reported.append(networks.select(F.inline("found")))
    return reported[0].union(reported[1]).union(reported[2])
