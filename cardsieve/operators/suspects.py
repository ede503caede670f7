"""Suspect cards: cards not caught yet that shared IP addresses tie to caught ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import join_unique
from cardsieve.operators.matching import broadcast_budget
from cardsieve.operators.rings import NO_HOST
from cardsieve.plans.runs import saved
from cardsieve.schemas import CARD, IP

#: Share of a card's score that comes from its neighbours; the rest is its own, 1 when caught.
PASSED_ON = 0.5
#: Scores are at most this share below the exact solution.
TOLERANCE = 1e-4


def suspect_cards(transactions: DataFrame, caught: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``credit_card_number, score, n_caught`` of every card that is not caught but tied to a caught one.

    ``caught`` holds the caught card numbers, repeats allowed. Cards are tied by common addresses
    in ``transactions``, over any number of cards between them. A random walk explains the score:
    it goes from card to card over a common address, stops before each step with probability
    one half, and the score weighs the caught cards from which walks end here. ``n_caught``
    counts the caught cards that share an address with the card itself.

    Cards with the same shared addresses, as many others and the same state score alike, so they
    are one group in all steps: a million cards behind one gateway are a single row.
    """
    budget = broadcast_budget(transactions.sparkSession)
    listed = caught.select(CARD).where(F.col(CARD).isNotNull()).distinct().withColumn("caught", F.lit(True))
    located = transactions.select(CARD, IP).where(F.col(CARD).isNotNull() & ~F.col(IP).isin(*NO_HOST))
    located = saved(located.distinct(), "card-addresses")
    users = located.groupBy(IP).agg(F.count(F.lit(1)).alias("n_users"))
    located = saved(join_unique(located, users, [IP], "inner", budget), "card-addresses")

    shared = F.col("n_users") > 1
    # Two independent 64-bit hashes stand for the set of shared addresses.
    marks = [F.sum(F.when(shared, F.xxhash64(*seed, IP)).cast("decimal(38,0)")) for seed in ([], [F.lit("second")])]
    cards = located.groupBy(CARD).agg(
        F.count(F.lit(1)).alias("n_addresses"), F.count_if(shared).alias("n_shared"), F.concat_ws("/", *marks).alias("addresses")
    )
    cards = join_unique(cards.where("n_shared > 0"), listed, [CARD], "left", budget).fillna(False, ["caught"])
    cards = saved(cards.withColumn("group", F.concat_ws("/", "n_addresses", "caught", "addresses")), "card-groups")
    groups = cards.groupBy("group", "n_addresses", "n_shared", "caught").agg(
        F.count(F.lit(1)).alias("n_cards"), F.min(CARD).alias(CARD)
    )
    ties = saved(join_unique(located.where(shared), groups, [CARD], "inner", budget).drop(CARD), "group-addresses")

    found = _scores(ties, tolerance).join(_caught_nearby(ties), "group", "left").fillna(0, ["n_caught"])
    return join_unique(cards.where("NOT caught").select(CARD, "group"), found, ["group"], "inner", budget).drop("group")


def _scores(ties: DataFrame, tolerance: float) -> DataFrame:
    """(group, score) of every group that a caught card reaches.

    Each step adds what walks of one more card bring. All terms are positive, so once no group's
    term is over ``ratio`` times its last, all later terms add ``ratio / (1 - ratio)`` times
    the latest at most. That bounds the error of every single score, however small it is.
    """
    # Walks that stay on a card over an address of its own are summed up front.
    alone = (F.col("n_addresses") - F.col("n_shared")) / F.col("n_addresses")
    gain = 1 / (1 - PASSED_ON * alone)
    ties = saved(
        ties.select(
            "group",
            IP,
            "caught",
            (F.col("n_cards") / F.col("n_addresses")).alias("gives"),
            (PASSED_ON * gain / F.col("n_users")).alias("takes"),
            ((1 - PASSED_ON) * gain).alias("own"),
        ),
        "group-weights",
    )
    start = ties.where("caught").select("group", F.col("own").alias("term")).distinct()
    scores = saved(start.select("group", F.col("term").alias("score"), "term", F.lit(0.0).alias("last")), "scores")
    while True:
        at_address = ties.join(scores, "group").groupBy(IP).agg(F.sum(F.col("gives") * F.col("term")).alias("weight"))
        terms = ties.join(at_address, IP).groupBy("group").agg(F.sum(F.col("takes") * F.col("weight")).alias("next"))
        # What a group has reached stays reached, since a walk may return to the card it came from.
        scores = terms.join(scores, "group", "left").select(
            "group",
            (F.coalesce("score", F.lit(0.0)) + F.col("next")).alias("score"),
            F.col("next").alias("term"),
            F.coalesce("term", F.lit(0.0)).alias("last"),
        )
        scores = saved(scores, "scores")
        ratio, share, new = scores.agg(
            F.max(F.try_divide("term", "last")), F.max(F.col("term") / F.col("score")), F.count_if(F.col("last") == 0)
        ).first()
        if share is None or (not new and ratio < 1 and share * ratio / (1 - ratio) <= tolerance):
            return scores.select("group", "score")


def _caught_nearby(ties: DataFrame) -> DataFrame:
    """(group, n_caught): how many different caught cards share an address with each group not caught.

    Only where both sides share several addresses can a caught card be met twice. Those groups
    are paired to count each once; all others need just one number for each address.
    """
    caught, others = ties.where("caught"), ties.where("NOT caught").select("group", IP, "n_shared")
    several = F.col("n_shared") > 1
    per_address = caught.groupBy(IP).agg(
        F.sum("n_cards").alias("all"), F.sum(F.when(several, 0).otherwise(F.col("n_cards"))).alias("once")
    )
    single = others.join(per_address, IP).select("group", F.when(several, F.col("once")).otherwise(F.col("all")).alias("n"))
    twice = caught.where(several).select(IP, F.col("group").alias("other"), F.col("n_cards").alias("n"))
    paired = others.where(several).join(twice, IP).select("group", "other", "n").distinct().select("group", "n")
    return single.union(paired).groupBy("group").agg(F.sum("n").alias("n_caught"))
