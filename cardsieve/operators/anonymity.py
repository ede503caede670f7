"""Release of transactions in which no row can be traced to a few cards."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.masking import mask_card
from cardsieve.operators.joins import join_unique
from cardsieve.operators.matching import broadcast_budget
from cardsieve.plans.runs import saved
from cardsieve.schemas import CARD, IP, MASKED, STATE, VENDOR

#: What each level shows, from the first, which hides nothing.
LEVELS = ((MASKED, IP, STATE, VENDOR), (MASKED, STATE, VENDOR), (STATE, VENDOR), (VENDOR,))
#: Released rows that look alike come from at least this many cards.
MIN_CARDS = 10


def anonymous_rows(flagged: DataFrame, min_cards: int = MIN_CARDS) -> tuple[DataFrame, int]:
    """The rows that can be released, and how many are withheld.

    ``flagged`` has ``credit_card_number, ipv4, state, vendor, on_watchlist``. Rows that agree in all
    a level shows are released there if they come from at least ``min_cards`` cards; the others go on
    to the next level, which hides more. Released rows have ``masked_card_number, ipv4, state,
    vendor, on_watchlist, level``, hidden values being NULL, and repeats are kept.

    Equal rows are counted first. Between levels cards are told apart by salted digests, so no card
    number is written anywhere.
    """
    budget = broadcast_budget(flagged.sparkSession)
    card = F.sha2(F.concat(F.lit(secrets.token_hex(16)), CARD), 256)
    rest = flagged.select(mask_card(CARD).alias(MASKED), IP, STATE, VENDOR, "on_watchlist", card.alias("_card"))
    rest = saved(rest.groupBy(*rest.columns).agg(F.count(F.lit(1)).alias("_n")), "anonymous-rows")
    released = []
    for level, shown in enumerate(LEVELS, 1):
        # As JSON a NULL differs from every string.
        alike = F.to_json(F.struct(*shown), {"ignoreNullFields": "false"})
        rows = rest.withColumn("_alike", alike)
        large = rows.select("_alike", "_card").distinct().groupBy("_alike").agg(F.count(F.lit(1)).alias("_cards")).where(F.col("_cards") >= min_cards)
        marked = saved(join_unique(rows, large, ["_alike"], "left", budget).drop("_alike"), "anonymous-rows")
        values = [F.col(c) if c in shown else F.lit(None).cast("string").alias(c) for c in LEVELS[0]]
        released.append(marked.where("_cards IS NOT NULL").select(*values, "on_watchlist", F.lit(level).cast("long").alias("level"), "_n"))
        rest = marked.where("_cards IS NULL").drop("_cards")
    found = reduce(DataFrame.union, released)
    repeated = found.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")
    return repeated, rest.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
