"""Card numbers that escape the exact screen because a keying slip sets them apart from a listed one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.lines import WHITE_SPACE_CLASS
from cardsieve.operators.joins import join_unique
from cardsieve.operators.matching import broadcast_budget
from cardsieve.plans.runs import saved
from cardsieve.schemas import CARD, IP

LISTED = "listed_card_number"


def bare_number(card: Column) -> Column:
    """The digits of ``card`` without white space and hyphens; NULL if there are none or anything else is left."""
    bare = F.regexp_replace(card, f"{WHITE_SPACE_CLASS}|-", "")
    return F.when(bare.rlike(r"\A[0-9]+\z"), bare)


def slips_of(number: Column) -> Column:
    """``number`` and everything one slip away, each once.

    A slip is a digit changed, added or left out, or two neighbouring digits swapped.
    """
    digits = F.sequence(F.lit(0), F.lit(9))

    def at(i: Column) -> Column:
        before, digit, after = F.substring(number, F.lit(1), i), F.substring(number, i + 1, F.lit(1)), F.substring(number, i + 2, F.length(number))
        following = F.substring(number, i + 2, F.lit(1))
        changed = F.transform(digits, lambda d: F.concat(before, d.cast("string"), after))
        added = F.transform(digits, lambda d: F.concat(before, d.cast("string"), digit, after))
        swapped = F.concat(before, following, digit, F.substring(number, i + 3, F.length(number)))
        # At the end of the number there is nothing to change, so a digit is added there twice.
        return F.concat(changed, added, F.array(F.concat(before, after), swapped))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.length(number)), at)))


def within_a_slip(numbers: DataFrame, listed: DataFrame) -> DataFrame:
    """``numbers`` with each ``listed_card_number`` that their column ``_number`` is at most one slip away from.

    The cards of ``listed`` are few but grow to many slips, so they are dealt over all tasks first.
    """
    bare = listed.select(F.col(CARD).alias(LISTED), bare_number(F.col(CARD)).alias("_bare")).where("_bare IS NOT NULL")
    dealt = bare.repartition(int(bare.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    slips = dealt.select(LISTED, F.explode(slips_of(F.col("_bare"))).alias("_number"))
    # Spark's size estimate ignores the expansion, so without the hint all slips may be broadcast.
    return numbers.join(slips.hint("merge"), "_number")


def cards_near_listed(transactions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Used card numbers that are not listed as written, but are one slip away from a listed one.

    Returns ``credit_card_number, listed_card_number, n_transactions, n_listed_ip`` for each pair:
    how often the card was used, and how often from an address that is listed with the listed card.
    White space and hyphens don't count; a number with anything else but digits is near nothing.

    Only the watchlist is expanded, to some 350 numbers for each of its cards. Transactions are added
    up per card and address first, so a hot card is a few rows when it is looked up.
    """
    budget = broadcast_budget(transactions.sparkSession)
    uses = saved(transactions.groupBy(CARD, IP).agg(F.count(F.lit(1)).alias("n")), "card-uses")
    listed = watchlist.select(CARD).where(F.col(CARD).isNotNull()).distinct()
    used = uses.groupBy(CARD).agg(F.sum("n").alias("n_transactions"))
    escaped = join_unique(used, listed.withColumn("_listed", F.lit(True)), [CARD], "left", budget).where("_listed IS NULL")
    escaped = escaped.select(CARD, "n_transactions", bare_number(F.col(CARD)).alias("_number")).where("_number IS NOT NULL")
    near = saved(within_a_slip(escaped, listed).select(CARD, LISTED, "n_transactions"), "near-cards")

    addresses = watchlist.select(F.col(CARD).alias(LISTED), IP).distinct()
    from_listed = near.join(addresses, LISTED).join(uses, [CARD, IP]).groupBy(CARD, LISTED).agg(F.sum("n").alias("n_listed_ip"))
    counted = near.join(from_listed, [CARD, LISTED], "left")
    return counted.select(CARD, LISTED, "n_transactions", F.coalesce("n_listed_ip", F.lit(0)).alias("n_listed_ip"))
