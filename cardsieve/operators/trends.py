"""Watchlist matches day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.matching import count_matches, matched_distinct
from cardsieve.plans.runs import saved
from cardsieve.schemas import CARD

#: Cards caught over this many days, the day itself included, are counted together.
WINDOW_DAYS = 7


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def daily_trend(transactions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``day, n_transactions, n_matches, n_cards, n_new_cards, n_cards_7d`` from the first day to the last, none left out.

    ``transactions`` have a ``day``. Each card counts once a day, as new on the first day it is caught, and
    on each of the ``WINDOW_DAYS`` days from then on in ``n_cards_7d``.
    """
    days = saved(transactions.groupBy("day").agg(F.count(F.lit(1)).alias("n_transactions")), "days")
    matches = count_matches(transactions, watchlist, by=["day"]).withColumnRenamed("count", "n_matches")
    caught = saved(matched_distinct(transactions, watchlist, [CARD, "day"]).distinct(), "caught-cards")
    cards = caught.groupBy("day").agg(F.count(CARD).alias("n_cards"))
    new = caught.groupBy(CARD).agg(F.min("day").alias("day")).groupBy("day").agg(F.count(CARD).alias("n_new_cards"))
    within = F.explode(F.sequence("day", F.date_add("day", WINDOW_DAYS - 1))).alias("day")
    week = caught.select(CARD, within).distinct().groupBy("day").agg(F.count(CARD).alias("n_cards_7d"))
    ends = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    trend = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    for counts in (days, matches, cards, new, week):
        trend = trend.join(counts, "day", "left")
    return trend.fillna(0)
