"""The nightly run: take over a new watchlist, load new deliveries, and bring every report up to date."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.reports import count_by
from cardsieve.plans.deliveries import finished_runs, load_deliveries, read_loaded
from cardsieve.plans.screening import ScreeningPaths, screen
from cardsieve.plans.runs import saved
from cardsieve.schemas import SANITIZED, STATE, TRANSACTIONS, VENDOR, WATCHLIST
from cardsieve.sources.feed import MalformedFeedError, check_feed, parse_feed_lines

log = logging.getLogger(__name__)


def store_watchlist(watchlist: DataFrame, out_dir: str) -> None:
    """Make ``watchlist`` the list in force. It is a new version, which counts once it is complete."""
    versions = f"{out_dir}/watchlists"
    version = max(finished_runs(watchlist.sparkSession, versions, "rows"), default=0) + 1
    watchlist.select(*WATCHLIST.fieldNames()).write.mode("overwrite").parquet(f"{versions}/{version}/rows")


def read_watchlist(spark: SparkSession, out_dir: str) -> DataFrame:
    """The list in force; empty if none was ever stored."""
    versions = finished_runs(spark, f"{out_dir}/watchlists", "rows")
    if not versions:
        return spark.createDataFrame([], WATCHLIST)
    return spark.read.schema(WATCHLIST).parquet(f"{out_dir}/watchlists/{versions[-1]}/rows")


def run_night(lines: DataFrame, feed_lines: DataFrame | None, out_dir: str) -> DataFrame:
    """One nightly run over the landed ``lines`` and the new feed, if there is one.

    A feed with a malformed line is refused as a whole, and the old list stays in force. Only files
    that no earlier run loaded are added to the stored transactions, under ``deliveries/``; then all of
    them are screened against the list in force, since a new list changes old matches too. Reports
    and exports under ``reports/`` replace the last run's. Returns ``state, vendor, previous_count,
    count``: the matches of the last run and of this one.
    """
    spark, out_dir = lines.sparkSession, out_dir.rstrip("/")
    if feed_lines is not None:
        try:
            check_feed(feed_lines)
            store_watchlist(parse_feed_lines(feed_lines), out_dir)
        except MalformedFeedError as refused:
            log.warning("the old watchlist stays in force: %s", refused)
    previous = saved(count_by(_last_matches(spark, out_dir), STATE, VENDOR), "previous-counts")
    load_deliveries(lines, f"{out_dir}/deliveries")
    transactions = read_loaded(spark, f"{out_dir}/deliveries").select(*TRANSACTIONS.fieldNames())
    screen(transactions, read_watchlist(spark, out_dir), f"{out_dir}/reports", show=False)
    current = count_by(_last_matches(spark, out_dir), STATE, VENDOR)
    both = previous.withColumnRenamed("count", "previous_count").unionByName(current, allowMissingColumns=True)
    sums = (F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("previous_count", "count"))
    return both.groupBy(STATE, VENDOR).agg(*sums)


def _last_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The matches that the last run's reports were made from."""
    if not finished_runs(spark, f"{out_dir}/deliveries/runs", "ledger"):
        return spark.createDataFrame([], SANITIZED)
    return spark.read.schema(SANITIZED).parquet(ScreeningPaths(f"{out_dir}/reports").saved_matches)
