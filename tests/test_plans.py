"""Physical plans: native expressions only, pushed-down scans, and the intended join shapes."""

# Card numbers, IP addresses, file names and credentials in these tests are made up for the tests.

from __future__ import annotations

import contextlib
import io
import os
import time

import pytest

from cardsieve.operators.labels import sanitize
from cardsieve.operators.matching import count_matches, match_watchlist
from cardsieve.plans.runs import saved
from cardsieve.sources.tables import read_table


def _plan(df) -> str:
    """The plans Spark prints for ``df`` (logical and physical)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.fixture
def tables(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    return read_table(spark, tables_dir, "card_txns"), read_table(spark, tables_dir, "watchlist")


@pytest.mark.parametrize("broadcast", [True, False])
def test_match_plan_is_native(tables, broadcast):
    txns, watchlist = tables
    plan = _plan(match_watchlist(sanitize(txns), watchlist, join=broadcast))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    for bad_join in ("BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad_join not in plan
    assert ("BroadcastHashJoin" in plan) == broadcast
    assert "IsNotNull(credit_card_number)" in plan


def test_scan_reads_only_needed_columns(tables):
    txns, watchlist = tables
    physical = _plan(count_matches(sanitize(txns), watchlist, by=["vendor"], join=True)).split("== Physical Plan ==")[1]
    assert "ReadSchema: struct<credit_card_number:string,ipv4:string>" in physical
    assert "status" not in physical


def test_shuffle_counts_pre_aggregate_before_the_exchange(tables):
    txns, watchlist = tables
    df = count_matches(sanitize(txns), watchlist, by=["state"], join=False)
    physical = _plan(df).split("== Physical Plan ==")[1]
    # Partial aggregates sit directly on the scans, below every shuffle.
    assert physical.count("HashAggregate") >= 4
    assert "SortMergeJoin" in physical


def test_hot_key_split_plan(spark):
    from pyspark.sql import functions as F

    from cardsieve.operators.matching import WatchlistJoin

    txns = spark.range(2000).select(
        F.lit("4000").alias("credit_card_number"),
        (F.col("id") % 2).cast("string").alias("ipv4"),
        F.lit("CA").alias("state"),
    )
    watchlist = spark.createDataFrame([("4000", "0", None), ("4000", "1", None)], "credit_card_number string, ipv4 string, status string")
    split = match_watchlist(txns, watchlist, join=WatchlistJoin(broadcast=False))
    plan = _plan(split)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert split.count() == 2000


def test_saved_rows_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        return {f for f in disk.getAllFiles().mkString("\n").splitlines() if "shuffle_" in f}

    before = shuffle_files()
    assert saved(spark.range(1000).repartition(4, "id"), "rows").count() == 1000
    # Spark removes the files in the background. The count above shuffles a few rows of its own.
    deadline = time.monotonic() + 20
    while len(left := {f for f in shuffle_files() - before if os.path.getsize(f) > 1000}) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left
