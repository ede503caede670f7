"""Reading large landed files in splits, and loading each delivery once."""

# Card numbers, IP addresses and file names in these tests are made up for the tests.

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from cardsieve.operators.matching import changed_listings, flag_listed
from cardsieve.plans.landing import load_landed
from cardsieve.plans.outputs import export_flagged
from tests.conftest import TXN_SCHEMA, WATCHLIST_SCHEMA, bag, rows_of

LINES_SCHEMA = "file_name string, line_no bigint, value string, landed_at timestamp"


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffle"])
def join_budget(spark, request):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _lines(spark, files):
    start = datetime(2026, 11, 1)
    rows = [(name, i + 1, v, start + timedelta(hours=h)) for name, h, values in files for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_each_delivery_is_loaded_once(spark, tmp_path, join_budget):
    first = ["credit_card_number,ipv4,state", "4000,10.0.0.1,CA", "4000,10.0.0.1,CA", "broken", "9999,10.0.0.1,CA"]
    files = [("a.csv", 1, first), ("b.csv", 2, ["4000,10.0.0.1,CA"]), ("a-again.csv", 3, first)]
    loaded = rows_of(load_landed(_lines(spark, files), str(tmp_path / "out")))
    assert loaded == bag([("a.csv", 2, "4000", "10.0.0.1", "CA", "visa"), ("a.csv", 3, "4000", "10.0.0.1", "CA", "visa"), ("b.csv", 1, "4000", "10.0.0.1", "CA", "visa")])
    left_out = spark.read.parquet(str(tmp_path / "out" / "left_out")).select("file_name", "original_file_name")
    assert rows_of(left_out) == [("a-again.csv", "a.csv")]
    assert rows_of(spark.read.parquet(str(tmp_path / "out" / "quarantine"))) == [("a.csv", 4, "broken", 1)]
    more = [*files, ("b-again.csv", 9, ["4000,10.0.0.1,CA"])]
    assert rows_of(load_landed(_lines(spark, more), str(tmp_path / "out"))) == loaded


def test_listing_marks_and_changes(spark, tmp_path, join_budget):
    transactions = spark.createDataFrame(
        [("4000000000000", "10.0.0.1", "CA")] * 3 + [("4000000000000", "10.0.0.2", ""), ("4000000000000", None, None), ("5100000000000", "10.0.0.1", "WA")],
        TXN_SCHEMA,
    )
    old = spark.createDataFrame([("4000000000000", "10.0.0.1", None)] * 2 + [("4000000000000", None, None), ("5100000000000", "10.0.0.1", None)], WATCHLIST_SCHEMA)
    new = spark.createDataFrame([("4000000000000", "10.0.0.2", "x")] * 2 + [("5100000000000", "10.0.0.1", "y")], WATCHLIST_SCHEMA)
    marked = flag_listed(transactions, old)
    assert marked.count() == 6 and marked.where("on_watchlist").count() == 4 and marked.where("on_watchlist IS NULL").count() == 0
    assert rows_of(changed_listings(transactions, old, new)) == bag(
        [("4000000000000", "10.0.0.1", "CA", "removed")] * 3 + [("4000000000000", "10.0.0.2", "", "added")]
    )
    (tmp_path / "kept.txt").write_text("not an output")
    for _ in range(2):
        rows = export_flagged(transactions.withColumn("vendor", transactions["state"]), old, str(tmp_path))
        assert rows.count() == spark.read.parquet(str(tmp_path / "flagged_parquet")).count() == 6
    assert (tmp_path / "kept.txt").exists()
    exported = [p.read_text() for p in (tmp_path / "flagged_json").glob("*.json")]
    assert exported and not any("4000000000000" in text for text in exported)
