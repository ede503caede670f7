"""Loading deliveries with a ledger, and the nightly run. Cards, addresses and file names are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardsieve.plans.deliveries import load_deliveries, read_ledger, read_loaded, read_set_aside
from cardsieve.plans.nightly import read_watchlist, run_night, store_watchlist
from tests.conftest import WATCHLIST_SCHEMA, rows_of

LINES_SCHEMA = "file_name string, line_no bigint, value string, landed_at timestamp"
FIRST = ["credit_card_number,ipv4,state", "4000,10.0.0.1,CA", "4000,10.0.0.1,CA", "broken", "9999,10.0.0.1,CA"]
OLD = [("b.csv", 1, FIRST), ("a.csv", 1, FIRST), ("c.csv", 2, ["4001,10.0.0.1,CA"])]


def _lines(spark, files):
    start = datetime(2026, 11, 1)
    return spark.createDataFrame([(name, i + 1, v, start + timedelta(hours=h)) for name, h, values in files for i, v in enumerate(values)], LINES_SCHEMA)


def _state(spark, out):
    return rows_of(read_ledger(spark, out)), rows_of(read_loaded(spark, out)), rows_of(read_set_aside(spark, out))


def test_ledger_accounts_for_every_line(spark, tmp_path):
    out = str(tmp_path)
    assert load_deliveries(_lines(spark, OLD), out) == 1
    ledger = [("a.csv", 1, None, 5, 1, 2, 2), ("b.csv", 1, "a.csv", 5, 0, 0, 0), ("c.csv", 1, None, 1, 0, 0, 1)]
    row = ("4000", "10.0.0.1", "CA", "visa")
    loaded = [("a.csv", 2, *row), ("a.csv", 3, *row), ("c.csv", 1, "4001", "10.0.0.1", "CA", "visa")]
    assert _state(spark, out) == (ledger, loaded, [("a.csv", 4, "broken", 1)])
    assert load_deliveries(_lines(spark, OLD), out) is None
    # One file copies an old one, one shares only some of its lines, and one has them in another order.
    new = [("d.csv", 3, ["4001,10.0.0.1,CA"]), ("e.csv", 3, FIRST[:2]), ("f.csv", 4, [*FIRST[1:], FIRST[0]])]
    assert load_deliveries(_lines(spark, OLD + new), out) == 2
    assert _state(spark, out)[0] == ledger + [("d.csv", 2, "c.csv", 1, 0, 0, 0), ("e.csv", 2, None, 2, 0, 1, 1), ("f.csv", 2, None, 5, 1, 2, 2)]
    assert read_loaded(spark, out).count() == 6


def test_listed_files_are_not_loaded_again(spark, tmp_path):
    """A listed file whose content has changed since stays as it was loaded."""
    out = str(tmp_path)
    load_deliveries(_lines(spark, OLD), out)
    before = _state(spark, out)
    assert load_deliveries(_lines(spark, [("a.csv", 9, ["4002,10.0.0.1,CA"])]), out) is None
    assert _state(spark, out) == before


def test_failed_run_changes_neither_rows_nor_ledger(spark, tmp_path):
    out = str(tmp_path)
    load_deliveries(_lines(spark, OLD), out)
    before = _state(spark, out)
    new = _lines(spark, [("d.csv", 3, ["4003,10.0.0.1,CA", "4004,10.0.0.1,CA"])])
    broken = new.withColumn("value", F.when(F.col("line_no") == 2, F.raise_error(F.lit("disk on fire"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="disk on fire"):
        load_deliveries(broken, out)
    assert _state(spark, out) == before
    assert load_deliveries(new, out) == 2
    assert read_loaded(spark, out).count() == len(before[1]) + 2


@pytest.mark.parametrize("failing", ["transactions", "ledger"])
def test_a_run_without_its_ledger_does_not_count(spark, tmp_path, monkeypatch, failing):
    from pyspark.sql.readwriter import DataFrameWriter

    out, write = str(tmp_path), DataFrameWriter.parquet

    def stopped(writer, path, *args, **options):
        if path.endswith(f"2/{failing}"):
            raise OSError("stopped")
        write(writer, path, *args, **options)

    load_deliveries(_lines(spark, OLD), out)
    before = _state(spark, out)
    new = _lines(spark, [("d.csv", 3, ["4003,10.0.0.1,CA"])])
    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    with pytest.raises(OSError, match="stopped"):
        load_deliveries(new, out)
    monkeypatch.undo()
    assert _state(spark, out) == before
    assert load_deliveries(new, out) == 2


def test_nightly_run(spark, tmp_path):
    out = str(tmp_path)
    store_watchlist(spark.createDataFrame([("4000", "10.0.0.1", None)], WATCHLIST_SCHEMA), out)
    assert rows_of(run_night(_lines(spark, OLD), None, out)) == [("CA", "visa", 0, 2)]
    header = "credit_card_number,ipv4"
    bad = _lines(spark, [("feed.csv", 1, [header, "4001,10.0.0.1", "4001"])])
    assert rows_of(run_night(_lines(spark, OLD), bad, out)) == [("CA", "visa", 2, 2)]
    feed = _lines(spark, [("feed.csv", 1, [header, "4001,10.0.0.1"])])
    new = [("d.csv", 3, ["4001,10.0.0.1,WA", "4001,10.0.0.1,WA"]), ("e.csv", 4, FIRST)]
    assert rows_of(run_night(_lines(spark, OLD + new), feed, out)) == [("CA", "visa", 2, 1), ("WA", "visa", 0, 2)]
    assert rows_of(read_watchlist(spark, out)) == [("4001", "10.0.0.1", None)]
    assert spark.read.text(f"{out}/reports/matches_csv").count() == 3
