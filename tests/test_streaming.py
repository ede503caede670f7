"""Streaming screening over landed files: restarts neither lose nor repeat a file."""

# Card numbers, IP addresses, file names and credentials in these tests are made up for the tests.

from __future__ import annotations

import os

import pytest
from cardsieve.streaming.screen import (
    landed_file_stream,
    read_stream_alerts,
    read_stream_matches,
    read_stream_quarantine,
    start_card_alert_stream,
    start_screening_stream,
)
from tests.conftest import WATCHLIST_SCHEMA, bag

WAVE_ONE = {
    "a.csv": "credit_card_number,ipv4,state\n4000000000000002,10.0.0.1,CA\n4000000000000002,10.0.0.1,CA\n",
    "b.csv": "340000000000009,10.0.0.2,TX\r\n340000000000009,10.0.0.2\r\n",
}
WAVE_TWO = {
    "c.csv": "4000000000000002,10.0.0.1,NV\n\n5300000000000001,10.0.0.3,CA\n",
    # The same content delivered again under a new name counts again.
    "a-resend.csv": WAVE_ONE["a.csv"],
}
WATCHLIST = [
    ("4000000000000002", "10.0.0.1", None),
    ("340000000000009", "10.0.0.2", "TX"),
    ("340000000000009", "10.0.0.2", None),
    ("5300000000000001", "10.0.0.3", None),
]


def _land(folder, files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")


def _run(query):
    assert query.awaitTermination(300)
    assert query.exception() is None


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "shuffle"])
def test_each_card_is_alerted_once(spark, tmp_path, broadcast):
    landing, watchlist = tmp_path / "landing", spark.createDataFrame(WATCHLIST, WATCHLIST_SCHEMA)
    alerts, checkpoint = str(tmp_path / "alerts"), str(tmp_path / "checkpoint")

    def run(per_batch):
        lines = landed_file_stream(spark, str(landing), per_batch)
        _run(start_card_alert_stream(lines, watchlist, alerts, checkpoint, join=broadcast))
        found = read_stream_alerts(spark, alerts).collect()
        return bag((r["credit_card_number"], r["state"], r["vendor"], r["file_name"].rsplit("/", 1)[1], r["line_no"]) for r in found)

    # The file that landed first has the later name.
    _land(landing, {"z.csv": "x,y\n4000000000000002,10.0.0.9,CA\n4000000000000002,10.0.0.1,WA\n4000000000000002,10.0.0.1,CA\n"})
    os.utime(landing / "z.csv", (1_700_000_000, 1_700_000_000))
    _land(landing, {"a.csv": WAVE_ONE["a.csv"]})
    first = [("4000000000000002", "WA", "visa", "z.csv", 3)]
    assert run(None) == first
    _land(landing, WAVE_TWO | {"b.csv": WAVE_ONE["b.csv"]})
    both = bag([*first, ("340000000000009", "TX", "amex", "b.csv", 1)])
    assert run(1) == both
    _land(landing, {"d.csv": WAVE_ONE["a.csv"] + WAVE_ONE["b.csv"]})
    assert run(None) == both


def test_refreshed_watchlist_applies_from_the_next_batch(spark, tmp_path):
    landing, listed = tmp_path / "landing", spark.createDataFrame(WATCHLIST[1:2], WATCHLIST_SCHEMA)
    paths = [str(tmp_path / p) for p in ("matches", "quarantine", "checkpoint")]
    _land(landing, WAVE_ONE | {"a 100%+1.csv": "short"})
    query = start_screening_stream(spark, str(landing), lambda: listed, *paths, available_now=False)
    try:
        query.processAllAvailable()
        listed = spark.createDataFrame(WATCHLIST[:1], WATCHLIST_SCHEMA)
        _land(landing, WAVE_TWO)
        query.processAllAvailable()
    finally:
        query.stop()
    found = [(r["credit_card_number"], r["state"]) for r in read_stream_matches(spark, paths[0]).collect()]
    assert sorted(found) == [("340000000000009", "TX"), *[("4000000000000002", "CA")] * 2, ("4000000000000002", "NV")]
    names = {r["file_name"].rsplit("/", 1)[1] for r in read_stream_quarantine(spark, paths[1]).collect()}
    assert names == {"a 100%+1.csv", "b.csv", "c.csv"}


def test_command_line_stream_once(spark, tmp_path):
    from cardsieve.__main__ import main

    landing, tables = tmp_path / "landing", tmp_path / "tables"
    _land(landing, WAVE_ONE)
    spark.createDataFrame(WATCHLIST, WATCHLIST_SCHEMA).write.parquet(str(tables / "watchlist.parquet"))
    args = ["stream", "--landing", str(landing), "--tables", str(tables), "--out", str(tmp_path / "live"),
            "--checkpoint", str(tmp_path / "checkpoint"), "--once"]
    assert main(args) == 0
    assert read_stream_matches(spark, str(tmp_path / "live" / "matches")).count() == 4
