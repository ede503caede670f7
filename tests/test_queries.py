"""Each query over the stored tables, compared with its reference SQL run by DuckDB."""

# Card numbers, IP addresses, file names and credentials in these tests are made up for the tests.

from __future__ import annotations

import os

import duckdb
import pytest

from cardsieve.plans import exports, landing, matches
from tests.conftest import bag

TABLES = ("card_txns", "txn_lines", "watchlist", "watchlist_lines", "prefix_rules")


def _table_sets(root: str) -> list[str]:
    sets = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        sets.append(odd)
    return sets


def _duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(rows):
    return bag(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def test_approx_distinct_cards_within_five_percent(spark, data_root):
    for tables_dir in _table_sets(data_root):
        approx = dict(matches.approx_distinct_fraud_cards_by_state(spark, tables_dir).collect())
        exact = dict(_duckdb(tables_dir).execute(matches.EXACT_DISTINCT_CARDS_BY_STATE_SQL).fetchall())
        assert set(approx) == set(exact)
        for state, n in exact.items():
            assert abs(approx[state] - n) <= 0.05 * n, state


def test_report_laws(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    total = matches.fraud_count(spark, tables_dir).first()["count"]
    assert sum(r["count"] for r in matches.fraud_by_state(spark, tables_dir).collect()) == total
    assert sum(r["count"] for r in matches.fraud_by_vendor(spark, tables_dir).collect()) == total
    hits = matches.watchlist_hits_by_pair(spark, tables_dir).collect()
    assert sum(r["n_txns"] * r["n_listed"] for r in hits) == total
    deduped = matches.match_watchlist_dedupe(spark, tables_dir)
    assert set(deduped.collect()) == set(matches.match_watchlist_query(spark, tables_dir).collect())


def test_total_and_preview_follow_replaced_tables(spark, tmp_path):
    """Cards and addresses are made up for the test."""
    spark.createDataFrame([("4000000000000002", "10.0.0.1", None)], "credit_card_number string, ipv4 string, status string").write.parquet(str(tmp_path / "watchlist.parquet"))
    for n in (3, 7):
        rows = [("4000000000000002", "10.0.0.1", "CA")] * n
        spark.createDataFrame(rows, "credit_card_number string, ipv4 string, state string").write.mode("overwrite").parquet(str(tmp_path / "card_txns.parquet"))
        assert matches.fraud_count(spark, str(tmp_path)).collect()[0][0] == n
        assert exports.preview_query(spark, str(tmp_path)).count() == n
