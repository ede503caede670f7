"""Shared Spark session and helpers for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cardsieve-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardsieve-checkpoints-"))
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of tuples, for comparing results as unordered bags."""
    return sorted((tuple(r) for r in rows), key=_key)


def rows_of(df: DataFrame) -> list[tuple]:
    return bag(df.collect())


TXN_SCHEMA = "credit_card_number string, ipv4 string, state string"
WATCHLIST_SCHEMA = "credit_card_number string, ipv4 string, status string"
