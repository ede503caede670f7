"""Joins against a side with one row per key: broadcast, shuffle, hot-key split and NULL keys."""

# Keys and values in these tests are made up for the tests.

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsieve.operators.joins import join_unique, measured_bytes
from tests.conftest import rows_of


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "budget,partitions", [(10_000_000, 8), (0, 1), (0, 8), (0, 50)], ids=["broadcast", "shuffle", "spread", "spread wide"]
)
def test_join_unique_agrees_with_a_plain_join(spark, how, budget, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    left = spark.range(1000).select(
        F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(
            F.when(F.col("id") < 600, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string")))
        ).alias("k"),
        F.col("id"),
    )
    right = spark.createDataFrame([("hot", "H"), ("k1", "one"), ("k2", "two"), ("zz", "none")], "k string, v string")
    expected = rows_of(left.join(right, "k", how).select("k", "id", "v"))
    got = join_unique(left, right, ["k"], how, budget_bytes=budget)
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got.columns == ["k", "id", "v"]
    assert rows_of(got) == expected


def test_measured_bytes(spark):
    df = spark.createDataFrame([("ab", "é"), (None, "x")], "a string, b string")
    assert measured_bytes(df) == 2 + 2 + 0 + 1 + 2 * 48
