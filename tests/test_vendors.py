"""Vendor labelling, sanitizing and rejection."""

# Card numbers, IP addresses, file names and credentials in these tests are made up for the tests.

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsieve.functions.vendors import card_vendor, default_rule_pairs
from cardsieve.operators.labels import card_vendors, rejected, sanitize, with_vendor_from_table
from tests.conftest import TXN_SCHEMA, bag, rows_of

X = "192.168.216.212"
Y = "10.37.63.174"


def test_sanitize_keeps_recognised_cards_and_repeats(spark):
    txns = spark.createDataFrame(
        [
            ("30213196611688", X, "AZ"),
            ("30013196611688", X, "AZ"),
            ("30013196611688", X, "AZ"),
            ("30413196611688", X, "AZ"),
            ("6011321226395113", Y, "TN"),
            ("6012321226395113", Y, "AZ"),
        ],
        TXN_SCHEMA,
    )
    assert rows_of(sanitize(txns)) == bag(
        [
            ("30013196611688", X, "AZ", "diners"),
            ("30013196611688", X, "AZ", "diners"),
            ("30413196611688", X, "AZ", "diners"),
            ("6011321226395113", Y, "TN", "discover"),
        ]
    )
    assert rows_of(rejected(txns)) == bag([("30213196611688", X, "AZ"), ("6012321226395113", Y, "AZ")])


DEFAULT_CASES = [
    ("5018000000000", "maestro"),
    ("5020000000000", "maestro"),
    ("5038000000000", "maestro"),
    ("5100000000000", "mastercard"),
    ("5200000000000", "mastercard"),
    ("5400000000000", "mastercard"),
    ("5500000000000", "mastercard"),
    ("4000000000000", "visa"),
    ("3400000000000", "amex"),
    ("3700000000000", "amex"),
    ("6011000000000", "discover"),
    ("6500000000000", "discover"),
    ("3000000000000", "diners"),
    ("3010000000000", "diners"),
    ("3040000000000", "diners"),
    ("3050000000000", "diners"),
    ("3600000000000", "diners"),
    ("3800000000000", "diners"),
    ("3500000000000", "jcb16"),
    ("2131000000000", "jcb15"),
    ("1800000000000", "jcb15"),
    ("560000000000", None),
    ("2221000000000000", None),
    ("4", "visa"),
    ("4abc", "visa"),
    ("4000-0012-3456", "visa"),
    ("", None),
    (None, None),
    (" 4000000000000", None),
    ("5300000000000", None),
    ("3020000000000", None),
    ("6012000000000", None),
    ("56##", "maestro"),
    ("222%1", "mastercard"),
]


def test_default_rules_literal(spark):
    df = spark.createDataFrame([(c,) for c, _ in DEFAULT_CASES], "credit_card_number string")
    got = dict(df.select("credit_card_number", card_vendor("credit_card_number").alias("v")).collect())
    for card, vendor in DEFAULT_CASES:
        assert got[card] == vendor, card


def test_default_rules_with_wildcards(spark):
    cases = [
        ("560000000000", "maestro"),
        ("5612", "maestro"),
        ("561", None),
        ("56a1", None),
        ("2221000000000000", "mastercard"),
        ("222", "mastercard"),
        ("22", None),
        ("4000", "visa"),
        ("56##", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "credit_card_number string")
    got = dict(df.select("credit_card_number", card_vendor("credit_card_number", wildcards=True)).collect())
    for card, vendor in cases:
        assert got[card] == vendor, card


def test_custom_rules_longest_prefix_wins(spark):
    pairs = [("4", "visa"), ("41", "visa_41"), ("4026", "visa_electron")]
    df = spark.createDataFrame([("4100",), ("40261234",), ("40271234",), ("5",)], "credit_card_number string")
    got = dict(card_vendors(df, rules=pairs).collect())
    assert got == {"4100": "visa_41", "40261234": "visa_electron", "40271234": "visa", "5": None}


def test_repeated_and_empty_rules_label_alike_compiled_and_joined(spark):
    rules = [("4", "visa"), ("41", "zeta"), ("41", "alpha"), ("402", None), (None, "x"), ("5", None)]
    rules = spark.createDataFrame(rules, "prefix string, vendor string")
    df = spark.createDataFrame([("4100",), ("40261234",), ("5",), (None,)], "credit_card_number string")
    want = {"4100": "alpha", "40261234": "visa", "5": None, None: None}
    for compile_up_to in (256, 0):
        labelled = with_vendor_from_table(df, rules, compile_up_to, broadcast_budget_bytes=0)
        assert dict(labelled.collect()) == want


def test_large_rule_tables_scan_the_transactions_once(spark, tmp_path):
    spark.createDataFrame([("4100",), ("5",)], "credit_card_number string").write.parquet(str(tmp_path / "cards"))
    rules = spark.createDataFrame([("4" * n, "v") for n in range(1, 6)], "prefix string, vendor string")
    labelled = with_vendor_from_table(spark.read.parquet(str(tmp_path / "cards")), rules, 0, broadcast_budget_bytes=0)
    assert labelled._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_default_rules_are_the_eight_vendors():
    vendors = {v for _, v in default_rule_pairs()}
    assert vendors == {"maestro", "mastercard", "visa", "amex", "discover", "diners", "jcb16", "jcb15"}
    assert len(default_rule_pairs()) == 23


def test_sanitize_and_rejected_split_the_input(spark):
    rows = [(c, "10.0.0.1", "AZ") for c, _ in DEFAULT_CASES if c is not None] * 2
    txns = spark.createDataFrame(rows, TXN_SCHEMA)
    kept = sanitize(txns).drop("vendor")
    assert bag(kept.collect() + rejected(txns).collect()) == bag(rows)


@pytest.mark.parametrize("compile_up_to", [256, 1], ids=["compiled", "joined"])
@pytest.mark.parametrize("budget", [10_000_000, 0], ids=["broadcast", "shuffle"])
def test_rule_table_paths_agree(spark, compile_up_to, budget):
    from cardsieve.operators.labels import card_vendors_from_table, sanitize_with_table

    rules = spark.createDataFrame(
        [("4", "visa"), ("41", "visa_41"), ("4026", "visa_electron"), ("417500", "visa_electron"), ("5", "five")],
        "prefix string, vendor string",
    )
    cards = ["4100", "40261234", "40271234", "4175001", "417", "5", "", " 41", "6"]
    df = spark.createDataFrame([(c, "10.0.0.1", "AZ") for c in cards] + [(None, "1", "AZ")], TXN_SCHEMA)
    got = dict(
        card_vendors_from_table(df, rules, compile_up_to=compile_up_to, broadcast_budget_bytes=budget).collect()
    )
    assert got == {
        "4100": "visa_41", "40261234": "visa_electron", "40271234": "visa", "4175001": "visa_electron",
        "417": "visa_41", "5": "five", "": None, " 41": None, "6": None, None: None,
    }
    kept = sanitize_with_table(df, rules, compile_up_to=compile_up_to, broadcast_budget_bytes=budget)
    assert kept.count() == 6
