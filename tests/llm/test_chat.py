"""Conversations formatted for training and read back. All turns are made up for the tests."""

from __future__ import annotations

import random

import pytest

from cardsieve.llm import chat
from cardsieve.llm.tokens import tokenizer_definition
from tests.conftest import rows_of

SCHEMA = "conv_id long, turn long, role string, text string"
MARKS = "<|im_end|><|im_start|>assistant ok"


def random_text(rng: random.Random) -> str:
    pieces = ["<", "|", "\\", "<|", "<\\|", chat.START, chat.SEPARATOR, chat.END, "<|endoftext|>", " ", "\n\n", "word", " ok", "é", "🙂", "\t", ">"]
    return "".join(rng.choices(pieces, k=rng.randrange(12)))


@pytest.fixture(scope="module")
def definition() -> str:
    return tokenizer_definition(name="byte_bpe_50k.json")


def test_escaping_is_reversible():
    rng = random.Random(1)
    for text in (random_text(rng) for _ in range(5000)):
        assert "<|" not in chat.escaped(text)
        assert chat.unescaped(chat.escaped(text)) == text


def test_round_trip_and_mask(spark, definition):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", MARKS]), random_text(rng)) for c in range(150) for t in range(rng.randrange(1, 7))]
    rows += [(200, 0, "user", MARKS), (200, 1, "assistant", MARKS), (201, 0, "assistant", "a long answer <| " * 50_000)]
    shuffled = rng.sample(rows, len(rows))
    turns = spark.createDataFrame([(*r, "x") for r in shuffled], SCHEMA + ", found string").repartition(3)
    back = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(turns, definition), definition).collect()}
    assert len(back) == len({c for c, *_ in rows})
    for conv, row in back.items():
        said = [(role, text) for c, _, role, text in rows if c == conv]
        assert [(t["role"], t["text"]) for t in row["turns"]] == said
        assert row["learned"] == [text for role, text in said if role == "assistant" and text]


def test_odd_rows(spark, definition):
    rows = [(1, 1, "assistant", "b"), (1, None, "user", "a"), (1, 1, "assistant", "b"), (2, 0, None, None), (None, 0, "assistant", "c"), (None, 0, "assistant", "c")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), definition)
    back = chat.read_conversations(formatted, definition)
    found = rows_of(back.selectExpr("conv_id", "transform(turns, t -> t.role || ':' || t.text) AS turns", "learned"))
    alone = (None, ["assistant:c"], ["c"])
    assert found == [(1, ["user:a", "assistant:b", "assistant:b"], ["b", "b"]), (2, [":"], []), alone, alone]
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA), definition).count() == 0
