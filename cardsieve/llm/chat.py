"""Conversations as training texts, with a mask of the tokens a model learns from.

A conversation is rendered whole and encoded once. The tokenizer tells where in the text each
token lies; the spans of the assistant's texts are then looked up among the tokens' by binary search.

Every turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. The tokenizer never joins
text across these marks, so every token lies inside one turn or outside. A text may contain
anything, the marks included: each ``<|`` in it gets a backslash in between, and so does each
``<\\|``, ``<\\\\|`` and so on, which :func:`unescaped` undoes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer
from tokenizers.processors import ByteLevel

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"
#: Characters of text that are encoded at once.
_AT_ONCE = 1 << 20


def escaped(text: str) -> str:
    """``text`` without any ``<|``, so no mark of the template and no special token can occur in it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def rendered(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's text, and where in it the texts to learn from begin and end."""
    parts, spans, size = [], [], 0
    for turn in turns:
        head, text = f"{START}{escaped(turn['role'])}{SEPARATOR}", escaped(turn["text"])
        parts += [head, text, END]
        if turn["role"] == LEARNED_ROLE:
            spans.append((size + len(head), size + len(head) + len(text)))
        size += len(head) + len(text) + len(END)
    return "".join(parts), spans


def parsed(text: str) -> list[dict]:
    """The turns that :func:`rendered` was given."""
    turns = [turn.split(SEPARATOR, 1) for turn in text.split(START)[1:]]
    return [{"role": unescaped(role), "text": unescaped(said.removesuffix(END))} for role, said in turns]


class ChatTokenizer:
    """A byte-level tokenizer that knows the template's marks and reports where each token lies."""

    def __init__(self, definition: str):
        # Spark runs a task per core already; the library's own threads would only add work.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = ByteLevel(trim_offsets=False)
        self.tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (START, SEPARATOR, END)])

    def encode(self, texts: list[str], spans: list[list[tuple[int, int]]]) -> Iterator[tuple[list[int], np.ndarray]]:
        """(ids, mask) of each text; the mask is true for tokens inside one of the text's sorted spans."""
        for found, of_text in zip(self.tokenizer.encode_batch(texts, add_special_tokens=False), spans):
            begins, ends = np.array(found.offsets, np.int64).reshape(-1, 2).T
            first = np.searchsorted(ends, [a for a, _ in of_text], "right")
            last = np.searchsorted(begins, [b for _, b in of_text], "left")
            edges = np.zeros(len(begins) + 1, np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, np.maximum(first, last), -1)
            yield found.ids, np.cumsum(edges[:-1]) > 0

    def learned(self, ids: list[int], mask: list[bool]) -> list[str]:
        """The texts under the mask, one for each run of tokens."""
        runs = [[i for i, _ in run] for on, run in groupby(zip(ids, mask), key=lambda x: x[1]) if on]
        return [unescaped(text) for text in self.tokenizer.decode_batch(runs, skip_special_tokens=False)]


def format_conversations(turns: DataFrame, definition: str) -> DataFrame:
    """(conv_id, text, token_ids, loss_mask) of each conversation in ``turns`` (conv_id, turn, role, text).

    ``definition`` is the JSON of a byte-level tokenizer. Turns come in ascending order, those
    without a number first, and equal ones by role and text; repeated rows are repeated turns.
    A NULL role or text counts as empty. A row without ``conv_id`` is a conversation of its own.
    """
    shared = turns.sparkSession.sparkContext.broadcast(definition)

    kinds = [("text", pa.string()), ("token_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_()))]

    @F.arrow_udf("struct<text: string, token_ids: array<int>, loss_mask: array<boolean>>")
    def formatted(conversations: pa.Array) -> pa.Array:
        tokenizer = ChatTokenizer(shared.value)

        def encoded(held: list[tuple]) -> pa.Array:
            texts, spans = zip(*held) if held else ((), ())
            ids, masks = zip(*tokenizer.encode(list(texts), spans)) if held else ((), ())
            return pa.StructArray.from_arrays([pa.array(c, k) for c, (_, k) in zip((texts, ids, masks), kinds)], names=[n for n, _ in kinds])

        found, held, size = [], [], 0
        for conversation in conversations:
            held.append(rendered(conversation.as_py()))
            size += len(held[-1][0])
            if size >= _AT_ONCE:
                found.append(encoded(held))
                held, size = [], 0
        return pa.concat_arrays([*found, encoded(held)])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Spark would run a deterministic function once for each column that is taken from its result.
    named = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    unnamed = turns.where("conv_id IS NULL").select("conv_id", F.array(turn).alias("turns"))
    return named.union(unnamed).select("conv_id", formatted.asNondeterministic()("turns").alias("found")).select("conv_id", "found.*")


def read_conversations(formatted: DataFrame, definition: str, *keep: str) -> DataFrame:
    """What :func:`format_conversations` gave, read back as (conv_id, turns, learned): each turn's role and text, and the texts under the mask.

    ``keep`` names further columns of ``formatted`` to carry along.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(definition)
    kinds = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.list_(pa.string()))])

    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, learned: array<string>>")
    def read(texts: pa.Array, ids: pa.Array, masks: pa.Array) -> pa.Array:
        tokenizer = ChatTokenizer(shared.value)
        rows = zip(texts, ids, masks)
        return pa.array([{"turns": parsed(t.as_py()), "learned": tokenizer.learned(i.as_py(), m.as_py())} for t, i, m in rows], kinds)

    return formatted.select("conv_id", read.asNondeterministic()("text", "token_ids", "loss_mask").alias("found"), *keep).select("conv_id", "found.*", *keep)
