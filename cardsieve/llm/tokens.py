"""Byte-pair encoding and decoding with a table of distinct words.

Words repeat far more often than they differ. So each block of texts is split into words, every
distinct word is encoded once by the tokenizer, and the ids are joined back by position.
Decoding joins ids to their pieces. The words of a block fit in memory whatever the corpus
holds, and no word leaves the task that read it.

Texts are cut at ASCII white space only. The tokenizer must never join text across it, as holds
for tokenizers that drop white space.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsieve.sources.tables import read_table

#: Bytes of text that share one table of distinct words.
BLOCK_BYTES = 8 << 20
_WORDS_AT_ONCE = 10_000


class WordTokenizer:
    """A tokenizer that encodes texts through their distinct words."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark runs a task per core already; the library's own threads would only add work.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        known = self.tokenizer.get_vocab(with_added_tokens=True)
        pieces: list[str | None] = [None] * (max(known.values(), default=-1) + 1)
        for piece, place in known.items():
            pieces[place] = piece
        self.pieces = pa.array(pieces, pa.string())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text (string, no NULLs)."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        table, distinct = [], coded.dictionary.to_pylist()
        for start in range(0, len(distinct), _WORDS_AT_ONCE):
            some = self.tokenizer.encode_batch_fast(distinct[start : start + _WORDS_AT_ONCE], add_special_tokens=False)
            table += [np.array(x.ids, np.uint32) for x in some]
        sizes = np.fromiter(map(len, table), np.int64, len(table))
        begins = np.concatenate(([0], np.cumsum(sizes)))
        word = coded.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[word])))
        ids = np.concatenate(table or [np.zeros(0, np.uint32)])
        ids = ids[np.arange(ends[-1]) + np.repeat(begins[word] - ends[:-1], sizes[word])]
        return pa.ListArray.from_arrays(ends[words.offsets.to_numpy() - words.offsets[0].as_py()].astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids: the pieces joined by spaces, or as the tokenizer's own decoder joins them."""
        if self.tokenizer.decoder is not None:
            return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.pieces.take(ids.values)), " ")


def _blocks(texts: pa.Array):
    """Slices of a string array of some megabytes each, or of one longer text."""
    size = pc.binary_length(texts).to_numpy()
    block = np.cumsum(size, dtype=np.int64) // BLOCK_BYTES
    edges = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [len(texts)]))
    for start, stop in zip(edges[:-1], edges[1:]):
        if stop > start:
            yield texts.slice(start, stop - start)


def with_tokens(documents: DataFrame, definition: str) -> DataFrame:
    """``documents`` with a column ``token_ids``, the ids of its text; NULL texts count as empty.

    ``definition`` is the tokenizer's JSON. No special token is added; one that is spelled out
    in a text is taken as that token. A column named ``token_ids`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Tokenizer.from_str(definition))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        tokenizer = WordTokenizer(shared.value)
        found = [tokenizer.encode(block).cast(pa.list_(pa.int32())) for block in _blocks(texts.fill_null(""))]
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return documents.withColumn("token_ids", encoded("text"))


def round_trip(documents: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each document encoded and decoded again.

    The digests cover the ids as little-endian unsigned 32-bit integers, and the decoded text in
    UTF-8. Ids are digested where they are made, since they take more room than the text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Tokenizer.from_str(definition))

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digested(texts: pa.Array) -> pa.Array:
        tokenizer = WordTokenizer(shared.value)
        sizes, of_ids, of_text = [], [], []
        for block in _blocks(texts.fill_null("")):
            ids = tokenizer.encode(block)
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sizes += np.diff(ends).tolist()
            of_ids += [hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
            decoded = tokenizer.decode(ids).cast(pa.binary())
            of_text += [hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded]
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return documents.select("doc_id", digested("text").alias("_found")).select("doc_id", "_found.*")


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON definition ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every stored document, encoded and decoded again."""
    return round_trip(read_table(spark, tables_dir, "documents"), tokenizer_definition())
