"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long, learned once and then frozen.
A byte's code length comes from the longest context seen in training; a byte never seen there
pays an escape and is coded by the next shorter context. The language that codes the whole text
in the fewest bits is the prediction.

With frozen counts, the code length of a byte depends only on its context. So the trees are
compiled into one table of code lengths per (context, byte), and scoring is a table lookup per
byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.tables import as_bytes, sums_between, text_blocks
from cardsieve.sources.tables import read_table

UNKNOWN = "und"
#: Training reads about this many documents of each language, chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 2_000
#: The trees keep this many three-byte contexts, the most frequent ones; others use two bytes.
MAX_CONTEXTS = 16_384
#: The most frequent byte kinds are told apart; the rest share one symbol.
MAX_SYMBOLS = 96
_PAD = "   "


def _byte_kinds() -> np.ndarray:
    """Each byte's kind: letters without case, white space, digits, other ASCII, and bytes from 128 as they are."""
    kinds = np.arange(256)
    kinds[: ord("a")] = ord("!")
    kinds[ord("z") + 1 : 128] = ord("!")
    kinds[[9, 10, 11, 12, 13, 32]] = ord(" ")
    kinds[ord("0") : ord("9") + 1] = ord("0")
    kinds[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return kinds


_KINDS = _byte_kinds()


@dataclass(frozen=True)
class LanguageModel:
    """Frozen code lengths: ``bits[language][node[context] + symbol]``."""

    languages: tuple[str, ...]
    symbols: np.ndarray
    node: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits per text and language; ``texts`` are binary and start with three padding spaces."""
        size = int(self.symbols.max()) + 1
        found = []
        for data, offsets in text_blocks(texts):
            symbol = self.symbols[data].astype(np.int32)
            context = (symbol[:-3] * size + symbol[1:-2]) * size + symbol[2:-1]
            cell = self.node[context] + symbol[3:]
            counted = np.ones(len(data), bool)
            for i in range(3):
                counted[offsets[:-1] + i] = False
            lengths = np.empty((len(offsets) - 1, len(self.languages)))
            for k, bits in enumerate(self.bits):
                cost = np.zeros(len(data), np.float32)
                cost[3:] = bits[cell]
                cost *= counted
                lengths[:, k] = sums_between(cost, offsets)
            found.append(lengths)
        return np.concatenate(found) if found else np.zeros((0, len(self.languages)))


def _context_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of four byte kinds occurs, per language."""
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        codes = languages.indices.to_numpy(zero_copy_only=False)
        row = 0
        for data, offsets in text_blocks(as_bytes(batch.column("text"))):
            kinds = _KINDS[data]
            runs = ((kinds[:-3] * 256 + kinds[1:-2]) * 256 + kinds[2:-1]) * 256 + kinds[3:]
            lang = np.repeat(codes[row : row + len(offsets) - 1], np.diff(offsets))[3:]
            inside = np.ones(len(data), bool)
            for i in range(3):
                inside[offsets[:-1] + i] = False
            keys, counts = np.unique((lang.astype(np.int64) << 32 | runs)[inside[3:]], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [languages.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF), pa.array(counts)],
                names=["lang", "run", "n"],
            )
            row += len(offsets) - 1


def learn_languages(documents: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """A model of the languages in ``documents`` (doc_id, text, lang), or None where no row has both text and language.

    About ``sample`` documents of each language are read whole; a language with fewer is read
    in full. The hash of the id chooses them, so the choice is the same on every run.
    """
    labelled = documents.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003)
    counts = (
        chosen.select("lang", F.concat(F.lit(_PAD), "text").alias("text"))
        .mapInArrow(_context_counts, "lang string, run long, n long")
        .groupBy("lang", "run")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    if not counts.num_rows:
        return None
    return _compiled(counts)


def _compiled(counts: pa.Table) -> LanguageModel:
    encoded = counts["lang"].combine_chunks().dictionary_encode()
    names = encoded.dictionary.to_pylist()
    languages = tuple(sorted(names))
    lang = np.array([languages.index(x) for x in names])[encoded.indices.to_numpy()]
    runs, n = counts["run"].to_numpy(), counts["n"].to_numpy().astype(np.float64)
    kinds = np.stack([runs >> 24 & 255, runs >> 16 & 255, runs >> 8 & 255, runs & 255])

    common = np.argsort(-np.bincount(kinds[3], n, 256), kind="stable")[: MAX_SYMBOLS - 1]
    common = common[np.isin(common, kinds[3])]
    by_kind = np.zeros(256, np.int64)
    by_kind[common] = np.arange(1, len(common) + 1)
    third, second, first, symbol = by_kind[kinds]
    size = len(common) + 1
    several = len(languages)

    def counted(context: np.ndarray, contexts: int) -> np.ndarray:
        cells = (lang * contexts + context) * size + symbol
        return np.bincount(cells, n, several * contexts * size).reshape(several, contexts, size)

    def with_escapes(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """PPM's method C: a context escapes as often as it has met a new symbol."""
        total, kinds_seen = seen.sum(axis=2, keepdims=True), (seen > 0).sum(axis=2, keepdims=True)
        known = np.where(seen > 0, seen, kinds_seen * shorter) / np.maximum(total + kinds_seen, 1)
        return np.where(total > 0, known, shorter)

    p0 = with_escapes(counted(np.zeros_like(first), 1), np.full((several, 1, size), 1 / size))
    p1 = with_escapes(counted(first, size), p0)
    p2 = with_escapes(counted(second * size + first, size**2), np.tile(p1, (1, size, 1)))
    long_context = (third * size + second) * size + first
    often = np.bincount(long_context, n, size**3)
    kept = np.argsort(-often, kind="stable")[:MAX_CONTEXTS]
    kept = kept[often[kept] > 0]
    place = np.full(size**3, len(kept))
    place[kept] = np.arange(len(kept))
    p3 = with_escapes(counted(place[long_context], len(kept) + 1)[:, :-1], p2[:, kept % size**2])

    node = len(kept) + np.arange(size**3) % size**2
    node[kept] = np.arange(len(kept))
    bits = -np.log2(np.concatenate([p3, p2], axis=1)).astype(np.float32).reshape(several, -1)
    return LanguageModel(languages, by_kind[_KINDS].astype(np.uint8), (node * size).astype(np.int32), bits)


def with_language(documents: DataFrame, model: LanguageModel | None, name: str = "language") -> DataFrame:
    """``documents`` with a column ``name``: a struct of ``lang`` and ``score``.

    ``lang`` is ``und`` with score 0 where the text is NULL or has no letter, or where nothing
    could be learned. ``score`` is the share of the predicted language's likelihood in that of
    all languages. A tie goes to the language first in alphabetical order. A column of that name
    is replaced.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return documents.withColumn(name, unknown)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        lengths = model.code_lengths(as_bytes(texts))
        best = lengths.argmin(axis=1)
        spare = np.minimum(lengths - lengths.min(axis=1, keepdims=True), 1000.0)
        score = 1 / np.exp2(-spare).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(model.languages).take(pa.array(best)), pa.array(score)], names=["lang", "score"])

    # Declared nondeterministic, it runs once per text even where a later filter asks for its result.
    guess = predicted.asNondeterministic()(F.concat(F.lit(_PAD), F.coalesce("text", F.lit(""))))
    return documents.withColumn(name, guess).withColumn(name, F.when(has_letter(), F.col(name)).otherwise(unknown))


def has_letter() -> Column:
    """Whether the column ``text`` has a letter; false for NULL."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored document, learned from three quarters of them.

    Documents whose id has a CRC-32 of remainder 2 by 4 are held out of training.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    return with_language(documents.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )
