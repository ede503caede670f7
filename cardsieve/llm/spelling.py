"""Groups the spelling variants of a corpus's vocabulary.

Comparing every word with every other is out of the question, and so is looking up every string
one edit away, over some hundred letters. So words are compared in a reduced alphabet first:

1. Letters are hashed to a few symbols. Words one edit apart have reduced words at most one edit apart.
2. Every reduced word's full neighbourhood (each symbol replaced, deleted and inserted) is
   generated as 64-bit hashes, and joined with the reduced vocabulary.
3. The pairs found are checked on the words as they were written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import join_unique
from cardsieve.operators.matching import broadcast_budget
from cardsieve.plans.runs import saved

#: What words consist of: unaccented letters, and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
#: Words with fewer code points or occurrences take no part.
MIN_LENGTH = 6
MIN_COUNT = 5
#: A variant's form occurs at least this many times as often.
FORM_RATIO = 5
#: Symbols that letters are hashed to. More of them give more neighbours, fewer give more pairs to check.
SYMBOLS = 8
#: Neighbours that are generated at once.
_AT_ONCE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUES = (np.arange(1, SYMBOLS + 1, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)) ^ np.uint64(0x94D049BB133111EB)


def vocabulary(documents: DataFrame) -> DataFrame:
    """(word, n) of each word in ``documents`` (text) and its number of occurrences; A-Z count as a-z.

    A word is a maximal run of letters. Words that are shorter than ``MIN_LENGTH`` code points or
    occur less than ``MIN_COUNT`` times are left out, and NULL texts have none.
    """
    found = documents.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{MIN_LENGTH},}}"), F.lit(0))).alias("word"))
    # Occurrences are added up first, so only distinct words change their case.
    written = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    upper = "".join(map(chr, range(65, 91)))
    lowered = written.select(F.translate("word", upper, upper.lower()).alias("word"), "n")
    return lowered.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _hashes_from(values: np.ndarray, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hashes of the first 0, 1, ... symbols of each row, or of the last ones, and the powers used."""
    size = values.shape[1]
    powers = np.concatenate(([np.uint64(1)], np.cumprod(np.full(size + 1, _BASE))))
    if backwards:
        sums = np.cumsum(values[:, ::-1] * powers[:size], axis=1)[:, ::-1]
        return np.concatenate((sums, np.zeros((len(values), 1), np.uint64)), axis=1), powers
    # The hash of a prefix is taken from the right as well, so the prefix sum is scaled by the inverse power.
    inverse = np.cumprod(np.full(size, np.uint64(pow(int(_BASE), -1, 1 << 64))))
    sums = np.cumsum(values * inverse, axis=1) * powers[1 : size + 1]
    return np.concatenate((np.zeros((len(values), 1), np.uint64), sums), axis=1), powers


def reduced_hashes(symbols: np.ndarray) -> np.ndarray:
    """A hash of each row of symbols; all rows have the same length."""
    return _hashes_from(_VALUES[symbols], True)[0][:, 0]


def neighbour_hashes(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of each row of symbols and of everything one replaced, deleted or inserted symbol away.

    Neighbours of long rows come in several parts, and may then be repeated.
    """
    size = symbols.shape[1]
    values = _VALUES[symbols]
    (before, powers), after = _hashes_from(values, False), _hashes_from(values, True)[0]
    width = max(1, _AT_ONCE // (len(symbols) * (2 * SYMBOLS + 1)))
    for start in range(0, size + 1, width):
        at = np.arange(start, min(start + width, size + 1))
        inner = at[at < size]
        rest = size - inner - 1
        kept = before[:, inner]
        deleted = kept * powers[rest] + after[:, inner + 1]
        replaced = (kept * powers[rest + 1] + after[:, inner + 1])[..., None] + powers[rest][:, None] * _VALUES
        inserted = (before[:, at] * powers[size - at + 1] + after[:, at])[..., None] + powers[size - at][:, None] * _VALUES
        found = np.sort(np.concatenate([x.reshape(len(symbols), -1) for x in (deleted, replaced, inserted)], axis=1), axis=1)
        new = np.concatenate((np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]), axis=1)
        yield np.nonzero(new)[0], found[new]


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, symbols) of the words of each length, in blocks of bounded size."""
    texts = words.to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        most = max(1, _AT_ONCE // int((size + 1) * (2 * SYMBOLS + 1)))
        for start in range(0, len(places), most):
            some = places[start : start + most]
            codes = np.frombuffer("".join(texts[i] for i in some).encode("utf-32-le"), np.uint32).reshape(len(some), size)
            yield some, ((codes.astype(np.uint64) * _BASE) >> np.uint64(40)).astype(np.int64) % SYMBOLS


def _near_pairs(words: DataFrame) -> DataFrame:
    """(id, other, other_n): each of ``words`` (id, word, n) with the words that differ by one code point."""

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(len(batch), np.uint64)
            for places, symbols in _by_length(batch.column(1)):
                keys[places] = reduced_hashes(symbols)
            yield batch.append_column("key", pa.array(keys.view(np.int64)))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for places, symbols in _by_length(batch.column(1)):
                for row, found in neighbour_hashes(symbols):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[places[row]]), pa.array(found.view(np.int64))], names=["id", "key"])

    around = words.select("id", "word").mapInArrow(neighbours, "id long, key long")
    known = words.mapInArrow(reduced, "other_id long, other string, other_n long, key long")
    # The vocabulary is the smaller side by far, so its part is looked up and nothing is sorted.
    met = around.join(known.hint("shuffle_hash"), "key").where("id != other_id").select("id", "other", "other_n")
    near = met.join(words.select("id", "word").hint("merge"), "id").where(F.levenshtein("word", "other", 1) == 1)
    return near.select("id", "other", "other_n").distinct()


def spelling_variants(documents: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word in the vocabulary of ``documents`` (text).

    Two words are near if one inserted, deleted or replaced code point turns one into the other;
    ``n_near`` counts a word's near words. Its ``form`` is the most frequent of them (of equals, the
    first in code-point order) if that occurs at least ``FORM_RATIO`` times as often, else NULL.
    ``root`` is where following forms ends, the word itself if it has none.
    """
    words = saved(vocabulary(documents), "vocabulary")
    words = saved(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = _near_pairs(words).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "id", "left")
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    found = saved(found, "spelling-forms")
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    rooted = join_unique(found, roots, ["word"], "left", broadcast_budget(documents.sparkSession))
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, root) with each root replaced by the end of its own chain.

    Every step doubles how far each word looks. Counts grow along a chain, so it has no loops.
    """
    forms = saved(forms, "spelling-roots")
    while True:
        further = forms.toDF("root", "next")
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        ahead = join_unique(forms, further, ["root"], "left", broadcast_budget(forms.sparkSession))
        forms = saved(ahead.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
