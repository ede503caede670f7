"""Benchmark items that stand in training documents, found by size-partitioned MinHash containment search.

An item is contained in a document when most of its word shingles occur there. Items are short
and documents can be very long, so the sketch of a whole document would say nothing about an
item. Items are therefore partitioned by size, and for each partition documents are sketched in
blocks as long as its largest items. The MinHash of a block combines those of the two half as
long, so every shingle is hashed once for all partitions.

A single equal minimum makes a document a candidate. An item's shingles may be spread over
blocks; what matters is their total share. With 48 minima an item of three shingles, the shortest
that is looked up by minima, is missed with a probability under one in a billion. Items of one or
two shingles are looked up by the hashes of the shingles themselves, so none is missed. Candidates
are then checked by exact containment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.plans.runs import saved
from cardsieve.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINED = 0.8
MINIMA = 48
#: The smallest block in shingles; partitions double it up to the largest item.
SMALLEST_BLOCK = 8
#: Items of up to this many shingles are looked up by each shingle, in a partition of blocks of one.
FEW_SHINGLES = 2
#: The filter of item minima: a fixed 4 MB, however many items there are. A full one only lets more candidates through.
_FILTER_BITS = 25
_TEXT_CHARS = 1 << 20
_RANDOM = np.random.default_rng(11)
_PLACE_FACTORS = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS, _FACTORS = _RANDOM.integers(1, 2**31, (2, MINIMA, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_HASHES_AT_ONCE = 1 << 13


#: For each character of the basic plane: whether it belongs to words, and its lower-case form where that is one character.
_IN_WORDS = np.array([chr(i).isalnum() for i in range(1 << 16)])
_LOWER = np.array([ord(chr(i).lower()) if len(chr(i).lower()) == 1 else i for i in range(1 << 16)], np.uint32)


def _letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's code points in lower case, and which of them belong to words."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    far = np.flatnonzero(points >= 1 << 16)
    near = np.where(points < 1 << 16, points, 0) if len(far) else points
    lower, inside = _LOWER[near], _IN_WORDS[near]
    if len(far):
        lower[far] = [ord(chr(x).lower()) for x in points[far]]
        inside[far] = [chr(x).isalnum() for x in points[far]]
    return lower, inside


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def shingle_hashes(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of a text's word shingles in order.

    Words are runs of letters and digits without case. A text of fewer than ``width`` words has
    one shingle, all of its words; a text without words has none.
    """
    words = []
    start = 0
    while start < len(text):
        stop = start + _TEXT_CHARS
        while stop < len(text) and text[stop].isalnum():
            stop += 1
        points, inside = _letters(text[start:stop])
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
        begins, ends = edges[::2], edges[1::2]
        if len(begins):
            place = np.arange(len(points)) - np.repeat(np.concatenate(([0], begins)), np.diff(np.concatenate(([0], begins, [len(points)]))))
            letters = points * _PLACE_FACTORS[place & 255]
            letters[~inside] = 0
            words.append(_mixed(np.add.reduceat(letters, begins)))
        start = stop
    if not words:
        return np.zeros(0, np.uint64)
    words = np.concatenate(words)
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i]
    return _mixed(shingles)


def _halved(minima: np.ndarray) -> np.ndarray:
    """The minima of blocks twice as long; an odd last block stays as it is."""
    pairs = np.minimum(minima[:, : minima.shape[1] - 1 : 2], minima[:, 1::2])
    return np.concatenate([pairs, minima[:, -1:]], axis=1) if minima.shape[1] % 2 else pairs


def _minima(hashes: np.ndarray) -> np.ndarray:
    """The minima of each ``SMALLEST_BLOCK`` hashes, one row per hash function."""
    found, hashes = [], (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        minima = (hashes[start : start + _HASHES_AT_ONCE] ^ _SHIFTS) * _FACTORS
        for _ in range(SMALLEST_BLOCK.bit_length() - 1):
            minima = _halved(minima)
        found.append(minima)
    return np.concatenate(found, axis=1)


def _keys(minima: np.ndarray, block: int) -> np.ndarray:
    """One key for each minimum, which also tells hash functions and partitions apart."""
    return _mixed((minima.astype(np.uint64) << np.uint64(32)) + np.arange(len(minima), dtype=np.uint64)[:, None] * np.uint64(1 << 24) + np.uint64(block))


def _partition(shingles: int) -> int:
    """The block size of the items of this many shingles."""
    return 1 if shingles <= FEW_SHINGLES else max(SMALLEST_BLOCK, 1 << (shingles - 1).bit_length())


def _known(keys: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Those of ``keys`` that the filter of item keys lets through."""
    place = keys >> np.uint64(64 - _FILTER_BITS)
    return keys[(items[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)]


def _item_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch.column("item"), batch.column("item_text")):
            hashes = np.unique(shingle_hashes(text.as_py()))
            if len(hashes):
                block = _partition(len(hashes))
                keys = _mixed(hashes) if block == 1 else _keys(_minima(hashes).min(axis=1, keepdims=True), block).ravel()
                keys = keys.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(keys), pa.int64()), pa.array([block] * len(keys)), pa.array(keys)], names=["item", "block", "key"])


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit set of the items' keys, gathered as its non-zero words: half a million at most."""
    place = F.shiftrightunsigned("key", 64 - _FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(key, {64 - _FILTER_BITS}) & 63 AS int))")
    words = keys.select(F.shiftright(place, 6).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def _document_keys(text: str, blocks: list[int], items: np.ndarray) -> np.ndarray:
    """The document's keys that some item may have."""
    hashes = shingle_hashes(text)
    found = []
    if len(hashes) and 1 in blocks:
        found.append(_known(_mixed(hashes), items))
    if len(hashes) and max(blocks) > 1:
        block = SMALLEST_BLOCK
        minima = _minima(hashes)
        while True:
            if block in blocks:
                found.append(_known(_keys(minima, block).ravel(), items))
            if block >= max(blocks):
                break
            minima = _halved(minima)
            block *= 2
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def contained_items(documents: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(doc_id, item_id, containment) for every document that holds at least the share ``contained`` of an item's shingles.

    ``documents`` has doc_id and text, ``items`` has item_id and text. Shingles are sets, so
    repeats don't count. An item of fewer than five words is one shingle, which only a document
    of just these words has. Rows with a NULL text or without words are in no result; repeated
    rows give one result. Items and documents without an id are searched like all others, and
    have a NULL id in the result.
    """
    return _contained(documents, items, contained).drop("content").distinct()


def _contained(documents: DataFrame, items: DataFrame, contained: float) -> DataFrame:
    """As :func:`contained_items`, with ``content``, a hash of the document's text that tells those without an id apart."""
    wanted = items.select(F.col("item_id").cast("long"), F.col("text").alias("item_text")).where("item_text IS NOT NULL").distinct()
    # Items of equal hash would only be checked together.
    wanted = wanted.withColumn("item", F.xxhash64("item_id", "item_text"))
    keys = saved(wanted.mapInArrow(_item_keys, "item long, block long, key long"), "item-keys")
    blocks = sorted(row["block"] for row in keys.select("block").distinct().collect())
    none = documents.sparkSession.createDataFrame([], "doc_id long, content long, item_id long, containment double")
    if not blocks:
        return none
    known = _filter(keys)

    @F.arrow_udf("array<bigint>")
    def candidates(texts: pa.Array) -> pa.Array:
        found = [_document_keys(text.as_py() or "", blocks, known).view(np.int64) for text in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(found or [np.zeros(0, np.int64)]))

    # Declared nondeterministic, the search runs once and isn't repeated for the filter on its result.
    met = documents.select(F.col("doc_id").cast("long"), "text", candidates.asNondeterministic()("text").alias("keys")).where("size(keys) > 0")
    met = saved(met.withColumn("content", F.xxhash64("text")), "item-candidates")
    pairs = met.select("doc_id", "content", F.explode("keys").alias("key")).join(keys.select("key", "item"), "key")
    pairs = pairs.select("doc_id", "content", "item").distinct().join(wanted, "item")
    by_document = pairs.groupBy("doc_id", "content").agg(F.collect_list(F.struct("item_id", "item_text")).alias("items"))
    texts = met.select("doc_id", "content", "text").dropDuplicates(["doc_id", "content"])

    names, kinds = none.columns, [pa.int64(), pa.int64(), pa.int64(), pa.float64()]

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, content, text, wanted_here in zip(*batch.columns):
                inside = np.unique(shingle_hashes(text.as_py()))
                for item in wanted_here.as_py():
                    shingles = np.unique(shingle_hashes(item["item_text"]))
                    share = np.isin(shingles, inside, assume_unique=True).mean()
                    if share >= contained:
                        rows.append((doc.as_py(), content.as_py(), item["item_id"], float(share)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    same = texts["doc_id"].eqNullSafe(by_document["doc_id"]) & (texts["content"] == by_document["content"])
    checks = texts.join(by_document, same).select(texts["doc_id"], texts["content"], "text", "items")
    return checks.mapInArrow(checked, none.schema)


def without_contamination(documents: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """``documents`` without those that contain an item. A document is known by its id and its text."""
    found = _contained(documents, items, contained).select("doc_id", "content").distinct()
    same = documents["doc_id"].cast("long").eqNullSafe(found["doc_id"]) & (F.xxhash64(documents["text"]) == found["content"])
    return documents.join(found, same, "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document that holds a stored benchmark item, with the item and the share of it found."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
