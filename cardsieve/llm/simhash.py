"""Near-duplicate documents by SimHash fingerprints, found through an anchor-point covering.

A document's 64-bit fingerprint sums up its word shingles; fingerprints of similar texts differ
in few bits. Two fingerprints that differ in at most three bits differ in at most one bit of
one of their halves. In each half, the codewords of the perfect [31, 26] Hamming code serve as
anchors: every 31-bit word lies within one bit of exactly one anchor (the covering radius), its
home. A word at most one bit away lies within two bits of that anchor. So every fingerprint is
filed at its home anchor and looked up at the sixteen anchors within two bits, and only
fingerprints that meet at an anchor are compared.

Equal fingerprints are merged before that. A fingerprint then has at most 43,744 others within
three bits, so the links grow with the input and not with the square of a group of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardsieve.llm.tables import as_bytes
from cardsieve.operators.components import connected_components
from cardsieve.operators.joins import join_unique
from cardsieve.plans.runs import saved
from cardsieve.sources.tables import read_table

MAX_BITS = 3
SHINGLE_WORDS = 3
_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: each bit is the majority vote of the shingles' hashes.

    Words are cut at ASCII white space and A-Z lower-cased. Repeated shingles vote repeatedly,
    a text of fewer than ``width`` words is one shingle, and a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, shingles, _SHINGLES_AT_ONCE):
        part = words[start : start + _SHINGLES_AT_ONCE + width - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.array([xxh64_intdigest(s, _HASH_SEED) for s in joined], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > shingles, bitorder="little").tobytes(), "little")


def fingerprint_column(width: int = SHINGLE_WORDS):
    """A column function giving each text's fingerprint as a signed long."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(text.as_py(), width) for text in as_bytes(texts)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one long column without repeats. ``max_bits`` is 3 at most, as far as
    the anchors reach.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors find fingerprints of up to 3 differing bits")
    # Bit k of the syndrome is the parity of the word's bits at the positions (from 1) that have bit k.
    masks = [sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)]
    syndrome = " + ".join(f"{1 << k} * (bit_count(word & {mask}L) % 2)" for k, mask in enumerate(masks))
    words = (
        fingerprints.toDF("fingerprint")
        .select("fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("half"))
        .selectExpr("fingerprint", "half", "shiftrightunsigned(fingerprint, 32 * half) & 2147483647L AS word")
        .selectExpr("fingerprint", "half", "word", f"CAST({syndrome} AS int) AS syndrome")
    )
    bit = "shiftright(shiftleft(1L, {0}), 1)".format
    homes = words.selectExpr("fingerprint AS a", f"(word ^ {bit('syndrome')}) + shiftleft(CAST(half AS long), 32) AS anchor")
    near = (
        words.selectExpr("*", "explode(sequence(0, 31)) AS flip")
        .where("flip = 0 OR flip < (flip ^ syndrome)")
        .selectExpr(
            "fingerprint AS b",
            f"(word ^ {bit('flip')} ^ {bit('(flip ^ syndrome)')}) + shiftleft(CAST(half AS long), 32) AS anchor",
        )
    )
    # Spark's size estimate ignores that near is sixteen times its input, so without the hint it may be broadcast.
    return homes.join(near.hint("merge"), "anchor").where(f"a < b AND bit_count(a ^ b) <= {max_bits}").select("a", "b").distinct()


def _fingerprinted(documents: DataFrame, width: int) -> DataFrame:
    rows = documents.select("doc_id", F.xxhash64("text").alias("content"), fingerprint_column(width)("text").alias("fingerprint"))
    return saved(rows, "fingerprints")


def _fingerprint_groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, first_doc, first_content, component_id): of each fingerprint's component, the first document."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content"))
    classes = saved(rows.groupBy("fingerprint").agg(first.alias("first")), "fingerprint-classes")
    linked = connected_components(close_fingerprints(classes.select("fingerprint"), max_bits))
    linked = linked.withColumnRenamed("node", "fingerprint")
    lowest = linked.join(classes, "fingerprint").groupBy("root").agg(F.min("first").alias("lowest"))
    lowest = linked.join(lowest, "root").select("fingerprint", "lowest")
    return classes.join(lowest, "fingerprint", "left").select("fingerprint", F.coalesce("lowest", "first").alias("first"))


def near_duplicate_components(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits.
    ``component_id`` is the smallest doc_id reachable over links; it is NULL only where no
    document of the component has an id. NULL and empty texts share fingerprint zero and are
    linked like any others. Repeated rows stay, each with its own result row.
    """
    rows = _fingerprinted(documents, width)
    groups = _fingerprint_groups(rows, max_bits)
    # Copies make the saved rows so small on disk that Spark would broadcast them all; this join never does.
    return join_unique(rows, groups, ["fingerprint"], "inner").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def without_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each component: the one with the smallest doc_id.

    Rows without an id stay only where their component has no other. Of rows that repeat both id
    and text, one stays.
    """
    groups = _fingerprint_groups(_fingerprinted(documents, width), max_bits)
    keep = groups.select("first.doc_id", "first.content").distinct().toDF("keep_id", "keep_content")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("content"))
    kept = rows.join(keep, F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("content") == F.col("keep_content")), "left_semi")
    repeats = Window.partitionBy("doc_id", "content").orderBy("content")
    return kept.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its fingerprint and its component of near-duplicates."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))
