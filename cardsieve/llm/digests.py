"""Document digests that stay close when a text is edited.

Triplets of bytes, taken with small gaps between them, are hashed into buckets and counted. The
digest says for each bucket in which quarter of that text's bucket counts it lies, and how long
the text is on a logarithmic scale. Gaps make triplets rarer than adjacent bytes would be, so the
digest follows the text rather than its language. Two digests are compared by how far apart their
quarters are; the result is bounded, whatever the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.tables import as_bytes, text_blocks

BUCKETS = 256
_GAPS = (0, 5, 11)
_FACTORS = (2654435761, 2246822519, 3266489917)
#: An average distance of this many quarters per bucket or more counts as no likeness; unrelated texts come near it.
_FARTHEST = 1.25
_TEXTS_AT_ONCE = 2_048


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many triplets of each text fall into each bucket."""
    texts, reach = len(offsets) - 1, _GAPS[-1]
    counts = np.zeros((texts, BUCKETS), np.int64)
    if len(data) > reach:
        mixed = np.zeros(len(data) - reach, np.uint32)
        for gap, factor in zip(_GAPS, _FACTORS):
            mixed ^= data[gap : len(data) - reach + gap].astype(np.uint32) * np.uint32(factor)
        bucket = mixed * np.uint32(668265263) >> np.uint32(24)
        text = np.repeat(np.arange(texts), np.diff(offsets))
        whole = text[: len(bucket)] == text[reach:]
        cells = text[: len(bucket)][whole] * BUCKETS + bucket[whole]
        counts += np.bincount(cells, minlength=texts * BUCKETS).reshape(texts, BUCKETS)
    return counts


def _digests(texts: pa.Array) -> list[str]:
    found = []
    for data, offsets in text_blocks(texts):
        for start in range(0, len(offsets) - 1, _TEXTS_AT_ONCE):
            ends = offsets[start : start + _TEXTS_AT_ONCE + 1]
            counts = _bucket_counts(data[ends[0] : ends[-1]], ends - ends[0])
            marks = [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]
            limits = np.partition(counts, marks, axis=1)[:, marks]
            quarter = (counts[:, :, None] > limits[:, None, :]).sum(axis=2, dtype=np.uint8).reshape(len(ends) - 1, -1, 4)
            packed = quarter[..., 0] | quarter[..., 1] << 2 | quarter[..., 2] << 4 | quarter[..., 3] << 6
            length = np.minimum(np.log2(np.diff(ends) + 1) * 8, 255).astype(np.uint8)
            found += [bytes(row).hex() for row in np.column_stack([length, packed])]
    return found


def text_digest(text: Column | str) -> Column:
    """The digest of a text column as hexadecimal digits; NULL counts as empty. Equal texts have equal digests."""

    @F.arrow_udf("string")
    def digested(texts: pa.Array) -> pa.Array:
        return pa.array(_digests(as_bytes(texts)), pa.string())

    return digested(text)


def digest_likeness(one: Column | str, other: Column | str) -> Column:
    """How alike two digests are, from 0 to 1; equal digests give 1, and a NULL digest gives NULL."""

    @F.arrow_udf("double")
    def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
        known = np.array([x.is_valid and y.is_valid for x, y in zip(a, b)], bool)

        def unpacked(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            text = "".join(digests.filter(pa.array(known)).to_pylist())
            rows = np.frombuffer(bytes.fromhex(text), np.uint8).reshape(-1, 1 + BUCKETS // 4)
            return rows[:, 0].astype(float), np.stack([rows[:, 1:] >> s & 3 for s in (0, 2, 4, 6)], axis=2).astype(np.int8)

        (length_a, quarters_a), (length_b, quarters_b) = unpacked(a), unpacked(b)
        apart = np.abs(quarters_a - quarters_b).mean(axis=(1, 2)) / _FARTHEST
        apart += np.minimum(np.abs(length_a - length_b) / 8, 4) / 40
        result = np.full(len(known), np.nan)
        result[known] = np.clip(1 - apart, 0, 1)
        return pa.array(result, mask=~known)

    return likeness(one, other)


def with_digest(documents: DataFrame, name: str = "digest") -> DataFrame:
    """``documents`` with the digest of its text in column ``name``."""
    return documents.withColumn(name, text_digest("text"))
