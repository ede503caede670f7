"""Helpers the corpus operators share: unused column names, and bounded blocks of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text that numpy steps hold at once; their working arrays take some ten times as much.
BLOCK_BYTES = 2 << 20


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def as_bytes(texts: pa.Array) -> pa.Array:
    """The UTF-8 bytes of a string array, with NULL as empty."""
    return texts.fill_null("").cast(pa.binary())


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of ``texts`` (binary, no NULLs) in blocks of whole texts.

    Each block is (bytes, offsets) with one offset more than texts. A block holds up to ``most``
    bytes, or a single longer text.
    """
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        stop = min(stop, len(texts))
        yield data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` from each offset to the next; empty ranges give 0."""
    totals = np.zeros(len(offsets) - 1, np.float64)
    filled = offsets[1:] > offsets[:-1]
    if filled.any():
        totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.float64)
    return totals
