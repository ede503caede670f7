"""Removal of long byte strings that occur more than once in a corpus, by suffix arrays.

Sorting all suffixes of a large corpus in one place is impossible, so equal strings are first
brought together:

1. Every window of ``length`` bytes is represented by its anchor, the gram with the smallest hash
   inside it. Equal windows have equal anchors. Neighbouring windows share their anchor, so a
   document is a short list of regions, one for each anchor.
2. Only regions whose anchor occurs elsewhere can hold a repeat. Equal regions are merged; all
   their windows are repeated.
3. The others are sorted by anchor and cut into shards. Each shard builds the suffix array of its
   regions by Larsson-Sadakane refinement and the common prefixes of neighbours by Kasai's rule,
   and finds its repeated windows.
4. An anchor may be so frequent that its regions fill several shards. Windows of a shard's first
   and last anchor are therefore merged across shards: each shard hands over their distinct hashes
   in ranges, and those of a range are looked up in each other by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.tables import as_bytes
from cardsieve.operators.joins import join_unique
from cardsieve.plans.runs import saved
from cardsieve.sources.tables import read_table

#: Strings of this many bytes are removed when they start in more than one place.
LENGTH = 400
_PLACE_BITS = 24
_STARTS_AT_ONCE = 1 << 21
#: Bytes of regions that are sorted at once.
SHARD_BYTES = 3 << 20
#: Ranges of hashes in which shards are merged; a range of one of them is all that a merging step holds.
_MERGE_BITS = 10
#: Stands for a missing doc_id between the steps.
_NO_ID = -(1 << 63)
_FACTORS = (np.arange(1, 40, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, built from strings half as long."""
    level, width, hashes = 0, 1, data.astype(np.uint64) + np.uint64(1)
    while 2 * width <= length:
        hashes = hashes[:-width] * _FACTORS[level] + hashes[width:]
        hashes ^= hashes >> np.uint64(31)
        level, width = level + 1, 2 * width
    if width < length:
        hashes = hashes[: len(data) - length + 1] * _FACTORS[level] + hashes[length - width :]
    return _mixed(hashes)


def regions(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, anchor) of each run of window starts that share an anchor; anchors as signed hashes."""
    gram = 1 << max(2, (length // 6).bit_length() - 1)
    span = length - gram + 1
    found = []
    for start in range(0, len(data) - length + 1, _STARTS_AT_ONCE):
        part = data[start : start + _STARTS_AT_ONCE + length - 1]
        hashes = _string_hashes(part, gram)
        low = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) + np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        windows = len(part) - length + 1
        low = np.minimum(low[:windows], low[span - width : span - width + windows])
        anchor = (low & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
        last = np.concatenate((first[1:] - 1, [windows - 1]))
        found.append((first + start, last + start, hashes[anchor[first]].view(np.int64)))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(x) for x in zip(*found))


def _heads(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    head = np.zeros(len(data), np.uint64)
    for i in range(8):
        head = head << np.uint64(8) | padded[i : len(data) + i]
    return head


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``data`` in the order of their first ``depth`` bytes at least.

    Larsson-Sadakane refinement: suffixes sorted by their first h bytes are sorted by 2h through
    the ranks of the suffixes h further on, and only those still tied are looked at again.
    """
    size = len(data)
    head = _heads(data)
    # Places fit 32 bits, which halves the memory that sorting moves around.
    order = np.argsort(head).astype(np.int32)
    head = head[order]
    new = np.concatenate(([True], head[1:] != head[:-1]))
    rank = np.empty(size + 1, np.int32)
    rank[size] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size, dtype=np.int32), 0))
    tied = np.flatnonzero(~new | ~np.concatenate((new[1:], [True]))).astype(np.int32)
    step = 8
    while step < depth and len(tied):
        some = order[tied]
        key = rank[some].astype(np.int64) * (size + 1) + rank[np.minimum(some + step, size)] + 1
        inner = np.argsort(key)
        some, key = some[inner], key[inner]
        order[tied] = some
        new = np.concatenate(([True], key[1:] != key[:-1]))
        rank[some] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~new | ~np.concatenate((new[1:], [True]))]
        step *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the one before it, counted up to ``most`` at least.

    By Kasai's rule a suffix shares at least one byte less than the suffix one position before it.
    Where that one has the same neighbour one position before, and shares its first byte with it,
    the suffix shares exactly one byte less. So only the others are compared.
    """
    size = len(data)
    before = np.full(size, -1, np.int32)
    before[order[1:]] = order[:-1]
    follows = np.zeros(size, bool)
    follows[1:] = (before[1:] > 0) & (before[:-1] >= 0) & (before[1:] == before[:-1] + 1) & (data[:-1] == data[before[:-1]])
    ask = np.flatnonzero(~follows)
    shared = np.zeros(size, np.int64)
    # A run of followers needs its first suffix's full length: the threshold plus the run.
    need = np.full(size, most)
    need[ask] += np.diff(np.concatenate((ask, [size])))
    ask = ask[before[ask] >= 0]
    head, here, there, stop = _heads(data), ask, before[ask], ask + need[ask]
    while len(here):
        differ = head[here] ^ head[there]
        last = (differ != 0) | (here + 8 >= stop) | (np.maximum(here, there) + 8 >= size)
        ends = here[last]
        for bits in range(0, 64, 8):
            ends = ends + (differ[last] >> np.uint64(bits) == 0)
        shared[ask[last]] = ends - ask[last]
        ask, here, there, stop = ask[~last], here[~last] + 8, there[~last] + 8, stop[~last]
    # Zeros after the end are no bytes of a suffix.
    shared = np.minimum(shared, size - np.maximum(np.arange(size), before))
    leader = np.maximum.accumulate(np.where(follows, 0, np.arange(size)))
    return np.maximum(shared[leader] - (np.arange(size) - leader), 0)[order]


def _shard(rows: list[tuple], length: int) -> Iterator[tuple]:
    """The repeated windows of one shard's regions, and the hashes of those that other shards may hold.

    ``rows`` are (doc_id, content, first, anchor, copies, bytes). Results are (doc_id, content,
    first, last, range, windows): without a range, a run of repeated windows; with one, the windows
    to merge in it, as packed rows of (hash, doc_id, content, first, known).
    """
    data = np.frombuffer(b"".join(r[5] for r in rows), np.uint8)
    sizes = np.array([len(r[5]) for r in rows])
    begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    order = suffix_array(data, length)
    group = np.empty(len(data), np.int64)
    group[order] = np.cumsum(common_prefixes(data, order, length) < length)
    owner = np.repeat(np.arange(len(rows)), sizes)
    window = np.arange(len(data)) - begins[owner] <= (sizes - length)[owner]
    copies = np.array([r[4] for r in rows])
    repeated = np.bincount(group[window], copies[owner[window]], len(data) + 1)[group] > 1
    hashes = _string_hashes(data, length).view(np.int64)
    edge, merging = {rows[0][3], rows[-1][3]}, []
    for (doc, content, first, anchor, n, text), begin in zip(rows, begins):
        flags = repeated[begin : begin + len(text) - length + 1]
        if n == 1:
            steps = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False]))))
            for a, b in zip(steps[::2], steps[1::2]):
                yield doc, content, first + int(a), first + int(b) - 1, None, None
        if anchor in edge:
            row = np.empty((len(flags), 5), np.int64)
            row[:, 0], row[:, 4] = hashes[begin : begin + len(flags)], flags
            row[:, 1:4] = doc, content, first
            row[:, 3] += np.arange(len(flags))
            merging.append(row)
    merging = np.concatenate(merging)
    merging = merging[np.argsort(merging[:, 0])]
    # One row for each hash is enough: windows not known to be repeated are unique in their shard.
    merging = merging[np.concatenate(([True], merging[1:, 0] != merging[:-1, 0]))]
    part = merging[:, 0] >> 64 - _MERGE_BITS
    for some in np.split(merging, np.flatnonzero(np.diff(part)) + 1):
        yield None, None, None, None, int(some[0, 0] >> 64 - _MERGE_BITS), some.tobytes()


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that another shard has too, and that their own shard didn't know to be repeated; batches come sorted by range."""

    def matches(shards: list[bytes]) -> Iterator[pa.RecordBatch]:
        shards = [np.frombuffer(x, np.int64).reshape(-1, 5) for x in shards]
        hashes = np.sort(np.concatenate([x[:, 0] for x in shards]))
        for rows in shards:
            several = np.searchsorted(hashes, rows[:, 0], "right") - np.searchsorted(hashes, rows[:, 0]) > 1
            rows = rows[several & (rows[:, 4] == 0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, i].copy()) for i in (1, 2, 3, 3)], names=["doc_id", "content", "first", "last"])

    held, part = [], None
    for batch in batches:
        for here, windows in zip(batch.column(0).to_pylist(), batch.column(1)):
            if here != part:
                if len(held) > 1:
                    yield from matches(held)
                held, part = [], here
            held.append(windows.as_py())
    if len(held) > 1:
        yield from matches(held)


def _arrow(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _repeated_windows(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """(candidates, spans): the rows whose anchors occur elsewhere, and their runs of repeated window starts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents, found = batch.column(0), batch.column(1), []
            for i, text in enumerate(as_bytes(batch.column(2))):
                first, last, anchor = regions(np.frombuffer(text.as_buffer(), np.uint8), length)
                found.append((np.full(len(first), i), first, last, anchor))
            row, first, last, anchor = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), contents.take(pa.array(row)), first, last, anchor], names=["doc_id", "content", "first", "last", "anchor"])

    cuts = saved(texts.select("doc_id", "content", "text").mapInArrow(cut, "doc_id long, content long, first long, last long, anchor long"), "regions")
    shared = cuts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    # A passage in a third of all documents has as many regions at one anchor; the join spreads them.
    lists = join_unique(cuts, shared, ["anchor"], "inner").groupBy("doc_id", "content").agg(F.collect_set(F.struct("first", "last", "anchor")).alias("regions"))
    same = texts["doc_id"].eqNullSafe(lists["doc_id"]) & (texts["content"] == lists["content"])
    candidates = saved(texts.join(lists, same).select(texts["doc_id"], texts["content"], "text", "regions"), "repeat-candidates")

    # The bytes are taken before the regions are listed, so once for each text and not for each region.
    data = candidates.select("doc_id", "content", F.col("text").cast("binary").alias("data"), "regions")
    region = data.select("doc_id", "content", "data", F.explode("regions").alias("r")).select(
        "doc_id", "content", "r.*", F.substring("data", F.col("r.first").cast("int") + 1, (F.col("r.last") - F.col("r.first")).cast("int") + length).alias("bytes")
    )
    region = region.withColumn("region", F.unhex(F.md5("bytes")))
    merged = region.groupBy("region").agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct("doc_id", "content", "first", "anchor", "bytes")).alias("r"))
    merged = saved(merged.select("r.doc_id", "r.content", "r.first", "r.anchor", "copies", "r.bytes", "region"), "distinct-regions")
    copied = region.drop("bytes").join(merged.where("copies > 1").select("region"), "region").select("doc_id", "content", "first", "last")

    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "content", "first", "last", "range")] + [("windows", pa.binary())])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            rows, size = [], 0
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    rows.append(row)
                    size += len(row[5])
                    if size >= SHARD_BYTES:
                        yield from _shard(rows, length)
                        rows, size = [], 0
            if rows:
                yield from _shard(rows, length)

        yield from _arrow(found(), schema)

    shards = merged.repartitionByRange("anchor", "region").sortWithinPartitions("anchor", "region").drop("region")
    windows = saved(shards.mapInArrow(sort, "doc_id long, content long, first long, last long, range long, windows binary"), "repeated-windows")
    ranges = windows.where("range IS NOT NULL").select("range", "windows").repartition("range").sortWithinPartitions("range")
    across = ranges.mapInArrow(_merged, "doc_id long, content long, first long, last long")
    runs = windows.where("range IS NULL").select("doc_id", "content", "first", "last")
    return candidates, runs.union(across).union(copied)


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` (doc_id, text) with what remains of each text, as (doc_id, n_bytes, n_removed, n_spans, kept).

    A byte goes when it lies in a string of ``length`` bytes, at least 24, that also starts
    elsewhere in the corpus, the same document included; every copy goes. ``n_spans`` counts the
    removed runs, and ``kept`` has the remaining bytes. NULL texts count as empty; repeated rows
    are copies of each other.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    candidates, spans = _repeated_windows(texts, length)
    spans = spans.groupBy("doc_id", "content").agg(F.collect_set(F.struct("first", "last")).alias("spans")).toDF("_id", "_content", "spans")

    @F.arrow_udf("struct<n_removed: bigint, n_spans: bigint, kept: binary>")
    def removed(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for text, runs in zip(as_bytes(texts), spans):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            for run in runs.as_py() or ():
                edge[run["first"]] += 1
                edge[run["last"] + length] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            found.append((int(gone.sum()), int((np.diff(np.concatenate(([0], gone))) > 0).sum()), data[~gone].tobytes()))
        kinds = {"n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        columns = list(zip(*found)) or [[], [], []]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    # Only texts with repeats pass through Python.
    same = texts["doc_id"].eqNullSafe(F.col("_id")) & (texts["content"] == F.col("_content"))
    hit = candidates.join(spans, candidates["doc_id"].eqNullSafe(F.col("_id")) & (candidates["content"] == F.col("_content")))
    hit = hit.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.asNondeterministic()("text", "spans").alias("r"))
    whole = texts.join(spans, same, "left_anti").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.encode("text", "UTF-8").alias("kept")
    )
    kept = hit.select("doc_id", "n_bytes", "r.n_removed", "r.n_spans", "r.kept").union(whole)
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every stored document repeats elsewhere, with a digest of what remains."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
