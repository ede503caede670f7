"""Text quality by supervised subword embeddings.

A text is the average of learned vectors of its words and of its character n-grams, both hashed
into a fixed number of buckets. A softmax over that average gives the probability that the text
is good. Vectors and output layer are trained together by stochastic gradient descent in numpy.

Average and output layer are both linear, so for scoring each bucket's vector is reduced to the
one number by which it moves the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.tables import as_bytes, sums_between, text_blocks
from cardsieve.sources.tables import read_table

#: Training takes about this many labelled documents of each class, chosen by a hash of their id.
SAMPLE_PER_CLASS = 2_500
BUCKETS = 1 << 15
DIMENSIONS = 8
EPOCHS = 12
GOOD_FROM = 0.3
_GRAMS = (3, 5)
_FACTOR = np.uint32(2654435761)


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, text numbers) of the words and of each length of n-grams; none crosses texts."""
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    value = data.astype(np.uint32) + np.uint32(1)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)

    space = (data == 32) | ((data >= 9) & (data <= 13))
    first = np.ones(len(data), bool)
    first[1:] = text[1:] != text[:-1]
    begins = np.flatnonzero(~space & (first | np.concatenate(([True], space[:-1]))))
    if len(begins):
        place = np.arange(len(data)) - np.repeat(np.concatenate(([0], begins)), np.diff(np.concatenate(([0], begins, [len(data)]))))
        powers = np.cumprod(np.full(64, 16777619, np.uint32), dtype=np.uint32)
        letters = np.where(space, np.uint32(0), value * powers[place & 63])
        yield np.add.reduceat(letters, begins, dtype=np.uint32) * _FACTOR >> shift, text[begins]
    for width in _GRAMS:
        if len(data) < width:
            continue
        gram = np.zeros(len(data) - width + 1, np.uint32)
        for i in range(width):
            gram = gram * np.uint32(257) + value[i : len(data) - width + 1 + i]
        whole = text[: len(gram)] == text[width - 1 :]
        yield (gram * _FACTOR + np.uint32(width) >> shift)[whole], text[: len(gram)][whole]


def _bucket_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each labelled text, its buckets and the share of its features in each."""
    for batch in batches:
        row = 0
        for data, offsets in text_blocks(as_bytes(batch.column("text"))):
            several = len(offsets) - 1
            cells = [text.astype(np.int64) * BUCKETS + bucket for bucket, text in _features(data, offsets)]
            cell, n = np.unique(np.concatenate(cells or [np.zeros(0, np.int64)]), return_counts=True)
            text = cell // BUCKETS
            share = (n / np.bincount(text, n, several)[text]).astype(np.float32)
            ends = np.searchsorted(text, np.arange(several + 1)).astype(np.int32)
            buckets = pa.ListArray.from_arrays(ends, pa.array((cell % BUCKETS).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, several), batch.column("label").slice(row, several), buckets, pa.ListArray.from_arrays(ends, share)],
                names=["doc_id", "label", "buckets", "shares"],
            )
            row += several


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the log-odds of a good text, and the log-odds of a text without features."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text (binary, no NULLs) is good."""
        found = []
        for data, offsets in text_blocks(texts):
            total, n = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for bucket, text in _features(data, offsets):
                ends = np.searchsorted(text, np.arange(len(offsets)))
                total += sums_between(self.weights[bucket], ends)
                n += np.diff(ends)
            found.append(1 / (1 + np.exp(-(total / np.maximum(n, 1) + self.bias))))
        return np.concatenate(found) if found else np.zeros(0)


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_CLASS) -> QualityModel:
    """A model of which ``documents`` (doc_id, text) have quality 1 in ``labels`` (doc_id, quality).

    About ``sample`` labelled documents of each class are taken, or all where there are fewer;
    the prior of the classes is put back afterwards. Rows with a NULL label are left out, and a
    document labelled twice counts twice. Without any labelled row every text scores 0.5.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    sizes = dict(known.groupBy("label").count().collect())
    if not sizes:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    share = F.when(F.col("label") == 1, min(1.0, sample / sizes.get(1, 1))).otherwise(min(1.0, sample / sizes.get(0, 1)))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # the sample's size bounds it
        .select(F.col("doc_id").cast("long"), "label", "text")
        .mapInArrow(_bucket_shares, "doc_id long, label int, buckets array<int>, shares array<float>")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
        .combine_chunks()
    )
    if not rows.num_rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return _trained(rows, np.array([sizes.get(0, 0), sizes.get(1, 0)], float))


def _trained(rows: pa.Table, sizes: np.ndarray) -> QualityModel:
    label = rows["label"].to_numpy()
    lists = rows["buckets"].combine_chunks() if rows["buckets"].num_chunks != 1 else rows["buckets"].chunk(0)
    ends = lists.offsets.to_numpy()
    buckets = lists.values.to_numpy()
    shares = rows["shares"].combine_chunks() if rows["shares"].num_chunks != 1 else rows["shares"].chunk(0)
    shares = shares.values.to_numpy()

    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    output, bias = random.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    taken = np.bincount(label, minlength=2)
    steps, step = EPOCHS * -(-len(label) // 16), 0
    for _ in range(EPOCHS):
        order = random.permutation(len(label))
        for some in np.array_split(order, -(-len(order) // 16)):
            rate = 1 - step / steps
            step += 1
            widths = ends[some + 1] - ends[some]
            at = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in some])
            owner = np.repeat(np.arange(len(some)), widths)
            bucket, weight = buckets[at], shares[at]
            part = vectors[bucket] * weight[:, None]
            average = np.stack([np.bincount(owner, part[:, k], len(some)) for k in range(DIMENSIONS)], axis=1)
            odds = average @ output + bias
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(some)), label[some]] -= 1
            back = error @ output.T
            output -= 0.5 * rate * average.T @ error / len(some)
            bias -= 0.05 * rate * error.mean(axis=0)
            for k in range(DIMENSIONS):
                vectors[:, k] -= 20 * rate * np.bincount(bucket, weight * back[owner, k], BUCKETS)
    prior = 0.0
    if taken.all() and sizes.all():
        prior = np.log(sizes[1] / sizes[0]) - np.log(taken[1] / taken[0])
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0] + prior))


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with a column ``quality_score`` from 0 to 1; NULL texts count as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(as_bytes(texts)))

    return documents.withColumn("quality_score", scored("text"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every stored document, learned from four fifths of the labels.

    Documents whose id has a CRC-32 divisible by 5 are held out of training.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return with_quality(documents.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id",
        "held_out",
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
