"""Skew-safe joins against a side that holds one row per key.

:func:`join_unique` attaches the columns of ``right`` (unique on ``keys``) to every row of
``left``. The right side is broadcast when its measured size fits the session's broadcast
budget, so ``left`` is never shuffled. Otherwise the join is a sort-merge join in which hot keys
are spread: a key with more than its share of a shuffle partition is salted into as many shares
as it fills, and its right row is repeated for each. Fewer keys than there are partitions can be
that hot, so their list is always small. Rows with a NULL key match nothing and are spread too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Per-row overhead assumed for a broadcast hash relation on top of the value bytes.
_ROW_OVERHEAD_BYTES = 48


def measured_bytes(df: DataFrame) -> int:
    """An estimate of ``df``'s size as a broadcast relation: UTF-8 bytes of its values plus overhead."""
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    total = sizes[0]
    for size in sizes[1:]:
        total = total + size
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(total), F.lit(0)).alias("b")).first()
    return int(row["b"]) + _ROW_OVERHEAD_BYTES * int(row["n"])


def _key_match(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def hot_key_shares(df: DataFrame, keys: Sequence[str]) -> list[tuple]:
    """(*keys, shares) of every key that fills more than one shuffle partition's share of ``df``'s rows.

    Counting is a map-side partial aggregate, so a hot key costs one row per task before the
    shuffle. Fewer rows than there are shuffle partitions reach the driver.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.where(_key_match(keys))
    share = keyed.count() / partitions
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > share)
    return [(*row[:-1], math.ceil(row["_n"] / share)) for row in counts.collect()]


def join_unique(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    budget_bytes: int = 0,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``left`` joined with ``right`` (one row per key) on ``keys``; ``how`` is ``inner`` or ``left``.

    ``budget_bytes`` is the broadcast budget (0 never broadcasts the whole right side).
    ``counted`` has the same keys as ``left`` where counting them there is cheaper. The result
    has ``left``'s columns followed by ``right``'s non-key columns, and reads ``left`` once.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    keys = list(keys)
    extra = [c for c in right.columns if c not in keys]
    columns = list(left.columns) + extra
    if budget_bytes > 0 and measured_bytes(right) <= budget_bytes:
        return left.join(F.broadcast(right), keys, how).select(*columns)

    spark = left.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_key_shares(left if counted is None else counted, keys)
    schema = StructType([*left.select(*keys).schema, StructField("_shares", IntegerType())])

    def with_shares(df: DataFrame) -> DataFrame:
        if not hot:
            return df.withColumn("_shares", F.lit(1))
        return df.join(F.broadcast(spark.createDataFrame(hot, schema)), keys, "left").fillna(1, ["_shares"])

    shares = F.when(_key_match(keys), F.col("_shares")).otherwise(partitions)
    salted = with_shares(left).withColumn("_salt", F.pmod(F.monotonically_increasing_id(), shares).cast("int"))
    repeated = with_shares(right).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
    return salted.join(repeated.drop("_shares").hint("merge"), [*keys, "_salt"], how).select(*columns)
