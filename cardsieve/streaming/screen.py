"""Continuous screening of landed transaction files with Structured Streaming.

Landed files are read as a stream of whole files (each file a row, cut into numbered lines),
parsed, labelled and matched against the watchlist. The screening stream loads and measures the
watchlist for each micro-batch, so a refreshed watchlist applies from the next batch on; the
running counts and the card alerts keep the watchlist they started with. Progress and aggregation state live in the
checkpoint folder, so a stopped query resumes where it left off and every landed file is
processed exactly once.

Each micro-batch writes into a folder named by its batch id with ``overwrite``: if a batch is
re-run after a failure, it replaces its own earlier attempt instead of adding to it, which makes
the sinks exactly-once together with the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.operators.labels import sanitize
from cardsieve.operators.matching import WatchlistJoin, match_watchlist, resolve_join
from cardsieve.schemas import CARD, CARD_ALERTS, IP, REJECTED_LINES, SANITIZED, STATE, VENDOR
from cardsieve.sources.landed import (
    landed_path,
    parse_transaction_lines,
    quarantine_transaction_lines,
    split_whole_files,
)


def landed_file_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of ``file_name, line_no, value, landed_at`` rows from whole text files landing under ``landing_dir``.

    ``landed_at`` is the time the file was last written. Files are taken oldest first; ``max_files_per_trigger`` bounds the files per micro-batch.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("latestFirst", False)
        .schema("value string")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed_at = F.col("_metadata.file_modification_time").alias("landed_at")
    files = reader.load(landing_dir).select("value", landed_path().alias("file_name"), landed_at)
    return split_whole_files(files, keep=("landed_at",))


def _start(df_writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_screening_stream(
    spark: SparkSession,
    landing_dir: str,
    load_watchlist: Callable[[], DataFrame],
    matches_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    join: WatchlistJoin | bool | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the matches of every landed file to ``matches_dir`` and malformed lines to ``quarantine_dir``.

    ``load_watchlist`` is called for every micro-batch, and the join strategy is chosen by the
    size of what it returns. Publish a new watchlist under a new path or as a new table version:
    replacing files in place while a batch reads them fails that batch, and the query has to be
    restarted from its checkpoint. Read the results back with :func:`read_stream_matches` and
    :func:`read_stream_quarantine`.
    """
    lines = landed_file_stream(spark, landing_dir, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            quarantine_transaction_lines(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
            matched = match_watchlist(sanitize(parse_transaction_lines(batch)), load_watchlist(), join=join)
            matched.write.mode("overwrite").parquet(f"{matches_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint_dir, available_now)


def read_stream_matches(spark: SparkSession, matches_dir: str) -> DataFrame:
    """All matches appended so far by :func:`start_screening_stream`."""
    return spark.read.schema(SANITIZED).parquet(matches_dir).select(*SANITIZED.fieldNames())


def read_stream_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """All malformed lines set aside so far by :func:`start_screening_stream`."""
    return spark.read.schema(REJECTED_LINES).parquet(quarantine_dir).select(*REJECTED_LINES.fieldNames())


def start_match_count_stream(
    spark: SparkSession,
    landing_dir: str,
    watchlist: DataFrame,
    by: Sequence[str],
    counts_dir: str,
    checkpoint_dir: str,
    join: WatchlistJoin | bool | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running match counts per ``by`` group as files land, publishing each update.

    The counts are a streaming aggregate whose state lives in the checkpoint; each micro-batch
    publishes the groups it changed (update mode) under ``counts_dir/batch=<id>``.
    :func:`read_stream_counts` gives the current count of every group.
    """
    plan = resolve_join(watchlist, join)
    lines = landed_file_stream(spark, landing_dir, max_files_per_trigger)
    matched = match_watchlist(sanitize(parse_transaction_lines(lines)), watchlist, join=plan)
    counts = matched.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint_dir, available_now)


def read_stream_counts(spark: SparkSession, counts_dir: str, by: Sequence[str]) -> DataFrame:
    """The latest published count of every group: for each group, its row from the newest batch."""
    published = spark.read.parquet(counts_dir)
    latest = published.groupBy(*by).agg(F.max_by("count", "batch").alias("count"))
    return latest.select(*by, F.col("count").cast("long"))


def start_card_alert_stream(
    lines: DataFrame,
    watchlist: DataFrame,
    alerts_dir: str,
    checkpoint_dir: str,
    join: WatchlistJoin | bool | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one alert per card to ``alerts_dir``, the first time the watchlist catches the card.

    ``lines`` is a stream of ``file_name, line_no, value, landed_at`` in which files come whole and
    in landing order, as from :func:`landed_file_stream`. An alert names the line that caught the
    card: the first such line of the earliest file.

    The state holds each caught card with the times of the first and the last micro-batch that
    caught it, so it never has more rows than the watchlist has cards. A card is new while both
    are the same. A batch that is run again after a failure keeps its time, and raises the same
    alerts in place of its earlier attempt's. Read them with :func:`read_stream_alerts`.
    """
    transactions = sanitize(parse_transaction_lines(lines, keep=("landed_at", "file_name", "line_no")))
    caught = match_watchlist(transactions, watchlist, dedupe=True, join=resolve_join(watchlist, join))
    cards = caught.withColumn("batch_time", F.current_timestamp()).groupBy(CARD).agg(
        F.min(F.struct("landed_at", "file_name", "line_no", IP, STATE, VENDOR)).alias("first"),
        F.min("batch_time").alias("first_caught"),
        F.max("batch_time").alias("last_caught"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("first_caught = last_caught").select(CARD, "first.*").select(*CARD_ALERTS.fieldNames())
        new.write.mode("overwrite").parquet(f"{alerts_dir}/batch={batch_id}")

    return _start(cards.writeStream.outputMode("update").foreachBatch(publish), checkpoint_dir, available_now)


def read_stream_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts raised so far by :func:`start_card_alert_stream`, one per card."""
    return spark.read.schema(CARD_ALERTS).parquet(alerts_dir).select(*CARD_ALERTS.fieldNames())
