"""Loading transaction files as they are delivered, with a ledger that accounts for every line.

Each run has a folder of its own, ``runs/<number>``, with the rows it added, the malformed lines it
set aside and its part of the ledger. The ledger is written last, and a run counts only when its
ledger is complete. So rows and ledger appear together: a run that fails changes neither, and the next one
takes its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.lines import transaction_fields
from cardsieve.functions.vendors import card_vendor
from cardsieve.operators.joins import join_unique
from cardsieve.operators.labels import sanitize
from cardsieve.operators.matching import broadcast_budget
from cardsieve.schemas import REJECTED_LINES, SANITIZED
from cardsieve.sources.landed import parse_transaction_lines, quarantine_transaction_lines

#: What the ledger says of each file.
LEDGER = "file_name string, run long, copy_of string, n_lines long, n_malformed long, n_unrecognised long, n_loaded long"
_DIGEST = [f"digest_{i}" for i in range(4)]
_STORED = f"{LEDGER}, landed_at timestamp, {', '.join(f'{name} decimal(38,0)' for name in _DIGEST)}"
_ROWS = f"file_name string, line_no long, {', '.join(f'{name} string' for name in SANITIZED.fieldNames())}"


def finished_runs(spark: SparkSession, runs_dir: str, last_step: str) -> list[int]:
    """The numbers of the runs under ``runs_dir`` whose folder ``last_step`` was written completely."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{runs_dir}/*/{last_step}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(status.getPath().getParent().getParent().getName()) for status in found or ())


def _of_runs(spark: SparkSession, out_dir: str, name: str, schema) -> DataFrame:
    runs = finished_runs(spark, f"{out_dir}/runs", "ledger")
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{out_dir}/runs/{run}/{name}" for run in runs))


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per file that was loaded: its run, the file it copies, and what became of its lines.

    The lines of a file that counts are malformed, unrecognised (parsed, but of no known vendor) or
    loaded. All three are 0 for a copy, whose ``copy_of`` names the file that counts in its place.
    """
    return _of_runs(spark, out_dir, "ledger", _STORED).select("file_name", "run", "copy_of", "n_lines", "n_malformed", "n_unrecognised", "n_loaded")


def read_loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    """The recognised transactions of all runs, with their file and line number."""
    return _of_runs(spark, out_dir, "transactions", _ROWS)


def read_set_aside(spark: SparkSession, out_dir: str) -> DataFrame:
    """The malformed lines of all runs, with their file and line number."""
    return _of_runs(spark, out_dir, "quarantine", REJECTED_LINES)


def _file_digest() -> list[Column]:
    """Four sums of differently seeded hashes of a file's numbered lines, so equal digests mean equal lines.

    Sums are added up where the lines are, so no line is moved to compare files.
    """
    return [F.sum(F.xxhash64(F.lit(i), "line_no", "value").cast("decimal(20,0)")).cast("decimal(38,0)").alias(name) for i, name in enumerate(_DIGEST)]


def load_deliveries(lines: DataFrame, out_dir: str) -> int | None:
    """Load the files of ``lines`` (``file_name, line_no, value, landed_at``) that the ledger doesn't list; returns the run's number.

    Files with the same numbered lines are copies, and the one loaded first counts; within a run
    that is the one that landed first, ties broken by name. Lines of the files that count are added to the
    stored transactions, or set aside if malformed. Without new files nothing changes, and there is no run (None).
    """
    spark, out_dir = lines.sparkSession, out_dir.rstrip("/")
    budget = broadcast_budget(spark)
    known = _of_runs(spark, out_dir, "ledger", _STORED)
    listed = known.select("file_name", F.lit(True).alias("_listed"))
    new = join_unique(lines, listed, ["file_name"], "left", budget).where("_listed IS NULL").drop("_listed")
    run = max(finished_runs(spark, f"{out_dir}/runs", "ledger"), default=0) + 1
    folder = f"{out_dir}/runs/{run}"

    fields = transaction_fields("value")
    malformed = F.size(fields) < 3
    recognised = card_vendor(F.get(fields, 0)).isNotNull()
    files = new.groupBy("file_name").agg(
        F.lit(run).cast("long").alias("run"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(malformed).alias("n_malformed"),
        F.count_if(~malformed & ~recognised).alias("n_unrecognised"),
        F.count_if(~malformed & recognised).alias("n_loaded"),
        F.min("landed_at").alias("landed_at"),
        *_file_digest(),
    )
    files.write.mode("overwrite").parquet(f"{folder}/files")
    files = spark.read.schema(files.schema).parquet(f"{folder}/files")
    if files.isEmpty():
        return None
    alike = ["n_lines", *_DIGEST]
    seen = known.where("copy_of IS NULL").select(*alike, "run", "landed_at", "file_name").union(files.select(*alike, "run", "landed_at", "file_name"))
    first = seen.groupBy(*alike).agg(F.min(F.struct("run", "landed_at", "file_name"))["file_name"].alias("first"))
    ledger = join_unique(files, first, alike, "inner", budget)
    copy = F.col("first") != F.col("file_name")
    counts = [F.when(copy, 0).otherwise(F.col(c)).alias(c) for c in ("n_malformed", "n_unrecognised", "n_loaded")]
    ledger = ledger.select("file_name", "run", F.when(copy, F.col("first")).alias("copy_of"), "n_lines", *counts, "landed_at", *_DIGEST)

    counted = join_unique(new, ledger.where("copy_of IS NULL").select("file_name"), ["file_name"], "inner", budget)
    quarantine_transaction_lines(counted).write.mode("overwrite").parquet(f"{folder}/quarantine")
    sanitize(parse_transaction_lines(counted, keep=("file_name", "line_no"))).write.mode("overwrite").parquet(f"{folder}/transactions")
    ledger.write.mode("overwrite").parquet(f"{folder}/ledger")
    return run
