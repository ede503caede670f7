"""Where jobs launched without an explicit output folder write: the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Output and checkpoints go there because every executor can reach it; a machine-local
    temporary folder would be lost with its machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own scratch folder serves.
        local = tempfile.mkdtemp(prefix="cardsieve-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cardsieve-runs/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder, and read back.

    It cuts the lineage: later steps neither repeat the work nor depend on the executors that
    did it. So Spark drops the shuffle files of that work once the rows are written, and a job of
    many steps holds those of one step at a time.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(_DROP_SHUFFLE_FILES, None)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLE_FILES)
        else:
            spark.conf.set(_DROP_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)
