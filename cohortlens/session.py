"""Spark session settings suited to the study's joins and aggregates."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on.  Adaptive execution re-plans
# joins from runtime sizes and splits skewed join partitions (a stay or a
# patient can hold a large share of all events); timestamps are zone-less, so
# the session zone only matters for display and is pinned to UTC.
STUDY_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cohortlens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the study settings.

    ``checkpoint_dir`` is only applied when the cluster names none in
    ``spark.checkpoint.dir``; on a cluster it must be a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in STUDY_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, or fail clearly.

    Iterative jobs (matching, model fitting, imputation) cut their lineage with
    reliable checkpoints so that a lost executor does not force a recompute
    from the source tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored rows.

    Used where one intermediate result feeds many branches (the cohort feeds
    every exposure, outcome and covariate join) or many passes (model fits).
    With a shared checkpoint folder the rows are written there as Parquet and
    read back: later plans start from a short lineage and a lost executor
    costs a re-read, not a recompute.  Unlike ``checkpoint()`` this never
    evaluates the plan twice.  Without a checkpoint folder the rows are
    cached on the executors instead.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        cached.count()
        return cached
    path = f"{root.rstrip('/')}/materialized/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
