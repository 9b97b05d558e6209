"""Stored stage tables that are either absent or complete.

A stage is written into a fresh version folder ``<root>/<stage>/v=<id>``; only
after Spark has committed every file there is a commit record appended to the
log ``<root>/_commits``.  Readers resolve a stage through the log, so they see
the previous complete version or the new complete version, never a partly
written one.  Rewriting a stage appends a new record; the latest record wins,
which replaces the earlier run's rows for every reader.

Each record carries a fingerprint of what the stage was computed from (the
source files, parameters and upstream versions).  A resumed build reuses a
stored stage only when its fingerprint matches, and rebuilds it otherwise.
Older version folders are never deleted by this module.

Stages keyed by one column can be stored bucketed on it.  They are then
registered as external catalog tables over their version folder (again on a
later session), so joins of several such stages on that key read matching
buckets side by side instead of shuffling every stage.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = (
    "stage string, version string, fingerprint string, committed_ms bigint, bucket_by string, buckets int"
)


@dataclass(frozen=True)
class Commit:
    stage: str
    version: str
    fingerprint: str
    committed_ms: int
    bucket_by: str | None = None
    buckets: int | None = None


def fingerprint(*parts) -> str:
    """Stable digest of JSON-serialisable parts."""
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths`` (name, size, modification time).

    The listing is a distributed metadata scan (file contents are not read)
    reduced to a few order-independent numbers: an XOR of per-file hashes,
    the file count, total size and latest modification time.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    row = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
        F.count(F.lit(1)).alias("n"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").cast("string").alias("latest"),
    ).first()
    return fingerprint(row["h"], row["n"], row["bytes"], row["latest"])


class StageStore:
    """Stage tables under one root folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> dict[str, Commit]:
        """Latest commit per stage (one row per stage reaches the Spark driver)."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(self.log_path)
            rows = (
                log.groupBy("stage")
                .agg(F.max(F.struct("committed_ms", "version", "fingerprint", "bucket_by", "buckets")).alias("c"))
                .collect()
            )
        except AnalysisException:
            return {}
        return {
            r["stage"]: Commit(r["stage"], r["c"]["version"], r["c"]["fingerprint"], r["c"]["committed_ms"],
                               r["c"]["bucket_by"], r["c"]["buckets"])
            for r in rows
        }

    def version_path(self, stage: str, version: str) -> str:
        return f"{self.root}/{stage}/v={version}"

    def _table(self, stage: str, version: str) -> str:
        tag = hashlib.sha256(self.root.encode()).hexdigest()[:10]
        return f"stage_{tag}_{stage}_{version.replace('-', '_')}"

    def open(self, commit: Commit) -> DataFrame:
        """The rows of a committed version (bucketed stages through their catalog table)."""
        path = self.version_path(commit.stage, commit.version)
        if not commit.bucket_by:
            return self.spark.read.parquet(path)
        table = self._table(commit.stage, commit.version)
        if self.spark.catalog.tableExists(table):
            return self.spark.table(f"`{table}`")
        schema = self.spark.read.parquet(path).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{table}` ({columns}) USING parquet "
            f"CLUSTERED BY (`{commit.bucket_by}`) SORTED BY (`{commit.bucket_by}`) "
            f"INTO {int(commit.buckets)} BUCKETS LOCATION '{path}'"
        )
        return self.spark.table(f"`{table}`")

    def read(self, stage: str) -> DataFrame | None:
        commit = self.commits().get(stage)
        return None if commit is None else self.open(commit)

    def write(self, stage: str, df: DataFrame, fp: str = "", bucket_by: str | None = None,
              buckets: int | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``stage``; return the stored rows.

        With ``bucket_by`` the rows are hash-partitioned on that column into
        ``buckets`` files (default: the session's shuffle partitions), sorted
        within each, and the version is registered as a bucketed table.
        """
        version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        path = self.version_path(stage, version)
        if bucket_by:
            n = int(buckets or self.spark.conf.get("spark.sql.shuffle.partitions"))
            (
                df.repartition(n, bucket_by)
                .write.mode("errorifexists")
                .format("parquet")
                .bucketBy(n, bucket_by)
                .sortBy(bucket_by)
                .option("path", path)
                .saveAsTable(f"`{self._table(stage, version)}`")
            )
        else:
            n = None
            df.write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame(
            [(stage, version, fp, int(time.time() * 1000), bucket_by, n)], COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("append").json(self.log_path)
        return self.open(Commit(stage, version, fp, 0, bucket_by, n))

    def matches(self, stage: str, fp: str) -> bool:
        commit = self.commits().get(stage)
        return commit is not None and commit.fingerprint == fp
