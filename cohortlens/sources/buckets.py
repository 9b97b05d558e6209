"""Stored tables of which a change rewrites only the buckets that it touches.

Rows are spread over a fixed number of buckets by a hash of their key, one folder
each.  A change writes new folders for the buckets in which rows differ; then one
record names, for every table, the folder that holds each bucket now.  Readers
follow the latest record, so they see all tables as they were before the change or
all as they are after it, and a change that fails leaves nothing behind that is
read.  Only one job may change a store at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

BUCKET = "store_bucket"


@dataclass
class Snapshot:
    """One state of all tables.

    ``tables`` has for each table its ``schema`` and the ``folders`` of its buckets (by number; empty ones are absent).
    """

    sequence: int
    buckets: int
    label: str = ""
    tables: dict[str, dict] = field(default_factory=dict)


class BucketStore:
    """Tables of one row per key under one root folder (any Hadoop-compatible path).

    The number of buckets is fixed by the first commit.  Choose it so that a bucket of the largest
    table makes one file of ordinary size; the default suits some millions of rows.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def latest(self) -> Snapshot:
        """The current state; one without tables if nothing is stored."""
        try:
            log = self.spark.read.schema("sequence bigint, body string").json(f"{self.root}/_snapshots")
            body = log.agg(F.max_by("body", "sequence")).first()[0]
        except AnalysisException:
            body = None
        return Snapshot(**json.loads(body)) if body else Snapshot(0, self.buckets)

    def commit(self, snapshot: Snapshot) -> None:
        """Make ``snapshot`` the current state."""
        snapshot.sequence += 1
        row = self.spark.createDataFrame([(snapshot.sequence, json.dumps(vars(snapshot)))], "sequence bigint, body string")
        row.coalesce(1).write.mode("append").json(f"{self.root}/_snapshots")

    def read(self, snapshot: Snapshot, name: str, only: list[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its buckets."""
        table = snapshot.tables[name]
        schema = StructType.fromJson(table["schema"])
        folders = [f for b, f in table["folders"].items() if only is None or int(b) in only]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _bucket(self, snapshot: Snapshot, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key)), F.lit(snapshot.buckets)).cast("int")

    def replace(self, snapshot: Snapshot, name: str, gone: DataFrame, rows: DataFrame, key: str) -> None:
        """Drop the rows whose keys are in ``gone``, add ``rows``, and note the new folders in ``snapshot``.

        Both are read more than once and should be stored.  Buckets that hold none of their keys keep their files.
        """
        table = snapshot.tables.setdefault(name, {"schema": json.loads(rows.schema.json()), "folders": {}})
        bucket = self._bucket(snapshot, key)
        touched = [r[0] for r in gone.select(key).unionByName(rows.select(key)).select(bucket).distinct().collect()]
        kept = self.read(snapshot, name, touched).join(gone.select(key), key, "left_anti")
        merged = kept.select(*rows.columns).unionByName(rows).withColumn(BUCKET, bucket)
        path = f"{self.root}/{name}/v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        merged.repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
        filled = {r[0] for r in self.spark.read.schema(merged.schema).parquet(path).select(BUCKET).distinct().collect()}
        for b in touched:
            table["folders"].pop(str(b), None)
            if b in filled:
                table["folders"][str(b)] = f"{path}/{BUCKET}={b}"
