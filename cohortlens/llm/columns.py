"""Column expressions and small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import materialize

__all__ = ["ascii_lower", "document_key", "folder_of", "free_name", "held_out", "materialize", "table"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII texts take the fast built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A 64-bit key of a row's id and text; only exact repeats of a row share it.

    It depends on nothing but the row, so a task that runs again gives the same key.
    """
    return F.xxhash64(F.col(id_column), F.col(text_column))


def held_out(id_column: str = "doc_id") -> Column:
    """True for the quarter of the ids that models never learn from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, or with underscores before it if ``frame`` has such a column already."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def folder_of(spark: SparkSession) -> str:
    """The folder for intermediate tables that all executors share."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")
