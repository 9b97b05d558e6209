"""Exact duplicates by radix partitioning of texts, from the first byte on.

All documents start in one group.  Each pass splits the open groups by the next
run of bytes of their texts.  A document leaves when it is alone in its group or
when the texts of its group have ended: then they are equal.  Only bytes are
compared, never digests.  Runs grow from pass to pass, since copies of a long
text would need as many passes as it has bytes otherwise.

Groups are counted by partial aggregates, so that many copies of a text cost one
row for each task.  The counts are stored before they are joined to the documents,
which lets Spark split the join where one group holds many of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import ascii_lower, folder_of, free_name, materialize, table

#: Bytes that the first pass looks at, how much longer each next run is, and the longest run.
FIRST_RUN, GROWTH, LONGEST_RUN = 64, 16, 1 << 20


def _bytes_of(text: Column, start: int, length: int) -> Column:
    """A run of the bytes of a text with A-Z in lower case; shorter than ``length`` only if the text ends in it."""
    if start == 0:
        text = F.substring(text, 1, length)  # a character has one byte at least
    return F.substring(ascii_lower(text).cast("binary"), start + 1, length)


def label_copies(documents: DataFrame) -> DataFrame:
    """All rows and columns with ``keep_id``, ``group_size`` and ``kept``.

    Rows are copies if their texts are equal after lower-casing A-Z only; a null
    text is empty.  ``keep_id`` is the largest ``doc_id`` among the copies (null if
    they have none) and ``kept`` marks the rows that bear it.  Repeated rows count
    as copies, each of them.  Columns of these names are replaced.
    """
    folder_of(documents.sparkSession)  # groups are numbered in stored tables
    documents = documents.drop("keep_id", "group_size", "kept")
    run, group, size, largest = (free_name(documents, n) for n in ("run", "text_group", "n_copies", "largest_id"))
    still_open, start, length, finished = documents, 0, FIRST_RUN, []
    while True:
        rows = still_open.withColumn(run, _bytes_of(F.coalesce("text", F.lit("")), start, length))
        keys = [c for c in (group, run) if c in rows.columns]
        shared = materialize(
            rows.groupBy(*keys).agg(F.count("*").alias(size), F.max("doc_id").alias(largest)).where(F.col(size) > 1)
            .withColumn("next_group", F.monotonically_increasing_id()),
            "shared-runs",
        )
        shared = shared.hint("merge")  # the shared runs grow with the corpus: joined by shuffle at every size
        goes_on = F.octet_length(run) == length
        alone = F.col(size).isNull()
        finished.append(
            rows.join(shared.drop("next_group"), keys, "left").where(alone | ~goes_on).select(
                *documents.columns,
                F.when(alone, F.col("doc_id")).otherwise(F.col(largest)).alias("keep_id"),
                F.coalesce(size, F.lit(1)).cast("long").alias("group_size"),
            )
        )
        longer = shared.where(goes_on)
        if longer.isEmpty():
            break
        still_open = materialize(
            rows.where(goes_on).join(longer.drop(size, largest), keys)
            .select(*documents.columns, F.col("next_group").alias(group)),
            "open-groups",
        )
        start, length = start + length, min(length * GROWTH, LONGEST_RUN)
    return reduce(DataFrame.unionByName, finished).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def copies_report(spark, folder: str) -> DataFrame:
    """The copies of every document of the folder, with the digest of its text as compared."""
    text = ascii_lower(F.coalesce("text", F.lit("")))
    documents = table(spark, folder, "documents").select("doc_id", "text", F.sha2(text, 256).alias("text_sha256"))
    return label_copies(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
