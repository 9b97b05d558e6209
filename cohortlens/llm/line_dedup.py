"""Removal of passages that occur again, found by windows of consecutive lines.

A window is three consecutive lines that are not blank.  One or two lines also
make a window if they hold 50 words or more, so that a long passage is found
however its lines are broken; a text of fewer lines than three is one window.
Each window is hashed, repeats are found over the whole corpus, and every
occurrence but the first (by document id, then by place) is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import document_key, free_name, materialize, table

LINES = 3
#: One or two lines with so many words are a window of their own.
LONG_PASSAGE_WORDS = 50
_BLANKS = " \t\n\r\v\f"


def _words(line: Column) -> Column:
    """The number of words of a trimmed line, by the runs of ASCII white space between them."""
    return F.size(F.split(line, f"[{_BLANKS}]+"))


def _trimmed(text: Column) -> Column:
    """The text without ASCII white space at its ends."""
    return F.trim(text, F.lit(_BLANKS))


def _windows(lines: int, long_words: int) -> Column:
    """All windows of the column ``l``: lines as structs of number ``i``, trimmed text ``t`` and number of words ``w``."""
    n = F.size("l")

    def of_length(k: int) -> Column:
        def window(start: Column) -> Column:
            each = [F.get("l", start + j) for j in range(k)]
            texts = [x["t"] for x in each]
            long = sum((x["w"] for x in each), F.lit(0)) >= long_words
            return F.when(
                F.lit(k == lines) | (n == k) | long,
                F.struct(
                    F.xxhash64(*texts).alias("h"), F.hash(*texts).alias("h2"), each[0]["i"].alias("first"), each[-1]["i"].alias("last"),
                ),
            )

        return F.when(n >= k, F.transform(F.sequence(F.lit(0), n - k), window)).otherwise(F.array())

    return F.filter(F.concat(*[of_length(k) for k in range(1, lines + 1)]), lambda w: w.isNotNull())


def _without(documents: DataFrame, removed: str, into: str) -> DataFrame:
    """The texts without the lines that the column ``removed`` names, where it isn't null."""
    lines = free_name(documents, "lines")
    # Split in a step of its own: inside the expression below, Spark would split again for every line.
    split = documents.withColumn(lines, F.when(F.col(removed).isNotNull(), F.split(F.col("text"), "\n")))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(removed))
    rest = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    return split.withColumn(into, F.when(F.col(removed).isNull(), F.col("text")).otherwise(rest))


def repeated_lines(documents: DataFrame, lines: int = LINES, long_words: int = LONG_PASSAGE_WORDS) -> DataFrame:
    """``doc_key`` and ``removed``, the sorted numbers (from 0) of the lines to remove, where there are any.

    Rows that repeat with id and text count as one document.  A null id comes
    first in the order.  White space around a line doesn't matter.
    """
    line = F.transform(F.split(F.col("text"), "\n"), lambda t, i: F.struct(i.alias("i"), _trimmed(t).alias("t"), _words(_trimmed(t)).alias("w")))
    kept = F.filter(line, lambda x: x["t"] != "")
    docs = documents.select(document_key().alias("doc_key"), "doc_id", kept.alias("l"))
    windows = docs.select("doc_key", "doc_id", F.explode(_windows(lines, long_words)).alias("w")).select("doc_key", "doc_id", "w.*")
    place = F.struct("doc_id", "doc_key", "first")
    # Stored, so that Spark can split the join where very many documents share a passage.
    repeated = materialize(
        windows.groupBy("h", "h2").agg(F.count("*").alias("n"), F.min(place).alias("kept")).where("n > 1").select("h", "h2", "kept"),
        "repeated-windows",
    ).hint("merge")
    later = windows.join(repeated, ["h", "h2"]).where(~F.col("kept").eqNullSafe(place))
    return later.groupBy("doc_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))).alias("removed")
    )


def remove_repeated_lines(documents: DataFrame, lines: int = LINES, long_words: int = LONG_PASSAGE_WORDS) -> DataFrame:
    """The documents without later occurrences of repeated windows.

    All columns stay.  Documents of which no words remain are dropped, but
    those that were null or blank before stay as they are.
    """
    key, removed, left = (free_name(documents, n) for n in ("doc_key", "removed", "left_over"))
    found = repeated_lines(documents, lines, long_words).select(F.col("doc_key").alias(key), F.col("removed").alias(removed))
    joined = _without(documents.withColumn(key, document_key()).join(found, key, "left"), removed, left)
    return (
        joined.where(F.col(removed).isNull() | (_trimmed(F.col(left)) != ""))
        .withColumn("text", F.col(left)).select(*documents.columns)
    )


def removed_line_report(spark, folder: str) -> DataFrame:
    """Every document of the folder with how many of its lines are removed, and what is left."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = repeated_lines(documents)
    joined = _without(documents.withColumn("doc_key", document_key()).join(found, "doc_key", "left"), "removed", "rest")
    return joined.select(
        "doc_id",
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.coalesce(F.col("removed"), F.array().cast("array<int>")).alias("removed_lines"),
        F.col("rest").alias("text"),
    )
