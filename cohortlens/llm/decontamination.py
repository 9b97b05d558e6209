"""Removal of benchmark passages from training documents, with DataFrame operations only.

A benchmark item is cut into windows of 13 consecutive words (an item of fewer
words is one window).  A document word is hit if it lies inside any occurrence
of any window.

Comparing every 13-word window of the corpus would hash each word 13 times.
Instead, the documents are probed with 7-word seeds at every 7th word: whatever
the position of a 13-word window, exactly one of those seeds lies inside it.
Seeds that the benchmark has too are looked up in a broadcast hash table; only
around them are whole windows compared, word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import ascii_lower, document_key, free_name

WINDOW = 13
#: Benchmarks of up to this many words are broadcast (about 100 MB); larger ones are joined by shuffle.
BROADCAST_WORDS = 1_000_000
#: What separates words once A-Z is lower-cased: all ASCII characters but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word with the separators after it, in a text as it was written.
_WORD_AND_GAP = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words(text: Column) -> Column:
    """The normalised words of a text; none for null."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), SEPARATORS), ""), F.array().cast("array<string>"))


def _seed_step(width: int) -> tuple[int, int]:
    """Step between seeds and words per seed, so that each window holds one whole seed."""
    step = (width + 1) // 2
    return step, width - step + 1


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items with the ids (as strings) of the items that have them."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w"))
    items = items.where(F.size("w") > 0).withColumn("width", F.least(F.size("w"), F.lit(window)))
    starts = F.sequence(F.lit(1), F.size("w") - F.col("width") + 1)
    each = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, F.col("width")))).alias("win"))
    return each.groupBy("win").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _seeds_of_window(widths: list[int]) -> Column:
    """All seeds that a document can have at a probed place inside an occurrence of the window."""

    def seeds(width: int) -> Column:
        step, seed = _seed_step(width)
        return F.transform(F.sequence(F.lit(1), F.lit(step)), lambda i: F.xxhash64(F.lit(width), F.slice("win", i, seed)))

    return F.concat(
        F.array().cast("array<bigint>"),
        *[F.when(F.size("win") == width, seeds(width)).otherwise(F.array()) for width in widths],
    )


def _probes(width: int) -> Column:
    """The seeds of one document for windows of ``width`` words, each with the words around it."""
    step, seed = _seed_step(width)
    n = F.size("w")

    def probe(i: Column) -> Column:
        first = F.greatest(i - (step - 1), F.lit(0))
        return F.struct(
            F.lit(width).alias("width"),
            first.cast("int").alias("first"),
            F.xxhash64(F.lit(width), F.slice("w", i + 1, seed)).alias("seed"),
            F.slice("w", first + 1, i - first + width).alias("around"),
        )

    return F.when(n >= width, F.transform(F.sequence(F.lit(0), n - seed, F.lit(step)), probe)).otherwise(F.array())


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document repeat benchmark windows.

    Returns one row per document: ``doc_key``, ``doc_id``, ``n_words``,
    ``n_hit``, ``items`` (sorted ids, as strings, of the items with occurring
    windows) and ``spans`` (merged ranges of hit words, ``first`` and ``end``,
    counted from 0, end exclusive).

    Null or wordless texts have no words and no hits.  Repeated rows are
    returned as often as they occur.  Empty items are ignored, and an empty
    benchmark hits nothing.  Columns other than id and text are ignored.
    """
    windows = benchmark_windows(benchmark, window)
    sizes = windows.groupBy(F.size("win").alias("width")).agg(F.sum(F.size("win")).alias("words")).collect()
    small = sum(r["words"] for r in sizes) <= BROADCAST_WORDS
    placed = F.broadcast if small else (lambda frame: frame)
    widths = sorted(r["width"] for r in sizes)  # one for ordinary benchmarks, at most ``window``

    seeds = windows.select(F.explode(_seeds_of_window(widths)).alias("known")).distinct()

    docs = documents.select(document_key().alias("doc_key"), "doc_id", words(F.col("text")).alias("w"))
    # One row without a seed stands for the document itself, so that it stays without hits too.
    itself = F.array(F.struct(F.lit(0).alias("width"), F.lit(0).alias("first"), F.lit(None).cast("long").alias("seed"),
                              F.lit(None).cast("array<string>").alias("around")))
    probes = docs.select(
        "doc_key", "doc_id", F.size("w").cast("long").alias("n_words"),
        F.explode(F.concat(itself, *[_probes(width) for width in widths])).alias("p"),
    ).select("doc_key", "doc_id", "n_words", "p.*")
    near = probes.join(placed(seeds), F.col("seed") == F.col("known"), "left").where(
        F.col("known").isNotNull() | (F.col("width") == 0)
    )
    starts = F.transform(
        F.sequence(F.lit(0), F.size("around") - F.col("width")),
        lambda i: F.struct((F.col("first") + i).alias("at"), F.slice("around", i + 1, F.col("width")).alias("cut")),
    )
    compared = near.select(
        "doc_key", "doc_id", "n_words", "width",
        F.explode_outer(F.when((F.col("width") > 0) & (F.size("around") >= F.col("width")), starts)).alias("s"),
    ).select("doc_key", "doc_id", "n_words", "width", "s.*")
    hits = compared.join(placed(windows), F.col("cut") == F.col("win"), "left").where(
        F.col("win").isNotNull() | (F.col("width") == 0)
    )
    found = hits.groupBy("doc_key", "doc_id", "n_words").agg(
        F.count(F.when(F.col("width") == 0, 1)).alias("copies"),
        F.sort_array(F.collect_set(F.when(F.col("win").isNotNull(), F.struct("at", (F.col("at") + F.col("width")).alias("end"))))).alias("at"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    counted = F.aggregate(
        "at", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["at"]), F.lit(0))).alias("n"),
        ),
    )["n"]
    return found.select(
        "doc_key", "doc_id", "n_words", counted.alias("n_hit"), "items", F.col("at").alias("spans"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"),
    ).drop("_copy")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document counts as contaminated if at least a twentieth of its words are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop contaminated documents; cut the hit words out of those with only a few.

    All columns stay; the text of documents without hits is returned unchanged.
    A cut takes the separators after the removed words along.
    """
    key, spans, drop = (free_name(documents, n) for n in ("doc_key", "spans", "contaminated"))
    hits = (
        find_contamination(documents, benchmark, window).where("n_hit > 0")
        .select(F.col("doc_key").alias(key), F.col("spans").alias(spans), is_contaminated(F.col("n_hit"), F.col("n_words")).alias(drop))
        .dropDuplicates([key])
    )
    joined = documents.withColumn(key, document_key()).join(hits, key, "left").where(F.coalesce(~F.col(drop), F.lit(True)))
    # In steps of their own: inside the last expression, Spark would cut the text again for every word.
    pieces, left = free_name(documents, "pieces"), free_name(documents, "left_over")
    text, cut = F.col("text"), F.col(spans).isNotNull()
    covered = F.flatten(F.transform(F.col(spans), lambda s: F.sequence(s["at"], s["end"] - 1)))
    joined = joined.withColumn(pieces, F.when(cut, F.regexp_extract_all(text, F.lit(_WORD_AND_GAP), F.lit(0))))
    joined = joined.withColumn(left, F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), covered))
    opening = F.regexp_extract(text, r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    rest = F.concat(opening, F.array_join(F.transform(left, lambda i: F.get(pieces, i)), ""))
    return joined.withColumn("text", F.when(cut, rest).otherwise(text)).select(*documents.columns)


def contamination_report(spark, folder: str) -> DataFrame:
    """Every document of the folder with its benchmark hits and the digest of the items found."""
    from cohortlens.llm.columns import table

    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
