"""Importance resampling of a corpus towards a target distribution.

Texts become bags of word n-grams, hashed into buckets.  A bucket's gain is the
log ratio of its share in the target texts to its share in the corpus, a
document's weight the mean gain of its n-grams.  A document is drawn by its weight
plus random noise of the Gumbel distribution, which equals drawing without
replacement in proportion to the exponential of the weight.  The noise depends on
the seed and the document's id alone, so that a task that runs again draws alike.

Words come from the UTF-8 bytes: one table of 256 bytes lower-cases A-Z and blanks
separators, and the rest is splitting at blanks.  The checksum of an n-gram goes on
from that of its first words.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortlens.llm.columns import free_name, materialize, table

#: Longest n-gram, hash buckets, seed of the noise, words that a document needs to be drawn, and the share drawn.
LONGEST, BUCKETS, SEED, LEAST_WORDS, PERCENT = 1, 10_000, 2024, 20, 10
#: Weights and scores are whole thousandths.
SCALE = 1000

_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_TO_WORDS = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(_TO_WORDS).split()


def buckets_of(words: list[bytes], longest: int = LONGEST, buckets: int = BUCKETS) -> Iterator[int]:
    """The bucket of every run of 1 to ``longest`` words: its checksum, words joined by one blank, modulo ``buckets``."""
    sums = [crc32(w) for w in words]
    yield from (s % buckets for s in sums)
    for n in range(1, longest):
        sums = [crc32(w, crc32(b" ", s)) for s, w in zip(sums, words[n:])]
        yield from (s % buckets for s in sums)


def count_buckets(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> list[int]:
    """How many n-grams of all texts fall into each bucket; every task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(buckets_of(words_of(text.as_py()), longest, buckets))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int32()), pa.array(counts.values(), pa.int64())], ["bucket", "n"])

    found = [0] * buckets
    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket int, n long")
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[r.bucket] = r.n
    return found


@dataclass(frozen=True)
class Gains:
    """What an n-gram of each bucket adds to a weight, in thousandths."""

    of_bucket: tuple[int, ...]
    longest: int

    @classmethod
    def learn(cls, corpus: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> Gains:
        """From the whole ``text`` columns of both; each bucket counts one n-gram more than it has."""
        here, there = (count_buckets(t, longest, buckets) for t in (corpus, target))
        all_here, all_there = sum(here) + buckets, sum(there) + buckets
        ratios = [(t + 1) * all_here / ((s + 1) * all_there) for s, t in zip(here, there)]
        return cls(tuple(math.floor(SCALE * math.log(r)) for r in ratios), longest)


def _noise(doc_id: int | None, seed: int) -> int:
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((h + 0.5) / 2**32)))


def _scorer(gains: Gains, seed: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def score(ids: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for doc_id, text in zip(ids.to_pylist(), texts):
            words = words_of(text.as_py())
            added = [gains.of_bucket[b] for b in buckets_of(words, gains.longest, len(gains.of_bucket))]
            weight = sum(added) // len(added) if added else 0
            out.append((len(words), len(added), weight, weight + _noise(doc_id, seed)))
        columns = np.array(out, np.int64).reshape(-1, 4).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight", "score"])

    return score


def score_importance(documents: DataFrame, gains: Gains, seed: int = SEED, into: str = "importance") -> DataFrame:
    """All rows and columns with a struct of n_words, n_features, weight and score.

    A null text has no words, and a text without words the weight 0.  Rows without an id
    share their noise.
    """
    score = F.arrow_udf(_scorer(gains, seed), "n_words long, n_features long, weight long, score long")
    return documents.withColumn(into, score(F.col("doc_id"), F.col("text").cast("binary")))


def rank_scores(scores: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scores`` (doc_id, n_words, score and others) with ``rank`` from 1 for the drawn rows, null for the others.

    Of the rows with enough words the ``percent`` with the highest scores are drawn, ties by the smaller id.
    Rows are numbered within the partitions of a sort and moved on by the sizes of those before, so that no
    task sees all of them.
    """
    enough = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    ordered = materialize(
        scores.where(enough).orderBy(F.desc("score"), F.asc_nulls_last("doc_id")).withColumn("place", F.monotonically_increasing_id()),
        "ordered-scores",
    )
    part = F.shiftright("place", 33)  # the upper bits of the number name the partition
    sizes = sorted(tuple(r) for r in ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    before, total = [], 0
    for number, n in sizes:
        before.append((number, total))
        total += n
    # One row for each partition of the sort.
    starts = F.broadcast(ordered.sparkSession.createDataFrame(before, "part long, start long"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = ordered.join(starts, part == F.col("part")).select(*scores.columns, F.when(rank <= percent * total // 100, rank).alias("rank"))
    return ranked.unionByName(scores.where(~enough).withColumn("rank", F.lit(None).cast("long")))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """The drawn documents with all their columns; rows that repeat with their id are drawn together.

    Texts are not moved: the last place that is drawn tells for each row whether it is.
    """
    own = free_name(documents, "importance")
    scored = score_importance(documents, Gains.learn(documents, target, longest), seed, own)
    ranked = rank_scores(materialize(scored.select("doc_id", f"{own}.*"), "scores"), percent)
    last: Row | None = ranked.where("rank IS NOT NULL").orderBy(F.desc("rank")).select("score", "doc_id").first()
    if last is None:
        return documents.limit(0)
    score = F.col(f"{own}.score")
    tied = (score == last.score) & (F.lit(True) if last.doc_id is None else F.coalesce(F.col("doc_id") <= last.doc_id, F.lit(False)))
    return scored.where((F.col(f"{own}.n_words") >= LEAST_WORDS) & ((score > last.score) | tied)).select(*documents.columns)


def resampling_report(spark, folder: str) -> DataFrame:
    """Weight, score and rank of every document of the folder, with its benchmark texts as the target."""
    documents = table(spark, folder, "documents")
    scored = score_importance(documents.select("doc_id", "text"), Gains.learn(documents, table(spark, folder, "benchmark")))
    ranked = rank_scores(materialize(scored.select("doc_id", "importance.*"), "scores"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
