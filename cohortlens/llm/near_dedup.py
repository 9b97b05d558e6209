"""Near-duplicate documents by one-permutation MinHash.

One pass over the texts turns each document into its set of word shingles,
divides the hash range into bins and keeps the smallest hash of each bin.
Empty bins copy a full one that they pick by their own fixed order (optimal
densification).  Four bins make a band; documents that agree in a band meet in
a bucket.  A bucket links its members only to its centres, so there are at most
two candidate pairs for each member.  One centre is the document that meets the
most others, as a text does from which copies were made; the other is drawn, in
three different orders, so that a pair isn't lost because one centre is unlike
both.  Candidates are confirmed on the full shingle sets.

Documents with equal shingle sets count as one class throughout, so a large
group of copies costs no more than one document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cohortlens.llm.columns import document_key, free_name, materialize, table
from cohortlens.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at a similarity of 0.8 shares none of the bands with a chance of 3 in a million.
BANDS, ROWS = 24, 4
#: Bits by which node keys are flipped before the smallest is taken as a bucket's centre.
_ORDERS = (0, 0x5555555555555555, 0x3333333333333333)

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_WORD_CACHE = 400_000


class _WordHashes(dict):
    """64-bit hashes of words, kept for the life of a Python worker up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLY
    x = (x ^ (x >> np.uint64(29))) * _MULTIPLY
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of ``width`` words, A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(h))
    joined = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        joined = _mixed(joined + h[i : len(h) - width + 1 + i])
    return np.unique(joined)


def _fill_order(bins: int) -> np.ndarray:
    """For each bin, the order in which it looks for a full bin to copy."""
    return np.argsort(np.random.default_rng(7).random((bins, bins)), axis=1)


def bands_of(found: np.ndarray, fill: np.ndarray, rows: int) -> np.ndarray:
    """The band keys of a non-empty sorted shingle set."""
    bins = len(fill)
    at = ((found >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    values, full = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    values[at[first]], full[at[first]] = found[first], True
    empty = np.flatnonzero(~full)
    if len(empty):
        order = fill[empty]
        values[empty] = values[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    keys = np.arange(bins // rows, dtype=np.uint64)
    for column in values.reshape(-1, rows).T:
        keys = _mixed(keys + column)
    return keys


def _signature_udf(width: int, bands: int, rows: int):
    fill = _fill_order(bands * rows)

    def sign(texts: pa.Array) -> pa.Array:
        sizes, sets, keys, offsets = [], [], [], [0]
        for text in texts:
            found = shingles(text.as_py(), width)
            sizes.append(len(found))
            sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            if len(found):
                keys.append(bands_of(found, fill, rows).view(np.int64))
            offsets.append(offsets[-1] + (bands if len(found) else 0))
        flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
            names=["n_shingles", "set_id", "bands"],
        )

    return arrow_udf(sign, "n_shingles long, set_id binary, bands array<long>")


def _similar_udf(width: int, similarity: float):
    hundredths = round(similarity * 100)

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, centre = [], None, None
        for a, b in zip(left, right, strict=True):
            x, text = shingles(a.as_py(), width), b.as_py()
            if text != last:  # links to one centre mostly follow each other
                last, centre = text, shingles(text, width)
            both = len(np.intersect1d(x, centre, assume_unique=True))
            out.append(100 * both >= hundredths * (len(x) + len(centre) - both))
        return pa.array(out, pa.bool_())

    return arrow_udf(similar, "boolean")


def _candidates(classes: DataFrame) -> DataFrame:
    """Distinct pairs of classes that share a bucket with one of them as a centre of it."""
    members = classes.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(sizes, "bucket"), "shared-buckets")
    # A text from which many copies were made meets more of them than they meet each other.
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    order = F.element_at(F.array(*[F.lit(x) for x in _ORDERS]), (F.pmod("bucket", F.lit(len(_ORDERS))) + 1).cast("int"))
    centres = shared.join(company, "node").groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("original"), F.min(F.col("node").bitwiseXOR(order)).alias("least")
    )
    pairs = shared.select("node", "bucket").join(centres, "bucket").select(
        "node", F.explode(F.array("original", F.col("least").bitwiseXOR(order))).alias("centre")
    )
    return pairs.where("node != centre").select(F.greatest("node", "centre").alias("node"), F.least("node", "centre").alias("centre")).distinct()


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate component of every document.

    Documents are linked if their sets of ``width``-word shingles have at least
    the given Jaccard similarity (in whole hundredths).  Returns ``doc_key``,
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links
    reach, itself included) and ``first`` (true for exactly one key of each
    component).  A text that is null or has no words stands alone.  Null ids
    take part, but name a component only if it has no other id.
    """
    texts = documents.select(document_key().alias("doc_key"), "doc_id", F.col("text").cast("binary").alias("body"))
    signed = materialize(
        texts.withColumn("s", _signature_udf(width, BANDS, ROWS)("body")).select("doc_key", "doc_id", "s.*"), "signatures"
    )
    classes = materialize(
        signed.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_key").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "shingle-sets",
    )
    pairs = materialize(_candidates(classes), "candidates")
    wanted = pairs.select(F.col("node").alias("doc_key")).unionByName(pairs.select(F.col("centre").alias("doc_key"))).distinct()
    # These keys grow with the corpus: joined by shuffle at every size, never broadcast.
    bodies = texts.select("doc_key", "body").join(wanted.hint("merge"), "doc_key", "left_semi").dropDuplicates(["doc_key"])
    linked = (
        pairs.join(bodies.select(F.col("doc_key").alias("centre"), F.col("body").alias("centre_body")).hint("merge"), "centre")
        .join(bodies.select(F.col("doc_key").alias("node"), "body").hint("merge"), "node")
        .where(_similar_udf(width, similarity)("body", "centre_body"))
        .select(F.col("node").alias("a"), F.col("centre").alias("b"))
    )
    roots = connected_components(linked)
    rooted = signed.where("n_shingles > 0").select("doc_key", "doc_id", "n_shingles", "set_id").join(
        classes.select("set_id", "node").join(roots, "node", "left").select("set_id", F.coalesce("root", "node").alias("root")), "set_id"
    )
    named = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    first = rooted.groupBy("root", "doc_id").agg(F.min("doc_key").alias("first_key"))
    named = named.join(first.withColumnRenamed("root", "r"), (F.col("r") == F.col("root")) & F.col("doc_id").eqNullSafe(F.col("component_id")))
    grouped = rooted.join(named.select("root", "component_id", "first_key"), "root").select(
        "doc_key", "doc_id", "n_shingles", "component_id", (F.col("doc_key") == F.col("first_key")).alias("first")
    )
    alone = signed.where("n_shingles = 0").select(
        "doc_key", "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("first")
    )
    return grouped.unionByName(alone)


def keep_one_of_each(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each near-duplicate component, with all its columns; rows without words stay.

    Of rows that repeat with id and text, one stays too.
    """
    key = free_name(documents, "doc_key")
    found = near_duplicates(documents, width, similarity).where("n_shingles > 0")
    marked = materialize(
        found.groupBy(F.col("doc_key").alias(key)).agg(F.first("first").alias("first"), F.count("*").alias("n")).where("n > 1 OR NOT first"),
        "marked-documents",
    )
    keyed = documents.withColumn(key, document_key())
    # Only rows that repeat are grouped; the others needn't be moved for it.
    repeated = keyed.join(marked.where("first").select(key), key, "left_semi").dropDuplicates([key])
    return keyed.join(marked.select(key), key, "left_anti").unionByName(repeated).select(*documents.columns)


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """The component of every document of the folder, by shingles of two words."""
    found = near_duplicates(table(spark, folder, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
