"""Compression of vectors to short codes by product quantisation in whole numbers.

A vector is scaled to integers and cut into equal parts.  Each part position has a
codebook, and a part is stored as the number of its nearest entry.  Codebooks are
fitted by rounds of k-means over all vectors: every task sends the sums of its parts,
one set for each entry, so that what reaches the driver grows with the codebooks only.

The nearest entry is found in a geometric near-neighbour access tree.  A node splits
its entries among a few of them, its split points, and stores from which to which
distance of each split point the entries of each child lie.  A child is skipped when
all its entries lie strictly farther off than the best one so far.  These bounds are
rounded to the safe side; which entry wins is decided on squared distances in
integers, the lower number on a tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import materialize, table

#: Parts of a vector, entries of a codebook (256 at most), rounds of k-means, and what components are multiplied by.
PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Split points of a tree node.
SPLITS = 4
#: Far more than the rounding errors of roots and sums of doubles.
_SLACK = 1e-12


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(axis=-1)


class EntryTree:
    """A tree over the rows of an integer array, to find the nearest of them."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen = [0]
        while len(chosen) < min(SPLITS, len(numbers)):  # each next split point is far from the others
            away = _squares(entries[numbers][:, None], entries[numbers[chosen]]).min(axis=1)
            away[chosen] = -1
            chosen.append(int(away.argmax()))
        self.numbers = numbers[chosen]
        self.splits = entries[self.numbers]
        rest = np.delete(numbers, chosen)
        nearest = _squares(entries[rest][:, None], self.splits).argmin(axis=1)
        groups = [rest[nearest == i] for i in range(len(chosen))]
        self.children = [EntryTree(entries, g) if len(g) else None for g in groups]
        away = [np.sqrt(_squares(self.splits[:, None], entries[np.append(g, n)])) for g, n in zip(groups, self.numbers)]
        self.least = np.array([a.min(axis=1) for a in away]).T  # from a split point (row) to a child with its own (column)
        self.most = np.array([a.max(axis=1) for a in away]).T

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each row of ``x`` and the squared distance to it."""
        best = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
        self._search(x, np.arange(len(x)), *best)
        return best[1], best[0]

    def _search(self, x: np.ndarray, rows: np.ndarray, square: np.ndarray, number: np.ndarray) -> None:
        possible = np.ones((len(rows), len(self.splits)), bool)
        for i, split in enumerate(self.splits):
            asked = np.flatnonzero(possible[:, i])
            at = rows[asked]
            found = _squares(x[at], split)
            better = (found < square[at]) | ((found == square[at]) & (self.numbers[i] < number[at]))
            square[at[better]], number[at[better]] = found[better], self.numbers[i]
            away, reach = np.sqrt(found)[:, None], np.sqrt(square[at])[:, None]
            slack = _SLACK * (away + reach + self.most[i])
            possible[asked] &= (away - reach <= self.most[i] + slack) & (away + reach >= self.least[i] - slack)
        for i, child in enumerate(self.children):
            if child is not None and possible[:, i].any():
                child._search(x, rows[possible[:, i]], square, number)


def _whole(vector: Column) -> Column:
    """The vector in whole numbers; null if it is null or a component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the vectors of each length, and the vectors as rows."""
    ends = vectors.offsets.to_numpy()
    values, lengths = vectors.values.to_numpy(zero_copy_only=False), np.diff(ends)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        x = values[ends[at][:, None] + np.arange(length)]
        if length and int(np.abs(x).max()) ** 2 * 4 * int(length) >= 2**62:
            raise ValueError("a component is too large: squared distances would not fit in 64 bits")
        yield at, x


def _cuts(length: int, parts: int) -> list[slice]:
    """Equal parts; the first ones are longer by one if the length can't be divided."""
    ends = np.cumsum([0] + [length // parts + (i < length % parts) for i in range(parts)])
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


@dataclass(frozen=True)
class Codebooks:
    """For each length of vectors, the entries of every part position."""

    entries: dict[int, list[np.ndarray]]

    @classmethod
    def learn(cls, vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
        """Fit on all usable vectors (``vec_id``, ``embedding``).

        The vectors with the smallest ids are the first entries, null ids last and
        equal ids in order of their components.  A component becomes the mean of its
        entry's parts, rounded down; an entry that no part is nearest to stays.
        Vectors of different lengths have codebooks of their own.
        """
        whole = materialize(vectors.select("vec_id", _whole(F.col("embedding")).alias("v")).where("v IS NOT NULL"), "whole-vectors")
        first = F.row_number().over(Window.partitionBy(F.size("v")).orderBy(F.asc_nulls_last("vec_id"), "v"))
        start: dict[int, list] = {}
        for r in whole.withColumn("nth", first).where(F.col("nth") <= entries).orderBy("nth").collect():
            start.setdefault(len(r.v), []).append(r.v)
        books = cls({n: [np.array(v, np.int64)[:, cut] for cut in _cuts(n, parts)] for n, v in start.items()})
        for _ in range(rounds):
            books = books._moved(whole.select("v"))
        return books

    def _trees(self) -> dict[int, list[tuple[slice, EntryTree]]]:
        return {n: list(zip(_cuts(n, len(b)), map(EntryTree, b))) for n, b in self.entries.items()}

    def _moved(self, whole: DataFrame) -> Codebooks:
        """The codebooks after one more round over all vectors."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = self._trees()
            sums = {n: [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in b] for n, b in self.entries.items()}
            for batch in batches:
                for _, x in _by_length(batch.column(0)):
                    for (cut, tree), total in zip(trees[x.shape[1]], sums[x.shape[1]]):
                        np.add.at(total, tree.nearest(x[:, cut])[0], np.pad(x[:, cut], ((0, 0), (0, 1)), constant_values=1))
            rows = [(n, p, e, i, int(s)) for n, b in sums.items() for p, t in enumerate(b) for e, i in zip(*np.nonzero(t)) for s in [t[e, i]]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names)

        names = ["length", "part", "entry", "place", "total"]
        sent = whole.mapInArrow(add_up, ", ".join(f"{n} long" for n in names))
        sums: dict[tuple, int] = {}
        for r in sent.groupBy(*names[:-1]).agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            sums[r.length, r.part, r.entry, r.place] = int(r.total)

        def moved(n: int, p: int, e: int, old: np.ndarray) -> list[int]:
            count = sums.get((n, p, e, len(old)), 0)  # the last place counts the parts
            return [sums.get((n, p, e, i), 0) // count for i in range(len(old))] if count else old.tolist()

        return Codebooks({
            n: [np.array([moved(n, p, e, old) for e, old in enumerate(b)], np.int64).reshape(b.shape) for p, b in enumerate(books)]
            for n, books in self.entries.items()
        })

    def encode(self, vectors: DataFrame) -> DataFrame:
        """The usable vectors, all columns, with ``code`` and ``error``; columns of these names are replaced.

        The code has two hexadecimal digits for the entry of each part, and the error
        is the sum of the squared distances to the entries, in scaled components.
        """

        def code(whole: pa.Array) -> pa.Array:
            trees, codes, errors = self._trees(), np.empty(len(whole), object), np.zeros(len(whole), np.int64)
            for at, x in _by_length(whole):
                found = [tree.nearest(x[:, cut]) for cut, tree in trees[x.shape[1]]]
                codes[at] = [bytes(c).hex() for c in np.stack([number for number, _ in found], axis=1).tolist()]
                errors[at] = sum(square for _, square in found)
            return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors)], ["code", "error"])

        whole = _whole(F.col("embedding"))
        coded = vectors.where(whole.isNotNull()).select(
            *[c for c in vectors.columns if c.lower() not in ("code", "error")],
            F.arrow_udf(code, "code string, error long")(F.coalesce(whole, F.array().cast("array<bigint>"))).alias("code"),
        )
        return coded.select("*", F.col("code.error").alias("error")).withColumn("code", F.col("code.code"))

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by length, part, entry and place, joined by commas."""
        values = [str(v) for _, b in sorted(self.entries.items()) for e in b for v in e.ravel().tolist()]
        return hashlib.sha256(",".join(values).encode()).hexdigest()


def vector_code_report(spark, folder: str) -> DataFrame:
    """Code and error of every usable vector of the folder, and the error of all vectors with its label."""
    vectors = table(spark, folder, "embeddings")
    books = Codebooks.learn(vectors)
    coded = materialize(books.encode(vectors).select("vec_id", "label", "code", "error"), "vector-codes")
    # Stored, so that Spark can split the join where one label holds many vectors.
    sums = materialize(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
