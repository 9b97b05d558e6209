"""Packing of tokenised documents into sequences of a fixed length.

How the documents are combined depends only on how many pieces there are of
each length.  From that histogram (at most as many numbers as a sequence has
tokens) the driver solves the configuration linear program: which combinations
of lengths to use, and how often.  Multiplicative weights price the lengths, and
a knapsack dynamic program finds for each length the combination with it that is
worth most at those prices.  The fractional solution is rounded, and the program
solved again for the pieces left over; the last of them are placed by best fit.
If best fit alone needs fewer sequences, its plan is taken.  Spark then numbers the pieces of each length and hands
them to the places of the plan.
"""

from __future__ import annotations

import math
import os
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.columns import materialize, table

SEQUENCE_TOKENS = 2048
#: Id appended to every document.
END_ID = 0
#: Rounds of pricing in all; each adds at most one combination for each length.
ROUNDS = 300
LEARNING_RATE = 2.0

_WORD_CACHE = 700_000
_MARKS = ".,;:!?"


class TextEncoder(dict):
    """Token ids of text for tokenizers that drop white space, with each word encoded once.

    Maps a word to its ids as little-endian 32-bit numbers.  Words are what
    stands between spaces or line ends, so their ids don't depend on what is
    around them.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.plain = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _WORD_CACHE:
            self.clear()
        core = word.rstrip(_MARKS)
        if len(core) < len(word) and core.lower().isalpha():
            value = self[core] + self[word[len(core) :]]  # marks are tokens of their own after a letter (not after the dot of a lower-cased İ)
        elif word.isascii() and word.isalpha():
            ids = [t.id for t in self.plain(word.lower())]
            value = struct.pack(f"<{len(ids)}I", *ids)
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            value = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = value
        return value

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once for each Python worker."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenized_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of at most ``size`` tokens of every document, in the order of the input.

    ``part`` and ``number`` count the pieces of each length within a partition;
    they are stable only once the result is stored.  A null text is empty and
    has the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, struct.pack("<I", END_ID)
        part, numbers = TaskContext.get().partitionId(), Counter()
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at : at + 4 * size]
                    n = len(own) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(own), part, numbers[n]))
                    numbers[n] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"
    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, schema)


def _best_choices(prices: np.ndarray, size: int) -> list[int]:
    """For each room up to ``size``, a length to put there first so that the whole is worth most (unbounded knapsack).

    Of lengths that are worth the same, it is the longest.
    """
    worth, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    longest_first = prices[::-1].copy()
    for room in range(1, size + 1):
        total = longest_first[size - room : size] + worth[:room]
        best = int(total.argmax())
        worth[room], choice[room] = total[best], room - best
    return choice.tolist()


def _combinations(counts: np.ndarray, size: int, rounds: int) -> tuple[list[tuple[Counter, float]], int]:
    """A fractional cover of the histogram by combinations, by multiplicative weights, and the rounds it took."""
    wanted, demand = np.flatnonzero(counts), np.maximum(counts, 1).astype(float)
    covered, used, done = np.zeros(size + 1), {}, 0
    while done < rounds and (covered < counts).any():
        done += 1
        # A length is worth its tokens, and less the more of its pieces are covered already.
        prices = np.zeros(size + 1)
        prices[wanted] = wanted / size * np.exp(-LEARNING_RATE * covered[wanted] / demand[wanted])
        choices = _best_choices(prices, size)
        for length in np.flatnonzero(covered < counts)[::-1].tolist():
            if covered[length] >= counts[length]:  # by a combination of this round
                continue
            mix, room = Counter({length: 1}), size - length
            while room > 0:
                if prices[choices[room]] > 0:  # what has no price only stands for room left empty
                    mix[choices[room]] += 1
                room -= choices[room]
            step = min(demand[n] / k for n, k in mix.items()) / 4  # a quarter of what the scarcest length allows
            for n, k in mix.items():
                covered[n] += step * k
            key = tuple(sorted(mix.items()))
            used[key] = used.get(key, 0.0) + step
    return [(Counter(dict(k)), n) for k, n in used.items()], done


def _best_fit(left: np.ndarray, size: int) -> list[tuple[Counter, int]]:
    """Combinations for a histogram by best fit, longest first; equal sequences are filled together."""
    rooms: dict[int, list[tuple[Counter, int]]] = {}
    for length in np.flatnonzero(left)[::-1]:
        length, n = int(length), int(left[length])
        while n:
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                fit = size // length
                full, rest = divmod(n, fit)
                for copies, k in ((full, fit), (1 if rest else 0, rest)):
                    if copies:
                        rooms.setdefault(size - k * length, []).append((Counter({length: k}), copies))
                n = 0
                continue
            mix, copies = rooms[room].pop()
            fit = min(room // length, n)
            take = min(copies, n // fit)
            if copies > take:
                rooms[room].append((mix, copies - take))
            if not rooms[room]:
                del rooms[room]
            rooms.setdefault(room - fit * length, []).append((mix + Counter({length: fit}), take))
            n -= take * fit
    return [x for same in rooms.values() for x in same]


def plan_sequences(counts: np.ndarray, size: int = SEQUENCE_TOKENS, rounds: int = ROUNDS) -> list[tuple[Counter, int]]:
    """Combinations of lengths and how many sequences use each; together they hold exactly ``counts``.

    ``counts[n]`` is the number of pieces of ``n`` tokens, for n up to ``size``.
    """
    left = counts.astype(np.int64).copy()
    left[0] = 0
    plan: list[tuple[Counter, int]] = []
    if left[size]:
        plan.append((Counter({size: 1}), int(left[size])))
        left[size] = 0
    placed = True
    while placed and rounds > 0 and left.any():
        placed = False
        shares, done = _combinations(left, size, rounds)
        rounds -= done
        for mix, share in sorted(shares, key=lambda x: -x[1]):
            # Part of a sequence counts as a whole one if the combination leaves no room.
            full = sum(n * k for n, k in mix.items()) == size
            copies = min(math.ceil(share) if full else int(share), *(int(left[n]) // k for n, k in mix.items()))
            if copies:
                placed = True
                plan.append((mix, copies))
                for n, k in mix.items():
                    left[n] -= k * copies
    return plan + _best_fit(left, size)


def fewest_sequences(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[Counter, int]]:
    """The plan of the linear program, or that of best fit alone where it needs fewer sequences.

    Rounding can cost the program its lead if there are many lengths with few pieces each.
    """
    plans = plan_sequences(counts, size), _best_fit(np.concatenate(([0], counts[1:])), size)
    return min(plans, key=lambda plan: sum(copies for _, copies in plan))


def _places(plan: list[tuple[Counter, int]]) -> dict[int, np.ndarray]:
    """For each length, rows of: first number, first sequence, pieces in each sequence, first offset."""
    found: dict[int, list[tuple[int, int, int, int]]] = {}
    given, sequence = Counter(), 0
    for mix, copies in plan:
        offset = 0
        for length, k in sorted(mix.items(), reverse=True):
            found.setdefault(length, []).append((given[length], sequence, k, offset))
            given[length] += k * copies
            offset += k * length
        sequence += copies
    return {length: np.array(rows, np.int64) for length, rows in found.items()}


def pack_sequences(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Repeated rows and ids are packed as often
    as they occur; other columns are ignored.
    """
    pieces = materialize(tokenized_pieces(documents, tokenizer, size), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = _places(fewest_sequences(counts, size))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(offsets, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for n in np.unique(length):
                own = np.flatnonzero(length == n)
                rows = places[int(n)]
                first, base, k, at = rows[np.searchsorted(rows[:, 0], number[own], side="right") - 1].T
                nth = number[own] - first
                sequence[own], offset[own] = base + nth // k, at + nth % k * n
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(place, schema)


def packed_documents(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents of the folder, packed; the tokenizer is word_bpe_49k.json of TOKENIZER_DIR by default."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(table(spark, folder, "documents"), path)
