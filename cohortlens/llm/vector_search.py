"""Approximate nearest neighbours by cosine, over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then put into a leaf.
A query walks the tree best bin first: a priority queue holds the branches seen
so far, and the nearest one is opened next, whichever level it is on.  How many
leaves a query visits is calibrated: for some queries the true neighbours are
found by comparing them with all rows, and the visits are widened until the
wanted share of them lies in the visited leaves.

Queries and vectors of a leaf meet as blocks, so a crowded leaf is many rows of
a join rather than one group.  Of equal vectors only the smallest ids can be
among the nearest, and only those are searched.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import materialize, table

NEAREST = 5
#: Vectors that the tree is fitted on, children of a node, and sample vectors below which a node is a leaf.
SAMPLE, BRANCHES, LEAF = 50_000, 16, 256
#: The fewest sample vectors of a leaf when the table is much larger than the sample.
LEAST_IN_LEAF = 16
#: Queries compared with all rows to calibrate, and the share of true neighbours to reach.
CALIBRATION_QUERIES, RECALL = 200, 0.97
_VECTOR_BLOCK, _QUERY_BLOCK = 1024, 128


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps very large or small vectors in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class Tree:
    """Nodes as (centres of the children, their numbers); a leaf has its own number instead."""

    nodes: list[tuple[np.ndarray, list[int]] | int] = field(default_factory=list)
    leaves: int = 0
    leaf: int = LEAF

    def grow(self, x: np.ndarray, random: np.random.Generator) -> int:
        """Add the subtree for the sample vectors ``x``; returns its number."""
        here = len(self.nodes)
        self.nodes.append(self.leaves)
        groups = None
        if len(x) > self.leaf:
            centres = x[random.choice(len(x), min(BRANCHES, -(-len(x) // self.leaf)), replace=False)]
            for _ in range(8):
                nearest = (x @ centres.T).argmax(axis=1)
                groups = [x[nearest == i] for i in range(len(centres))]
                groups = [g for g in groups if len(g)]
                centres = np.array([g.mean(axis=0) for g in groups])
                centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
            if len(groups) < 2:
                groups = None  # equal vectors can't be told apart
        if groups is None:
            self.leaves += 1
        else:
            self.nodes[here] = (centres, [self.grow(g, random) for g in groups])
        return here

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector."""
        found, open_ = np.empty(len(x), np.int32), [(0, np.arange(len(x)))]
        while open_:
            node, rows = open_.pop()
            if isinstance(self.nodes[node], int):
                found[rows] = self.nodes[node]
            elif len(rows):
                centres, children = self.nodes[node]
                nearest = (x[rows] @ centres.T).argmax(axis=1)
                open_ += [(child, rows[nearest == i]) for i, child in enumerate(children)]
        return found

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, best bin first."""
        queue, leaves = [(0.0, 0)], []
        while queue and len(leaves) < most:
            _, node = heapq.heappop(queue)
            if isinstance(self.nodes[node], int):
                leaves.append(self.nodes[node])
            else:
                centres, children = self.nodes[node]
                for similar, child in zip((centres @ query).tolist(), children, strict=True):
                    heapq.heappush(queue, (-similar, child))
        return leaves


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, size) for at in range(0, len(batch), size))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Distinct (``vec_id``, ``v``) rows that have a direction."""
    good = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where("vec_id IS NOT NULL AND v IS NOT NULL")
    return rows.where(good).distinct()


def fit_tree(vectors: DataFrame, sample: int = SAMPLE) -> Tree:
    """The tree over a sample of the vectors, drawn by their hashes before any are sorted.

    A leaf holds fewer vectors of the sample the smaller its share is, so that leaves
    don't fill up as the table grows, until one holds LEAST_IN_LEAF of them.
    """
    drawn = F.xxhash64("vec_id", "v")
    rows = max(vectors.count(), 1)
    share = min(1.0, (sample + 10 * sample**0.5) / rows)
    few = vectors.where(F.abs(drawn.cast("double")) <= share * 2.0**63)
    drawn_rows = few.orderBy(drawn).limit(sample).select("v").toArrow().column("v").combine_chunks()
    tree = Tree(leaf=max(LEAST_IN_LEAF, min(LEAF, LEAF * sample // rows)))
    tree.grow(_unit(_matrix(drawn_rows)), np.random.default_rng(5))
    return tree


_BLOCK_SCHEMA = "leaf int, ids binary, vs binary"


def _blocks(leaf: np.ndarray, ids: np.ndarray, v: np.ndarray, size: int) -> pa.RecordBatch:
    """Rows that are ordered by leaf, as blocks of one leaf and at most ``size`` rows."""
    cuts = np.flatnonzero(np.diff(leaf)) + 1
    spans = [(at, min(at + size, end)) for first, end in zip([0, *cuts], [*cuts, len(leaf)], strict=True) for at in range(first, end, size)]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([leaf[at] for at, _ in spans], pa.int32()), pa.array([ids[at:to].tobytes() for at, to in spans], pa.binary()),
            pa.array([v[at:to].tobytes() for at, to in spans], pa.binary()),
        ],
        ["leaf", "ids", "vs"],
    )


_FOUND_SCHEMA = "query_id long, vec_id long, score double"
#: Found rows that a task collects before it keeps only the nearest of each query, and those it hands on at once.
_TIDY, _HAND_ON = 500_000, 250_000


def _nearest_of(queries: np.ndarray, qids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids and cosines of all rows of ``x`` that may be among the ``k`` nearest ids of a query."""
    near = _unit(queries) @ _unit(x).T
    near[qids[:, None] == ids] = -np.inf
    most = min(k * int(np.unique(ids, return_counts=True)[1].max()), len(ids))  # repeated ids count once
    least = np.partition(near, -most, axis=1)[:, -most] - 1e-9
    q, row = np.nonzero((near >= least[:, None]) & (near > -np.inf))
    a, b = queries[q], x[row]
    exact = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    exact = np.where(np.isfinite(exact) & (exact != 0), exact, near[q, row])  # where squares leave the range of doubles
    return qids[q], ids[row], exact


def _first_k(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all found rows, the ``k`` nearest ids of each query; ties go to the smaller id."""
    q, ids, score = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.lexsort((-score, ids, q))
    q, ids, score = q[order], ids[order], score[order]
    once = np.concatenate(([True], (q[1:] != q[:-1]) | (ids[1:] != ids[:-1])))[: len(q)]
    q, ids, score = q[once], ids[once], score[once]
    order = np.lexsort((ids, -score, q))
    q, ids, score = q[order], ids[order], score[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[keep], ids[keep], score[keep]


def _merged(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> Iterator[pa.RecordBatch]:
    """The nearest rows of each query over all blocks of a task, in bounded memory."""
    held, size = [], 0
    for part in found:
        held.append(part)
        size += len(part[0])
        if size > _TIDY:
            held = [_first_k(held, k)]
            size = len(held[0][0])
            if size > _HAND_ON:
                yield _found_batch(held.pop())
                size = 0
    if held:
        yield _found_batch(_first_k(held, k))


def _found_batch(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["query_id", "vec_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_neighbours(vectors: DataFrame, queries: list[tuple[int, list[float]]], k: int = NEAREST) -> DataFrame:
    """The true neighbours of a bounded number of queries, by comparing each with all rows."""
    qids, q = np.array([i for i, _ in queries], np.int64), np.array([v for _, v in queries], np.float64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = ((_matrix(b.column("v")), b.column("vec_id").to_numpy()) for batch in batches for b in _slices(batch, 4096))
        return _merged((_nearest_of(q, qids, x, ids, k) for x, ids in blocks), k)

    return _ranked(vectors.select("vec_id", "v").mapInArrow(compare, _FOUND_SCHEMA), k)


def calibrated_visits(tree: Tree, indexed: DataFrame, queries: DataFrame, k: int = NEAREST, recall: float = RECALL) -> int:
    """How many leaves to visit, so that the wanted share of true neighbours is found."""
    sample = [(r.vec_id, list(r.v)) for r in queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).collect()]
    if not sample:
        return 1
    true = exact_neighbours(indexed, sample, k).join(indexed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
    order = {i: {leaf: n for n, leaf in enumerate(tree.visit(_unit(np.array([v]))[0], tree.leaves))} for i, v in sample}
    needed = np.array([order[r.query_id][r.leaf] for r in true])
    visits = 1
    while len(needed) and (needed < visits).mean() < recall:
        visits += 1
    return visits


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other rows found for every row that ``is_query`` (a condition on vec_id) selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller id.  Vectors that are null, zero
    or not finite take no part; a query without any other row has no result.
    A repeated id with different vectors counts with its nearest.  Vectors of
    different lengths are searched apart, each among those of its own length.
    """
    vectors = materialize(usable_vectors(embeddings), "vectors")
    lengths = [r.n for r in vectors.select(F.size("v").alias("n")).distinct().orderBy("n").collect()]
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = [_neighbours(vectors.where(F.size("v") == n), is_query, k, recall) for n in lengths]
    return found[0] if len(found) == 1 else _ranked(reduce(DataFrame.unionByName, found).drop("rank"), k)


def _neighbours(vectors: DataFrame, is_query: Column, k: int, recall: float) -> DataFrame:
    """The search among vectors of one length."""
    tree = fit_tree(vectors)
    # The query itself may be one of the copies, so one more than k is needed.
    copies = Window.partitionBy("v").orderBy("vec_id")
    distinct = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "v")

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaf = tree.leaf_of(_unit(_matrix(b.column("v")))) if len(b) else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf, pa.int32())], ["vec_id", "v", "leaf"])

    # Ranges over leaf and id spread a crowded leaf over tasks.
    placed = distinct.mapInArrow(put, "vec_id long, v array<double>, leaf int")
    indexed = materialize(placed.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id"), "indexed-vectors")
    queries = vectors.where(is_query)
    visits = calibrated_visits(tree, indexed, queries, k, recall)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in _slices(b, _QUERY_BLOCK):
                ids, v = part.column("vec_id").to_numpy(), _matrix(part.column("v"))
                leaves = [tree.visit(q, visits) for q in _unit(v)]
                leaf, query = np.concatenate(leaves), np.repeat(np.arange(len(ids)), [len(x) for x in leaves])
                order = np.argsort(leaf, kind="stable")
                yield _blocks(leaf[order], ids[query[order]], v[query[order]], _QUERY_BLOCK)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                yield _blocks(b.column("leaf").to_numpy(), b.column("vec_id").to_numpy(), _matrix(b.column("v")), _VECTOR_BLOCK)

    asked = queries.select("vec_id", "v").mapInArrow(ask, _BLOCK_SCHEMA)
    stored = indexed.select("leaf", "vec_id", "v").mapInArrow(store, _BLOCK_SCHEMA)

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for b in batches:
            for qids, qs, ids, vs in zip(*b.columns, strict=True):
                qid, own = np.frombuffer(qids.as_py(), np.int64), np.frombuffer(ids.as_py(), np.int64)
                q, x = np.frombuffer(qs.as_py()).reshape(len(qid), -1), np.frombuffer(vs.as_py()).reshape(len(own), -1)
                yield _nearest_of(q, qid, x, own, k)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merged(met(batches), k)

    pairs = asked.select("leaf", F.col("ids").alias("qids"), F.col("vs").alias("qs")).join(stored, "leaf").select("qids", "qs", "ids", "vs")
    return _ranked(pairs.mapInArrow(search, _FOUND_SCHEMA), k)


def neighbour_report(spark, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth vector of the folder."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
