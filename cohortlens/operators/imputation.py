"""Chained random-forest imputation of missing covariates.

Start from column means.  In each round one forest for each incomplete column is
grown on rows where that column was observed, with the other columns (at their
values from the previous round) as predictors, and predicts that column's missing
cells; observed cells never change.  Rounds repeat until the largest total change
of a row falls below ``tol`` times the largest observed magnitude, or ``max_rounds``.

The forests of one round don't depend on each other: Spark grows their trees as
the tasks of one job, and one pass over all rows fills the missing cells of every
column.  Trees are grown on a bounded sample, the whole frame if it isn't larger
than that, so that neither the sample nor the forests grow with the data.  Each
round ends with a stored frame, so a lost executor costs one round at most.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.forests import Forest, grow_forest, join_forests
from cohortlens.session import materialize

#: Rows that the trees draw from, and the most rows that one tree draws.
SAMPLE_ROWS, ROWS_A_TREE = 20_000, 2_000
#: Rows that the trees of one task draw together, about; growing many small trees at once takes little more time than one.
_DRAWS_A_TASK = 20_000


def _observed(c: str) -> Column:
    """The value as a double; null if it is null or not a number."""
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def _matrix(arrays: list[pa.Array]) -> np.ndarray:
    """Columns of numbers as one array; a null becomes NaN."""
    return np.column_stack([a.to_numpy(zero_copy_only=False).astype(float) for a in arrays])


def _grow_all(
    sample: DataFrame, variables: list[str], targets: list[str], observed: dict[str, str], num_trees: int, seed: int
) -> dict[str, Forest]:
    """A forest for each target, whose trees are shared out among the tasks of one job."""
    spark = sample.sparkSession
    rows = sample.select(*variables, *[observed[t] for t in targets]).toArrow().combine_chunks()
    x, seen = _matrix(rows.columns[: len(variables)]), _matrix(rows.columns[len(variables) :]).astype(bool)
    together = max(1, min(num_trees, _DRAWS_A_TASK // max(1, min(len(x), ROWS_A_TREE))))
    shared = spark.sparkContext.broadcast((np.nan_to_num(x), seen))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, seen = shared.value
        for batch in batches:
            for task in batch.column(0).to_pylist():
                nth, first = tasks[task]
                at = variables.index(targets[nth])
                known = x[seen[:, nth]]
                seeds = [[seed, at, tree] for tree in range(first, min(first + together, num_trees))]
                grown = grow_forest(np.delete(known, at, axis=1), known[:, at], seeds, min(len(known), ROWS_A_TREE))
                yield pa.RecordBatch.from_arrays([pa.array([task]), pa.array([pickle.dumps(grown)])], ["task", "forest"])

    # A column whose few values are all outside the sample keeps its mean.
    tasks = [(n, first) for n in range(len(targets)) if seen[:, n].any() for first in range(0, num_trees, together)]
    grown: dict[str, list[Forest]] = {}
    for r in spark.range(0, len(tasks), 1, len(tasks)).mapInArrow(grow, "task long, forest binary").collect():
        grown.setdefault(targets[tasks[r.task][0]], []).append(pickle.loads(r.forest))
    shared.unpersist()
    return {t: join_forests(f) for t, f in grown.items()}


def _fill(frame: DataFrame, variables: list[str], observed: dict[str, str], forests: dict[str, Forest]) -> DataFrame:
    """The frame with new values in the missing cells and ``_change``, the sum of their changes in a row."""
    shared = frame.sparkSession.sparkContext.broadcast(forests)
    targets = list(forests)

    def predict(*columns: pa.Array) -> pa.Array:
        x, seen = _matrix(list(columns[: len(variables)])), _matrix(list(columns[len(variables) :])).astype(bool)
        filled, change = [], np.zeros(len(x))
        for n, target in enumerate(targets):
            at, missing = variables.index(target), ~seen[:, n]
            values = x[:, at].copy()
            values[missing] = shared.value[target].predict(np.nan_to_num(np.delete(x[missing], at, axis=1)))
            change += np.abs(values - x[:, at])
            filled.append(pa.array(values))
        return pa.StructArray.from_arrays([*filled, pa.array(change)], [*targets, "_change"])

    schema = ", ".join(f"`{c}` double" for c in [*targets, "_change"])
    new = F.arrow_udf(predict, schema)(*[F.col(c) for c in variables], *[F.col(observed[t]) for t in targets])
    kept = [c for c in frame.columns if c != "_change"]
    return frame.withColumn("_new", new).select(
        *[F.col(f"_new.{c}").alias(c) if c in forests else F.col(c) for c in kept], F.col("_new._change").alias("_change")
    )


def impute_random_forest(
    df: DataFrame,
    variables: list[str],
    id_col: str = "stay_id",
    num_trees: int = 100,
    max_rounds: int = 10,
    seed: int = 42,
    tol: float = 1e-3,
) -> tuple[DataFrame, dict]:
    """Return the frame with ``variables`` imputed (as doubles) and a run summary.

    NaN counts as missing.  A column without any value stays as it is.  The rows
    of the sample are chosen by a hash of ``id_col``, so that the same frame gives
    the same values however it is partitioned.
    """
    observed = {v: f"_obs_{v}" for v in variables}
    base = df.select("*", *[_observed(v).isNotNull().alias(observed[v]) for v in variables]).withColumns({v: _observed(v) for v in variables})
    known = base.agg(
        *[F.avg(v).alias(f"m_{v}") for v in variables],
        *[F.count_if(~F.col(observed[v])).alias(f"x_{v}") for v in variables],
        F.max(F.array_max(F.array(*[F.abs(F.col(v)) for v in variables]))).alias("scale"),
    ).first() if variables else {"scale": None}
    targets = [v for v in variables if known[f"x_{v}"] and known[f"m_{v}"] is not None]
    threshold = tol * (known["scale"] or 0.0)
    summary = {"incomplete": targets, "rounds": 0, "converged": False, "last_change": None, "changes": [], "threshold": threshold}
    current = materialize(base.withColumns({v: F.coalesce(v, F.lit(known[f"m_{v}"])) for v in targets}), "impute_start")
    while targets and summary["rounds"] < max_rounds and not summary["converged"]:
        sample = current.orderBy(F.xxhash64(id_col), id_col, *variables).limit(SAMPLE_ROWS)
        forests = _grow_all(sample, variables, targets, observed, num_trees, seed)
        current = materialize(_fill(current, variables, observed, forests), "impute_round")
        change = current.agg(F.max("_change")).first()[0]
        summary["rounds"] += 1
        summary["changes"].append(change)
        summary.update(last_change=change, converged=change < threshold)
    return current.select(*df.columns), summary
