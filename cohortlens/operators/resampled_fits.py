"""Logistic fits on many random resamples of groups of rows, in shared passes.

A resample draws groups (matched pairs) with replacement, as many as there are, so
it is a weight for each group: how often it was drawn.  Groups are dealt into blocks
of bounded size by a hash.  How many draws fall into each block is drawn first, and
each block then deals out its own, which together is one draw over all groups.
Everything depends on the seed and the groups' ids alone, not on the order or the
partitions of the rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.logistic import LogitFit, centred, sum_arrays, to_original
from cohortlens.session import materialize

#: Groups in a block, about, and rows that are weighted at once.
_BLOCK, _ROWS = 10_000, 1_000


def draw_weights(df: DataFrame, group: str, resamples: int, seed: int) -> DataFrame:
    """``df`` with ``weights``: for each resample how often the row's group was drawn, as 16-bit numbers."""
    ids = df.select(group).distinct()
    blocks = max(1, math.ceil(ids.count() / _BLOCK))
    block = F.pmod(F.xxhash64(group), F.lit(blocks)).cast("int")
    sizes = np.zeros(blocks)
    for r in ids.groupBy(block.alias("block")).count().collect():
        sizes[r["block"]] = r["count"]
    draws = np.random.default_rng(seed).multinomial(int(sizes.sum()), sizes / max(1.0, sizes.sum()), size=resamples).astype(np.int32)

    def deal(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        names, which = np.unique(rows[group].to_numpy(), return_inverse=True)
        chance = np.full(len(names), 1 / len(names))
        times = np.random.default_rng([seed, key[0] + 1]).multinomial(draws[:, key[0]], chance).astype("<u2").T
        return rows.drop(columns="_block").assign(weights=[times[i].tobytes() for i in which])

    schema = df.select("*", F.lit(b"").alias("weights")).schema
    return df.withColumn("_block", block).groupBy("_block").applyInPandas(deal, schema)


def resampled_coefficients(df: DataFrame, outcome: str, fit: LogitFit, term: str, group: str,
                           resamples: int, seed: int, max_iter: int = 30, tol: float = 1e-8) -> np.ndarray:
    """The coefficient of ``term`` in the model of ``fit`` on each resample; NaN without a unique finite estimate.

    All fits start from ``fit`` and share the passes over the rows; those that are done drop out.
    """
    features = fit.terms[1:]
    p = len(features) + 1
    mean, sd = centred(df, features)
    rows = df.select(group, *[F.col(c).cast("double") for c in (outcome, *features)])
    rows = materialize(draw_weights(rows, group, resamples, seed).drop(group), "resamples")
    start = np.linalg.solve(to_original(p, mean, sd), fit.coef)
    beta = np.tile(start, (resamples, 1))
    upper = np.triu_indices(p)
    state = {"step": np.zeros_like(beta), "value": np.full(resamples, -np.inf)}
    active, done = np.arange(resamples), np.zeros(resamples, bool)

    def passed(now: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Gradient, information and log-likelihood of the active fits, one row each."""

        def add_up(batches):
            total = 0.0
            for pdf in batches:
                for at in range(0, len(pdf), _ROWS):
                    part = pdf.iloc[at : at + _ROWS]
                    x = np.column_stack([np.ones(len(part)), (part[features].to_numpy(dtype=float) - mean) / sd])
                    w = np.frombuffer(b"".join(part["weights"]), "<u2").reshape(len(part), -1)[:, active].astype(float)
                    y, eta = part[outcome].to_numpy(dtype=float)[:, None], x @ now.T
                    chance = 1 / (1 + np.exp(-eta))
                    products = x[:, upper[0]] * x[:, upper[1]]
                    value = (w * (y * eta - np.logaddexp(0, eta))).sum(axis=0)
                    total = total + np.column_stack([(w * (y - chance)).T @ x, (w * chance * (1 - chance)).T @ products, value])
            if not np.isscalar(total):
                yield pd.DataFrame({"resample": active, "stats": total.tolist()})

        sums = sum_arrays(rows.mapInPandas(add_up, "resample int, stats array<double>"), "resample")
        return np.array([sums[i] for i in active.tolist()])

    for _ in range(max_iter):
        if not len(active):
            break
        stats = passed(beta[active], active)
        gradient, value = stats[:, :p], stats[:, -1]
        worse = value < state["value"][active] - 1e-9 * (1 + np.abs(value))
        back = active[worse]  # too far: half the step
        state["step"][back] /= 2
        beta[back] -= state["step"][back]
        information = np.zeros((len(active), p, p))
        information[:, upper[0], upper[1]] = information[:, upper[1], upper[0]] = stats[:, p:-1]
        lowest, *_, highest = np.linalg.eigvalsh(information).T if p > 1 else (information[:, 0, 0],) * 2
        unique = lowest > 1e-10 * np.maximum(highest, 1e-300)
        on = ~worse & unique
        step = np.linalg.solve(information[on], gradient[on][:, :, None])[:, :, 0]
        state["step"][active[on]], state["value"][active[on]] = step, value[on]
        beta[active[on]] += step
        settled = active[on][np.abs(step).max(axis=1) <= tol * (1 + np.abs(beta[active[on]]).max(axis=1))]
        done[settled] = True
        active = np.setdiff1d(active[worse | unique], settled)
    at = fit.index(term)
    return np.where(done, beta @ to_original(p, mean, sd)[at], np.nan)
