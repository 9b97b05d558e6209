"""Unpenalised logistic regression fitted by distributed Newton-Raphson.

Each Newton iteration is one pass over the data: every partition computes the
gradient, the Hessian (observed information) and the log-likelihood of each
model at its current coefficients with NumPy on Arrow batches; a second step
adds the partitions' arrays up, one task for each group of models.  Only the
summed arrays (a few thousand numbers) reach the Spark driver, which solves the
small Newton systems.

Covariates are centred and scaled for the fit, and the estimates converted back,
so that units and offsets don't matter.

Several models over the same rows can be fitted in the same passes; forward
stepwise selection uses that to fit every candidate of a round together
instead of one model after the other.  Standard errors come from the inverse
observed information at the estimate, p-values from the two-sided normal
(Wald) test.

The estimate only exists when the data are not separated and the design has
full rank.  Instead of returning meaningless numbers the fit raises
:class:`ModelFitError` when the design is rank-deficient, when the Newton
iterations do not converge, or when coefficients keep moving while the
likelihood stands still (separation).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.stats import Z_975, two_sided_p

INTERCEPT = "intercept"


class ModelFitError(RuntimeError):
    """The maximum-likelihood estimate does not exist or is not unique."""


@dataclass
class LogitFit:
    """A fitted logistic model; ``terms`` start with the intercept."""

    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    n: int
    loglik: float
    iterations: int
    events: int | None = None

    @property
    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cov))

    def index(self, term: str) -> int:
        return self.terms.index(term)

    def p_value(self, term: str) -> float:
        i = self.index(term)
        return two_sided_p(self.coef[i] / self.std_errors[i])

    def odds_ratio(self, term: str) -> dict[str, float]:
        i = self.index(term)
        b, se = float(self.coef[i]), float(self.std_errors[i])
        return {
            "odds_ratio": math.exp(b),
            "ci_low": math.exp(b - Z_975 * se),
            "ci_high": math.exp(b + Z_975 * se),
            "p_value": two_sided_p(b / se),
        }

    def coefficient_rows(self) -> list[tuple]:
        se = self.std_errors
        return [
            (t, float(b), float(s), float(b / s), two_sided_p(b / s))
            for t, b, s in zip(self.terms, self.coef, se)
        ]


@dataclass
class _ModelState:
    features: list[str]
    beta: np.ndarray
    loglik: float = -math.inf
    step: np.ndarray | None = None
    iterations: int = 0
    done: bool = False
    error: str | None = None
    hessian: np.ndarray | None = None
    n: int = 0
    scale: np.ndarray | None = field(default=None, repr=False)
    flat: int = 0


def centred(df: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each column; 0 for the latter if it is constant."""
    if not columns:
        return np.empty(0), np.empty(0)
    values = [F.col(c).cast("double") for c in columns]
    row = df.agg(*[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
    moments = np.array([m if m is not None else 0.0 for m in row], dtype=float)
    mean, sd = moments[: len(columns)], moments[len(columns) :]
    return mean, np.where(sd > 1e-12 * np.abs(mean), sd, 0.0)


def to_original(p: int, mean: np.ndarray, sd: np.ndarray) -> np.ndarray:
    """The matrix that turns coefficients on centred and scaled columns into those on the columns."""
    t = np.diag(np.concatenate([[1.0], 1.0 / sd]))
    t[0, 1:p] = -mean / sd
    return t


def sum_arrays(parts: DataFrame, key: str) -> dict[float, np.ndarray]:
    """Element-wise sums of the ``stats`` arrays of each ``key``, added up in one task for each group of keys."""

    def add_up(batches):
        acc: dict[float, np.ndarray] = {}
        for pdf in batches:
            for k, stats in zip(pdf[key], pdf["stats"]):
                acc[k] = acc.get(k, 0.0) + np.asarray(stats, dtype=float)
        if acc:
            yield pd.DataFrame({key: list(acc), "stats": [v.tolist() for v in acc.values()]})

    summed = parts.select(key, "stats").repartition(key).mapInPandas(add_up, parts.select(key, "stats").schema).collect()
    return {r[key]: np.array(r["stats"]) for r in summed}


def maximise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], size: int,
             max_iter: int = 100, tol: float = 1e-10) -> tuple[np.ndarray, float, np.ndarray, int]:
    """Newton-Raphson from zero for a concave function that ``evaluate`` returns with its gradient and information.

    Returns the maximum, the value and the information there and the number of
    steps.  Raises :class:`ModelFitError` if there is no unique finite maximum.
    """
    beta, step, before, flat = np.zeros(size), np.zeros(size), -math.inf, 0
    for taken in range(max_iter):
        value, gradient, information = evaluate(beta)
        if value < before - 1e-9 * (1 + abs(before)):
            step = step / 2  # too far
            beta = beta - step
            continue
        d = np.sqrt(np.clip(np.diag(information), 0, None))
        if np.any(d <= 0) or np.linalg.eigvalsh(information / np.outer(d, d))[0] <= 1e-10:
            raise ModelFitError("the estimate is not unique or has no finite maximum")
        step = np.linalg.solve(information, gradient)
        if np.max(np.abs(step)) <= tol * (1 + np.max(np.abs(beta))):
            return beta, value, information, taken
        flat = flat + 1 if abs(value - before) <= 1e-12 * (1 + abs(value)) and np.max(np.abs(step)) > 1e-4 else 0
        if flat >= 3:
            break
        before, beta = value, beta + step
    raise ModelFitError("the likelihood has no finite maximum: the data are separated")


def _stats_pass(
    df: DataFrame, outcome: str, columns: list[str], mean: np.ndarray, sd: np.ndarray,
    specs: list[tuple[int, list[int], np.ndarray]],
) -> dict[int, np.ndarray]:
    """Summed [gradient, Hessian, loglik, n] for each model at its coefficients."""
    plan = [(m, np.asarray(idx, dtype=int), np.asarray(beta, dtype=float)) for m, idx, beta in specs]
    inverse = np.divide(1.0, sd, out=np.zeros_like(sd), where=sd > 0)

    def partition_stats(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            y = pdf[outcome].to_numpy(dtype=float)
            xs = (pdf[columns].to_numpy(dtype=float) - mean) * inverse if columns else np.empty((len(pdf), 0))
            ones = np.ones((len(pdf), 1))
            for m, idx, beta in plan:
                x = np.hstack([ones, xs[:, idx]])
                eta = x @ beta
                p = 1.0 / (1.0 + np.exp(-eta))
                w = p * (1.0 - p)
                grad = x.T @ (y - p)
                hess = (x * w[:, None]).T @ x
                loglik = float(np.sum(y * eta - np.logaddexp(0.0, eta)))
                vec = np.concatenate([grad, hess.ravel(), [loglik, float(len(y))]])
                acc[m] = acc[m] + vec if m in acc else vec
        if acc:
            yield pd.DataFrame({"model": list(acc), "stats": [v.tolist() for v in acc.values()]})

    needed = [outcome] + columns
    schema = "model int, stats array<double>"
    per_part = df.select(*[F.col(c).cast("double") for c in needed]).mapInPandas(partition_stats, schema)
    return sum_arrays(per_part, "model")


def fit_logistic_many(
    df: DataFrame,
    outcome: str,
    models: Sequence[Sequence[str]],
    start: Sequence[np.ndarray | None] | None = None,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> list[LogitFit | ModelFitError]:
    """Fit ``outcome ~ 1 + features`` for each feature list, over the same rows.

    Rows with a NULL in any used column must be removed by the caller.  The
    result list holds a :class:`LogitFit` or the :class:`ModelFitError` that
    explains why that model has no estimate.
    """
    columns = sorted({c for feats in models for c in feats})
    col_index = {c: i for i, c in enumerate(columns)}
    mean, sd = centred(df, columns)
    states = []
    for k, feats in enumerate(models):
        init = None if start is None else start[k]
        beta = np.zeros(len(feats) + 1)
        own = [col_index[c] for c in feats]
        if init is not None and np.all(sd[own] > 0):
            beta = np.linalg.solve(to_original(len(beta), mean[own], sd[own]), np.asarray(init, dtype=float))
        states.append(_ModelState(list(feats), beta))

    for iteration in range(max_iter + 1):
        active = [k for k, s in enumerate(states) if not s.done]
        if not active:
            break
        specs = [(k, [col_index[c] for c in states[k].features], states[k].beta) for k in active]
        stats = _stats_pass(df, outcome, columns, mean, sd, specs)
        for k in active:
            s = states[k]
            p = len(s.features) + 1
            vec = stats.get(k)
            if vec is None:
                s.done, s.error = True, "no rows to fit"
                continue
            grad, hess = vec[:p], vec[p : p + p * p].reshape(p, p)
            loglik, n = vec[p + p * p], int(round(vec[p + p * p + 1]))
            s.n = n
            if s.step is not None and loglik < s.loglik - 1e-9 * (1 + abs(s.loglik)) and s.iterations < max_iter:
                # The full Newton step overshot: halve it and evaluate again.
                s.step = s.step / 2.0
                s.beta = s.beta - s.step
                s.iterations += 1
                continue
            if s.scale is None:
                # Rank check on the scaled information at the first pass.
                d = np.sqrt(np.clip(np.diag(hess), 0, None))
                if np.any(d <= 0):
                    s.done, s.error = True, "a covariate is constant or the design is empty"
                    continue
                corr = hess / np.outer(d, d)
                eig = np.linalg.eigvalsh(corr)
                if eig[0] <= 1e-10 * eig[-1]:
                    s.done, s.error = True, "covariates are collinear; the estimate is not unique"
                    continue
                s.scale = d
            try:
                step = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                s.done, s.error = True, "information matrix is singular (collinearity or separation)"
                continue
            # Under (quasi-)separation the likelihood stops improving while a
            # coefficient keeps moving by a full step: the estimate is at infinity.
            stalled = abs(loglik - s.loglik) <= 1e-12 * (1.0 + abs(loglik))
            s.flat = s.flat + 1 if stalled and np.max(np.abs(step)) > 1e-4 else 0
            if s.flat >= 3:
                s.done, s.error = True, "the likelihood has no finite maximum: the data are separated"
                continue
            s.loglik, s.hessian = loglik, hess
            if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(s.beta))):
                s.done = True
                continue
            if s.iterations >= max_iter:
                s.done, s.error = True, f"no convergence after {max_iter} iterations (separation?)"
                continue
            s.step = step
            s.beta = s.beta + step
            s.iterations += 1

    results: list[LogitFit | ModelFitError] = []
    for s in states:
        if s.error:
            results.append(ModelFitError(s.error))
            continue
        cov = np.linalg.inv(s.hessian)
        if np.any(np.diag(cov) <= 0) or not np.all(np.isfinite(cov)):
            results.append(ModelFitError("information matrix is not positive definite"))
            continue
        own = [col_index[c] for c in s.features]
        back = to_original(len(s.beta), mean[own], sd[own])
        results.append(
            LogitFit([INTERCEPT] + s.features, back @ s.beta, back @ cov @ back.T, s.n, s.loglik, s.iterations)
        )
    return results


def fit_logistic(df: DataFrame, outcome: str, features: Sequence[str], **kw) -> LogitFit:
    """Fit one model; raise :class:`ModelFitError` when it has no estimate."""
    (result,) = fit_logistic_many(df, outcome, [list(features)], **kw)
    if isinstance(result, ModelFitError):
        raise result
    return result


def linear_predictor(fit: LogitFit):
    """Column expression of the fitted linear predictor."""
    expr = F.lit(float(fit.coef[0]))
    for term, b in zip(fit.terms[1:], fit.coef[1:]):
        expr = expr + F.lit(float(b)) * F.col(term).cast("double")
    return expr


def predicted_probability(fit: LogitFit):
    """Column expression of the fitted probability, evaluated inside Spark."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(fit)))
