"""Logistic fits against a plain NumPy Newton solver, and failure reporting."""

import math

import numpy as np
import pytest

from cohortlens.operators.logistic import ModelFitError, fit_logistic, fit_logistic_many


def numpy_logit(x, y):
    x = np.column_stack([np.ones(len(y)), x])
    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ b))
        h = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(h, x.T @ (y - p))
        b += step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ b))
    h = (x * (p * (1 - p))[:, None]).T @ x
    return b, np.sqrt(np.diag(np.linalg.inv(h)))


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(7)
    n = 400
    x = rng.normal(size=(n, 3))
    eta = -0.3 + x @ np.array([0.8, -0.5, 0.2])
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    return x, y


def frame(spark, x, y):
    rows = [(int(i), float(yi), *map(float, xi)) for i, (xi, yi) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, y double, a double, b double, c double").repartition(5)


def test_matches_numpy(spark, data):
    x, y = data
    fit = fit_logistic(frame(spark, x, y), "y", ["a", "b", "c"])
    b, se = numpy_logit(x, y)
    assert np.allclose(fit.coef, b, atol=1e-8)
    assert np.allclose(fit.std_errors, se, atol=1e-8)
    assert fit.n == len(y)


def test_many_models_in_shared_passes(spark, data):
    x, y = data
    fits = fit_logistic_many(frame(spark, x, y), "y", [["a"], ["a", "b"], ["c"]])
    for fit, cols in zip(fits, [[0], [0, 1], [2]]):
        b, se = numpy_logit(x[:, cols], y)
        assert np.allclose(fit.coef, b, atol=1e-8)
        assert np.allclose(fit.std_errors, se, atol=1e-8)


def test_collinear_design_is_reported(spark, data):
    x, y = data
    x2 = np.column_stack([x[:, 0], x[:, 0] * 2.0, x[:, 2]])
    with pytest.raises(ModelFitError):
        fit_logistic(frame(spark, x2, y), "y", ["a", "b", "c"])


def test_separation_is_reported(spark, data):
    x, _ = data
    y = (x[:, 0] > 0).astype(float)
    with pytest.raises(ModelFitError):
        fit_logistic(frame(spark, x, y), "y", ["a", "b", "c"])


def test_units_and_offsets_do_not_matter(spark, data):
    x, y = data
    plain = fit_logistic(frame(spark, x, y), "y", ["a", "b", "c"])
    moved = fit_logistic(frame(spark, x * [1, 1e-3, 1] + [1000, 0, -50], y), "y", ["a", "b", "c"])
    assert np.allclose(moved.coef[1:], plain.coef[1:] * [1, 1e3, 1], rtol=1e-7)
    assert np.allclose(moved.std_errors[1:], plain.std_errors[1:] * [1, 1e3, 1], rtol=1e-7)
    again = fit_logistic_many(frame(spark, x + 1000, y), "y", [["a", "b"]], start=[[-500.0, 0.2, 0.3]])[0]
    assert np.allclose(again.coef[1:], numpy_logit(x[:, :2], y)[0][1:], rtol=1e-7)
