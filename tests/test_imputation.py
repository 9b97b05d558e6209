"""Chained forest imputation: held-out accuracy against mean fill on made-up data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.forests import grow_forest
from cohortlens.operators.imputation import impute_random_forest
from cohortlens.plans.analysis import MODEL_COVARIATES
from cohortlens.plans.study import Study
from tests.test_models import numpy_logit


def test_forest_beats_mean_fill_and_keeps_observed_cells(spark):
    rng = np.random.default_rng(11)
    n = 300
    a = rng.normal(size=n)
    b = 3 * a + rng.normal(scale=0.3, size=n)
    c = np.sin(a) + rng.normal(scale=0.1, size=n)
    hidden = rng.random(n) < 0.2
    rows = [(i, float(a[i]), None if hidden[i] else float(b[i]), float(c[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "stay_id long, a double, b double, c double")
    imputed, summary = impute_random_forest(df, ["a", "b", "c"], max_rounds=3)
    got = imputed.toPandas().set_index("stay_id").sort_index()
    assert summary["incomplete"] == ["b"]
    assert np.allclose(got["b"].to_numpy()[~hidden], b[~hidden])
    rmse_forest = np.sqrt(np.mean((got["b"].to_numpy()[hidden] - b[hidden]) ** 2))
    rmse_mean = np.sqrt(np.mean((np.mean(b[~hidden]) - b[hidden]) ** 2))
    assert rmse_forest < 0.5 * rmse_mean


def test_several_incomplete_columns_at_once(spark):
    rng = np.random.default_rng(4)
    n = 300
    a = rng.normal(size=n)
    full = {"a": a, "b": 2 * a + rng.normal(scale=0.2, size=n), "c": -a + rng.normal(scale=0.2, size=n)}
    hidden = {v: rng.random(n) < 0.15 for v in full}
    rows = [(i, *[None if hidden[v][i] else float(full[v][i]) for v in full]) for i in range(n)]
    imputed, summary = impute_random_forest(spark.createDataFrame(rows, "stay_id long, a double, b double, c double"), list(full), max_rounds=3)
    got = imputed.toPandas().set_index("stay_id").sort_index()
    assert sorted(summary["incomplete"]) == ["a", "b", "c"] and len(summary["changes"]) == summary["rounds"]
    for v, values in full.items():
        wrong = np.sqrt(np.mean((got[v].to_numpy()[hidden[v]] - values[hidden[v]]) ** 2))
        assert wrong < 0.5 * np.std(values)


def test_tree_grows_until_it_fits_every_row():
    r = np.random.default_rng(2)
    x, y = r.normal(size=(300, 4)), r.normal(size=300)
    x[:, 3] = 1
    every_row_drawn = grow_forest(x, y, [[7]], 10_000)
    assert np.allclose(every_row_drawn.predict(x), y)
    two_alike = grow_forest(np.zeros((2, 3)), np.array([1.0, 3.0]), [[1], [2]], 50)
    assert len(two_alike.feature) == 2 and 1 < two_alike.predict(np.zeros((1, 3)))[0] < 3


def test_root_splits_where_the_squared_error_falls_most():
    r = np.random.default_rng(5)
    x, y = r.integers(0, 6, (60, 3)).astype(float), r.normal(size=60)
    y += 2 * (x[:, 1] > 3)
    drawn = np.bincount(np.random.default_rng([9]).integers(0, 60, 80), minlength=60)
    xs, ys = np.repeat(x, drawn, axis=0), np.repeat(y, drawn)
    errors = {(f, c): sum(((p - p.mean()) ** 2).sum() for p in (ys[xs[:, f] <= c], ys[xs[:, f] > c])) for f in range(3) for c in np.arange(5) + 0.5}
    tree = grow_forest(x, y, [[9]], 80)
    assert (tree.feature[0], tree.number[0]) == min(errors, key=errors.get)


def test_values_are_sorted_once_however_deep_the_trees(monkeypatch):
    r = np.random.default_rng(3)
    x, y, sorts, argsort = r.normal(size=(200, 5)), r.normal(size=200), [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda *a, **k: sorts.append(1) or argsort(*a, **k))
    forest = grow_forest(x, y, [[1], [2], [3]], 200)
    assert len(forest.feature) > 500 and len(sorts) == 5


def test_of_equal_features_the_first_splits():
    r = np.random.default_rng(12)
    x, y = r.normal(size=(150, 2)), r.normal(size=150)
    tree = grow_forest(np.column_stack([x, x, -x]), y, [[4]], 150)
    assert set(tree.feature) == {-1, 0, 1}


def test_not_a_number_is_missing_and_partitions_do_not_matter(spark):
    r = np.random.default_rng(8)
    rows = [(i, float(v), float(2 * v) if i % 7 else float("nan"), None, "kept") for i, v in enumerate(r.normal(size=140))]
    df = spark.createDataFrame(rows, "stay_id long, a double, b double, empty double, other string")
    first, summary = impute_random_forest(df, ["a", "b", "empty"], max_rounds=2)
    again, _ = impute_random_forest(df.repartition(7), ["a", "b", "empty"], max_rounds=2)
    got = {x.stay_id: tuple(x) for x in first.collect()}
    assert summary["incomplete"] == ["b"] and first.columns == df.columns and {g[3] for g in got.values()} == {None}
    assert {x.stay_id: tuple(x) for x in again.collect()} == got
    assert all(abs(b - 2 * a) < 0.8 for _, a, b, _, _ in got.values() if abs(a) < 1)
    assert impute_random_forest(df.limit(0), ["a", "b"])[0].count() == 0


def matched_by_hand(x, t, y, caliper=0.018):
    """Exposure coefficient after fitting scores, greedy matching and the outcome model, row by row."""
    b, _ = numpy_logit(x, t)
    score = 1 / (1 + np.exp(-b[0] - x @ b[1:]))
    controls, claims = np.flatnonzero(t == 0), {}
    for i in np.flatnonzero(t == 1):
        away = np.abs(score[controls] - score[i])
        if away.min() <= caliper:
            claims.setdefault(controls[away.argmin()], []).append((away.min(), i))
    rows = [r for c, claimants in claims.items() for r in (c, min(claimants)[1])]
    return len(rows), numpy_logit(np.column_stack([t, x])[rows], y[rows])[0][1]


def test_both_sensitivity_arms(spark):
    """A made-up study: two covariates matter, one of them is missing for some stays."""
    r = np.random.default_rng(6)
    n = 500
    egfr, spo2 = r.normal(size=n), r.normal(size=n)
    sofa = egfr + 0.05 * r.normal(size=n)
    t = (r.random(n) < 1 / (1 + np.exp(0.5 - 0.5 * egfr))).astype(int)
    y = (r.random(n) < 1 / (1 + np.exp(0.5 - 0.8 * t - 0.6 * spo2))).astype(int)
    missing = r.random(n) < 0.15
    rows = [(i, int(t[i]), int(y[i]), None if missing[i] else float(egfr[i]), float(spo2[i]), float(sofa[i])) for i in range(n)]
    made = spark.createDataFrame(rows, "stay_id long, beta_blocker int, aki int, egfr double, spo2 double, sofa double")
    others = [c for c in MODEL_COVARIATES if c not in made.columns]
    flags = {c: F.lit(0) for c in ("bb_labetalol", "bb_metoprolol", "bb_esmolol")}
    study = Study(spark, "made-up")
    study._memo.update(frame=made.withColumns({c: F.lit(0.0) for c in others} | flags), screened=["egfr", "spo2", "sofa"], selected=["egfr", "spo2"])

    complete = study.complete_case_estimate()
    x = np.column_stack([egfr, spo2])
    rows_left, b = matched_by_hand(x[~missing], t[~missing], y[~missing])
    assert complete["n"] == rows_left and complete["odds_ratio"] == pytest.approx(np.exp(b), rel=1e-6)

    filled = study.imputed(max_rounds=10).orderBy("stay_id").toPandas()
    assert np.abs(filled["egfr"] - egfr)[missing].mean() < 0.15
    rows_left, b = matched_by_hand(filled[["egfr", "spo2"]].to_numpy(float), t, y)
    imputed = study.imputed_estimate()
    assert imputed["n"] == rows_left > complete["n"] and imputed["odds_ratio"] == pytest.approx(np.exp(b), rel=1e-6)
