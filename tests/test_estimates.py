"""Weighted, paired, resampled, by-drug and time-to-event estimates against NumPy on small made-up samples."""

import math

import numpy as np
import pytest

from cohortlens.operators.hazards import fit_hazards
from cohortlens.operators.logistic import ModelFitError
from cohortlens.plans import estimates as M
from tests.test_models import numpy_logit

Z = 1.959963984540054


@pytest.fixture(scope="module")
def sample():
    """150 pairs with two covariates, an outcome that depends on them, and whole hours of follow-up with many ties."""
    r = np.random.default_rng(12)
    n = 300
    exposed = np.tile([1, 0], n // 2)
    a, b = np.repeat(r.normal(size=n // 2), 2) + r.normal(scale=0.3, size=n), r.normal(size=n) * 10 + 500
    y = (r.random(n) < 1 / (1 + np.exp(0.4 - 0.7 * exposed - 0.8 * a))).astype(int)
    hours = np.minimum(r.exponential(30, n) * np.exp(-0.5 * exposed), 90).astype(int)
    return {"stay_id": np.arange(n), "pair_id": np.repeat(np.arange(n // 2) * 7, 2), "beta_blocker": exposed, "a": a, "b": b, "aki": y, "hours_to_event": hours}


def frame(spark, sample, parts=4):
    kinds = {"a": "double", "b": "double"}
    rows = list(zip(*[v.tolist() for v in sample.values()]))
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'bigint')}" for c in sample)).repartition(parts)


def risk_set_fit(x, hours, event):
    """Coefficients, standard errors from a loop over events with everyone still at risk."""
    b = np.zeros(x.shape[1])
    for _ in range(50):
        gradient, information = np.zeros(len(b)), np.zeros((len(b), len(b)))
        for i in np.flatnonzero(event):
            at = x[hours >= hours[i]]
            w = np.exp(at @ b) / np.exp(at @ b).sum()
            gradient += x[i] - w @ at
            information += (at * w[:, None]).T @ at - np.outer(w @ at, w @ at)
        step = np.linalg.solve(information, gradient)
        b = b + step
        if np.abs(step).max() < 1e-12:
            break
    return b, np.sqrt(np.diag(np.linalg.inv(information)))


def test_hazard_ratio_equals_a_loop_over_risk_sets(spark, sample):
    x = np.column_stack([sample["beta_blocker"], sample["a"], (sample["b"] - 500) / 10])
    b, se = risk_set_fit(x, sample["hours_to_event"], sample["aki"])
    got = M.adjusted_hazard_ratio(frame(spark, sample), ["a", "b"]).first()
    assert (got.n, got.n_event) == (300, sample["aki"].sum())
    assert [got.hazard_ratio, got.ci_low, got.ci_high] == pytest.approx([math.exp(b[0] + k * Z * se[0]) for k in (0, -1, 1)], rel=1e-7)
    assert got.p_value == pytest.approx(math.erfc(abs(b[0] / se[0]) / math.sqrt(2)), rel=1e-6)
    alone, _ = risk_set_fit(x[:, :1], sample["hours_to_event"], sample["aki"])
    assert M.adjusted_hazard_ratio(frame(spark, sample), []).first().hazard_ratio == pytest.approx(math.exp(alone[0]), rel=1e-7)


def test_hazards_without_a_finite_maximum_are_reported(spark):
    def rows(values):
        return spark.createDataFrame(values, "t int, e int, x double, same double")

    separated = rows([(i, int(i < 10), float(i < 10), 1.0) for i in range(20)])
    for features in (["x"], ["same"], ["x", "same"]):
        with pytest.raises(ModelFitError):
            fit_hazards(separated, "t", "e", features)
    with pytest.raises(ModelFitError):  # no events
        fit_hazards(rows([(i, 0, float(i % 3), 1.0) for i in range(20)]), "t", "e", ["x"])


def test_survival_example_and_hand_calculation(spark):
    rows = [(1, 5, 1), (1, 5, 0), (1, 8, 1), (0, 2, 0), (0, 3, 1), (0, 3, 1), (0, 3, 0), (0, 9, 0), (0, None, 0)]
    got = {(r.beta_blocker, r.hours): tuple(r)[2:] for r in M.event_free_survival(spark.createDataFrame(rows, "beta_blocker int, hours_to_event bigint, aki int")).collect()}
    assert list(got[1, 5]) == [3, 1, 1, pytest.approx(2 / 3), pytest.approx(2 / 3 * math.sqrt(1 / 6))]
    assert got[1, 8] == (1, 1, 0, 0.0, None)
    assert got[0, 2] == (5, 0, 1, 1.0, 0.0)
    assert list(got[0, 3]) == [4, 2, 1, 0.5, pytest.approx(0.5 * math.sqrt(2 / 8))]
    assert list(got[0, 9]) == [1, 0, 1, 0.5, pytest.approx(0.5 * math.sqrt(2 / 8))] and len(got) == 5


def test_weighted_estimate_equals_numpy(spark, sample):
    df = frame(spark, {**sample, "pscore": sample["beta_blocker"] * 0}).drop("pscore")
    scored = df.selectExpr("stay_id", "beta_blocker", "1 / (1 + exp(0.3 - a)) AS pscore")
    got = M.weighted_estimate(scored, df).first()
    p, t, y = 1 / (1 + np.exp(0.3 - sample["a"])), sample["beta_blocker"], sample["aki"]
    w = np.where(t == 1, 1 / p, 1 / (1 - p))
    risk, ess, v = {}, {}, {}
    for arm in (1, 0):
        wa, ya = w[t == arm], y[t == arm]
        risk[arm], ess[arm] = (wa * ya).sum() / wa.sum(), wa.sum() ** 2 / (wa**2).sum()
        v[arm] = (wa**2 * (ya - risk[arm]) ** 2).sum() / (wa.sum() * risk[arm] * (1 - risk[arm])) ** 2
    ratio, se = risk[1] / (1 - risk[1]) / (risk[0] / (1 - risk[0])), math.sqrt(v[1] + v[0])
    want = [300, risk[1], risk[0], ess[1], ess[0], ratio, ratio * math.exp(-Z * se), ratio * math.exp(Z * se)]
    assert list(got) == pytest.approx(want, rel=1e-9)
    everybody = M.weighted_estimate(scored, df.selectExpr("stay_id", "IF(beta_blocker = 1, 1, aki) AS aki")).first()
    assert everybody.risk_exposed == pytest.approx(1) and (everybody.odds_ratio, everybody.ci_low, everybody.ci_high) == (None, None, None)


def test_standard_error_of_pairs_equals_numpy(spark, sample):
    x = np.column_stack([sample["beta_blocker"], sample["a"], sample["b"]])
    b, _ = numpy_logit((x - x.mean(axis=0)) / x.std(axis=0), sample["aki"])
    design = np.column_stack([np.ones(300), (x - x.mean(axis=0)) / x.std(axis=0)])
    p = 1 / (1 + np.exp(-design @ b))
    bread = np.linalg.inv((design * (p * (1 - p))[:, None]).T @ design)
    u = (design * (sample["aki"] - p)[:, None]).reshape(150, 2, -1).sum(axis=1)
    se = math.sqrt((bread @ u.T @ u @ bread)[1, 1]) / x[:, 0].std()
    b = b[1] / x[:, 0].std()
    got = M.paired_odds_ratio(frame(spark, sample), ["a", "b"]).first()
    want = [150, math.exp(b), se, math.exp(b - Z * se), math.exp(b + Z * se), math.erfc(abs(b / se) / math.sqrt(2))]
    assert list(got) == pytest.approx(want, rel=1e-6)


def test_resampled_interval_fits_each_drawn_sample(spark, sample):
    got = M.resampled_interval(frame(spark, sample), ["a"]).first()
    r = np.random.default_rng(1)
    ratios = []
    for _ in range(600):
        at = (2 * r.integers(0, 150, 150)[:, None] + [0, 1]).ravel()
        ratios.append(math.exp(numpy_logit(np.column_stack([sample["beta_blocker"], sample["a"]])[at], sample["aki"][at])[0][1]))
    assert got.n_pairs == 150 and got.n_failed == 0
    assert 0.008 <= np.mean(np.array(ratios) < got.ci_low) <= 0.05 and 0.008 <= np.mean(np.array(ratios) > got.ci_high) <= 0.05
    again = M.resampled_interval(frame(spark, sample, parts=7).orderBy("b"), ["a"]).first()
    assert list(again) == pytest.approx(list(got), rel=1e-9)


def test_resamples_draw_as_many_pairs_as_there_are(spark, sample, monkeypatch):
    from cohortlens.operators import resampled_fits as R

    monkeypatch.setattr(R, "_BLOCK", 40)
    rows = R.draw_weights(frame(spark, sample).select("pair_id", "stay_id"), "pair_id", 500, 3).collect()
    weights = {}
    for r in rows:
        weights.setdefault(r.pair_id, []).append(np.frombuffer(r.weights, "<u2"))
    assert len(weights) == 150 and all((a == b).all() for a, b in weights.values())
    drawn = np.array([w[0] for w in weights.values()])
    assert (drawn.sum(axis=0) == 150).all() and abs(drawn.var() - 149 / 150) < 0.03 and len({tuple(c) for c in drawn.T}) == 500


def test_resamples_without_an_estimate_are_counted(spark):
    # One unexposed stay has the event: without its pair a resample is separated.
    rows = [(i // 2, i % 2, int(i % 4 == 1 or i == 0)) for i in range(40)]
    got = M.resampled_interval(spark.createDataFrame(rows, "pair_id int, beta_blocker int, aki int"), [], resamples=300).first()
    assert 80 <= got.n_failed <= 140 and got.ci_low > 1


def test_each_drug_is_compared_with_all_unexposed_rows(spark):
    # beta_blocker, the three drugs, outcome, how often
    groups = [((0, 0, 0, 0, 1), 20), ((0, 0, 0, 0, 0), 30), ((1, 1, 0, 0, 1), 10), ((1, 1, 0, 0, 0), 40), ((1, 0, 1, 0, 1), 3), ((1, 1, 0, 1, 0), 2)]
    rows = [g for g, n in groups for _ in range(n)]
    df = spark.createDataFrame(rows, "beta_blocker int, bb_labetalol int, bb_metoprolol int, bb_esmolol int, aki int")
    got = {r.bb_type: tuple(r)[1:] for r in M.exposure_type_association(df).collect()}
    assert set(got) == {"Labetalol", "Metoprolol", "More than two types"}
    assert got["Labetalol"][:4] == (50, 10, 50, 20) and got["Labetalol"][4:] == pytest.approx((0.375, 0.153290, 0.917381, 0.031643), abs=1e-6)
    assert got["Metoprolol"] == (3, 3, 50, 20, None, None, None, None)
    assert got["More than two types"] == (2, 0, 50, 20, None, None, None, None)
