"""The matched sample and the models on it, on tables large enough to fit them, against NumPy and pandas."""

import numpy as np
import pytest

from cohortlens.plans import jobs
from cohortlens.plans.study import Study
from tests.conftest import data_root
from tests.test_models import numpy_logit


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.1"


def test_propensity_scores_and_match(spark, folder):
    study = Study.shared(spark, folder)
    frame = study.filled.toPandas().sort_values("stay_id")
    x, t = frame[study.screened].to_numpy(float), frame["beta_blocker"].to_numpy(float)
    centred = (x - x.mean(axis=0)) / x.std(axis=0)
    b, _ = numpy_logit(centred, t)
    want = 1 / (1 + np.exp(-(b[0] + centred @ b[1:])))
    got = jobs.propensity_score(spark, folder).toPandas().sort_values("stay_id")
    score = next(c for c in got.columns if got[c].dtype == float)
    assert np.allclose(got[score], want, atol=1e-7)
    pairs = jobs.caliper_match(spark, folder).toPandas().groupby("pair_id")
    assert (pairs["beta_blocker"].sum() == 1).all() and (pairs.size() == 2).all()
    assert jobs.match_summary(spark, folder).first().n_pairs == len(pairs)


def test_selected_confounders(spark, folder):
    got = [r.variable for r in jobs.stepwise_selection(spark, folder).orderBy("entry_order").collect()]
    assert got == ["egfr", "spo2", "heart_rate", "sapsii", "potassium", "insulin"]


def test_adjusted_estimate_of_the_matched_sample(spark, folder):
    study = Study.shared(spark, folder)
    rows = study.matched_frame.toPandas()
    x = rows[["beta_blocker", *study.selected]].to_numpy(float)
    b, se = numpy_logit((x - x.mean(axis=0)) / x.std(axis=0), rows["aki"].to_numpy(float))
    got = jobs.main_adjusted_estimate(spark, folder).first()
    assert got.odds_ratio == pytest.approx(np.exp(b[1] / x[:, 0].std()), rel=1e-6)
