"""Statistics on the sf0.01 analysis frame against plain pandas/NumPy computations."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators.medians import medians_of
from cohortlens.plans.analysis import CONTINUOUS_COVARIATES, MODEL_COVARIATES
from cohortlens.plans.study import Study
from tests.conftest import data_root


@pytest.fixture(scope="module")
def study(spark):
    return Study(spark, f"{data_root()}/sf0.01")


@pytest.fixture(scope="module")
def frame(study):
    return study.frame.toPandas()


def test_mean_fill_keeps_observed_values(study, frame):
    filled = study.filled.toPandas().set_index("stay_id").sort_index()
    raw = frame.set_index("stay_id").sort_index()
    for v in study.screened:
        want = raw[v].astype(float).fillna(raw[v].astype(float).mean())
        assert np.allclose(filled[v].to_numpy(), want.to_numpy())


def test_exact_medians_match_numpy(study, frame):
    got = {r.variable: (r.n, r.median) for r in medians_of(study.frame, CONTINUOUS_COVARIATES).collect()}
    for v in CONTINUOUS_COVARIATES:
        col = frame[v].dropna().astype(float)
        assert got[v][0] == len(col)
        assert got[v][1] == pytest.approx(float(np.median(col)), rel=1e-12)
