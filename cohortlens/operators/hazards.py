"""Proportional hazards model fitted by distributed Newton-Raphson.

The model compares each event with everyone still at risk at its time.  Spark adds
up the terms of each distinct time in one pass over the rows; the sums over all later
times are then running sums over those few rows.  Times are whole hours, so there are
a few thousand of them however many stays there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.logistic import LogitFit, ModelFitError, centred, maximise, sum_arrays, to_original


def fit_hazards(df: DataFrame, time: str, event: str, features: list[str]) -> LogitFit:
    """Coefficients that maximise the partial likelihood; tied events each keep the full sum over those at risk.

    The result's terms have no intercept.  Raises :class:`ModelFitError` if there is
    no unique finite maximum.
    """
    mean, sd = centred(df, features)
    if np.any(sd == 0):
        raise ModelFitError("a covariate is constant or the design is empty")
    p = len(features)
    rows = df.select(*[F.col(c).cast("double") for c in (time, event, *features)])
    counted = {}

    def passed(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def by_time(batches):
            for pdf in batches:
                x = (pdf[features].to_numpy(dtype=float) - mean) / sd
                happened, risk = pdf[event].to_numpy() == 1, np.exp(x @ beta)
                for t, at in pdf.groupby(time).indices.items():
                    xs, r, e = x[at], risk[at], happened[at]
                    sums = [[len(at), e.sum(), r.sum()], xs[e].sum(axis=0), r @ xs, ((xs * r[:, None]).T @ xs).ravel()]
                    yield pd.DataFrame({"time": [t], "stats": [np.concatenate(sums).tolist()]})

        sums = sum_arrays(rows.mapInPandas(by_time, "time double, stats array<double>"), "time")
        if not sums:
            raise ModelFitError("no rows to fit")
        s = np.array([sums[t] for t in sorted(sums)])
        events, of_events = s[:, 1], s[:, 3 : 3 + p].sum(axis=0)
        counted["rows"], counted["events"] = int(s[:, 0].sum()), int(events.sum())
        at_risk = s[::-1].cumsum(axis=0)[::-1]
        total, mean_x = at_risk[:, 2], at_risk[:, 3 + p : 3 + 2 * p] / at_risk[:, 2:3]
        mean_xx = at_risk[:, 3 + 2 * p :].reshape(-1, p, p) / total[:, None, None]
        spread = mean_xx - mean_x[:, :, None] * mean_x[:, None, :]
        return (
            float(of_events @ beta - events @ np.log(total)), of_events - events @ mean_x, np.tensordot(events, spread, axes=1)
        )

    beta, loglik, information, steps = maximise(passed, p)
    scale = to_original(p + 1, mean, sd)[1:, 1:]
    return LogitFit(list(features), scale @ beta, scale @ np.linalg.inv(information) @ scale.T, counted["rows"], loglik, steps, counted["events"])
