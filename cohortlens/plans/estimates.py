"""Further estimates of the exposure effect: weighted, by drug, over time and by matched pair."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.stats import Z_975, odds_ratio_columns, two_sided_p
from cohortlens.operators.hazards import fit_hazards
from cohortlens.operators.logistic import fit_logistic, predicted_probability, sum_arrays
from cohortlens.operators.resampled_fits import resampled_coefficients
from cohortlens.plans.analysis import OUTCOME, TREATMENT
from cohortlens.plans.statistics import MULTIPLE_LABEL, TYPE_LABELS, exposure_type

FOLLOW_UP_HOURS = "hours_to_event"
# Random resamples of the matched pairs, and their seed.
RESAMPLES, RESAMPLING_SEED = 1_000, 42


def weighted_estimate(scored: DataFrame, filled: DataFrame) -> DataFrame:
    """Risks and odds ratio with each stay weighted by the inverse probability of the arm it is in.

    ``scored`` has the exposure and its probability, ``filled`` the outcome.  No stay
    or weight is trimmed.  The odds ratio is null if nobody or everybody in an arm has
    the event.  The interval takes the scores as known.
    """
    rows = scored.select("stay_id", TREATMENT, "pscore").join(filled.select("stay_id", OUTCOME), "stay_id")
    weight = F.when(F.col(TREATMENT) == 1, 1 / F.col("pscore")).otherwise(1 / (1 - F.col("pscore")))
    arms = {"exposed": F.col(TREATMENT) == 1, "unexposed": F.col(TREATMENT) == 0}
    event = F.col(OUTCOME) == 1
    sums = rows.withColumn("w", weight).agg(
        F.count("*").alias("n"),
        *[
            F.sum(F.when(which, value)).alias(f"{name}_{arm}")
            for arm, of_arm in arms.items()
            for name, which, value in [
                ("w", of_arm, F.col("w")), ("w2", of_arm, F.col("w") ** 2),
                ("event_w", of_arm, F.when(event, F.col("w")).otherwise(0.0)), ("event_w2", of_arm, F.when(event, F.col("w") ** 2).otherwise(0.0)),
            ]
        ],
    )
    risks = sums.select(
        "*", *[(F.col(f"event_w_{a}") / F.col(f"w_{a}")).alias(f"risk_{a}") for a in arms], *[(F.col(f"w_{a}") ** 2 / F.col(f"w2_{a}")).alias(f"ess_{a}") for a in arms]
    )

    def odds(arm: str) -> Column:
        return F.try_divide(F.col(f"risk_{arm}"), 1 - F.col(f"risk_{arm}"))

    def variance(arm: str) -> Column:
        """Of the log odds: squared weights times squared distance of the outcome from the risk."""
        risk, events, all_ = F.col(f"risk_{arm}"), F.col(f"event_w2_{arm}"), F.col(f"w2_{arm}")
        return F.try_divide(events * (1 - risk) ** 2 + (all_ - events) * risk**2, (F.col(f"w_{arm}") * risk * (1 - risk)) ** 2)

    inside = [(F.col(f"risk_{a}") > 0) & (F.col(f"risk_{a}") < 1) for a in arms]
    ratio = F.when(inside[0] & inside[1], F.try_divide(odds("exposed"), odds("unexposed")))
    width = Z_975 * F.sqrt(variance("exposed") + variance("unexposed"))
    return risks.select(
        "n", *[f"risk_{a}" for a in arms], *[f"ess_{a}" for a in arms],
        ratio.alias("odds_ratio"), F.exp(F.log(ratio) - width).alias("ci_low"), F.exp(F.log(ratio) + width).alias("ci_high"),
    )


def exposure_type_association(matched_df: DataFrame) -> DataFrame:
    """Crude odds ratio of each exposure type against all unexposed rows of the matched sample.

    A type that no exposed row has gets no row; a zero cell leaves the estimate null.
    """
    labels = F.array(*[F.lit(t) for t in [*TYPE_LABELS.values(), MULTIPLE_LABEL]])
    exposed = exposure_type(matched_df).select("bb_type", TREATMENT, OUTCOME)
    compared = matched_df.filter(F.col(TREATMENT) == 0).select(F.explode(labels).alias("bb_type"), TREATMENT, OUTCOME)
    t, y = F.col(TREATMENT), F.col(OUTCOME)
    cells = exposed.unionByName(compared).groupBy("bb_type").agg(
        *[F.count_if((t == i) & (y == j)).cast("bigint").alias(c) for c, i, j in [("a", 1, 1), ("b", 1, 0), ("c", 0, 1), ("d", 0, 0)]]
    )
    a, b, c, d = (F.col(x) for x in "abcd")
    return cells.filter(a + b > 0).select(
        "bb_type", (a + b).alias("n"), a.alias("n_event"), (c + d).alias("n_control"), c.alias("n_control_event"),
        *[e.alias(k) for k, e in odds_ratio_columns(a, b, c, d).items()],
    )


def event_free_survival(frame: DataFrame) -> DataFrame:
    """Share of stays still free of the event at each hour of follow-up, for each exposure arm.

    Stays without the event leave at their last hour but count as at risk in it.  The
    curve is a running product over the distinct hours of an arm, with the standard
    error by Greenwood's formula.  Stays without follow-up time are left out.
    """
    y = F.col(OUTCOME)
    hours = frame.filter(F.col(FOLLOW_UP_HOURS).isNotNull()).groupBy(TREATMENT, F.col(FOLLOW_UP_HOURS).alias("hours")).agg(
        F.count_if(y == 1).cast("bigint").alias("n_event"), F.count_if(y == 0).cast("bigint").alias("n_censored")
    )
    by_hour = Window.partitionBy(TREATMENT).orderBy("hours")
    later = by_hour.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = hours.withColumn("n_at_risk", F.sum(F.col("n_event") + F.col("n_censored")).over(later))
    n, d = F.col("n_at_risk"), F.col("n_event")
    curve = at_risk.select(
        "*", F.product(1 - d / n).over(so_far).alias("survival"), F.sum(F.try_divide(d, n.cast("double") * (n - d))).over(so_far).alias("spread")
    )
    return curve.select(
        TREATMENT, "hours", "n_at_risk", "n_event", "n_censored", "survival",
        F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("spread")).alias("std_error"),
    )


def adjusted_hazard_ratio(df: DataFrame, covariates: list[str]) -> DataFrame:
    """Hazard ratio of the exposure in a proportional hazards model with the covariates; fails without an estimate."""
    fit = fit_hazards(df, FOLLOW_UP_HOURS, OUTCOME, [TREATMENT, *covariates])
    est = fit.odds_ratio(TREATMENT)
    return df.sparkSession.createDataFrame(
        [(fit.n, fit.events, est["odds_ratio"], est["ci_low"], est["ci_high"], est["p_value"])],
        "n bigint, n_event bigint, hazard_ratio double, ci_low double, ci_high double, p_value double",
    )


def paired_odds_ratio(matched_df: DataFrame, covariates: list[str]) -> DataFrame:
    """The adjusted odds ratio with a standard error from sums over matched pairs.

    The two stays of a pair are alike, so the residuals count once for each pair and
    not as those of unrelated stays.
    """
    fit = fit_logistic(matched_df, OUTCOME, [TREATMENT, *covariates])
    residual = F.col(OUTCOME) - predicted_probability(fit)
    terms = [F.lit(1.0), *[F.col(t).cast("double") for t in fit.terms[1:]]]
    scores = matched_df.groupBy("pair_id").agg(*[F.sum(residual * x).alias(f"u{i}") for i, x in enumerate(terms)]).drop("pair_id")

    def products(batches):
        for pdf in batches:
            u = pdf.to_numpy(dtype=float)
            yield pd.DataFrame({"part": [0], "stats": [np.append(u.T @ u, len(u)).tolist()]})

    *between, pairs = sum_arrays(scores.mapInPandas(products, "part int, stats array<double>"), "part")[0]
    covariance = fit.cov @ np.reshape(between, fit.cov.shape) @ fit.cov
    at = fit.index(TREATMENT)
    b, se = float(fit.coef[at]), math.sqrt(covariance[at, at])
    return matched_df.sparkSession.createDataFrame(
        [(int(pairs), math.exp(b), se, math.exp(b - Z_975 * se), math.exp(b + Z_975 * se), two_sided_p(b / se))],
        "n_pairs bigint, odds_ratio double, std_error double, ci_low double, ci_high double, p_value double",
    )


def resampled_interval(matched_df: DataFrame, covariates: list[str], resamples: int = RESAMPLES, seed: int = RESAMPLING_SEED) -> DataFrame:
    """The adjusted odds ratio with an interval from resamples of the matched pairs.

    Each resample draws as many pairs as there are, with replacement, and refits the
    model.  Those without an estimate are counted and left out.
    """
    fit = fit_logistic(matched_df, OUTCOME, [TREATMENT, *covariates])
    found = resampled_coefficients(matched_df, OUTCOME, fit, TREATMENT, "pair_id", resamples, seed)
    usable = found[~np.isnan(found)]
    low, high = np.exp(np.quantile(usable, [0.025, 0.975])).tolist() if len(usable) else (None, None)
    pairs = matched_df.select("pair_id").distinct().count()
    return matched_df.sparkSession.createDataFrame(
        [(pairs, math.exp(fit.coef[fit.index(TREATMENT)]), int(np.isnan(found).sum()), low, high)],
        "n_pairs bigint, odds_ratio double, n_failed bigint, ci_low double, ci_high double",
    )
