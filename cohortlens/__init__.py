"""Cohort studies on large clinical event tables, as Spark DataFrame jobs.

The package selects a study population from ICU records, flags exclusions,
derives exposure, outcome and baseline covariates in time windows around each
stay's ICU admission, and estimates the exposure effect with propensity-score
matching and logistic regression.  Every step takes and returns Spark
DataFrames; the Spark driver only ever sees aggregates and model parameters.
"""

from cohortlens.session import build_session, require_checkpoint_dir

__all__ = ["build_session", "require_checkpoint_dir"]
