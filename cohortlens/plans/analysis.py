"""The wide analysis table, its totals, the modelling frame and consistency checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.covariates import COVARIATE_COLUMNS
from cohortlens.plans.exposure import EXPOSURE_COLUMNS
from cohortlens.plans.outcome import OUTCOME_COLUMNS

# Model covariates, continuous then binary; treatment and outcome are separate.
CONTINUOUS_COVARIATES = [
    "age", "weight", "heart_rate", "systolic", "diastolic", "respiratory_rate", "temperature",
    "spo2", "sofa", "sapsii", "cci", "creatinine", "bun", "platelet", "wbc", "hemoglobin",
    "hematocrit", "glucose", "calcium", "bicarbonate", "sodium", "potassium", "chloride", "inr",
    "pt", "ptt", "urine_output_24h", "egfr",
]
BINARY_COVARIATES = [
    "gender_male", "heart_failure", "ami", "ckd", "hypertension", "diabetes", "ventilation",
    "vasopressor", "loop_diuretics", "nephrotoxic_antibiotics", "insulin", "platelet_infusion",
]
MODEL_COVARIATES = CONTINUOUS_COVARIATES + BINARY_COVARIATES
TREATMENT = "beta_blocker"
OUTCOME = "aki"
DRUG_FLAGS = ["bb_labetalol", "bb_metoprolol", "bb_esmolol"]

ANALYSIS_ID_COLUMNS = [
    "subject_id", "hadm_id", "stay_id", "gender", "age", "race", "icu_intime", "icu_outtime",
    "los_icu",
]
ANALYSIS_COLUMNS = (
    ANALYSIS_ID_COLUMNS + EXPOSURE_COLUMNS[1:] + OUTCOME_COLUMNS[1:] + COVARIATE_COLUMNS[1:]
)


def analysis_table(
    cohort: DataFrame, exposure: DataFrame, outcome: DataFrame, covariates: DataFrame
) -> DataFrame:
    """One wide row per cohort stay; each part has exactly one row per stay."""
    base = cohort.select(
        "subject_id", "hadm_id", "stay_id", "gender", F.col("admission_age").alias("age"),
        "race", "icu_intime", "icu_outtime", "los_icu",
    )
    joined = (
        base.join(exposure, "stay_id", "inner")
        .join(outcome, "stay_id", "inner")
        .join(covariates, "stay_id", "inner")
    )
    return joined.select(*ANALYSIS_COLUMNS)


def analysis_totals(table: DataFrame) -> DataFrame:
    """Final size, incident kidney injuries and exposed stays (0 on an empty table)."""
    return table.agg(
        F.count(F.lit(1)).alias("n_final"),
        F.coalesce(F.sum("aki"), F.lit(0)).cast("bigint").alias("n_aki"),
        F.coalesce(F.sum("beta_blocker"), F.lit(0)).cast("bigint").alias("n_beta_blocker"),
    )


def analysis_frame(table: DataFrame) -> DataFrame:
    """The analysis table plus gender_male (1 only for gender 'M')."""
    return table.withColumn(
        "gender_male", F.when(F.col("gender") == F.lit("M"), 1).otherwise(0).cast("int")
    )


def summary_key_duplicates(tables: dict[str, DataFrame], key: str = "stay_id") -> DataFrame:
    """Stays occurring in more than one row of each per-stay table."""
    parts = [
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(F.lit(name.lower()).alias("table_name"), key, "n_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def funnel_consistency(funnel: DataFrame, cohort: DataFrame, table: DataFrame) -> DataFrame:
    """Compare the funnel's last step with the cohort and analysis row counts.

    The three counts are stacked as labelled rows and folded into one row by
    a single aggregate, so no cartesian join is needed.
    """
    last = funnel.filter(F.col("step") == 7).select(
        F.lit("funnel_final").alias("what"), F.col("n_remaining").alias("n")
    )
    stacked = (
        last.unionByName(cohort.agg(F.count(F.lit(1)).alias("n")).select(F.lit("cohort_rows").alias("what"), "n"))
        .unionByName(table.agg(F.count(F.lit(1)).alias("n")).select(F.lit("analysis_rows").alias("what"), "n"))
    )
    row = stacked.agg(
        *[
            F.max(F.when(F.col("what") == w, F.col("n"))).cast("bigint").alias(w)
            for w in ("funnel_final", "cohort_rows", "analysis_rows")
        ]
    )
    return row.select(
        "funnel_final",
        "cohort_rows",
        "analysis_rows",
        F.coalesce(
            (F.col("funnel_final") == F.col("cohort_rows"))
            & (F.col("cohort_rows") == F.col("analysis_rows")),
            F.lit(False),
        ).alias("consistent"),
    )
