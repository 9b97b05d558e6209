"""Runnable jobs: each takes a session and the folder of source tables.

Every job reads the source tables of ``folder`` (``<folder>/<table>.parquet``)
and returns a DataFrame.  Jobs that produce a stage table of the study also
store it (see :mod:`cohortlens.sources.stages`) and return the stored rows.
Jobs of one session and folder share one :class:`Study`, so a report that
needs the matched sample does not refit the propensity model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.logistic import ModelFitError
from cohortlens.operators.medians import approx_medians_of, medians_of
from cohortlens.plans import analysis as A
from cohortlens.plans import audit
from cohortlens.plans import cohort as C
from cohortlens.plans import covariates as V
from cohortlens.plans import estimates as M
from cohortlens.plans import exposure as E
from cohortlens.plans import screening
from cohortlens.plans import staging as K
from cohortlens.plans import statistics as S
from cohortlens.plans import trials
from cohortlens.plans.study import Study
from cohortlens.session import materialize
from cohortlens.sources.tables import COHORT_SOURCES, SourceTables
from cohortlens.sources.tables import required_columns_check as _required_columns_check

# Test value of the standalone funnel-step query.
DEFAULT_FUNNEL_STEP = 3


def _study(spark: SparkSession, folder: str) -> Study:
    return Study.shared(spark, folder)


# ----- population and exclusions ------------------------------------------------

def sepsis_population(spark: SparkSession, folder: str) -> DataFrame:
    """Stays meeting the sepsis definition, with SOFA at onset."""
    return C.sepsis_population(SourceTables(spark, folder)["sepsis3"])


def index_icu_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Each adult patient's first ICU stay of the first admission."""
    return C.index_icu_stay(SourceTables(spark, folder)["icustay_detail"])


def baseline_creatinine(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest positive creatinine in each index stay's first 24 hours."""
    st = _study(spark, folder)
    return C.baseline_creatinine(st.stays, st.src)


def baseline_egfr(spark: SparkSession, folder: str) -> DataFrame:
    """CKD-EPI 2021 eGFR of index stays with a baseline creatinine."""
    st = _study(spark, folder)
    return C.baseline_egfr(st.stays, C.baseline_creatinine(st.stays, st.src))


def baseline_dialysis_flag(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return C.baseline_dialysis_flag(st.stays, st.src["rrt"])


def baseline_aki_flag(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return C.baseline_aki_flag(st.stays, st.src["kdigo_stages"])


def early_death_flag(spark: SparkSession, folder: str) -> DataFrame:
    return C.early_death_flag(_study(spark, folder).stays)


def follow_up_measured_flag(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return C.follow_up_measured_flag(st.stays, st.src["kdigo_stages"])


def cohort_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the flagged population (stage ``cohort_raw``)."""
    src = SourceTables(spark, folder)
    src.require(COHORT_SOURCES)
    return _study(spark, folder).store_stage("cohort_raw", C.cohort_flags(src))


def final_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the exclusions and store the final cohort (stage ``cohort``)."""
    st = _study(spark, folder)
    return st.store_stage("cohort", C.final_cohort(st.flagged))


def exclusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.exclusion_counts(_study(spark, folder).flagged)


def attrition_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return C.attrition_funnel(_study(spark, folder).flagged)


def attrition_step_count(spark: SparkSession, folder: str, k: int = DEFAULT_FUNNEL_STEP) -> DataFrame:
    return C.attrition_step_count(_study(spark, folder).flagged, k)


def creatinine_kidney_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Kidney injury stages of every ICU stay from raw creatinine results."""
    return K.creatinine_kidney_stages(SourceTables(spark, folder))


# ----- exposure and outcome -------------------------------------------------------

def beta_blocker_orders(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return E.beta_blocker_orders(st.cohort, st.src["prescriptions"])


def beta_blocker_infusions(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return E.beta_blocker_infusions(st.cohort, st.src)


def exposure_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Derive and store the exposure table (stage ``exposure``)."""
    st = _study(spark, folder)
    return st.store_stage("exposure", st.exposure)


def exposure_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the first ICU day with a beta-blocker infusion, for each cohort stay."""
    st = _study(spark, folder)
    return E.exposure_hours(st.cohort, st.src)


def incident_aki_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Derive and store the outcome table (stage ``outcome``)."""
    st = _study(spark, folder)
    return st.store_stage("outcome", st.outcome)


def missed_exposures(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that mean a study drug but escape the search for its name."""
    st = _study(spark, folder)
    return screening.missed_exposures(st.cohort, st.exposure, st.src["prescriptions"])


def daily_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure and outcome of each cohort stay in the trial of each ICU day that it enters."""
    st = _study(spark, folder)
    return trials.daily_trials(st.cohort, st.src)


def unlisted_confounders(spark: SparkSession, folder: str) -> DataFrame:
    """Early drugs, infusions, lab tests and procedures, by the bias that each could cause."""
    st = _study(spark, folder)
    return screening.unlisted_confounders(st.cohort, st.exposure, st.outcome, st.src)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Store the faulty source rows (stage ``source_findings``) and count them by table and problem."""
    st = _study(spark, folder)
    return audit.audit_summary(st.store_stage("source_findings", audit.source_findings(st.src)))


# ----- covariates ------------------------------------------------------------------

def hypertension_flag(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return V.hypertension_flag(st.cohort, st.src["diagnoses_icd"])


def ventilation_flag(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return V.ventilation_flag(st.cohort, st.src["ventilation"])


def vasopressor_flag(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return V.infusion_flags(st.cohort, st.src, which=["vasopressor"])


def platelet_infusion_flag(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return V.infusion_flags(st.cohort, st.src, which=["platelet_infusion"])


def cabg_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort stays whose admission has a coronary artery bypass, by the title of the procedure."""
    st = _study(spark, folder)
    return V.cabg_flag(st.cohort, st.src["procedures_icd"], st.src["d_icd_procedures"])


def loop_diuretic_flag(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return V.order_flags(st.cohort, st.src["prescriptions"], which=["loop_diuretics"])


def nephrotoxic_antibiotic_flag(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return V.order_flags(st.cohort, st.src["prescriptions"], which=["nephrotoxic_antibiotics"])


def insulin_flag(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return V.order_flags(st.cohort, st.src["prescriptions"], which=["insulin"])


def diabetes_indicator(spark: SparkSession, folder: str) -> DataFrame:
    return V.diabetes_indicator(SourceTables(spark, folder)["first_day_summary"])


def baseline_rdw_min(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest red cell distribution width in baseline, from the patient's lab results.

    Blood-count results are the lab rows whose dictionary label is 'RDW'
    (any case).  One row per cohort stay that has such a value.
    """
    st = _study(spark, folder)
    return C.windowed_lab_minimum(st.cohort, st.src, "rdw", "rdw_min")


def first_recorded_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest first-day value of each laboratory covariate, for each cohort stay."""
    st = _study(spark, folder)
    return V.first_recorded_labs(st.cohort, st.src)


def baseline_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble and store the covariate table (stage ``covariates``)."""
    st = _study(spark, folder)
    return st.store_stage("covariates", st.covariates)


# ----- analysis table and checks ---------------------------------------------------

def analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble and store the wide analysis table (stage ``analysis_table``)."""
    st = _study(spark, folder)
    return st.store_stage("analysis_table", st.analysis_table)


def analysis_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.analysis_totals(_study(spark, folder).analysis_table)


def analysis_frame(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).frame


def summary_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables(spark, folder)
    return A.summary_key_duplicates(
        {t: src[t] for t in ("icustay_detail", "sepsis3", "first_day_summary")}
    )


def funnel_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return A.funnel_consistency(C.attrition_funnel(st.flagged), st.cohort, st.analysis_table)


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    return _required_columns_check(spark, folder)


def study_build_all(spark: SparkSession, folder: str) -> DataFrame:
    """Build all six stage tables (replacing earlier ones); return the analysis table."""
    return Study(spark, folder).build(resume=False).analysis_table


def study_build_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Finish an interrupted build, reusing complete stages built from the same inputs."""
    return Study(spark, folder).build(resume=True).analysis_table


# ----- missingness ----------------------------------------------------------------

def missingness_report(spark: SparkSession, folder: str) -> DataFrame:
    return S.missingness_report(_study(spark, folder).frame)


def missingness_screen(spark: SparkSession, folder: str) -> DataFrame:
    return S.missingness_screen(_study(spark, folder).frame)


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return S.complete_cases(st.frame, st.screened)


def complete_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return S.complete_case_counts(st.frame, st.screened)


def mean_filled_frame(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).filled


def covariate_medians(spark: SparkSession, folder: str) -> DataFrame:
    return medians_of(_study(spark, folder).frame, A.CONTINUOUS_COVARIATES)


def approx_covariate_medians(spark: SparkSession, folder: str) -> DataFrame:
    return approx_medians_of(_study(spark, folder).frame, A.CONTINUOUS_COVARIATES)


# ----- propensity and matching ---------------------------------------------------

def crude_odds_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return S.crude_odds_ratio(_study(spark, folder).frame)


def propensity_score(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).scored


def propensity_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return S.coefficient_table(_study(spark, folder).propensity_fit)


def nearest_control(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).nearest.select("treated_stay_id", "control_stay_id", "distance")


def caliper_match(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).matched


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return S.match_summary(st.matched, st.scored)


def match_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched exposed stays by reason (beyond the caliper, lost to a closer claimant) and pair distances."""
    st = _study(spark, folder)
    return S.match_diagnostics(st.nearest, st.matched, st.scored, st.caliper)


def balance_table(spark: SparkSession, folder: str) -> DataFrame:
    return S.balance_table(_study(spark, folder).filled)


def baseline_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    """Covariates by exposure arm (mean and SD, or count and percent) with the SMD.

    Computed on the analysis frame as observed (before any filling), the
    descriptive table a study reports first.
    """
    return S.baseline_characteristics(_study(spark, folder).frame)


def balance_before_after(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return S.balance_before_after(st.filled, st.matched_frame)


# ----- effect estimates -----------------------------------------------------------

def crude_odds_ratio_matched(spark: SparkSession, folder: str) -> DataFrame:
    return S.crude_odds_ratio_matched(_study(spark, folder).matched_frame)


def stepwise_selection(spark: SparkSession, folder: str) -> DataFrame:
    selected = _study(spark, folder).selected
    return spark.createDataFrame(
        [(v, i + 1) for i, v in enumerate(selected)], "variable string, entry_order int"
    )


def adjusted_odds_ratio(spark: SparkSession, folder: str, covariates: list[str] | None = None) -> DataFrame:
    """Adjusted exposure odds ratio on the matched sample (default: the screened covariates)."""
    st = _study(spark, folder)
    covs = st.screened if covariates is None else covariates
    return S.adjusted_odds_ratio(st.matched_frame, covs)


def main_adjusted_estimate(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    return S.adjusted_odds_ratio(st.matched_frame, st.selected)


def weighted_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure effect on the whole cohort by inverse probability weights."""
    st = _study(spark, folder)
    return M.weighted_estimate(st.scored, st.filled)


def paired_odds_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """The main estimate with a standard error that respects the matched pairs."""
    st = _study(spark, folder)
    return M.paired_odds_ratio(st.matched_frame, st.selected)


def resampled_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Interval of the main estimate from random resamples of the matched pairs."""
    st = _study(spark, folder)
    return M.resampled_interval(st.matched_frame, st.selected)


def adjusted_hazard_ratio(spark: SparkSession, folder: str, covariates: list[str] | None = None) -> DataFrame:
    """Exposure hazard ratio on the matched sample (default: adjusted for the selected confounders)."""
    st = _study(spark, folder)
    rows = materialize(st.matched_frame.join(st.frame.select("stay_id", M.FOLLOW_UP_HOURS), "stay_id"), "followed")
    return M.adjusted_hazard_ratio(rows, st.selected if covariates is None else covariates)


def aki_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stays free of kidney injury by hour of follow-up, for exposed and unexposed stays."""
    return M.event_free_survival(_study(spark, folder).frame)


def exposure_type_association(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratio of kidney injury for each beta-blocker type in the matched sample."""
    return M.exposure_type_association(_study(spark, folder).matched_frame)


def subgroup_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return S.subgroup_analysis(_study(spark, folder).matched_frame)


def exposure_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.exposure_type_counts(_study(spark, folder).matched_frame)


def exposure_type_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return S.exposure_type_one_hot(_study(spark, folder).matched_frame)


# ----- imputation and sensitivity -------------------------------------------------

SENSITIVITY_SCHEMA = (
    "analysis string, n bigint, odds_ratio double, ci_low double, ci_high double, p_value double"
)
COMPLETE_CASES_LABEL = "complete cases"
IMPUTED_LABEL = "imputed (random forest)"


def random_forest_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling frame with screened covariates imputed by chained random forests."""
    st = _study(spark, folder)
    return st.imputed().select(*S.MEAN_FILLED_COLUMNS)


def _estimate_row(label: str, est: dict) -> tuple:
    return (label, est["n"], est["odds_ratio"], est["ci_low"], est["ci_high"], est["p_value"])


def complete_case_estimate(spark: SparkSession, folder: str) -> DataFrame:
    est = _study(spark, folder).complete_case_estimate()
    return spark.createDataFrame([_estimate_row(COMPLETE_CASES_LABEL, est)], SENSITIVITY_SCHEMA)


def imputation_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """How much each round of the forest imputation changed, to judge whether the rounds suffice."""
    summary = _study(spark, folder).imputation_summary()
    threshold = float(summary["threshold"])
    rows = [(i, float(c), threshold, c < threshold) for i, c in enumerate(summary["changes"], 1)]
    return spark.createDataFrame(rows, "round int, largest_change double, threshold double, converged boolean")


def imputed_estimate(spark: SparkSession, folder: str) -> DataFrame:
    est = _study(spark, folder).imputed_estimate()
    return spark.createDataFrame([_estimate_row(IMPUTED_LABEL, est)], SENSITIVITY_SCHEMA)


def sensitivity_analysis(spark: SparkSession, folder: str) -> DataFrame:
    st = _study(spark, folder)
    rows = [
        _estimate_row(COMPLETE_CASES_LABEL, st.complete_case_estimate()),
        _estimate_row(IMPUTED_LABEL, st.imputed_estimate()),
    ]
    return spark.createDataFrame(rows, SENSITIVITY_SCHEMA)


REPORT_SCHEMA = "report string, item string, measure string, value double"


def _long(report: str, df: DataFrame, item: str | None, measures: list[str]) -> DataFrame:
    item_col = F.col(item).cast("string") if item else F.lit("")
    stack = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    )
    return df.select(F.lit(report).alias("report"), item_col.alias("item"), F.inline(stack))


def study_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every report of the analysis, in order, as (report, item, measure, value) rows.

    Order: missingness, balance before and after matching, match summary,
    crude estimates before and after matching, stepwise selection, the
    adjusted estimate, subgroups, exposure types and the sensitivity arms.
    A section whose model has no estimate (separated or collinear data) is
    reported as one row with measure 'failed' and the reason as its item,
    and the remaining sections are still produced.
    """
    st = _study(spark, folder)
    est_cols = ["n", "odds_ratio", "ci_low", "ci_high", "p_value"]
    sections = [
        ("missingness", lambda: _long("missingness", S.missingness_report(st.frame), "variable",
                                      ["pct_missing"])),
        ("balance", lambda: _long("balance", S.balance_before_after(st.filled, st.matched_frame),
                                  "variable", ["smd_before", "smd_after"])),
        ("match_summary", lambda: _long("match_summary", S.match_summary(st.matched, st.scored), None,
                                        ["n_pairs", "n_treated", "n_control", "n_treated_unmatched"])),
        ("crude_before_matching", lambda: _long("crude_before_matching", S.crude_odds_ratio(st.frame),
                                                None, est_cols)),
        ("crude_after_matching", lambda: _long("crude_after_matching",
                                               S.crude_odds_ratio_matched(st.matched_frame), None, est_cols)),
        ("stepwise_selection", lambda: _long("stepwise_selection", stepwise_selection(spark, folder),
                                             "variable", ["entry_order"])),
        ("adjusted_after_matching", lambda: _long("adjusted_after_matching",
                                                  S.adjusted_odds_ratio(st.matched_frame, st.selected),
                                                  None, est_cols)),
        ("subgroups", lambda: _long("subgroups", S.subgroup_analysis(st.matched_frame), "subgroup",
                                    est_cols)),
        ("exposure_types", lambda: _long("exposure_types", S.exposure_type_counts(st.matched_frame),
                                         "bb_type", ["n"])),
        ("sensitivity", lambda: _long("sensitivity", sensitivity_analysis(spark, folder), "analysis",
                                      est_cols)),
    ]
    parts = []
    for i, (name, build) in enumerate(sections):
        try:
            part = build()
        except (ModelFitError, ValueError) as exc:
            part = spark.createDataFrame([(name, str(exc), "failed", None)], REPORT_SCHEMA)
        parts.append(part.withColumn("_part", F.lit(i)))
    union = reduce(DataFrame.unionByName, parts)
    return union.withColumn("_row", F.monotonically_increasing_id()).orderBy("_part", "_row").drop(
        "_part", "_row"
    )
