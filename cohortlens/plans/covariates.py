"""Baseline covariates: first-day summaries, comorbidities and treatment flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import contains_any, starts_with_any
from cohortlens.functions.timewin import BASELINE, UP_TO_BASELINE_END
from cohortlens.operators.windowed import attach_to_units, select_dictionary, window_flags, window_join
from cohortlens.sources.tables import SourceTables

# Drug-name terms (lower-case substrings) of the order-based flags.
LOOP_DIURETIC_TERMS = ["furosemide", "bumetanide", "torsemide", "ethacrynic"]
NEPHROTOXIC_ANTIBIOTIC_TERMS = ["vancomycin", "gentamicin", "tobramycin", "amikacin"]
INSULIN_TERMS = ["insulin"]
# ICU item-label terms (lower-case substrings) of the infusion-based flags.
VASOPRESSOR_TERMS = ["norepinephrine", "epinephrine", "dopamine", "phenylephrine", "vasopressin"]
PLATELET_TERMS = ["platelet"]
# ICD-9 (401-405) and ICD-10 (I10-I15) hypertension code prefixes, case-sensitive.
HYPERTENSION_PREFIXES = ["401", "402", "403", "404", "405", "I10", "I11", "I12", "I13", "I14", "I15"]
# Procedure dictionary title term (lower-case substring) for bypass surgery.
CABG_TERMS = ["coronary artery bypass"]
# Ventilation status that counts as invasive ventilation (exact match).
INVASIVE_VENTILATION = "InvasiveVent"

# first_day_summary column -> covariate name, in covariate-table order.
SUMMARY_COLUMNS = {
    "weight_admit": "weight",
    "congestive_heart_failure": "heart_failure",
    "myocardial_infarct": "ami",
    "renal_disease": "ckd",
    "sofa": "sofa",
    "sapsii": "sapsii",
    "charlson_comorbidity_index": "cci",
    "heart_rate_min": "heart_rate",
    "sbp_min": "systolic",
    "dbp_min": "diastolic",
    "resp_rate_min": "respiratory_rate",
    "temperature_min": "temperature",
    "spo2_min": "spo2",
    "creatinine_min": "creatinine",
    "bun_min": "bun",
    "platelets_min": "platelet",
    "wbc_min": "wbc",
    "hemoglobin_min": "hemoglobin",
    "hematocrit_min": "hematocrit",
    "glucose_min": "glucose",
    "calcium_min": "calcium",
    "bicarbonate_min": "bicarbonate",
    "sodium_min": "sodium",
    "potassium_min": "potassium",
    "chloride_min": "chloride",
    "inr_min": "inr",
    "pt_min": "pt",
    "ptt_min": "ptt",
    "urineoutput": "urine_output_24h",
}
# Laboratory covariate -> lower-cased label of its results in the dictionary.
LAB_LABELS = {
    "creatinine": "creatinine",
    "bun": "urea nitrogen",
    "platelet": "platelet count",
    "wbc": "white blood cells",
    "rdw": "rdw",
    "hemoglobin": "hemoglobin",
    "hematocrit": "hematocrit",
    "glucose": "glucose",
    "calcium": "calcium, total",
    "bicarbonate": "bicarbonate",
    "sodium": "sodium",
    "potassium": "potassium",
    "chloride": "chloride",
    "inr": "inr(pt)",
    "pt": "pt",
    "ptt": "ptt",
}
DIABETES_ITEMS = ["diabetes_without_cc", "diabetes_with_cc"]

COVARIATE_COLUMNS = [
    "stay_id", "weight", "heart_failure", "ami", "ckd", "diabetes", "hypertension", "sofa",
    "sapsii", "cci", "heart_rate", "systolic", "diastolic", "respiratory_rate", "temperature",
    "spo2", "creatinine", "bun", "platelet", "wbc", "hemoglobin", "hematocrit", "glucose",
    "calcium", "bicarbonate", "sodium", "potassium", "chloride", "inr", "pt", "ptt",
    "urine_output_24h", "ventilation", "vasopressor", "loop_diuretics",
    "nephrotoxic_antibiotics", "insulin", "platelet_infusion", "egfr",
]


def diabetes_expr(without_cc: str = "diabetes_without_cc", with_cc: str = "diabetes_with_cc"):
    """1 if the two Charlson diabetes items sum above 0, 0 if not, NULL if either is NULL."""
    return ((F.col(without_cc) + F.col(with_cc)) > 0).cast("int")


def summary_per_stay(summary: DataFrame) -> DataFrame:
    """first_day_summary reduced to one row per stay: each item's smallest non-NULL value."""
    cols = list(SUMMARY_COLUMNS) + DIABETES_ITEMS
    return summary.groupBy("stay_id").agg(*[F.min(c).alias(c) for c in cols])


def diabetes_indicator(summary: DataFrame) -> DataFrame:
    """One diabetes indicator per stay of the summary table."""
    per_stay = summary.groupBy("stay_id").agg(*[F.min(c).alias(c) for c in DIABETES_ITEMS])
    return per_stay.select("stay_id", diabetes_expr().alias("diabetes"))


def hypertension_flag(cohort: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """1 if the admission has a hypertension code, 0 if it has others only, NULL if none.

    Diagnoses have no time and are matched on the admission.  They are
    reduced per admission before they meet the cohort.
    """
    dx = diagnoses.select("hadm_id", "icd_code").join(
        cohort.select("hadm_id").distinct(), "hadm_id", "left_semi"
    )
    per_adm = dx.groupBy("hadm_id").agg(
        F.max(F.when(starts_with_any(F.col("icd_code"), HYPERTENSION_PREFIXES), 1).otherwise(0))
        .cast("int")
        .alias("hypertension")
    )
    return cohort.select("stay_id", "hadm_id").join(per_adm, "hadm_id", "left").select(
        "stay_id", "hypertension"
    )


def ventilation_flag(cohort: DataFrame, ventilation: DataFrame) -> DataFrame:
    """1 if invasive ventilation started at or before t0+24h, however early."""
    events = ventilation.select("stay_id", "starttime", "ventilation_status").filter(
        F.col("ventilation_status") == F.lit(INVASIVE_VENTILATION)
    )
    return window_flags(
        cohort, events, "stay_id", "starttime", UP_TO_BASELINE_END, {"ventilation": F.lit(True)}
    )


def order_flags(cohort: DataFrame, prescriptions: DataFrame, which=None) -> DataFrame:
    """Loop diuretic, nephrotoxic antibiotic and insulin orders started in baseline.

    One filtered scan of the order table and one join feed all three flags.
    """
    groups = {
        "loop_diuretics": LOOP_DIURETIC_TERMS,
        "nephrotoxic_antibiotics": NEPHROTOXIC_ANTIBIOTIC_TERMS,
        "insulin": INSULIN_TERMS,
    }
    if which:
        groups = {k: v for k, v in groups.items() if k in which}
    all_terms = [t for terms in groups.values() for t in terms]
    orders = prescriptions.select("hadm_id", "starttime", "drug").filter(
        contains_any(F.col("drug"), all_terms)
    )
    flags = {name: contains_any(F.col("drug"), terms) for name, terms in groups.items()}
    return window_flags(cohort, orders, "hadm_id", "starttime", BASELINE, flags)


def infusion_flags(cohort: DataFrame, src: SourceTables, which=None) -> DataFrame:
    """Vasopressor and platelet-product infusions started in baseline, in one pass."""
    groups = {"vasopressor": VASOPRESSOR_TERMS, "platelet_infusion": PLATELET_TERMS}
    if which:
        groups = {k: v for k, v in groups.items() if k in which}
    all_terms = [t for terms in groups.values() for t in terms]
    infusions = select_dictionary(
        src["inputevents"].select("stay_id", "itemid", "starttime"),
        src["d_items"],
        contains_any(F.col("label"), all_terms),
        attach={"item_label": F.col("label")},
    )
    flags = {name: contains_any(F.col("item_label"), terms) for name, terms in groups.items()}
    return window_flags(
        cohort,
        infusions.select("stay_id", "starttime", "item_label"),
        "stay_id",
        "starttime",
        BASELINE,
        flags,
    )


def first_recorded_labs(cohort: DataFrame, src: SourceTables) -> DataFrame:
    """One row per cohort stay with the earliest positive first-day value of each laboratory covariate.

    Results belong to the patient, whatever the admission; of values charted at the
    same time the lowest counts.  One scan of the lab table and one join feed all columns.
    """
    labs = select_dictionary(
        src["labevents"].select("subject_id", "itemid", "charttime", "valuenum").filter((F.col("valuenum") > 0) & ~F.isnan("valuenum")),
        src["d_labitems"],
        F.lower("label").isin(list(LAB_LABELS.values())),
        attach={"lab": F.lower("label")},
    )
    joined = window_join(cohort, labs, "subject_id", "charttime", BASELINE)
    first = joined.groupBy("stay_id").agg(
        *[F.min(F.when(F.col("lab") == label, F.struct("charttime", "valuenum"))).alias(name) for name, label in LAB_LABELS.items()]
    )
    return attach_to_units(cohort, first.select("stay_id", *[F.col(name)["valuenum"].alias(name) for name in LAB_LABELS]))


def cabg_flag(cohort: DataFrame, procedures: DataFrame, procedure_titles: DataFrame) -> DataFrame:
    """1 if the admission has a procedure whose dictionary title mentions bypass surgery.

    Procedures are matched to the dictionary on (icd_code, icd_version) and to
    the cohort on the admission, with no time limit.  Case and blanks around a
    code don't matter.  0 otherwise.
    """
    code = F.upper(F.trim("icd_code")).alias("icd_code")
    titles = procedure_titles.filter(contains_any(F.col("long_title"), CABG_TERMS)).select(code, "icd_version")
    hits = (
        procedures.select("hadm_id", code, "icd_version")
        .join(titles, ["icd_code", "icd_version"], "left_semi")
        .select("hadm_id")
        .distinct()
        .withColumn("cabg", F.lit(1))
    )
    out = cohort.select("stay_id", "hadm_id").join(hits, "hadm_id", "left")
    return out.select("stay_id", F.coalesce(F.col("cabg"), F.lit(0)).cast("int").alias("cabg"))


def baseline_covariates(cohort: DataFrame, src: SourceTables) -> DataFrame:
    """The covariate table: one row per cohort stay, 38 covariates.

    First-day summaries are left-joined (minimum over duplicate rows),
    hypertension may be NULL, treatment flags default to 0, and eGFR is the
    cohort's baseline value.  Values are not cleaned.
    """
    summary = summary_per_stay(src["first_day_summary"])
    parts = [
        summary.select(
            "stay_id",
            *[F.col(c).alias(n) for c, n in SUMMARY_COLUMNS.items()],
            diabetes_expr().alias("diabetes"),
        ),
        hypertension_flag(cohort, src["diagnoses_icd"]),
        ventilation_flag(cohort, src["ventilation"]),
        infusion_flags(cohort, src),
        order_flags(cohort, src["prescriptions"]),
    ]
    out = cohort.select("stay_id", F.col("egfr_baseline").alias("egfr"))
    for part in parts:
        out = out.join(part, "stay_id", "left")
    return out.select(*COVARIATE_COLUMNS)
