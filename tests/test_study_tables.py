"""The study's tables from a small made-up hospital, with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.matching import default_buckets
from cohortlens.plans import analysis as A
from cohortlens.plans import cohort as C
from cohortlens.plans import covariates as V
from cohortlens.plans import exposure as E
from cohortlens.plans import outcome as O

T0 = dt.datetime(2150, 1, 1, 10, 50)
HOUR, SECOND = dt.timedelta(hours=1), dt.timedelta(seconds=1)
DAY = 24 * HOUR


def stay(i, age=60.0, out=5 * DAY, gender="M", first_icu=True, first_hosp=True, dod=None):
    return (i, 10 * i, 100 * i, gender, age, T0 - HOUR, T0 + 9 * DAY, T0, None if out is None else T0 + out, 5.0, 0, dod, "unknown", first_icu, first_hosp)


@pytest.fixture(scope="module")
def hospital(spark):
    """Stays 100 and 1300 make the final cohort; each other one fails at one point."""
    stays = [
        stay(1), stay(2, age=17.99), stay(3, age=18.0), stay(4, first_icu=False), stay(14, first_hosp=False),
        stay(5, out=23 * HOUR),  # 10:50 to 9:50 crosses 23 hour boundaries
        stay(6), stay(7), stay(8), stay(9), stay(10, dod=dt.date(2150, 1, 2)), stay(11), stay(12, out=None), stay(13, gender="F"),
    ]
    sepsis = [(i, 100 * i, T0, 5 + i, None if i == 3 else i != 15) for i in range(1, 15)]
    labs = [(i, 1, T0 + HOUR, 9.0 if i == 7 else 0.9) for i in range(1, 15) if i != 6] + [(6, 1, T0 + DAY + SECOND, 1.0)]
    labs += [(1, 2, T0 + HOUR, 14.5), (1, 2, T0 + DAY, 13.5), (1, 2, T0 + DAY + SECOND, 12.0), (13, 3, T0, 11.0)]
    dialysis = [(800, T0 + DAY, 1), (100, T0, 0), (100, T0 + DAY + SECOND, 1), (1300, T0 + HOUR, None)]
    staging = [(100 * i, T0 + 30 * HOUR, 0) for i in range(1, 15) if i != 11]
    staging += [(900, T0 + DAY, 1), (1100, T0 + DAY, 0), (1100, T0 + 5 * DAY + SECOND, 2), (100, T0 + 2 * HOUR, 0), (100, T0 + 50 * HOUR, 2), (100, T0 + 60 * HOUR, 3)]
    orders = [(10, T0 + HOUR, "FUROSEMIDE 20 mg"), (10, T0 + DAY + SECOND, "Insulin"), (130, T0, "insulin lispro"), (130, T0 + DAY, "Gentamicin"), (130, T0, "Esmolol")]
    infusions = [(100, 1, T0 + DAY), (100, 2, T0 - SECOND), (1300, 2, T0), (1300, 3, T0 + HOUR), (1300, 99, T0)]
    summary = {"stay_id": 100, "weight_admit": 80.0, "sofa": 7, "sapsii": 40, "bun_min": 20.0, "renal_disease": 1, "diabetes_without_cc": 0, "diabetes_with_cc": 1}
    twice = summary | {"weight_admit": 75.0, "sofa": None}
    whole = {"sofa", "sapsii", "charlson_comorbidity_index", "congestive_heart_failure", "myocardial_infarct", "renal_disease", *V.DIABETES_ITEMS}
    columns = ["stay_id", *V.SUMMARY_COLUMNS, *V.DIABETES_ITEMS]
    first_day = [tuple(r.get(c) for c in columns) for r in (summary, twice, {"stay_id": 1300, "diabetes_without_cc": 0})]
    tables = {
        "icustay_detail": (stays, "subject_id bigint, hadm_id bigint, stay_id bigint, gender string, admission_age double, admittime timestamp_ntz, "
                           "dischtime timestamp_ntz, icu_intime timestamp_ntz, icu_outtime timestamp_ntz, los_icu double, hospital_expire_flag int, "
                           "dod date, race string, first_icu_stay boolean, first_hosp_stay boolean"),
        "sepsis3": (sepsis, "subject_id bigint, stay_id bigint, sofa_time timestamp_ntz, sofa_score int, sepsis3 boolean"),
        "labevents": (labs, "subject_id bigint, itemid bigint, charttime timestamp_ntz, valuenum double"),
        "d_labitems": ([(1, "Creatinine"), (2, "RDW"), (3, "RDW-SD")], "itemid bigint, label string"),
        "rrt": (dialysis, "stay_id bigint, charttime timestamp_ntz, dialysis_active int"),
        "kdigo_stages": (staging, "stay_id bigint, charttime timestamp_ntz, aki_stage int"),
        "prescriptions": (orders, "hadm_id bigint, starttime timestamp_ntz, drug string"),
        "inputevents": (infusions, "stay_id bigint, itemid bigint, starttime timestamp_ntz"),
        "d_items": ([(1, "Norepinephrine"), (2, "Platelets"), (3, "Vasopressin"), (4, "Saline")], "itemid bigint, label string"),
        "diagnoses_icd": ([(10, "4019"), (10, "250")], "hadm_id bigint, icd_code string"),
        "ventilation": ([(1300, T0 - DAY, "InvasiveVent")], "stay_id bigint, starttime timestamp_ntz, ventilation_status string"),
        "first_day_summary": (first_day, ", ".join(f"{c} {'bigint' if c == 'stay_id' else 'int' if c in whole else 'double'}" for c in columns)),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()}


@pytest.fixture(scope="module")
def flagged(hospital):
    return C.cohort_flags(hospital).persist()


@pytest.fixture(scope="module")
def cohort(flagged):
    return C.final_cohort(flagged)


def test_population(hospital):
    assert {r.stay_id for r in C.index_icu_stay(hospital["icustay_detail"]).collect()} == {100 * i for i in (1, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13)}
    septic = {r.stay_id: r.sofa_at_sepsis_onset for r in C.sepsis_population(hospital["sepsis3"]).collect()}
    assert 300 not in septic and septic[100] == 6 and len(septic) == 13


def test_single_flags(hospital):
    stays = C.index_icu_stay(hospital["icustay_detail"])
    assert {r.stay_id for r in C.baseline_dialysis_flag(stays, hospital["rrt"]).collect() if r.rrt_baseline} == {800}
    assert {r.stay_id for r in C.baseline_aki_flag(stays, hospital["kdigo_stages"]).collect() if r.aki_baseline} == {900}
    measured = {r.stay_id: r.aki_measurable for r in C.follow_up_measured_flag(stays, hospital["kdigo_stages"]).collect()}
    assert {i for i, m in measured.items() if not m} == {500, 1100, 1200} and len(measured) == 11


def test_exclusion_flags_and_their_order(flagged, cohort):
    rows = {r.stay_id: {f for f in C.EXCLUSION_FLAGS if r[f]} for r in flagged.collect()}
    assert rows == {
        100: set(), 500: {"excl_icu_lt_24h", "excl_no_aki_measurement"}, 600: {"excl_missing_creat"}, 700: {"excl_egfr_lt_15"}, 800: {"excl_rrt_baseline"},
        900: {"excl_aki_baseline"}, 1000: {"excl_death_24h"}, 1100: {"excl_no_aki_measurement"}, 1200: {"excl_no_aki_measurement"}, 1300: set(),
    }
    unknown = {r.stay_id: {f for f in C.EXCLUSION_FLAGS if r[f] is None} for r in flagged.collect()}
    assert unknown[600] == {"excl_egfr_lt_15"} and unknown[1200] == {"excl_icu_lt_24h"}
    assert tuple(C.exclusion_counts(flagged).first()) == (10, 1, 1, 1, 1, 1, 1, 3)
    # The open stay has no length, so the first exclusion already drops it.
    left = [10, 8, 7, 6, 5, 4, 3, 2]
    assert [r.n_remaining for r in C.attrition_funnel(flagged).orderBy("step").collect()] == left
    assert [C.attrition_step_count(flagged, k).first().n_remaining for k in range(8)] == left
    with pytest.raises(ValueError):
        C.attrition_step_count(flagged, 8)
    assert {r.stay_id for r in cohort.collect()} == {100, 1300} and cohort.columns == C.COHORT_COLUMNS


def test_treatment_flags(hospital, cohort):
    def flags(frame):
        return {r.stay_id: tuple(r)[1:] for r in frame.collect()}

    assert flags(V.infusion_flags(cohort, hospital)) == {100: (1, 0), 1300: (1, 1)}
    assert flags(V.infusion_flags(cohort, hospital, which=["platelet_infusion"])) == {100: (0,), 1300: (1,)}
    assert flags(V.order_flags(cohort, hospital["prescriptions"])) == {100: (1, 0, 0), 1300: (0, 1, 1)}
    assert flags(C.windowed_lab_minimum(cohort, hospital, "rdw", "rdw_min")) == {100: (13.5,)}
    assert flags(V.diabetes_indicator(hospital["first_day_summary"])) == {100: (1,), 1300: (None,)}


def test_covariate_and_analysis_tables(hospital, cohort):
    covariates = V.baseline_covariates(cohort, hospital)
    assert covariates.columns == V.COVARIATE_COLUMNS
    got = {r.stay_id: {k: v for k, v in r.asDict().items() if v is not None} for r in covariates.collect()}
    egfr = {r.stay_id: r.egfr_baseline for r in cohort.collect()}
    assert got[100] == {"stay_id": 100, "weight": 75.0, "sofa": 7, "sapsii": 40, "bun": 20.0, "ckd": 1, "diabetes": 1, "hypertension": 1, "ventilation": 0,
                        "vasopressor": 1, "loop_diuretics": 1, "nephrotoxic_antibiotics": 0, "insulin": 0, "platelet_infusion": 0, "egfr": egfr[100]}
    assert got[1300] == {"stay_id": 1300, "ventilation": 1, "vasopressor": 1, "loop_diuretics": 0, "nephrotoxic_antibiotics": 1, "insulin": 1,
                         "platelet_infusion": 1, "egfr": egfr[1300]}
    table = A.analysis_table(cohort, E.exposure_flags(cohort, hospital), O.incident_aki_outcome(cohort, hospital["kdigo_stages"]), covariates)
    assert table.columns == A.ANALYSIS_COLUMNS and tuple(A.analysis_totals(table).first()) == (2, 1, 1)
    assert tuple(A.analysis_totals(table.limit(0)).first()) == (0, 0, 0)
    rows = {r.stay_id: r for r in A.analysis_frame(table).collect()}
    assert [(rows[i].gender_male, rows[i].beta_blocker, rows[i].aki, rows[i].max_aki_stage) for i in (100, 1300)] == [(1, 0, 1, 3), (0, 1, 0, None)]
    assert rows[100].hours_to_event == 26


def test_match_buckets_stay_bounded():
    assert [default_buckets(n) for n in (0, 50_000, 50_001, 10**9)] == [1, 1, 2, 20_000]
