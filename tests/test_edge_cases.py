"""Hand-derived answers on small made-up stays and events."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.clinical import ckd_epi_2021
from cohortlens.functions.timewin import BASELINE, FOLLOW_UP, hour_boundaries
from cohortlens.plans import cohort as C
from cohortlens.plans import covariates as V
from cohortlens.plans import outcome as O

T0 = dt.datetime(2150, 1, 1, 10, 50)
STAY_SCHEMA = (
    "subject_id bigint, hadm_id bigint, stay_id bigint, gender string, admission_age double, "
    "icu_intime timestamp_ntz, icu_outtime timestamp_ntz, egfr_baseline double"
)


def stays(spark, rows):
    return spark.createDataFrame(rows, STAY_SCHEMA)


def test_window_bounds(spark):
    t1 = T0 + dt.timedelta(hours=72)
    sec = dt.timedelta(seconds=1)
    day = dt.timedelta(hours=24)
    times = [T0 - sec, T0, T0 + day, T0 + day + sec, t1, t1 + sec]
    df = spark.createDataFrame([(t, T0, t1) for t in times], "t timestamp_ntz, t0 timestamp_ntz, t1 timestamp_ntz")
    got = df.select(
        BASELINE.contains(F.col("t"), F.col("t0")).alias("b"),
        FOLLOW_UP.contains(F.col("t"), F.col("t0"), F.col("t1")).alias("f"),
    ).collect()
    assert [(r.b, r.f) for r in got] == [
        (False, False), (True, False), (True, False), (False, True), (False, True), (False, False)
    ]


def test_hour_boundaries_count_calendar_hours(spark):
    df = spark.createDataFrame(
        [(T0, dt.datetime(2150, 1, 2, 10, 10)), (T0, None)], "a timestamp_ntz, b timestamp_ntz"
    )
    got = [r[0] for r in df.select(hour_boundaries(F.col("a"), F.col("b"))).collect()]
    assert got == [24, None]


@pytest.mark.parametrize(
    "gender, creat, age, expected",
    [
        ("F", 0.7, 50, 105.2976), ("F", 1.4, 60, 43.0698), ("F", 0.5, 30, 129.3170),
        ("M", 0.9, 50, 104.0490), ("M", 0.6, 40, 125.1491), ("M", 5.0, 70, 11.7367),
        (None, 0.9, 50, 104.0490),
    ],
)
def test_ckd_epi_2021(spark, gender, creat, age, expected):
    df = spark.createDataFrame([(gender, creat, float(age))], "g string, c double, a double")
    got = df.select(ckd_epi_2021(F.col("c"), F.col("a"), F.col("g"))).first()[0]
    assert got == pytest.approx(expected, abs=5e-5)


def test_ckd_epi_without_creatinine_is_null(spark):
    df = spark.createDataFrame([("F", None, 50.0)], "g string, c double, a double")
    assert df.select(ckd_epi_2021(F.col("c"), F.col("a"), F.col("g"))).first()[0] is None


def _lab_sources(spark, values):
    labs = spark.createDataFrame(
        [(1, 70112, T0 + dt.timedelta(hours=i + 1), v) for i, v in enumerate(values)],
        "subject_id bigint, itemid bigint, charttime timestamp_ntz, valuenum double",
    )
    items = spark.createDataFrame(
        [(70112, "Creatinine"), (70113, "Creatinine, Serum"), (70115, "CREATININE")],
        "itemid bigint, label string",
    )
    return {"labevents": labs, "d_labitems": items}


def test_baseline_creatinine_skips_null_and_zero(spark):
    units = stays(spark, [(1, 10, 100, "F", 50.0, T0, T0 + dt.timedelta(days=3), None)])
    got = C.baseline_creatinine(units, _lab_sources(spark, [None, 0.0, 1.2, 0.8])).collect()
    assert [(r.stay_id, r.baseline_creat) for r in got] == [(100, 1.2)]


def test_baseline_creatinine_ties_take_lowest_value(spark):
    units = stays(spark, [(1, 10, 100, "F", 50.0, T0, T0 + dt.timedelta(days=3), None)])
    labs = spark.createDataFrame(
        [(1, 70112, T0, 1.5), (1, 70115, T0, 1.1), (1, 70113, T0, 0.2)],
        "subject_id bigint, itemid bigint, charttime timestamp_ntz, valuenum double",
    )
    src = dict(_lab_sources(spark, []), labevents=labs)
    got = C.baseline_creatinine(units, src).collect()
    # 'Creatinine, Serum' is not an exact label match, so 0.2 is not a candidate.
    assert [(r.stay_id, r.baseline_creat) for r in got] == [(100, 1.1)]


def test_early_death_reads_date_as_midnight(spark):
    df = spark.createDataFrame(
        [(1, T0, dt.date(2150, 1, 1)), (2, T0, dt.date(2150, 1, 2)), (3, T0, None)],
        "stay_id bigint, icu_intime timestamp_ntz, dod date",
    )
    got = {r.stay_id: r.death_24h for r in C.early_death_flag(df).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_outcome_timing(spark):
    t0 = dt.datetime(2150, 1, 1)
    cohort = stays(spark, [(1, 10, 100, "M", 60.0, t0, t0 + dt.timedelta(hours=96), 90.0),
                           (2, 20, 200, "F", 60.0, t0, t0 + dt.timedelta(hours=72), 90.0)])
    kdigo = spark.createDataFrame(
        [(100, t0 + dt.timedelta(hours=30), 1), (100, t0 + dt.timedelta(hours=50), 3),
         (100, t0 + dt.timedelta(hours=10), 2), (200, t0 + dt.timedelta(hours=30), 0),
         (200, t0 + dt.timedelta(hours=40), None)],
        "stay_id bigint, charttime timestamp_ntz, aki_stage int",
    )
    got = {r.stay_id: (r.aki, r.max_aki_stage, r.hours_to_event)
           for r in O.incident_aki_outcome(cohort, kdigo).collect()}
    assert got == {100: (1, 3, 6), 200: (0, None, 48)}


def test_hypertension_prefixes(spark):
    cohort = stays(spark, [(i, 10 + i, 100 + i, "M", 60.0, T0, T0, 90.0) for i in range(1, 7)])
    dx = spark.createDataFrame(
        [(11, "4019"), (12, "I10"), (13, "I16"), (15, "i10"), (15, " I10"), (16, "4019 ")],
        "hadm_id bigint, icd_code string",
    )
    got = {r.stay_id: r.hypertension for r in V.hypertension_flag(cohort, dx).collect()}
    assert got == {101: 1, 102: 1, 103: 0, 104: None, 105: 0, 106: 1}


def test_ventilation_has_no_lower_bound(spark):
    cohort = stays(spark, [(1, 10, 100, "M", 60.0, T0, T0, 90.0), (2, 20, 200, "M", 60.0, T0, T0, 90.0)])
    vent = spark.createDataFrame(
        [(100, T0 - dt.timedelta(days=3), "InvasiveVent"),
         (200, T0 + dt.timedelta(hours=25), "InvasiveVent"),
         (200, T0, "invasivevent")],
        "stay_id bigint, starttime timestamp_ntz, ventilation_status string",
    )
    got = {r.stay_id: r.ventilation for r in V.ventilation_flag(cohort, vent).collect()}
    assert got == {100: 1, 200: 0}


def test_cabg_flag_from_procedure_titles(spark):
    cohort = stays(spark, [(1, 10, 100, "M", 60.0, T0, T0, 90.0), (2, 20, 200, "F", 60.0, T0, T0, 90.0),
                           (3, 30, 300, "F", 60.0, T0, T0, 90.0)])
    procedures = spark.createDataFrame(
        [(10, "3611", 9), (20, "3611", 10), (30, "0210093 ", 10)],
        "hadm_id bigint, icd_code string, icd_version int",
    )
    # Made-up dictionary rows: the same code means different things in each version.
    titles = spark.createDataFrame(
        [("3611", 9, "(Aorto)coronary bypass of one coronary artery"),
         ("3611", 10, "Something else"),
         ("0210093", 10, "Bypass Coronary Artery, One Artery ... (Coronary Artery Bypass)")],
        "icd_code string, icd_version int, long_title string",
    )
    got = {r.stay_id: r.cabg for r in V.cabg_flag(cohort, procedures, titles).collect()}
    assert got == {100: 0, 200: 0, 300: 1}
