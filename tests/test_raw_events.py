"""Kidney stages, first laboratory values and infusion hours from raw events, against loops over small made-up tables."""

import datetime as dt
import random

import pytest

from cohortlens.plans import covariates as V
from cohortlens.plans import exposure as E
from cohortlens.plans import outcome as O
from cohortlens.plans import staging as K

T0 = dt.datetime(2150, 3, 5, 7, 0)
HOUR = dt.timedelta(hours=1)
STAYS = "subject_id bigint, hadm_id bigint, stay_id bigint, icu_intime timestamp_ntz, icu_outtime timestamp_ntz"
ITEMS = [(1, "Creatinine", "Blood"), (2, "CREATININE", "Urine"), (3, "Creatinine, Serum", "Blood"), (4, "creatinine", "BLOOD"), (5, "Sodium", "Blood"), (6, "Urea Nitrogen", "Blood")]


def lab_tables(spark, labs, stays):
    return {
        "labevents": spark.createDataFrame(labs, "subject_id bigint, itemid bigint, charttime timestamp_ntz, valuenum double"),
        "d_labitems": spark.createDataFrame(ITEMS, "itemid bigint, label string, fluid string"),
        "icustay_detail": spark.createDataFrame(stays, STAYS),
    }


def staged_by_hand(labs, stays):
    readings = {}
    for subject, item, t, v in labs:
        if item in (1, 4) and v is not None and v > 0:
            readings[subject, t] = min(v, readings.get((subject, t), v))
    out = {}
    for subject, _, stay, t0, t1 in stays:
        for (s, t), v in readings.items():
            if s == subject and t0 <= t and (t1 is None or t <= t1):
                low2, low7 = (min(w for (q, u), w in readings.items() if q == s and t - dt.timedelta(days=d) <= u <= t) for d in (2, 7))
                first = round(v, 4) >= round(1.5 * low7, 4) or round(v, 4) >= round(low2 + 0.3, 4)
                stage = 3 if round(v, 4) >= round(3 * low7, 4) or (v >= 4 and first) else 2 if round(v, 4) >= round(2 * low7, 4) else int(first)
                out[stay, t] = (v, low2, low7, stage)
    return out


def test_kidney_stages_equal_a_loop_over_all_readings(spark):
    r = random.Random(3)
    labs = [(r.choice([1, 1, 1, 2, 3]), r.choice([1, 1, 1, 2, 3, 4, 5]), T0 + r.randint(-400, 900) * HOUR, r.choice([None, 0.0, float("nan"), *[round(r.uniform(0.6, 5), 1)] * 9])) for _ in range(1500)]
    labs += labs[:40]
    stays = [(1, 1, 11, T0, T0 + 500 * HOUR), (1, 2, 12, T0 + 600 * HOUR, None), (2, 3, 21, T0, T0 + 90 * HOUR), (4, 4, 41, T0, None)]
    got = K.creatinine_kidney_stages(lab_tables(spark, labs, stays)).collect()
    want = staged_by_hand(labs, stays)
    assert {(g.stay_id, g.charttime): tuple(g)[2:] for g in got} == want and len(got) == len(want) > 150
    assert {w[3] for w in want.values()} == {0, 1, 2, 3}


def test_both_ends_of_the_lookback_count(spark):
    second = dt.timedelta(seconds=1)
    times = {"48 h": 48 * HOUR, "past 48 h": 48 * HOUR + second, "7 d": 168 * HOUR, "past 7 d": 168 * HOUR + second}
    for i, (name, back) in enumerate(times.items()):
        labs = [(1, 1, T0 - back, 1.1), (1, 1, T0, 1.4)]
        r = K.creatinine_kidney_stages(lab_tables(spark, labs, [(1, 1, 1, T0, T0)])).first()
        assert (r.low_48h, r.low_7d) == (1.1 if i == 0 else 1.4, 1.4 if i == 3 else 1.1), name
        assert r.aki_stage == int(i == 0)  # 1.1 to 1.4 is a rise of 0.3, but no factor of 1.5


def test_stages_can_replace_the_staging_table(spark):
    stays = [(1, 1, 1, T0, T0 + 72 * HOUR)]
    labs = [(1, 1, T0, 1.0), (1, 1, T0 + 30 * HOUR, 2.0)]
    src = lab_tables(spark, labs, stays)
    r = O.incident_aki_outcome(src["icustay_detail"], K.creatinine_kidney_stages(src)).first()
    assert (r.aki, r.max_aki_stage, r.hours_to_event) == (1, 2, 6)


def test_first_recorded_labs(spark):
    stays = [(1, 1, 1, T0, T0 + 72 * HOUR), (2, 2, 2, T0, T0 + 72 * HOUR)]
    labs = [(1, 1, T0 + HOUR, 1.2), (1, 1, T0, 0.0), (1, 4, T0 + HOUR, 0.9), (1, 2, T0 + HOUR, 0.8), (1, 1, T0 + 2 * HOUR, 0.1), (1, 3, T0, 0.2),
            (1, 5, T0 + 24 * HOUR, 140.0), (1, 6, T0 + 25 * HOUR, 9.0), (1, 6, T0 - HOUR, 9.0), (1, 99, T0, 5.0), (1, 5, T0 + HOUR, float("nan"))]
    src = lab_tables(spark, labs, stays)
    got = {r.stay_id: r for r in V.first_recorded_labs(src["icustay_detail"], src).collect()}
    assert got[1].__fields__ == ["stay_id", "creatinine", "bun", "platelet", "wbc", "rdw", "hemoglobin", "hematocrit", "glucose", "calcium",
                                 "bicarbonate", "sodium", "potassium", "chloride", "inr", "pt", "ptt"]
    assert (got[1].creatinine, got[1].sodium, got[1].bun) == (0.8, 140.0, None)  # any fluid; the lowest of equal times
    assert set(tuple(got[2])[1:]) == {None}


def infusion_tables(spark, rows):
    return {
        "inputevents": spark.createDataFrame(rows, "stay_id bigint, itemid bigint, starttime timestamp_ntz, endtime timestamp_ntz"),
        "d_items": spark.createDataFrame([(1, "Esmolol"), (2, "LABETALOL drip"), (3, "Saline"), (4, "metoprolol")], "itemid bigint, label string"),
    }


def test_hours_of_overlapping_infusions_count_once(spark):
    cohort = spark.createDataFrame([(1, 1, i, T0, T0 + 72 * HOUR) for i in range(1, 6)], STAYS)
    rows = [(1, 1, T0 + HOUR, T0 + 3 * HOUR), (1, 1, T0 + 2 * HOUR, T0 + 5 * HOUR), (1, 2, T0 + 5 * HOUR, T0 + 6 * HOUR),
            (2, 4, T0 - 5 * HOUR, T0 + 30 * HOUR), (3, 4, T0 + 9 * HOUR, T0 + 8 * HOUR), (3, 3, T0, T0 + HOUR), (4, 1, T0 + 24 * HOUR, T0 + 25 * HOUR),
            (5, 1, T0, T0 + dt.timedelta(microseconds=1)), (9, 1, T0, T0 + HOUR)]
    got = {r.stay_id: tuple(r)[1:] for r in E.exposure_hours(cohort, infusion_tables(spark, rows + rows)).collect()}
    assert got[1] == (5.0, 1.0, 0.0, 4.0) and got[2] == (24.0, 0.0, 24.0, 0.0) and got[3] == got[4] == (0.0,) * 4
    assert got[5] == pytest.approx((1 / 3.6e9, 0, 0, 1 / 3.6e9)) and len(got) == 5


def test_hours_equal_counting_minutes(spark):
    r = random.Random(9)
    cohort = spark.createDataFrame([(1, 1, i, T0, T0 + 72 * HOUR) for i in range(8)], STAYS)
    minute = dt.timedelta(minutes=1)
    rows = [(r.randrange(7) ** 2 // 6, r.choice([1, 2, 3, 4]), T0 + s * minute, T0 + (s + r.randint(-5, 200)) * minute) for s in [r.randint(-300, 1700) for _ in range(60)]]
    got = {g.stay_id: tuple(g)[1:] for g in E.exposure_hours(cohort, infusion_tables(spark, rows)).collect()}
    for stay in range(8):
        on = {d: {m for s, i, a, b in rows if s == stay and i == d for m in range(1440) if a <= T0 + m * minute < b} for d in (1, 2, 4)}
        assert got[stay] == pytest.approx([len(m) / 60 for m in (on[1] | on[2] | on[4], on[2], on[4], on[1])])
