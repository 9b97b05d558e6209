"""Daily trials, unlisted confounders, missed exposures and the source audit, against loops over small made-up tables."""

import datetime as dt
import math
import random

import pytest

from cohortlens.plans import exposure as E
from cohortlens.plans import outcome as O
from cohortlens.plans.audit import AUDITED_TABLES, audit_summary, source_findings
from cohortlens.plans.screening import meant_terms, missed_exposures, one_slip, unlisted_confounders
from cohortlens.plans.trials import daily_trials

T0 = dt.datetime(2150, 3, 5, 7, 30)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
MOMENT = dt.timedelta(microseconds=1)
ITEMS = {1: "Esmolol", 2: "Saline", 3: "Metoprolol (bolus)"}


@pytest.fixture(scope="module")
def events():
    """Stays 100, 200, ... of patients 1, 2, ... with random events, many of them on the edge of a day."""
    r = random.Random(5)
    stays = [(i, 10 * i, 100 * i, T0 + i * HOUR, T0 + i * HOUR + r.randint(30, 130) * HOUR) for i in range(1, 41)]

    def at(stay, first=-1):
        return stay[3] + r.randint(first, 5) * DAY + r.choice([-MOMENT, 0 * HOUR, MOMENT, 5 * HOUR, 17 * HOUR])

    orders = [(s[1], n, at(s), r.choice(["Labetalol 5 mg", " Senna", "senna", "Aspirin", "Lopressor"])) for n, s in enumerate(r.choices(stays, k=90))]
    infusions = [(s[2], r.choice([1, 2, 3, 2, 77]), at(s)) for s in r.choices(stays, k=50)]
    staging = [(s[2], at(s), r.choice([0, 0, 0, None, 1, 2])) for s in r.choices(stays, k=160)]
    labs = [(s[0], r.choice([5, 6]), at(s)) for s in r.choices(stays, k=80)]
    procedures = [(s[1], (s[3] + r.randint(-2, 2) * DAY).date(), r.choice(["0a1", "0A1 ", "77"]), r.choice([9, 10])) for s in r.choices(stays, k=60)]
    return {"stays": stays, "orders": orders * 2, "infusions": infusions, "staging": staging * 2, "labs": labs, "procedures": procedures}


@pytest.fixture(scope="module")
def tables(spark, events):
    return {
        "cohort": spark.createDataFrame(events["stays"], "subject_id bigint, hadm_id bigint, stay_id bigint, icu_intime timestamp_ntz, icu_outtime timestamp_ntz"),
        "prescriptions": spark.createDataFrame(events["orders"], "hadm_id bigint, pharmacy_id bigint, starttime timestamp_ntz, drug string"),
        "inputevents": spark.createDataFrame(events["infusions"], "stay_id bigint, itemid bigint, starttime timestamp_ntz"),
        "d_items": spark.createDataFrame(list(ITEMS.items()), "itemid bigint, label string"),
        "kdigo_stages": spark.createDataFrame(events["staging"], "stay_id bigint, charttime timestamp_ntz, aki_stage int"),
        "labevents": spark.createDataFrame(events["labs"], "subject_id bigint, itemid bigint, charttime timestamp_ntz"),
        "procedures_icd": spark.createDataFrame(events["procedures"], "hadm_id bigint, chartdate date, icd_code string, icd_version int"),
    }


def blocker(name):
    return any(t in name.lower() for t in E.BETA_BLOCKER_TERMS)


def trials_by_hand(events):
    out = {}
    for _, hadm, stay, t0, t1 in events["stays"]:
        starts = [t for h, _, t, drug in events["orders"] if h == hadm and blocker(drug) and t >= t0]
        starts += [t for s, item, t in events["infusions"] if s == stay and blocker(ITEMS.get(item, "")) and t >= t0]
        staging = [(t, stage or 0) for s, t, stage in events["staging"] if s == stay and t >= t0]
        for k in range(10):
            begin, end = t0 + k * DAY, t0 + (k + 1) * DAY
            before = [t for t in starts if t < begin or (t == begin and k)]
            injured = [t for t, stage in staging if stage and t <= end]
            if before or injured or not any(end < t <= t1 for t, _ in staging):
                continue
            later = [t for t, stage in staging if stage and end < t <= t1]
            until = min(later, default=t1)
            hours = (until.replace(minute=0, second=0, microsecond=0) - end.replace(minute=0, second=0, microsecond=0)) // HOUR
            out[stay, k] = (int(any(t <= end for t in starts)), int(bool(later)), hours)
    return out


def test_daily_trials(tables, events):
    got = daily_trials(tables["cohort"], tables).collect()
    wanted = trials_by_hand(events)
    assert {(r.stay_id, r.trial): tuple(r)[2:] for r in got} == wanted and len(got) == len(wanted)
    assert {k for _, k in wanted} >= {0, 1, 2} and {v[0] for v in wanted.values()} == {0, 1}
    exposed = {r.stay_id: r.beta_blocker for r in E.exposure_flags(tables["cohort"], tables).collect()}
    outcome = {r.stay_id: (r.aki, r.hours_to_event) for r in O.incident_aki_outcome(tables["cohort"], tables["kdigo_stages"]).collect()}
    assert all(v == (exposed[stay], *outcome[stay]) for (stay, k), v in wanted.items() if k == 0)
    assert daily_trials(tables["cohort"].limit(0), tables).count() == 0


def test_unlisted_confounders(tables, events):
    exposure, outcome = E.exposure_flags(tables["cohort"], tables), O.incident_aki_outcome(tables["cohort"], tables["kdigo_stages"])
    bb = {r.stay_id: r.beta_blocker for r in exposure.collect()}
    aki = {r.stay_id: r.aki for r in outcome.collect()}
    holders = {}
    for subject, hadm, stay, t0, _ in events["stays"]:
        def day(t, t0=t0):
            return t0 <= t <= t0 + DAY

        codes = {("drug", d.lower().strip(" ")) for h, _, t, d in events["orders"] if h == hadm and day(t) and not blocker(d)}
        codes |= {("infusion", str(i)) for s, i, t in events["infusions"] if s == stay and day(t) and not blocker(ITEMS.get(i, ""))}
        codes |= {("lab", str(i)) for s, i, t in events["labs"] if s == subject and day(t)}
        codes |= {("procedure", f"{v}:{c.strip(' ').upper()}") for h, d, c, v in events["procedures"] if h == hadm and d <= t0.date()}
        for code in codes:
            holders.setdefault(code, set()).add(stay)

    def over(a, b):
        return None if a is None or not b else a / b

    rows = unlisted_confounders(tables["cohort"], exposure, outcome, tables).collect()
    assert {(r.source, r.code) for r in rows} == set(holders) and len(rows) == len(holders)
    for r in rows:
        own = holders[r.source, r.code]
        rest = set(bb) - own
        p1 = over(sum(bb[s] for s in own), sum(bb.values()))
        p0 = over(sum(1 - bb[s] for s in own), len(bb) - sum(bb.values()))
        ratio = over(over(sum(aki[s] for s in own), len(own)), over(sum(aki[s] for s in rest), len(rest)))
        bias = None if ratio is None else over(p1 * (ratio - 1) + 1, p0 * (ratio - 1) + 1)
        assert r.n_stays == len(own)
        assert tuple(r)[3:] == tuple(v if v is None else pytest.approx(v) for v in (p1, p0, ratio, bias))
    strength = [-math.inf if r.bias is None else math.inf if r.bias == 0 else abs(math.log(r.bias)) for r in rows]
    assert strength == sorted(strength, reverse=True)


def test_slips():
    for word in ("esmolol", "esmoll", "smolol", "esmololl", "xesmolol", "esmolal", "semolol", "esmollo"):
        assert one_slip(word, "esmolol"), word
    for word in ("", "timolol", "esml", "semolal", "esmololxx", "lolomse"):
        assert not one_slip(word, "esmolol"), word
    assert meant_terms("Metoprolo Tartrate") == meant_terms("TOPROL-XL") == ["metoprolol"]
    assert meant_terms("Ｅｓｍｏｌｏｌ/Trandate") == ["labetalol", "esmolol"]
    assert meant_terms(None) == meant_terms("Timolol 5mg") == []


def test_missed_exposures(spark):
    stays = [(1, 10, 100, T0, T0 + 5 * DAY), (2, 20, 200, T0, T0 + 5 * DAY), (3, 30, 300, T0, T0 + 5 * DAY)]
    cohort = spark.createDataFrame(stays, "subject_id bigint, hadm_id bigint, stay_id bigint, icu_intime timestamp_ntz, icu_outtime timestamp_ntz")
    exposure = spark.createDataFrame([(100, 0), (200, 1), (300, 0)], "stay_id bigint, beta_blocker int")
    orders = [
        (10, 1, T0, "Lopressor"), (10, 1, T0, "Lopressor"), (10, 2, T0 + DAY, "Lopressor"), (20, 3, T0, "Lopressor"), (30, 4, T0 + DAY + MOMENT, "Lopressor"),
        (30, 5, None, "LOPRESSOR"), (10, 6, T0, "Metoprolol (Lopressor)"), (30, 7, T0 + DAY, "Esmolol or labetolol"), (30, 8, T0, None), (30, 9, T0, ""),
    ]
    prescriptions = spark.createDataFrame(orders, "hadm_id bigint, pharmacy_id bigint, starttime timestamp_ntz, drug string")
    got = sorted(tuple(r) for r in missed_exposures(cohort, exposure, prescriptions).collect())
    assert got == [("Esmolol or labetolol", "labetalol", 1, 1), ("LOPRESSOR", "metoprolol", 1, 0), ("Lopressor", "metoprolol", 4, 1)]


def test_source_audit(spark):
    nan = float("nan")
    rows = {
        "icustay_detail": ([(1, 10, 100, T0, T0 + DAY), (2, 20, 200, T0, T0 - HOUR), (2, 20, 201, T0, None)],
                           "subject_id bigint, hadm_id bigint, stay_id bigint, icu_intime timestamp_ntz, icu_outtime timestamp_ntz"),
        "sepsis3": ([(1, 100), (2, 100), (1, 999), (None, 100), (1, None)], "subject_id bigint, stay_id bigint"),
        "labevents": ([(1, 10, 5, nan), (1, 10, 5, nan), (1, 10, 5, None), (1, 20, 6, 1.0), (1, 20, 6, 1.0), (1, None, None, 1.0), (1, 77, 5, 1.0)],
                      "subject_id bigint, hadm_id bigint, itemid bigint, valuenum double"),
        "d_labitems": ([(5, "a"), (5, "b")], "itemid bigint, label string"),
        "rrt": ([(100,), (998,), (998,), (998,)], "stay_id bigint"),
        "kdigo_stages": ([(2, 10, 100), (1, 20, 100)], "subject_id bigint, hadm_id bigint, stay_id bigint"),
        "prescriptions": ([(1, 10, T0, T0 - HOUR), (1, 10, T0, T0), (1, 10, None, T0)], "subject_id bigint, hadm_id bigint, starttime timestamp_ntz, stoptime timestamp_ntz"),
        "inputevents": ([(100, 1, T0, T0), (200, 2, T0, T0 - MOMENT)], "stay_id bigint, itemid bigint, starttime timestamp_ntz, endtime timestamp_ntz"),
        "d_items": ([(1, "a"), (1, "a")], "itemid bigint, label string"),
        "diagnoses_icd": ([(1, 10, "zz")], "subject_id bigint, hadm_id bigint, icd_code string"),
        "ventilation": ([], "stay_id bigint, starttime timestamp_ntz, endtime timestamp_ntz"),
        "first_day_summary": ([(2, 200)], "subject_id bigint, stay_id bigint"),
        "procedures_icd": ([("0a1", 10), ("0A1", 10), ("0A1", 9), (None, 9)], "icd_code string, icd_version int"),
        "d_icd_procedures": ([("0A1", 10)], "icd_code string, icd_version int"),
    }
    assert set(rows) == set(AUDITED_TABLES)
    findings = source_findings({name: spark.createDataFrame(*made) for name, made in rows.items()}).persist()
    assert {(r.table_name, r.problem): r.n_rows for r in audit_summary(findings).collect()} == {
        ("icustay_detail", "reversed time"): 1, ("sepsis3", "wrong patient"): 1, ("sepsis3", "unknown stay"): 1,
        ("labevents", "repeated row"): 2, ("labevents", "unknown code"): 2, ("labevents", "wrong patient"): 2,
        ("rrt", "repeated row"): 2, ("rrt", "unknown stay"): 3, ("kdigo_stages", "wrong patient"): 2, ("prescriptions", "reversed time"): 1,
        ("inputevents", "unknown code"): 1, ("inputevents", "reversed time"): 1, ("d_items", "repeated row"): 1, ("procedures_icd", "unknown code"): 2,
    }
    kept = findings.where("table_name = 'labevents' AND problem = 'unknown code'").collect()
    assert [(r.n_rows, r.row) for r in kept] == [(2, '{"subject_id":1,"hadm_id":20,"itemid":6,"valuenum":1.0}')]
