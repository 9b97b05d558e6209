"""A patient or stay holding a third of all events: results stay exact when joins split it.

The stays and lab values are made up for the test.
"""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cohortlens.functions.timewin import BASELINE
from cohortlens.operators.windowed import first_in_window, select_dictionary, window_flags
from cohortlens.plans.outcome import aki_events

T0 = dt.datetime(2150, 3, 1, 8, 0)

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_hot_patient_joins_and_reductions_are_exact(spark):
    rng = np.random.default_rng(5)
    units = pd.DataFrame({
        "subject_id": np.arange(60, dtype="int64"),
        "stay_id": np.arange(60, dtype="int64") + 1000,
        "icu_intime": [T0 + dt.timedelta(hours=int(h)) for h in rng.integers(0, 500, 60)],
    })
    n = 30000
    hot = rng.random(n) < 1 / 3
    subjects = np.where(hot, 0, rng.integers(1, 60, n))
    events = pd.DataFrame({
        "subject_id": subjects.astype("int64"),
        "charttime": [T0 + dt.timedelta(minutes=int(m)) for m in rng.integers(-600, 600 * 60, n)],
        "valuenum": np.round(rng.random(n) * 5, 3),
    })
    before = {k: spark.conf.get(k) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        u = spark.createDataFrame(units).repartition(4)
        e = spark.createDataFrame(events).repartition(8)
        first = {r.stay_id: (r.charttime, r.valuenum)
                 for r in first_in_window(u, e, "subject_id", "charttime", "valuenum", BASELINE).collect()}
        flags = {r.stay_id: r.high for r in window_flags(
            u, e, "subject_id", "charttime", BASELINE, {"high": e["valuenum"] > 4.9}
        ).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

    merged = events.merge(units, on="subject_id")
    inside = merged[(merged.charttime >= merged.icu_intime)
                    & (merged.charttime <= merged.icu_intime + pd.Timedelta(hours=24))]
    want_first = {
        sid: (g.sort_values(["charttime", "valuenum"]).iloc[0].charttime.to_pydatetime(),
              g.sort_values(["charttime", "valuenum"]).iloc[0].valuenum)
        for sid, g in inside.groupby("stay_id")
    }
    assert first == want_first
    want_flags = {sid: 0 for sid in units.stay_id}
    for sid, g in inside.groupby("stay_id"):
        want_flags[sid] = int((g.valuenum > 4.9).any())
    assert flags == want_flags


def test_hot_stay_is_split_though_its_events_are_grouped_by_stay(spark):
    """The grouping that follows has the same key as the join, which must not keep Spark from splitting."""
    n = 60_000
    hours = F.make_dt_interval(F.lit(0), (F.col("id") % 97).cast("int"))
    events = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50).alias("stay_id"),
        (F.lit(T0).cast("timestamp_ntz") + hours).alias("charttime"), (F.col("id") % 4).cast("int").alias("aki_stage"),
    )
    cohort = spark.range(50).select(
        F.col("id").alias("stay_id"), F.lit(T0).cast("timestamp_ntz").alias("icu_intime"),
        (F.lit(T0).cast("timestamp_ntz") + F.expr("INTERVAL 90 HOURS")).alias("icu_outtime"),
    )
    conf = SKEW_CONF | {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        found = aki_events(cohort.repartition(4), events.repartition(8))
        got = {r.stay_id: (r.first_aki_time, r.max_aki_stage) for r in found.collect()}
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
    rows = events.toPandas().merge(cohort.toPandas(), on="stay_id")
    rows = rows[(rows.aki_stage >= 1) & (rows.charttime > rows.icu_intime + pd.Timedelta(hours=24))]
    want = rows.groupby("stay_id").agg(t=("charttime", "min"), s=("aki_stage", "max"))
    assert got == {stay: (r.t.to_pydatetime(), r.s) for stay, r in want.iterrows()}


def test_large_dictionary_selection_gives_the_same_events(spark):
    events = spark.createDataFrame([(i, i % 7) for i in range(50)] + [(50, None)], "id long, itemid long")
    items = spark.createDataFrame([(1, "a"), (2, "ab"), (2, "ab"), (3, "b"), (None, "a"), (9, "a")], "itemid long, label string")
    chosen = F.col("label").contains("a")
    for attach in (None, {"name": F.upper("label")}):
        few, many = (select_dictionary(events, items, chosen, attach=attach, max_keys=m) for m in (50, 1))
        assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.select(*few.columns).collect())) != []
