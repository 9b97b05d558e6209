"""Streams go on from their progress after a stop, and corrections reach what they maintain."""

import uuid

from pyspark.sql import functions as F

from cohortlens.plans import cohort as C
from cohortlens.plans import outcome as O
from cohortlens.plans.study import Study
from cohortlens.session import require_checkpoint_dir
from cohortlens.sources.buckets import BucketStore
from cohortlens.sources.stages import StageStore
from cohortlens.sources.tables import COHORT_SOURCES
from cohortlens.streaming.incremental import fold_cohort_flags
from cohortlens.streaming.streams import (
    maintain_baseline_creatinine, maintain_exposure, maintain_funnel, maintain_outcome, maintain_outcome_in_state,
)
from tests.conftest import data_root

CUTS = ["2140-01-01", "2160-01-01", "2175-01-01"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restart_neither_loses_nor_double_counts(spark):
    study = Study(spark, f"{data_root()}/sf0.01")
    kdigo = study.src["kdigo_stages"]
    root = f"{require_checkpoint_dir(spark).rstrip('/')}/restart-test-{uuid.uuid4().hex[:8]}"
    bounds = [None] + CUTS + [None]

    def write_part(i, name):
        part = kdigo
        if bounds[i] is not None:
            part = part.filter(F.col("charttime") >= F.lit(bounds[i]).cast("timestamp_ntz"))
        if bounds[i + 1] is not None:
            part = part.filter(F.col("charttime") < F.lit(bounds[i + 1]).cast("timestamp_ntz"))
        part.coalesce(1).write.parquet(f"{root}/input/{name}")

    store = StageStore(spark, f"{root}/store")
    write_part(0, "c0000")
    write_part(1, "c0001")
    maintain_outcome(spark, study.cohort, f"{root}/input/c*", store, f"{root}/progress")
    # After the stop, the rest arrives, including a second copy of an early file.
    write_part(2, "c0002")
    write_part(3, "c0003")
    write_part(1, "c0004")
    final = maintain_outcome(spark, study.cohort, f"{root}/input/c*", store, f"{root}/progress")
    assert rows(final) == rows(O.incident_aki_outcome(study.cohort, kdigo))


def halves(table, folder):
    """Functions that let one half of the rows arrive in ``folder`` and then the other."""
    odd = F.pmod(F.xxhash64(*table.columns), F.lit(2)) == 1
    return [lambda part=part, name=name: table.where(part).write.parquet(f"{folder}/{name}") for part, name in ((odd, "c0"), (~odd, "c1"))]


def test_creatinine_and_exposure_streams_go_on_after_a_stop(spark):
    study = Study(spark, f"{data_root()}/sf0.001")
    root = f"{require_checkpoint_dir(spark).rstrip('/')}/restart-test-{uuid.uuid4().hex[:8]}"
    arrivals = [halves(study.src[t], f"{root}/{t}") for t in ("labevents", "prescriptions", "inputevents")]
    store = StageStore(spark, f"{root}/store")
    for arriving in zip(*arrivals, strict=True):
        for write in arriving:
            write()
        creatinine = maintain_baseline_creatinine(
            spark, study.stays, study.src["d_labitems"], f"{root}/labevents/c*", store, f"{root}/labs-progress"
        )
        exposure = maintain_exposure(
            spark, study.cohort, study.src["d_items"], f"{root}/prescriptions/c*", f"{root}/inputevents/c*", store, f"{root}/drugs-progress"
        )
    assert rows(creatinine) == rows(C.baseline_creatinine(study.stays, study.src))
    assert rows(exposure) == rows(study.exposure)


def test_stay_that_leaves_the_population_leaves_table_and_funnel(spark):
    src = Study(spark, f"{data_root()}/sf0.001").src
    tables = {t: src[t] for t in COHORT_SOURCES}
    root = f"{require_checkpoint_dir(spark).rstrip('/')}/leaving-test-{uuid.uuid4().hex[:8]}"
    store, funnels = StageStore(spark, f"{root}/store"), StageStore(spark, f"{root}/funnels")

    def funnel():
        return maintain_funnel(spark, f"{root}/changes", funnels, f"{root}/progress")

    first = fold_cohort_flags(store, tables, tables, 1, changelog=f"{root}/changes")
    assert rows(funnel()) == rows(C.attrition_funnel(first))
    gone = first.agg(F.min("stay_id")).first()[0]
    # Made up for the test: a correction takes the sepsis finding of one stay back.
    corrected = tables["sepsis3"].where(F.col("stay_id") == gone).withColumn("sepsis3", F.lit(False))
    tables["sepsis3"] = tables["sepsis3"].where(F.col("stay_id") != gone).unionByName(corrected)
    second = fold_cohort_flags(store, tables, {"sepsis3": corrected}, 2, changelog=f"{root}/changes")
    assert rows(second) == rows(first.where(F.col("stay_id") != gone))
    assert rows(funnel()) == rows(C.attrition_funnel(second))


def test_outcome_in_streaming_state_with_late_and_repeated_rows(spark):
    study = Study(spark, f"{data_root()}/sf0.01")
    kdigo = study.src["kdigo_stages"]
    root = f"{require_checkpoint_dir(spark).rstrip('/')}/restart-test-{uuid.uuid4().hex[:8]}"
    store = BucketStore(spark, f"{root}/store", 8)

    def maintain():
        table = maintain_outcome_in_state(spark, study.cohort, f"{root}/input/c*", store, f"{root}/progress")
        return rows(table), store.latest().tables["outcome"]["folders"]

    late = F.col("charttime") < F.lit(CUTS[1]).cast("timestamp_ntz")
    kdigo.limit(0).write.parquet(f"{root}/input/c0")
    nothing, _ = maintain()
    assert nothing == rows(O.incident_aki_outcome(study.cohort, kdigo.limit(0))) != []
    kdigo.where(~late).write.parquet(f"{root}/input/c1")
    assert maintain()[0] == rows(O.incident_aki_outcome(study.cohort, kdigo.where(~late))) != nothing
    kdigo.where(late).write.parquet(f"{root}/input/c2")
    final, folders = maintain()
    assert final == rows(O.incident_aki_outcome(study.cohort, kdigo))
    kdigo.write.parquet(f"{root}/input/c3")  # every row once more
    assert maintain() == (final, folders)
    # A higher stage for one stay writes only its bucket again.
    sick = next(r for r in final if r[1] and r[3] < 3)
    event = kdigo.where((F.col("stay_id") == sick[0]) & (F.col("charttime") == sick[2]))
    event.withColumn("aki_stage", F.lit(3).cast(kdigo.schema["aki_stage"].dataType)).write.parquet(f"{root}/input/c4")
    raised, now = maintain()
    assert set(raised) - set(final) == {(*sick[:3], 3, sick[4])} and sum(now[b] != folders[b] for b in folders) == 1
