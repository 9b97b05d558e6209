"""The refreshed study equals one built anew, and only touched files are written again."""

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import refresh
from cohortlens.plans.study import STAGES
from cohortlens.sources.buckets import BucketStore
from cohortlens.sources.tables import REQUIRED_COLUMNS, SourceTables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sources(spark):
    src = SourceTables(spark, f"{data_root()}/sf0.01")
    return {name: src[name] for name in REQUIRED_COLUMNS}


def stored(store):
    snapshot = store.latest()
    return {s: store.read(snapshot, s) for s in STAGES}, {s: snapshot.tables[s]["folders"] for s in STAGES}


def test_refresh_equals_a_new_build(spark, sources, scratch_dir):
    new = BucketStore(spark, f"{scratch_dir}/built-anew", 8)
    built = {r.table_name: r for r in refresh.refresh_study(sources, new).collect()}
    wanted, _ = stored(new)
    assert all(built[s].n_added == wanted[s].count() > 0 for s in STAGES)

    patients = [r[0] for r in wanted["cohort"].select("subject_id").orderBy("stay_id").limit(4).collect()]
    gone, sick, untreated, lab = patients
    earlier = sources | {
        "icustay_detail": sources["icustay_detail"].where(F.col("subject_id") != gone),
        "kdigo_stages": sources["kdigo_stages"].withColumn("aki_stage", F.when(F.col("subject_id") == sick, 3).otherwise(F.col("aki_stage"))),
        "labevents": sources["labevents"].withColumn("valuenum", F.when(F.col("subject_id") == lab, F.col("valuenum") + 0.01).otherwise(F.col("valuenum"))),
        "prescriptions": sources["prescriptions"].withColumn("drug", F.when(F.col("subject_id") == untreated, "Esmolol").otherwise(F.col("drug"))),
    }
    store = BucketStore(spark, f"{scratch_dir}/refreshed", 8)
    refresh.refresh_study(earlier, store)
    old, old_folders = stored(store)
    report = {r.table_name: tuple(r)[1:] for r in refresh.refresh_study(sources, store).collect()}
    got, folders = stored(store)
    for stage in STAGES:
        assert got[stage].exceptAll(wanted[stage]).isEmpty() and wanted[stage].exceptAll(got[stage]).isEmpty(), stage
        both = old[stage].intersect(got[stage]).count()
        before, after = ({r[0] for r in t.select("stay_id").collect()} for t in (old[stage], got[stage]))
        assert report[stage] == (len(after - before), len(before - after), len(before & after) - both, both), stage
        rewritten = [b for b in folders[stage] if folders[stage][b] != old_folders[stage].get(b)]
        assert len(rewritten) <= sum(report[stage][:3])
    assert report["cohort"][0] >= 2 and report["cohort"][2] == 1

    assert all(tuple(r)[1:4] == (0, 0, 0) for r in refresh.refresh_study(sources, store).collect())
    assert stored(store)[1] == folders


def test_changes_with_nulls(spark):
    """A value that moves to another column is a change; NaN and null equal themselves."""
    schema = "id long, a double, b double"
    old = spark.createDataFrame([(1, 1.0, None), (2, float("nan"), None), (3, 1.0, 1.0), (4, 0.0, 0.0)], schema)
    new = spark.createDataFrame([(1, None, 1.0), (2, float("nan"), None), (3, 1.0, 1.0), (5, 0.0, 0.0)], schema)
    assert {r.id: r.state for r in refresh.changes_between(old, new, "id").collect()} == {1: "changed", 4: "removed", 5: "added"}


def test_empty_store_and_emptied_bucket(spark, scratch_dir):
    store = BucketStore(spark, f"{scratch_dir}/small", 4)
    snapshot = store.latest()
    rows = spark.createDataFrame([(i, str(i)) for i in range(3)], "id long, v string")
    store.replace(snapshot, "t", rows.limit(0), rows, "id")
    assert store.latest().tables == {}  # nothing is visible before the commit
    store.commit(snapshot)
    again = store.latest()
    store.replace(again, "t", rows, rows.limit(0), "id")
    store.commit(again)
    assert store.read(store.latest(), "t").count() == 0 and store.read(snapshot, "t").count() == 3
