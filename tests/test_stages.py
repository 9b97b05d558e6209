"""Stage tables: all-or-nothing versions, full rebuilds and resumed builds."""

import pytest

from cohortlens.plans.study import STAGES, Study
from cohortlens.sources.stages import StageStore
from cohortlens.sources.tables import SourceError
from tests.conftest import data_root


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_store_versions_replace_and_survive_partial_writes(spark, scratch_dir):
    store = StageStore(spark, f"{scratch_dir}/store-basic")
    assert store.read("t") is None
    store.write("t", spark.createDataFrame([(1, "a")], "k long, v string"))
    store.write("t", spark.createDataFrame([(2, "b")], "k long, v string"))
    assert rows(store.read("t")) == [(2, "b")]
    # A version folder without a commit record (an interrupted write) is invisible.
    spark.createDataFrame([(3, "c")], "k long, v string").write.parquet(store.version_path("t", "orphan"))
    assert rows(store.read("t")) == [(2, "b")]


def test_resume_after_interruption_equals_full_build(spark, scratch_dir):
    folder = f"{data_root()}/sf0.001"
    full = Study(spark, folder, store_root=f"{scratch_dir}/full").build()
    assert full.built == STAGES
    interrupted = Study(spark, folder, store_root=f"{scratch_dir}/resume")
    first = interrupted.build(until="exposure")
    assert first.built == ["cohort_raw", "cohort", "exposure"]
    resumed = Study(spark, folder, store_root=f"{scratch_dir}/resume").build(resume=True)
    assert resumed.reused == ["cohort_raw", "cohort", "exposure"]
    assert resumed.built == ["outcome", "covariates", "analysis_table"]
    a = StageStore(spark, f"{scratch_dir}/full")
    b = StageStore(spark, f"{scratch_dir}/resume")
    for stage in STAGES:
        assert rows(a.read(stage)) == rows(b.read(stage)), stage
    again = Study(spark, folder, store_root=f"{scratch_dir}/resume").build(resume=True)
    assert again.built == [] and again.reused == STAGES
    rebuilt = Study(spark, folder, store_root=f"{scratch_dir}/resume").build()
    assert rebuilt.built == STAGES
    assert rows(rebuilt.analysis_table) == rows(full.analysis_table)


def test_build_stops_on_missing_source(spark, scratch_dir):
    with pytest.raises(SourceError):
        Study(spark, f"{scratch_dir}/no-such-folder", store_root=f"{scratch_dir}/x").build()


def test_stored_stages_join_without_shuffles(spark, scratch_dir):
    from cohortlens.plans import analysis as A

    root = f"{scratch_dir}/bucketed"
    Study(spark, f"{data_root()}/sf0.001", store_root=root).build()
    store = StageStore(spark, root)
    parts = {k: store.read(k) for k in ("cohort", "exposure", "outcome", "covariates")}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = A.analysis_table(parts["cohort"], parts["exposure"], parts["outcome"], parts["covariates"])
        text = table._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in text
        assert "Exchange" not in text
        assert table.count() == parts["cohort"].count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
