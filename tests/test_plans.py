"""Plan shapes that matter at scale."""

from cohortlens.plans import cohort as C
from cohortlens.plans.study import Study
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_products_in_the_analysis_table(spark):
    study = Study(spark, f"{data_root()}/sf0.001")
    text = plan_text(study.analysis_table)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_funnel_is_one_scan_and_one_aggregate(spark):
    study = Study(spark, f"{data_root()}/sf0.001")
    funnel = C.attrition_funnel(study.flagged)
    text = plan_text(funnel)
    assert text.count("FileScan") == 1
    assert "Union" not in text


def test_lab_filter_reaches_the_parquet_scan(spark):
    study = Study(spark, f"{data_root()}/sf0.001")
    creat = C.creatinine_results(study.src)
    text = creat._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(valuenum), GreaterThan(valuenum,0.0), In(itemid" in text or (
        "In(itemid" in text and "GreaterThan(valuenum" in text
    )
