"""Results follow changed source files, and stored stages outlive the application that wrote them."""

import os
import subprocess
import sys
from pathlib import Path

from cohortlens.plans import jobs
from cohortlens.sources.tables import REQUIRED_COLUMNS
from tests.conftest import data_root


def test_results_follow_a_changed_table(spark, scratch_dir):
    folder = Path(scratch_dir) / "changing"
    folder.mkdir()
    for name in REQUIRED_COLUMNS:
        if name != "sepsis3":
            (folder / f"{name}.parquet").symlink_to(f"{data_root()}/sf0.001/{name}.parquet")
    screened = spark.read.parquet(f"{data_root()}/sf0.001/sepsis3.parquet")
    screened.write.parquet(f"{folder}/sepsis3.parquet")
    before = {r.stay_id for r in jobs.final_cohort(spark, str(folder)).collect()}
    gone = min(before)
    screened.where(f"stay_id <> {gone}").write.mode("overwrite").parquet(f"{folder}/sepsis3.parquet")
    assert {r.stay_id for r in jobs.final_cohort(spark, str(folder)).collect()} == before - {gone}


BUILD = """
import sys
from cohortlens.plans.study import Study
from cohortlens.session import build_session

folder, shared, until = sys.argv[1:]
spark = build_session("local[4]", shuffle_partitions=4, extra_conf={
    "spark.checkpoint.dir": shared + "/checkpoints", "spark.sql.warehouse.dir": shared + "/warehouse"})
result = Study(spark, folder).build(resume=True, until=until or None)
print("REUSED", *result.reused)
"""


def test_the_next_application_continues_a_build(scratch_dir):
    def build(until):
        args = [sys.executable, "-c", BUILD, f"{data_root()}/sf0.001", f"{scratch_dir}/lasting", until]
        done = subprocess.run(args, capture_output=True, text=True, env=os.environ | {"PYTHONPATH": os.getcwd()}, timeout=300)
        return next(x for x in done.stdout.splitlines() if x.startswith("REUSED")).split()[1:]

    assert build("exposure") == []
    assert build("") == ["cohort_raw", "cohort", "exposure"]
