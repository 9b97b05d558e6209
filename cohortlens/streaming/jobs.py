"""Streaming queries over a folder of study tables.

Each one streams the table's own files and keeps its stage table and its
progress in a folder that belongs to the input files.  A run that was stopped
goes on where it ended, in this application or a later one; changed files start
a new folder, since a stream never reads a replaced file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.study import STAGE_LOGIC_VERSION, Study
from cohortlens.sources.buckets import BucketStore
from cohortlens.sources.stages import StageStore, files_fingerprint, fingerprint
from cohortlens.sources.tables import COHORT_SOURCES
from cohortlens.streaming import streams as S


def _state(study: Study, stage: str, *streamed: str) -> tuple[StageStore, str]:
    """The stage store and the progress folder of one stream."""
    files = files_fingerprint(study.spark, [study.src.path(t) for t in sorted({*COHORT_SOURCES, *streamed})])
    root = f"{study.store.root}/streams/{stage}-{fingerprint(files, STAGE_LOGIC_VERSION)[:16]}"
    return StageStore(study.spark, f"{root}/store"), f"{root}/progress"


def streaming_incident_aki(spark: SparkSession, folder: str) -> DataFrame:
    """Incident kidney injury of every cohort stay, from the staging rows as a stream."""
    study = Study.shared(spark, folder)
    store, progress = _state(study, "outcome", "kdigo_stages")
    return S.maintain_outcome(spark, study.cohort, study.src.path("kdigo_stages"), store, progress)


def stateful_incident_aki(spark: SparkSession, folder: str) -> DataFrame:
    """The same outcome, with the events of each stay kept in Spark's streaming state."""
    study = Study.shared(spark, folder)
    store, progress = _state(study, "outcome-state", "kdigo_stages")
    return S.maintain_outcome_in_state(spark, study.cohort, study.src.path("kdigo_stages"), BucketStore(spark, store.root), progress)


def streaming_baseline_creatinine(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline creatinine of every stay, from the lab results as a stream."""
    study = Study.shared(spark, folder)
    store, progress = _state(study, "creatinine", "labevents")
    return S.maintain_baseline_creatinine(spark, study.stays, study.src["d_labitems"], study.src.path("labevents"), store, progress)


def streaming_exposure_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Beta-blocker exposure of every cohort stay, from orders and infusions as streams."""
    study = Study.shared(spark, folder)
    store, progress = _state(study, "exposure", "prescriptions", "inputevents", "d_items")
    return S.maintain_exposure(spark, study.cohort, study.src["d_items"], study.src.path("prescriptions"),
                               study.src.path("inputevents"), store, progress)
