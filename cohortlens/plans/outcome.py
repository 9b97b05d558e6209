"""Incident acute kidney injury after the first 24 hours of ICU care."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.timewin import FOLLOW_UP, add_hours, hour_boundaries
from cohortlens.operators.windowed import window_join

OUTCOME_COLUMNS = ["stay_id", "aki", "first_aki_time", "max_aki_stage", "hours_to_event"]


def aki_events(cohort: DataFrame, kdigo: DataFrame) -> DataFrame:
    """Per stay: first time and highest stage of follow-up rows with stage >= 1."""
    events = kdigo.select("stay_id", "charttime", "aki_stage").filter(F.col("aki_stage") >= 1)
    joined = window_join(cohort, events, "stay_id", "charttime", FOLLOW_UP)
    return joined.groupBy("stay_id").agg(
        F.min("charttime").alias("first_aki_time"), F.max("aki_stage").alias("max_aki_stage")
    )


def outcome_from_events(cohort: DataFrame, events: DataFrame) -> DataFrame:
    """One row per cohort stay from per-stay (first_aki_time, max_aki_stage).

    hours_to_event counts hour boundaries from t0+24h to the first event, or
    to discharge when there is none.
    """
    joined = cohort.select("stay_id", "icu_intime", "icu_outtime").join(events, "stay_id", "left")
    return joined.select(
        "stay_id",
        F.when(F.col("first_aki_time").isNotNull(), 1).otherwise(0).cast("int").alias("aki"),
        "first_aki_time",
        F.col("max_aki_stage").cast("int").alias("max_aki_stage"),
        hour_boundaries(
            add_hours(F.col("icu_intime"), 24),
            F.coalesce(F.col("first_aki_time"), F.col("icu_outtime")),
        ).alias("hours_to_event"),
    )


def incident_aki_outcome(cohort: DataFrame, kdigo: DataFrame) -> DataFrame:
    """aki, first_aki_time, max_aki_stage and hours_to_event per cohort stay."""
    return outcome_from_events(cohort, aki_events(cohort, kdigo))
