"""The study's design repeated on every ICU day.

A stay that gets its first beta-blocker on day three counts as untreated in a study
of the first day, and can't simply be moved to the treated: it had to stay free of
injury for two days to get there (immortal time).  Here it is untreated in the
trials of days one and two and treated in that of day three, each with its own
follow-up from the end of its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.timewin import FROM_ADMISSION, Window, hour_boundaries, seconds_between
from cohortlens.operators.windowed import window_join
from cohortlens.plans.exposure import beta_blocker_infusions, beta_blocker_orders
from cohortlens.sources.tables import SourceTables

#: From ICU admission to discharge, both included.
DURING_STAY = Window(start_hours=0, end_at="icu_outtime")


def day_of(time: Column, admission: Column) -> Column:
    """Number of the ICU day (from 0) that holds ``time``.

    A day ends with its last moment, hour 24 after its start; the first one also holds the admission.
    """
    day = F.greatest(F.ceil(seconds_between(admission, time) / 86_400) - 1, F.lit(0)).cast("int")
    return F.when(time.isNotNull(), day)


def daily_trials(cohort: DataFrame, src: SourceTables) -> DataFrame:
    """One row for each cohort stay and daily trial that it enters.

    A stay enters the trial of a day if it had no beta-blocker before that day and no
    kidney injury up to its end, and its kidneys were staged afterwards.  So three times
    of a stay decide about all its trials: the first start, the first injury and
    the last staging.
    """
    starts = beta_blocker_orders(cohort, src["prescriptions"], FROM_ADMISSION).select("stay_id", "starttime").unionByName(
        beta_blocker_infusions(cohort, src, FROM_ADMISSION).select("stay_id", "starttime")
    )
    staged = window_join(cohort, src["kdigo_stages"].select("stay_id", "charttime", "aki_stage"), "stay_id", "charttime", DURING_STAY)
    stays = (
        cohort.select("stay_id", "icu_intime", "icu_outtime")
        .join(staged.groupBy("stay_id").agg(
            F.max("charttime").alias("last_staging"), F.min(F.when(F.col("aki_stage") >= 1, F.col("charttime"))).alias("injury"),
        ), "stay_id")
        .join(starts.groupBy("stay_id").agg(F.min("starttime").alias("start")), "stay_id", "left")
    )
    first_start, first_injury, last_staged = (day_of(F.col(c), F.col("icu_intime")) for c in ("start", "injury", "last_staging"))
    last_trial = F.least(first_start, first_injury - 1, last_staged - 1)  # nulls don't count
    trials = stays.withColumn("started", first_start).withColumn("last_trial", last_trial).where("last_trial >= 0")
    trials = trials.withColumn("trial", F.explode(F.sequence(F.lit(0), F.col("last_trial"))))
    day_end = F.col("icu_intime") + F.make_dt_interval(F.col("trial") + 1)
    return trials.select(
        "stay_id", "trial",
        F.coalesce(F.col("started") == F.col("trial"), F.lit(False)).cast("int").alias("beta_blocker"),
        F.col("injury").isNotNull().cast("int").alias("aki"),
        hour_boundaries(day_end, F.coalesce("injury", "icu_outtime")).alias("hours_to_event"),
    )
