"""Incremental maintenance of stage tables as new rows arrive.

Every stage the study keeps current is a keyed table (one row per stay).  New
source rows are folded in with merges that are *idempotent* and
*order-independent*: earliest-by-time, highest stage and any-flag merges
(min / max), and latest-version-wins by a sequence number.  Applying a batch
twice, or in another split, yields the same table, which is what makes the
streaming jobs exactly-once on top of at-least-once micro-batch replay.

Each merged state is written as a new all-or-nothing version through
:class:`~cohortlens.sources.stages.StageStore`; only the keys touched by a
batch are recomputed, the rest of the table is carried over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import contains_any
from cohortlens.functions.timewin import BASELINE
from cohortlens.operators.windowed import select_dictionary, window_join
from cohortlens.plans import cohort as C
from cohortlens.plans import exposure as E
from cohortlens.plans import outcome as O
from cohortlens.session import materialize
from cohortlens.sources.stages import StageStore


def upsert(store: StageStore, stage: str, updates: DataFrame, key: str = "stay_id",
           removed: DataFrame | None = None) -> DataFrame:
    """Replace stored rows whose key appears in ``updates``, insert new keys, drop the ``removed`` ones.

    ``updates`` must hold at most one row per key.  Returns the stored table.
    """
    current = store.read(stage)
    if current is None:
        merged = updates
    else:
        # The updates are read twice below, so they are computed once before.
        updates = materialize(updates.select(*current.columns), f"{stage}-updates")
        replaced = updates.select(key)
        if removed is not None:
            replaced = replaced.unionByName(removed.select(key))
        merged = current.join(replaced, key, "left_anti").select(*current.columns).unionByName(updates)
    return store.write(stage, merged)


# ----- kidney injury outcome ---------------------------------------------------

def fold_outcome(store: StageStore, cohort: DataFrame, kdigo_batch: DataFrame,
                 stage: str = "outcome") -> DataFrame:
    """Merge a batch of kidney staging rows into the stored outcome table.

    The first and highest follow-up events of the batch are combined with the
    stored ones (earliest time, highest stage) for the stays they touch; other
    stays keep their rows.  Before the first batch every cohort stay is stored
    as event-free.
    """
    current = store.read(stage)
    if current is None:
        empty = cohort.select("stay_id").filter(F.lit(False)).select(
            "stay_id",
            F.lit(None).cast("timestamp_ntz").alias("first_aki_time"),
            F.lit(None).cast("int").alias("max_aki_stage"),
        )
        current = store.write(stage, O.outcome_from_events(cohort, empty))
    batch_events = O.aki_events(cohort, kdigo_batch)
    prior = current.select(
        "stay_id", F.col("first_aki_time").alias("_t"), F.col("max_aki_stage").alias("_s")
    )
    combined = batch_events.join(prior, "stay_id", "left").select(
        "stay_id",
        F.least("first_aki_time", "_t").alias("first_aki_time"),
        F.greatest("max_aki_stage", "_s").alias("max_aki_stage"),
    )
    touched = cohort.join(combined.select("stay_id"), "stay_id", "left_semi")
    return upsert(store, stage, O.outcome_from_events(touched, combined))


# ----- baseline creatinine ----------------------------------------------------

def fold_baseline_creatinine(store: StageStore, stays: DataFrame, labs_batch: DataFrame,
                             dictionary: DataFrame, stage: str = "baseline_creatinine") -> DataFrame:
    """Merge a batch of lab results into the stored baseline creatinine per stay.

    A late result with an earlier chart time replaces the stored value; equal
    times keep the lower value; repeated rows change nothing.
    """
    labs = labs_batch.select("subject_id", "itemid", "charttime", "valuenum").filter(
        F.col("valuenum").isNotNull() & ~F.isnan("valuenum") & (F.col("valuenum") > 0)
    )
    labs = select_dictionary(labs, dictionary, F.lower(F.col("label")) == F.lit(C.CREATININE_LABEL))
    joined = window_join(stays, labs.select("subject_id", "charttime", "valuenum"), "subject_id",
                         "charttime", BASELINE)
    batch_first = joined.groupBy("stay_id").agg(
        F.min(F.struct(F.col("charttime").alias("t"), F.col("valuenum").alias("v"))).alias("b")
    )
    current = store.read(stage)
    if current is not None:
        prior = current.select(
            "stay_id", F.struct(F.col("charttime").alias("t"), F.col("baseline_creat").alias("v")).alias("p")
        )
        batch_first = batch_first.join(prior, "stay_id", "left").select(
            "stay_id", F.when(F.col("p").isNull(), F.col("b")).otherwise(F.least("b", "p")).alias("b")
        )
    rows = batch_first.select(
        "stay_id", F.col("b.v").alias("baseline_creat"), F.col("b.t").alias("charttime")
    )
    return upsert(store, stage, rows)


# ----- exposure flags ----------------------------------------------------------

def fold_exposure(store: StageStore, cohort: DataFrame, orders_batch: DataFrame | None,
                  infusions_batch: DataFrame | None, items: DataFrame,
                  stage: str = "exposure") -> DataFrame:
    """Merge batches of orders and infusions into the stored exposure flags.

    Flags only rise from 0 to 1 (maximum); unexposed cohort stays keep zeros.
    """
    current = store.read(stage)
    if current is None:
        none = cohort.select("stay_id").filter(F.lit(False)).select(
            "stay_id", F.lit(None).cast("string").alias("drug_name")
        )
        current = store.write(stage, E.exposure_from_names(cohort, none))
    names = []
    if orders_batch is not None:
        names.append(E.beta_blocker_orders(cohort, orders_batch).select("stay_id", "drug_name"))
    if infusions_batch is not None:
        inf = select_dictionary(
            infusions_batch.select("stay_id", "itemid", "starttime"),
            items,
            contains_any(F.col("label"), E.BETA_BLOCKER_TERMS),
            attach={"drug_name": F.lower(F.col("label"))},
        )
        joined = window_join(cohort, inf.select("stay_id", "drug_name", "starttime"), "stay_id",
                             "starttime", BASELINE)
        names.append(joined.select("stay_id", "drug_name"))
    if not names:
        return current
    batch_names = reduce(DataFrame.unionByName, names)
    flag_cols = E.EXPOSURE_COLUMNS[1:]
    batch_flags = batch_names.groupBy("stay_id").agg(
        F.lit(1).alias("beta_blocker"),
        *[F.max(F.when(F.col("drug_name").contains(t), 1).otherwise(0)).alias(f"bb_{t}")
          for t in E.BETA_BLOCKER_TERMS],
    )
    prior = current.select("stay_id", *[F.col(c).alias(f"_{c}") for c in flag_cols])
    combined = batch_flags.join(prior, "stay_id", "left").select(
        "stay_id",
        *[F.greatest(F.col(c), F.coalesce(F.col(f"_{c}"), F.lit(0))).cast("int").alias(c) for c in flag_cols],
    )
    return upsert(store, stage, combined)


# ----- flagged population ------------------------------------------------------

def affected_stays(icustay: DataFrame, batch: dict[str, DataFrame]) -> DataFrame:
    """Stays whose flags a batch of source rows can change (distinct stay ids).

    Stay-keyed rows name their stay; lab results name the patient, whose
    stays are looked up in the accumulated stay table.
    """
    parts = [batch[t].select("stay_id") for t in ("icustay_detail", "sepsis3", "rrt", "kdigo_stages")
             if t in batch]
    if "labevents" in batch:
        subjects = batch["labevents"].select("subject_id").distinct()
        parts.append(icustay.join(subjects, "subject_id", "left_semi").select("stay_id"))
    return reduce(DataFrame.unionByName, parts).distinct()


def fold_cohort_flags(store: StageStore, accumulated, batch: dict[str, DataFrame], sequence: int,
                      stage: str = "cohort_raw", changelog: str | None = None) -> DataFrame:
    """Recompute the flags of the stays a batch touches and merge them by stay.

    ``accumulated`` holds every source row received so far (this batch
    included).  Changed or new stays replace or extend the stored table, and
    stays that no longer belong to the population leave it.  With
    ``changelog`` the replaced rows are also appended, tagged with
    ``sequence``, for downstream streams; a stay that left has ``removed`` set.
    """
    touched = materialize(affected_stays(accumulated["icustay_detail"], batch), "touched-stays")
    fresh = materialize(C.cohort_flags(accumulated, only_stays=touched), "touched-flags")
    current = store.read(stage)
    removed = None
    if current is not None:
        removed = current.join(touched, "stay_id", "left_semi").join(fresh, "stay_id", "left_anti")
        # Keep only rows that are new or differ from the stored version
        # (set difference treats NULLs as equal).
        fresh = fresh.exceptAll(current.select(*fresh.columns))
    if changelog:
        changes = fresh.withColumn("removed", F.lit(False))
        if removed is not None:
            changes = changes.unionByName(removed.withColumn("removed", F.lit(True)))
        changes.withColumn("seq", F.lit(sequence).cast("bigint")).write.mode("append").parquet(changelog)
    return upsert(store, stage, fresh, removed=removed)


# ----- attrition funnel over a change log -------------------------------------

def fold_flag_versions(store: StageStore, changes: DataFrame, stage: str = "flag_versions") -> DataFrame:
    """Keep the latest version (highest ``seq``) of every stay's flag row."""
    latest = changes.groupBy("stay_id").agg(F.max_by(F.struct(*changes.columns), "seq").alias("r")).select("r.*")
    current = store.read(stage)
    if current is not None:
        prior = current.join(latest.select("stay_id", F.col("seq").alias("_new")), "stay_id", "inner") \
            .filter(F.col("seq") > F.col("_new")).drop("_new")
        latest = latest.join(prior.select("stay_id"), "stay_id", "left_anti").select(*changes.columns) \
            .unionByName(prior.select(*changes.columns))
    return upsert(store, stage, latest)
