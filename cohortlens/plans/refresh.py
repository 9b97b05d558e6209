"""Bringing the stored study up to date after its sources changed.

With the six stage tables, a refresh stores a digest of the source rows of each
patient, admission and stay.  The next refresh compares them with the sources as they
are then, which takes one scan and a small aggregate for each table, and derives
anew only the stays whose rows were added, corrected or withdrawn.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans import analysis as A
from cohortlens.plans import cohort as C
from cohortlens.plans import covariates as V
from cohortlens.plans import exposure as E
from cohortlens.plans import outcome as O
from cohortlens.plans.study import STAGE_LOGIC_VERSION, STAGES
from cohortlens.session import materialize
from cohortlens.sources.buckets import BucketStore, Snapshot
from cohortlens.sources.tables import REQUIRED_COLUMNS

#: Column by which the study joins each table to its stays.  Dictionaries have none: they concern every stay.
STAY_KEYS = {
    "icustay_detail": "stay_id", "sepsis3": "stay_id", "labevents": "subject_id", "rrt": "stay_id", "kdigo_stages": "stay_id",
    "prescriptions": "hadm_id", "inputevents": "stay_id", "diagnoses_icd": "hadm_id", "ventilation": "stay_id", "first_day_summary": "stay_id",
}
DIGESTS = "source_digests"
REFRESH_SCHEMA = "table_name string, n_added bigint, n_removed bigint, n_changed bigint, n_unchanged bigint"


def source_digests(src: Mapping[str, DataFrame]) -> DataFrame:
    """A digest of the rows of each source table and key, whatever their order; ``id`` names table and key."""
    parts = []
    for table, columns in REQUIRED_COLUMNS.items():
        key = F.col(STAY_KEYS[table]) if table in STAY_KEYS else F.lit(0)
        # A hash passes over nulls, so they are hashed as flags too.
        row = F.xxhash64(*[x for c, _ in columns for x in (F.col(c).isNull(), F.col(c))])
        sums = src[table].select(key.cast("long").alias("key"), row.alias("h")).where("key IS NOT NULL").groupBy("key").agg(
            F.count("*").alias("n"), F.sum(F.shiftright("h", 32)).alias("high"), F.sum(F.col("h").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")
        )
        parts.append(sums.select(F.concat(F.lit(f"{table}:"), F.col("key").cast("string")).alias("id"), F.lit(table).alias("table_name"), "key", "n", "high", "low"))
    return reduce(DataFrame.unionByName, parts)


def changes_between(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that differ: ``key``, ``state`` (added, removed or changed) and ``row``, the new one.

    Nulls equal each other, and so do NaNs.
    """
    before = old.select(key, F.struct(*new.columns).alias("before"))
    after = new.select(key, F.struct(*new.columns).alias("row"))
    state = F.when(F.col("before").isNull(), "added").when(F.col("row").isNull(), "removed").when(~F.col("before").eqNullSafe(F.col("row")), "changed")
    return before.join(after, key, "full_outer").select(key, state.alias("state"), "row").where("state IS NOT NULL")


def _stays_of(changed: DataFrame, stays: DataFrame) -> DataFrame:
    """The stays to which the changed digests belong."""
    parts = []
    for column in ("stay_id", "hadm_id", "subject_id"):
        tables = [t for t, key in STAY_KEYS.items() if key == column]
        keys = changed.where(F.col("table_name").isin(tables)).select(F.col("key").alias(column)).distinct()
        parts.append(keys if column == "stay_id" else stays.join(keys, column, "left_semi").select("stay_id"))
    return reduce(DataFrame.unionByName, parts).distinct()


def _store_changes(store: BucketStore, snapshot: Snapshot, name: str, changes: DataFrame, key: str) -> None:
    store.replace(snapshot, name, changes.where("state != 'added'"), changes.where("state != 'removed'").select("row.*"), key)


def refresh_study(src: Mapping[str, DataFrame], store: BucketStore) -> DataFrame:
    """Bring the six stage tables in ``store`` to the state of the sources; build them if there are none.

    Returns for each table how many stays were added, removed, changed and left as they were.  Stored files
    without such a stay are not written again.  A changed dictionary concerns every stay.
    """
    snapshot = store.latest()
    known = snapshot.label == STAGE_LOGIC_VERSION
    digests = materialize(source_digests(src), "source-digests")
    stored = store.read(snapshot, DIGESTS) if DIGESTS in snapshot.tables else digests.limit(0)
    changed = materialize(changes_between(stored, digests, "id"), "changed-digests")
    touched = None
    sources = changed.select(F.coalesce("row.table_name", F.substring_index("id", ":", 1)).alias("table_name"), F.substring_index("id", ":", -1).cast("long").alias("key"))
    if known and sources.where(~F.col("table_name").isin(list(STAY_KEYS))).isEmpty():
        columns = ["stay_id", "hadm_id", "subject_id"]
        stays = src["icustay_detail"].select(*columns).unionByName(store.read(snapshot, "cohort_raw").select(*columns))
        touched = materialize(_stays_of(sources, stays), "touched-stays")

    fresh = {"cohort_raw": materialize(C.cohort_flags(src, only_stays=touched), "fresh-flags")}
    cohort = fresh["cohort"] = materialize(C.final_cohort(fresh["cohort_raw"]), "fresh-cohort")
    fresh["exposure"] = materialize(E.exposure_flags(cohort, src), "fresh-exposure")
    fresh["outcome"] = materialize(O.incident_aki_outcome(cohort, src["kdigo_stages"]), "fresh-outcome")
    fresh["covariates"] = materialize(V.baseline_covariates(cohort, src), "fresh-covariates")
    fresh["analysis_table"] = A.analysis_table(cohort, fresh["exposure"], fresh["outcome"], fresh["covariates"])

    report = []
    for stage in STAGES:
        old = store.read(snapshot, stage) if stage in snapshot.tables else fresh[stage].limit(0)
        concerned = old if touched is None else old.join(touched, "stay_id", "left_semi")
        changes = materialize(changes_between(concerned, fresh[stage], "stay_id"), f"{stage}-changes")
        n = {r["state"]: r["count"] for r in changes.groupBy("state").count().collect()}
        added, removed, other = (n.get(state, 0) for state in ("added", "removed", "changed"))
        report.append((stage, added, removed, other, old.count() - removed - other))
        if n or stage not in snapshot.tables:
            _store_changes(store, snapshot, stage, changes, "stay_id")
    if not known or not changed.isEmpty():
        _store_changes(store, snapshot, DIGESTS, changed, "id")
        snapshot.label = STAGE_LOGIC_VERSION
        store.commit(snapshot)
    return store.spark.createDataFrame(report, REFRESH_SCHEMA)
