"""The study as one object: lazily built stages, materialised where they are reused.

Relational stages (flagged population, cohort, exposure, outcome, covariates,
analysis table) are lazy DataFrames; Catalyst plans each consumer's query as
a whole.  Statistical steps that iterate over the same rows (model fits,
matching, imputation) run on reliably checkpointed frames so that repeated
passes neither recompute the event joins nor depend on executors that may
be lost.  Stage tables are stored through :class:`StageStore`, all-or-nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.imputation import impute_random_forest
from cohortlens.operators.logistic import LogitFit, ModelFitError
from cohortlens.operators.matching import DEFAULT_CALIPER
from cohortlens.plans import analysis as A
from cohortlens.plans import cohort as C
from cohortlens.plans import covariates as V
from cohortlens.plans import exposure as E
from cohortlens.plans import outcome as O
from cohortlens.plans import statistics as S
from cohortlens.session import materialize
from cohortlens.sources.stages import StageStore, files_fingerprint, fingerprint
from cohortlens.sources.tables import COHORT_SOURCES, REQUIRED_COLUMNS, SourceTables

# Stage tables in dependency order, with the source tables each one reads.
STAGES = ["cohort_raw", "cohort", "exposure", "outcome", "covariates", "analysis_table"]
STAGE_SOURCES = {
    "cohort_raw": list(COHORT_SOURCES),
    "cohort": [],
    "exposure": ["prescriptions", "inputevents", "d_items"],
    "outcome": ["kdigo_stages"],
    "covariates": ["prescriptions", "inputevents", "d_items", "diagnoses_icd", "ventilation",
                   "first_day_summary"],
    "analysis_table": [],
}
STAGE_UPSTREAM = {
    "cohort_raw": [],
    "cohort": ["cohort_raw"],
    "exposure": ["cohort"],
    "outcome": ["cohort"],
    "covariates": ["cohort"],
    "analysis_table": ["cohort", "exposure", "outcome", "covariates"],
}
LOG = logging.getLogger("cohortlens.study")

# Version of the stage definitions; part of every stage fingerprint.
STAGE_LOGIC_VERSION = "1"


def default_store_root(spark: SparkSession, folder: str) -> str:
    """Stage folder for one set of inputs, the same for every application.

    Under the shared folder that ``spark.checkpoint.dir`` names, without the part
    that Spark adds for each application, so that a later one finds the stages.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        own = spark.sparkContext.getCheckpointDir()
        if not own:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = own.rstrip("/").rpartition("/")[0]
    return f"{root.rstrip('/')}/study-stages/{fingerprint(folder)[:16]}"


@dataclass
class BuildResult:
    analysis_table: DataFrame
    exclusion_counts: DataFrame
    analysis_totals: DataFrame
    built: list[str]
    reused: list[str]


class Study:
    """One study over the source tables in ``folder``."""

    _instances: dict[tuple[str, str], tuple[str, "Study"]] = {}

    def __init__(self, spark: SparkSession, folder: str, store_root: str | None = None,
                 caliper: float = DEFAULT_CALIPER):
        self.spark = spark
        # A stay can hold a large share of all events, and the joins on it feed aggregates by stay:
        # without this, Spark keeps their partitioning and doesn't split the hot one.
        spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        self.folder = folder
        self.src = SourceTables(spark, folder)
        self.caliper = caliper
        self._store_root = store_root
        self._memo: dict[str, object] = {}

    @classmethod
    def shared(cls, spark: SparkSession, folder: str) -> "Study":
        """One study object per session and input folder while the source files stay the same.

        Reports on unchanged files share results; a changed file starts a new study.
        """
        key = (spark.sparkContext.applicationId, folder)
        study = cls(spark, folder)
        there = [study.src.path(t) for t in REQUIRED_COLUMNS if study.src.exists(t)]
        files = files_fingerprint(spark, there) if there else ""
        known = cls._instances.get(key)
        if known is None or known[0] != files:
            known = cls._instances[key] = (files, study)
        return known[1]

    def _m(self, key, fn):
        """Compute once; a failure (e.g. a model without an estimate) is remembered too."""
        if key not in self._memo:
            try:
                self._memo[key] = fn()
            except ModelFitError as exc:
                self._memo[key] = exc
        value = self._memo[key]
        if isinstance(value, ModelFitError):
            raise value
        return value

    # ----- relational stages (lazy) -------------------------------------------
    @property
    def store(self) -> StageStore:
        root = self._store_root or default_store_root(self.spark, self.folder)
        return StageStore(self.spark, root)

    @property
    def flagged(self) -> DataFrame:
        return self._m("flagged", lambda: materialize(C.cohort_flags(self.src), "cohort_raw"))

    @property
    def cohort(self) -> DataFrame:
        return self._m("cohort", lambda: materialize(C.final_cohort(self.flagged), "cohort"))

    @property
    def stays(self) -> DataFrame:
        return self._m("stays", lambda: C.index_icu_stay(self.src["icustay_detail"]))

    @property
    def exposure(self) -> DataFrame:
        return self._m("exposure", lambda: E.exposure_flags(self.cohort, self.src))

    @property
    def outcome(self) -> DataFrame:
        return self._m("outcome", lambda: O.incident_aki_outcome(self.cohort, self.src["kdigo_stages"]))

    @property
    def covariates(self) -> DataFrame:
        return self._m("covariates", lambda: V.baseline_covariates(self.cohort, self.src))

    @property
    def analysis_table(self) -> DataFrame:
        return self._m(
            "analysis_table",
            lambda: A.analysis_table(self.cohort, self.exposure, self.outcome, self.covariates),
        )

    # ----- modelling frames (materialised) -------------------------------------
    @property
    def frame(self) -> DataFrame:
        """The analysis frame, checkpointed: every statistic below reads it."""
        return self._m(
            "frame", lambda: materialize(A.analysis_frame(self.analysis_table), "frame")
        )

    @property
    def screened(self) -> list[str]:
        return self._m("screened", lambda: S.screened_variables(self.frame))

    @property
    def filled(self) -> DataFrame:
        return self._m(
            "filled", lambda: materialize(S.mean_filled_frame(self.frame, self.screened), "filled")
        )

    @property
    def propensity_fit(self) -> LogitFit:
        return self._m("ps_fit", lambda: S.fit_propensity(self.filled, self.screened))

    @property
    def scored(self) -> DataFrame:
        return self._m(
            "scored", lambda: materialize(S.score(self.filled, self.propensity_fit), "scored")
        )

    @property
    def nearest(self) -> DataFrame:
        return self._m("nearest", lambda: materialize(S.nearest_controls(self.scored), "nearest"))

    @property
    def matched(self) -> DataFrame:
        return self._m(
            "matched", lambda: materialize(S.caliper_match(self.scored, self.caliper), "matched")
        )

    @property
    def matched_frame(self) -> DataFrame:
        return self._m(
            "matched_frame",
            lambda: materialize(S.matched_frame(self.matched, self.filled), "matched_frame"),
        )

    @property
    def selected(self) -> list[str]:
        def search():
            found = S.ConfounderSearch(self.matched_frame, self.screened).run()
            if found.without_estimate:
                LOG.warning("no model could judge these covariates: %s", ", ".join(found.without_estimate))
            return found.included

        return self._m("selected", search)

    def imputed(self, num_trees: int = 100, max_rounds: int = 10, seed: int = 42) -> DataFrame:
        def run():
            cols = ["stay_id", A.TREATMENT, A.OUTCOME] + A.DRUG_FLAGS + A.MODEL_COVARIATES
            frame = self.frame.select(*cols)
            imputed, summary = impute_random_forest(
                frame, self.screened, num_trees=num_trees, max_rounds=max_rounds, seed=seed
            )
            self._memo[("impute_summary", num_trees, max_rounds, seed)] = summary
            return imputed

        return self._m(("imputed", num_trees, max_rounds, seed), run)

    def imputation_summary(self, num_trees: int = 100, max_rounds: int = 10, seed: int = 42) -> dict:
        """Rounds, changes and convergence of the imputation, which runs if it hasn't yet."""
        self.imputed(num_trees, max_rounds, seed)
        return self._memo[("impute_summary", num_trees, max_rounds, seed)]

    # ----- sensitivity arms --------------------------------------------------
    def complete_case_estimate(self) -> dict:
        sel = self.selected
        if not sel:
            raise ValueError("stepwise selection kept no covariate; the sensitivity analysis needs one")
        rows = materialize(S.complete_cases(self.frame, sel), "complete_cases")
        return S.matched_estimate(rows, sel, self.caliper)

    def imputed_estimate(self) -> dict:
        sel = self.selected
        if not sel:
            raise ValueError("stepwise selection kept no covariate; the sensitivity analysis needs one")
        return S.matched_estimate(self.imputed(), sel, self.caliper)

    # ----- stage build ----------------------------------------------------------
    def _stage_fp(self, stage: str, upstream_fps: dict[str, str]) -> str:
        paths = [self.src.path(t) for t in STAGE_SOURCES[stage]]
        files = files_fingerprint(self.spark, paths) if paths else ""
        return fingerprint(
            stage, STAGE_LOGIC_VERSION, files, self.caliper, [upstream_fps[u] for u in STAGE_UPSTREAM[stage]]
        )

    def _stage_query(self, stage: str, stored: dict[str, DataFrame]) -> DataFrame:
        if stage == "cohort_raw":
            return C.cohort_flags(self.src)
        if stage == "cohort":
            return C.final_cohort(stored["cohort_raw"])
        if stage == "exposure":
            return E.exposure_flags(stored["cohort"], self.src)
        if stage == "outcome":
            return O.incident_aki_outcome(stored["cohort"], self.src["kdigo_stages"])
        if stage == "covariates":
            return V.baseline_covariates(stored["cohort"], self.src)
        return A.analysis_table(stored["cohort"], stored["exposure"], stored["outcome"], stored["covariates"])

    def build(self, resume: bool = False, until: str | None = None) -> BuildResult:
        """Build the six stage tables in dependency order.

        Without ``resume`` every stage is rewritten (replacing an earlier run).
        With ``resume`` a stage whose stored version was computed from the same
        inputs is reused, so an interrupted build continues from the first
        missing or stale stage.  ``until`` stops after the named stage.
        Each stage is computed from the stored upstream stages, which keeps
        lineage short: a failure late in the build recomputes only that stage.
        """
        self.src.require(list(REQUIRED_COLUMNS))
        store = self.store
        commits = store.commits() if resume else {}
        fps: dict[str, str] = {}
        stored: dict[str, DataFrame] = {}
        built, reused = [], []
        for stage in STAGES:
            if stage == "covariates":
                self._report_duplicate_keys()
            fp = self._stage_fp(stage, fps)
            fps[stage] = fp
            commit = commits.get(stage)
            if resume and commit is not None and commit.fingerprint == fp:
                stored[stage] = store.open(commit)
                reused.append(stage)
            else:
                # Every stage holds one row per stay: bucketing on stay_id lets the
                # analysis table join the stored stages without shuffling them.
                stored[stage] = store.write(stage, self._stage_query(stage, stored), fp, bucket_by="stay_id")
                built.append(stage)
            if until == stage:
                break
        table = stored.get("analysis_table")
        counts = C.exclusion_counts(stored["cohort_raw"])
        totals = A.analysis_totals(table) if table is not None else None
        LOG.info("exclusion counts: %s", counts.first().asDict())
        if totals is not None:
            LOG.info("analysis totals: %s", totals.first().asDict())
        return BuildResult(
            analysis_table=table,
            exclusion_counts=counts,
            analysis_totals=totals,
            built=built,
            reused=reused,
        )

    def _report_duplicate_keys(self) -> None:
        """Warn when a per-stay source holds a stay twice (its left join would repeat the stay)."""
        dups = A.summary_key_duplicates(
            {t: self.src[t] for t in ("icustay_detail", "sepsis3", "first_day_summary")}
        )
        per_table = dups.groupBy("table_name").count().collect()
        for r in per_table:
            LOG.warning("%s holds %d stays more than once; their rows are reduced per stay",
                        r["table_name"], r["count"])

    def store_stage(self, stage: str, df: DataFrame) -> DataFrame:
        """Store one stage on its own (replacing an earlier version) and return it."""
        return self.store.write(stage, df, "")
