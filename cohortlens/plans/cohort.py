"""Study population, baseline kidney function and the seven exclusion flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.clinical import ckd_epi_2021
from cohortlens.functions.timewin import BASELINE, FOLLOW_UP, add_hours, hour_boundaries
from cohortlens.operators.windowed import (
    attach_to_units,
    first_in_window,
    select_dictionary,
    window_flags,
    window_join,
)
from cohortlens.sources.tables import SourceTables

STAY_COLUMNS = [
    "subject_id",
    "hadm_id",
    "stay_id",
    "gender",
    "admission_age",
    "admittime",
    "dischtime",
    "icu_intime",
    "icu_outtime",
    "los_icu",
    "hospital_expire_flag",
    "dod",
    "race",
]

COHORT_COLUMNS = [
    "subject_id",
    "hadm_id",
    "stay_id",
    "gender",
    "admission_age",
    "race",
    "icu_intime",
    "icu_outtime",
    "los_icu",
    "hospital_expire_flag",
    "sofa_at_sepsis_onset",
    "baseline_creat",
    "egfr_baseline",
]

# Exclusion flags in the order the attrition funnel applies them.
EXCLUSION_FLAGS = [
    "excl_icu_lt_24h",
    "excl_missing_creat",
    "excl_egfr_lt_15",
    "excl_rrt_baseline",
    "excl_aki_baseline",
    "excl_death_24h",
    "excl_no_aki_measurement",
]

# Dictionary label (lower-cased, exact) that identifies serum creatinine results.
CREATININE_LABEL = "creatinine"


def sepsis_population(sepsis3: DataFrame) -> DataFrame:
    """Stays meeting the sepsis definition; FALSE and NULL are left out."""
    return sepsis3.filter(F.col("sepsis3")).select(
        "subject_id",
        "stay_id",
        "sofa_time",
        F.col("sofa_score").alias("sofa_at_sepsis_onset"),
    )


def index_icu_stay(icustay_detail: DataFrame) -> DataFrame:
    """Each adult patient's first ICU stay of the first hospital admission.

    'First' comes from the input flags; age 18.0 is kept.
    """
    return icustay_detail.filter(
        F.col("first_icu_stay") & F.col("first_hosp_stay") & (F.col("admission_age") >= 18)
    ).select(*STAY_COLUMNS)


def creatinine_results(src: SourceTables) -> DataFrame:
    """Positive creatinine lab values (any fluid) with subject and chart time."""
    labs = src["labevents"].select("subject_id", "itemid", "charttime", "valuenum").filter(
        F.col("valuenum").isNotNull() & ~F.isnan("valuenum") & (F.col("valuenum") > 0)
    )
    labs = select_dictionary(
        labs, src["d_labitems"], F.lower(F.col("label")) == F.lit(CREATININE_LABEL)
    )
    return labs.select("subject_id", "charttime", "valuenum")


def baseline_creatinine(units: DataFrame, src: SourceTables) -> DataFrame:
    """Earliest positive creatinine of the patient in each unit's first 24 hours."""
    first = first_in_window(
        units, creatinine_results(src), "subject_id", "charttime", "valuenum", BASELINE
    )
    return first.select("stay_id", F.col("valuenum").alias("baseline_creat"), "charttime")


def baseline_egfr(units: DataFrame, creat: DataFrame) -> DataFrame:
    """CKD-EPI 2021 eGFR for units with a baseline creatinine."""
    joined = creat.join(units.select("stay_id", "gender", "admission_age"), "stay_id", "inner")
    return joined.select(
        "stay_id",
        "baseline_creat",
        ckd_epi_2021(F.col("baseline_creat"), F.col("admission_age"), F.col("gender")).alias(
            "egfr_baseline"
        ),
    )


def baseline_dialysis_flag(units: DataFrame, rrt: DataFrame) -> DataFrame:
    """rrt_baseline: active dialysis charted in the first 24 hours."""
    events = rrt.select("stay_id", "charttime", "dialysis_active")
    return window_flags(
        units,
        events,
        "stay_id",
        "charttime",
        BASELINE,
        {"rrt_baseline": F.col("dialysis_active") == 1},
        as_boolean=True,
    )


def kidney_staging_flags(units: DataFrame, kdigo: DataFrame) -> DataFrame:
    """aki_baseline and aki_measurable from a single pass over the staging rows.

    Baseline injury is a stage >= 1 in [t0, t0+24h]; the outcome is measurable
    when any staging row, whatever its stage, lies in (t0+24h, discharge].
    The two windows are joined at once through their union [t0, max(t0+24h,
    discharge)] and split again by conditional aggregates.
    """
    events = kdigo.select("stay_id", "charttime", "aki_stage").filter(
        F.col("charttime").isNotNull()
    )
    u = units.select(
        F.col("stay_id").alias("_sid"),
        F.col("icu_intime").alias("_t0"),
        F.col("icu_outtime").alias("_t1"),
    )
    hour24 = add_hours(F.col("_t0"), 24)
    cond = (
        (events["stay_id"] == u["_sid"])
        & (events["charttime"] >= u["_t0"])
        & ((events["charttime"] <= hour24) | (events["charttime"] <= u["_t1"]))
    )
    joined = events.join(u, cond, "inner")
    in_base = BASELINE.contains(F.col("charttime"), F.col("_t0"))
    in_follow = FOLLOW_UP.contains(F.col("charttime"), F.col("_t0"), F.col("_t1"))
    agg = joined.groupBy(F.col("_sid").alias("stay_id")).agg(
        F.max(F.when(in_base & (F.col("aki_stage") >= 1), 1).otherwise(0)).alias("aki_baseline"),
        F.max(F.when(in_follow, 1).otherwise(0)).alias("aki_measurable"),
    )
    out = attach_to_units(units, agg, "stay_id", {"aki_baseline": 0, "aki_measurable": 0})
    return out.select(
        "stay_id",
        (F.col("aki_baseline") == 1).alias("aki_baseline"),
        (F.col("aki_measurable") == 1).alias("aki_measurable"),
    )


def baseline_aki_flag(units: DataFrame, kdigo: DataFrame) -> DataFrame:
    """aki_baseline: kidney injury (stage >= 1) already staged in the first 24 hours."""
    return window_flags(
        units,
        kdigo.select("stay_id", "charttime", "aki_stage"),
        "stay_id",
        "charttime",
        BASELINE,
        {"aki_baseline": F.col("aki_stage") >= 1},
        as_boolean=True,
    )


def follow_up_measured_flag(units: DataFrame, kdigo: DataFrame) -> DataFrame:
    """aki_measurable: any staging row after hour 24 up to discharge."""
    return window_flags(
        units,
        kdigo.select("stay_id", "charttime"),
        "stay_id",
        "charttime",
        FOLLOW_UP,
        {"aki_measurable": F.lit(True)},
        as_boolean=True,
    )


def early_death_expr(dod: str = "dod", t0: str = "icu_intime"):
    """Date of death, read as midnight, inside [t0, t0+24h]; never NULL."""
    death = F.col(dod).cast("timestamp_ntz")
    return F.coalesce(BASELINE.contains(death, F.col(t0)), F.lit(False))


def early_death_flag(units: DataFrame) -> DataFrame:
    """death_24h per unit, from the stay row alone (no join)."""
    return units.select("stay_id", early_death_expr().alias("death_24h"))


def cohort_flags(src: SourceTables, only_stays: DataFrame | None = None) -> DataFrame:
    """The flagged study population (one row per adult septic index stay).

    Attributes come from the stay, SOFA at onset from the sepsis row, and the
    seven exclusion flags from baseline creatinine, dialysis, kidney staging
    and death.  A flag may be NULL where its input is missing (stay still
    open, no eGFR); it is never coalesced.  ``only_stays`` (a stay_id
    column) restricts the work to those stays, for incremental refreshes.
    """
    stays = index_icu_stay(src["icustay_detail"])
    if only_stays is not None:
        stays = stays.join(only_stays.select("stay_id").distinct(), "stay_id", "left_semi")
    sepsis = sepsis_population(src["sepsis3"]).select("stay_id", "sofa_at_sepsis_onset")
    population = stays.join(sepsis, "stay_id", "inner")

    creat = baseline_creatinine(population, src)
    egfr = baseline_egfr(population, creat)
    dialysis = baseline_dialysis_flag(population, src["rrt"])
    staging = kidney_staging_flags(population, src["kdigo_stages"])

    flagged = (
        population.join(egfr, "stay_id", "left")
        .join(dialysis, "stay_id", "left")
        .join(staging, "stay_id", "left")
    )
    return flagged.select(
        *COHORT_COLUMNS,
        (hour_boundaries(F.col("icu_intime"), F.col("icu_outtime")) < 24).alias("excl_icu_lt_24h"),
        F.col("baseline_creat").isNull().alias("excl_missing_creat"),
        (F.col("egfr_baseline") < 15).alias("excl_egfr_lt_15"),
        F.col("rrt_baseline").alias("excl_rrt_baseline"),
        F.col("aki_baseline").alias("excl_aki_baseline"),
        early_death_expr().alias("excl_death_24h"),
        (~F.col("aki_measurable")).alias("excl_no_aki_measurement"),
    )


def all_false(flags) -> F.Column:
    """TRUE when every flag is FALSE; a TRUE or NULL flag makes it FALSE."""
    return reduce(lambda a, b: a & b, [F.coalesce(~F.col(f), F.lit(False)) for f in flags])


def final_cohort(flagged: DataFrame) -> DataFrame:
    """Flagged stays with all seven flags FALSE, flags removed."""
    return flagged.filter(all_false(EXCLUSION_FLAGS)).select(*COHORT_COLUMNS)


def exclusion_counts(flagged: DataFrame) -> DataFrame:
    """Population size and the number of stays each flag marks (overlapping)."""
    return flagged.agg(
        F.count(F.lit(1)).alias("n_sepsis3_first_stay"),
        *[F.count_if(F.col(f)).cast("bigint").alias(f) for f in EXCLUSION_FLAGS],
    )


def funnel_criteria() -> list[str]:
    labels = ["sepsis3_first_stay"]
    labels += [f"+ {f}" for f in EXCLUSION_FLAGS[:-1]]
    labels.append(f"+ {EXCLUSION_FLAGS[-1]} (final cohort)")
    return labels


def attrition_funnel(flagged: DataFrame) -> DataFrame:
    """Stays remaining as each exclusion is added, steps 0 to 7.

    One scan and one aggregate computes all eight cumulative counts; the
    single result row is then reshaped into eight rows.
    """
    counts = flagged.agg(
        *[
            F.count_if(all_false(EXCLUSION_FLAGS[:k]) if k else F.lit(True))
            .cast("bigint")
            .alias(f"n{k}")
            for k in range(len(EXCLUSION_FLAGS) + 1)
        ]
    )
    steps = F.array(
        *[
            F.struct(
                F.lit(k).cast("int").alias("step"),
                F.lit(label).alias("criterion"),
                F.col(f"n{k}").alias("n_remaining"),
            )
            for k, label in enumerate(funnel_criteria())
        ]
    )
    return counts.select(F.inline(steps))


def attrition_step_count(flagged: DataFrame, k: int) -> DataFrame:
    """Stays left after the first ``k`` exclusions (0 <= k <= 7)."""
    if not 0 <= k <= len(EXCLUSION_FLAGS):
        raise ValueError(f"k must be between 0 and {len(EXCLUSION_FLAGS)}")
    cond = all_false(EXCLUSION_FLAGS[:k]) if k else F.lit(True)
    return flagged.agg(
        F.lit(k).cast("int").alias("k"), F.count_if(cond).cast("bigint").alias("n_remaining")
    )


def windowed_lab_minimum(units: DataFrame, src: SourceTables, label: str, name: str) -> DataFrame:
    """Lowest non-NULL lab value with the given (lower-cased) label in baseline.

    Units without such a value have no row.  Labs belong to the patient, so
    they are matched on ``subject_id``.
    """
    labs = src["labevents"].select("subject_id", "itemid", "charttime", "valuenum").filter(
        F.col("valuenum").isNotNull() & ~F.isnan("valuenum")
    )
    labs = select_dictionary(labs, src["d_labitems"], F.lower(F.col("label")) == F.lit(label))
    joined = window_join(units, labs, "subject_id", "charttime", BASELINE)
    return joined.groupBy("stay_id").agg(F.min("valuenum").alias(name))
