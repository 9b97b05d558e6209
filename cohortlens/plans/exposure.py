"""Baseline beta-blocker exposure from medication orders and ICU infusions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortlens.functions.text import contains_any
from cohortlens.functions.timewin import BASELINE, Window, seconds_between
from cohortlens.operators.windowed import attach_to_units, select_dictionary, window_join
from cohortlens.sources.tables import SourceTables

# Beta-blocker name terms matched as lower-case substrings, in flag order.
BETA_BLOCKER_TERMS = ["labetalol", "metoprolol", "esmolol"]
EXPOSURE_COLUMNS = ["stay_id", "beta_blocker", "bb_labetalol", "bb_metoprolol", "bb_esmolol"]


def beta_blocker_orders(cohort: DataFrame, prescriptions: DataFrame, window: Window = BASELINE) -> DataFrame:
    """Distinct (stay, lower-cased drug, start) of beta-blocker orders started in the window.

    Orders belong to the hospital admission, so they are matched on
    ``hadm_id``; the term filter runs on the order table before the join.
    """
    orders = prescriptions.select("hadm_id", "starttime", "drug").filter(
        contains_any(F.col("drug"), BETA_BLOCKER_TERMS)
    )
    joined = window_join(cohort, orders, "hadm_id", "starttime", window)
    return joined.select("stay_id", F.lower("drug").alias("drug_name"), "starttime").distinct()


def beta_blocker_infusions(cohort: DataFrame, src: SourceTables, window: Window = BASELINE) -> DataFrame:
    """Distinct (stay, lower-cased item label, start) of beta-blocker infusions started in the window."""
    infusions = src["inputevents"].select("stay_id", "itemid", "starttime")
    infusions = select_dictionary(
        infusions,
        src["d_items"],
        contains_any(F.col("label"), BETA_BLOCKER_TERMS),
        attach={"drug_name": F.lower(F.col("label"))},
    )
    joined = window_join(
        cohort, infusions.select("stay_id", "drug_name", "starttime"), "stay_id", "starttime", window
    )
    return joined.select("stay_id", "drug_name", "starttime").distinct()


def covered_seconds(spans: DataFrame, keys: list[str], slice_seconds: int = 3600) -> DataFrame:
    """Time covered by at least one span (``start``, ``end`` in seconds) for each of the ``keys``.

    Spans are cut at whole hours and those of equal start reduced to the longest
    first, so that a key with very many overlapping spans is spread over many small
    groups.  A span that ends before it starts covers nothing.
    """
    first, last = (F.floor(F.col(c) / slice_seconds).cast("long") for c in ("start", "end"))
    pieces = spans.filter(F.col("end") > F.col("start")).select(*keys, "start", "end", F.explode(F.sequence(first, last)).alias("slice"))
    cut = pieces.select(
        *keys, "slice", F.greatest("start", F.col("slice") * slice_seconds).alias("start"), F.least("end", (F.col("slice") + 1) * slice_seconds).alias("end")
    ).filter(F.col("end") > F.col("start"))
    longest = cut.groupBy(*keys, "slice", "start").agg(F.max("end").alias("end"))
    before = W.partitionBy(*keys, "slice").orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(before), F.col("start"))
    new = F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0))
    return longest.select(*keys, new.alias("seconds")).groupBy(*keys).agg(F.sum("seconds").alias("seconds"))


def exposure_hours(cohort: DataFrame, src: SourceTables) -> DataFrame:
    """Hours of the first ICU day during which each beta-blocker, and any of them, was infused.

    One row per cohort stay, 0 without infusions.  Only the part of an infusion inside
    the day counts, also if it began earlier; overlapping infusions count once.
    """
    infusions = select_dictionary(
        src["inputevents"].select("stay_id", "itemid", "starttime", "endtime"),
        src["d_items"],
        contains_any(F.col("label"), BETA_BLOCKER_TERMS),
        attach={"label": F.lower("label")},
    )
    day = F.lit(24 * 3600)
    drugs = F.array(F.lit("any"), *[F.when(F.col("label").contains(t), F.lit(t)) for t in BETA_BLOCKER_TERMS])
    spans = infusions.join(cohort.select("stay_id", "icu_intime"), "stay_id").select(
        "stay_id", F.explode(F.array_compact(drugs)).alias("drug"),
        F.greatest(seconds_between(F.col("icu_intime"), F.col("starttime")), F.lit(0)).alias("start"),
        F.least(seconds_between(F.col("icu_intime"), F.col("endtime")), day).alias("end"),
    )
    hours = F.col("seconds").cast("double") / 3600
    names = ["any", *BETA_BLOCKER_TERMS]
    per_stay = covered_seconds(spans, ["stay_id", "drug"]).groupBy("stay_id").agg(
        *[F.max(F.when(F.col("drug") == name, hours)).alias(f"hours_{name}") for name in names]
    )
    return attach_to_units(cohort, per_stay, defaults={f"hours_{name}": 0.0 for name in names})


def exposure_from_names(cohort: DataFrame, names: DataFrame) -> DataFrame:
    """One row per cohort stay: any exposure and one flag per drug term.

    ``names`` holds (stay_id, drug_name) rows; they are reduced per stay
    before the left join, so the cohort side never fans out.
    """
    per_stay = names.groupBy("stay_id").agg(
        F.lit(1).alias("beta_blocker"),
        *[
            F.max(F.when(F.col("drug_name").contains(t), 1).otherwise(0)).alias(f"bb_{t}")
            for t in BETA_BLOCKER_TERMS
        ],
    )
    out = attach_to_units(
        cohort, per_stay, "stay_id", {c: 0 for c in EXPOSURE_COLUMNS if c != "stay_id"}
    )
    return out.select("stay_id", *[F.col(c).cast("int").alias(c) for c in EXPOSURE_COLUMNS[1:]])


def exposure_flags(cohort: DataFrame, src: SourceTables) -> DataFrame:
    """Baseline beta-blocker exposure per cohort stay from both sources."""
    names = (
        beta_blocker_orders(cohort, src["prescriptions"])
        .select("stay_id", "drug_name")
        .unionByName(beta_blocker_infusions(cohort, src).select("stay_id", "drug_name"))
    )
    return exposure_from_names(cohort, names)
