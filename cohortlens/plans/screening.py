"""Searches of the raw events for what the study's own definitions miss."""

from __future__ import annotations

import math
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from cohortlens.functions.text import contains_any
from cohortlens.functions.timewin import BASELINE, Window
from cohortlens.operators.windowed import window_join
from cohortlens.plans.exposure import BETA_BLOCKER_TERMS
from cohortlens.session import materialize
from cohortlens.sources.tables import SourceTables

#: Brand names and the drug that each one means.
BRANDS = {"trandate": "labetalol", "lopressor": "metoprolol", "toprol": "metoprolol", "brevibloc": "esmolol"}


def one_slip(word: str, term: str) -> bool:
    """Whether ``word`` is ``term`` but for at most one letter added, left out or replaced, or two neighbours swapped."""
    if abs(len(word) - len(term)) > 1:
        return False
    same = 0
    while same < min(len(word), len(term)) and word[same] == term[same]:
        same += 1
    w, t = word[same:], term[same:]
    return w[1:] == t[1:] or w[1:] == t or w == t[1:] or (w[:2] == t[1::-1] and w[2:] == t[2:])


def meant_terms(text: str | None) -> list[str]:
    """The study drugs that a free text means, by brand or with at most one slip in a word."""
    folded = unicodedata.normalize("NFKC", text or "").lower()
    words = set("".join(c if c.isalpha() else " " for c in folded).split())
    return [t for t in BETA_BLOCKER_TERMS if any(BRANDS.get(w) == t or one_slip(w, t) for w in words)]


@arrow_udf(ArrayType(StringType()))
def _meant_terms(texts: pa.Array) -> pa.Array:
    return pa.array([meant_terms(t.as_py()) for t in texts], pa.list_(pa.string()))


def missed_exposures(cohort: DataFrame, exposure: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Drug texts that mean a study drug but don't contain its name, so that the exposure flags overlook them.

    One row for each text and drug, with its orders (``n_orders``) and the cohort stays that count as
    unexposed although they had such an order on their first day (``n_stays``).  Each distinct
    text is read once, however many orders repeat it.
    """
    texts = prescriptions.select("drug").distinct()
    meant = texts.select("drug", F.explode(_meant_terms("drug")).alias("term"))
    # Stored, so that Spark can split the join on a text that very many orders share.
    missed = materialize(meant.where(~F.lower("drug").contains(F.col("term"))), "missed-drug-texts")
    orders = prescriptions.select("hadm_id", "pharmacy_id", "starttime", "drug").join(missed, "drug")
    unexposed = cohort.join(exposure.where("beta_blocker = 0").select("stay_id"), "stay_id", "left_semi")
    stays = window_join(unexposed, orders, "hadm_id", "starttime", BASELINE).groupBy("drug", "term").agg(F.count_distinct("stay_id").alias("n_stays"))
    found = orders.groupBy("drug", "term").agg(F.count_distinct("pharmacy_id").alias("n_orders"))
    return found.join(stays, ["drug", "term"], "left").select("drug", "term", "n_orders", F.coalesce("n_stays", F.lit(0)).cast("long").alias("n_stays"))


def early_codes(cohort: DataFrame, src: SourceTables) -> DataFrame:
    """Distinct (stay_id, source, code) of all drugs, infusions, lab tests and procedures up to hour 24, but for the exposure."""
    exposure_items = src["d_items"].where(contains_any(F.col("label"), BETA_BLOCKER_TERMS)).select("itemid")
    drug = F.trim(F.lower("drug"))
    procedure = F.concat(F.col("icd_version").cast("string"), F.lit(":"), F.upper(F.trim("icd_code")))
    # Procedures have a date only; those of the admission's date and of earlier ones count.
    dated = cohort.withColumn("icu_intime", F.date_trunc("day", "icu_intime").cast("timestamp_ntz"))
    parts = [
        ("drug", cohort, src["prescriptions"].where(~contains_any(F.col("drug"), BETA_BLOCKER_TERMS)), "hadm_id", "starttime", drug, BASELINE),
        ("infusion", cohort, src["inputevents"].join(exposure_items, "itemid", "left_anti"), "stay_id", "starttime", F.col("itemid").cast("string"), BASELINE),
        ("lab", cohort, src["labevents"], "subject_id", "charttime", F.col("itemid").cast("string"), BASELINE),
        ("procedure", dated, src["procedures_icd"], "hadm_id", "chartdate", procedure, Window(start_hours=None, end_hours=0)),
    ]
    codes = None
    for source, units, events, key, time, code, window in parts:
        events = events.select(key, F.col(time).cast("timestamp_ntz").alias("time"), code.alias("code")).where("code IS NOT NULL")
        found = window_join(units, events, key, "time", window).select("stay_id", F.lit(source).alias("source"), "code").distinct()
        codes = found if codes is None else codes.unionByName(found)
    return codes


def unlisted_confounders(cohort: DataFrame, exposure: DataFrame, outcome: DataFrame, src: SourceTables) -> DataFrame:
    """Every early code with the bias that it could cause if the study ignores it, strongest first.

    ``bias`` is the factor by which a code that is more common in one arm (shares ``p1`` and ``p0``)
    and goes with kidney injury (``risk_ratio``) would shift the exposure's risk ratio.  Values that
    would need a division by zero are null.
    """
    stays = materialize(
        cohort.select("stay_id").join(exposure.select("stay_id", "beta_blocker"), "stay_id").join(outcome.select("stay_id", "aki"), "stay_id"), "arms"
    )
    n, exposed, injured = stays.agg(F.count("*"), F.coalesce(F.sum("beta_blocker"), F.lit(0)), F.coalesce(F.sum("aki"), F.lit(0))).first()
    counts = early_codes(cohort, src).join(stays, "stay_id").groupBy("source", "code").agg(
        F.count("*").alias("n_stays"), F.sum("beta_blocker").alias("with_exposure"), F.sum("aki").alias("with_injury")
    )

    def share(part, whole):
        return F.try_divide(part.cast("double"), whole.cast("double"))

    c = F.col
    ratio = F.try_divide(share(c("with_injury"), c("n_stays")), share(F.lit(injured) - c("with_injury"), F.lit(n) - c("n_stays")))
    rated = counts.select(
        "source", "code", "n_stays",
        share(c("with_exposure"), F.lit(exposed)).alias("p1"),
        share(c("n_stays") - c("with_exposure"), F.lit(n - exposed)).alias("p0"),
        ratio.alias("risk_ratio"),
    )
    excess = c("risk_ratio") - 1
    rated = rated.withColumn("bias", F.try_divide(c("p1") * excess + 1, c("p0") * excess + 1))
    strength = F.when(c("bias") == 0, F.lit(math.inf)).otherwise(F.abs(F.ln("bias")))
    return rated.orderBy(strength.desc_nulls_last(), "source", "code")
