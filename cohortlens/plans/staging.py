"""Kidney injury staged from raw creatinine results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.windowed import select_dictionary
from cohortlens.plans.cohort import CREATININE_LABEL
from cohortlens.sources.tables import SourceTables

# Fluid (lower-cased, exact) whose creatinine tells about the kidneys.
BLOOD = "blood"
# A result is compared with the lowest one of this many days, and of this many hours.
BASELINE_DAYS, RISE_HOURS = 7, 48


def lowest_before(readings: DataFrame) -> DataFrame:
    """``readings`` (subject_id, charttime, creat; one row a time) with the lowest of the last 48 hours and 7 days.

    Both ends of a period count.  Time is cut into blocks of seven days and each
    reading also enters the next block as history, so that a patient with very many
    readings is spread over many groups of a bounded period.
    """
    block = F.floor(F.datediff(F.col("charttime").cast("date"), F.lit("1970-01-01").cast("date")) / BASELINE_DAYS)
    copies = readings.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("block", block + F.col("shift"))

    def lowest(period: str) -> Column:
        return F.expr(f"min(creat) OVER (PARTITION BY subject_id, block ORDER BY charttime RANGE BETWEEN INTERVAL {period} PRECEDING AND CURRENT ROW)")

    seen = copies.select("*", lowest(f"{RISE_HOURS} HOURS").alias("low_48h"), lowest(f"{BASELINE_DAYS} DAYS").alias("low_7d"))
    return seen.filter(F.col("shift") == 0).drop("shift", "block")


def injury_stage(creat: Column, low_48h: Column, low_7d: Column) -> Column:
    """Stage 0 to 3 from the rise over the lowest results; both sides are compared at four decimals."""

    def reaches(bound: Column) -> Column:
        return F.round(creat, 4) >= F.round(bound, 4)

    first = reaches(1.5 * low_7d) | reaches(low_48h + 0.3)
    return (
        F.when(reaches(3 * low_7d) | (reaches(F.lit(4.0)) & first), 3).when(reaches(2 * low_7d), 2).when(first, 1).otherwise(0).cast("int")
    )


def creatinine_kidney_stages(src: SourceTables) -> DataFrame:
    """One row for each ICU stay and blood creatinine of its patient during the stay.

    ``stay_id``, ``charttime`` and ``aki_stage`` are those of a staging table, so the
    result can take the place of ``kdigo_stages`` in the outcome and the exclusions.
    Results from before the stay count for the lowest values.
    """
    positive = F.col("valuenum").isNotNull() & ~F.isnan("valuenum") & (F.col("valuenum") > 0)
    labs = select_dictionary(
        src["labevents"].select("subject_id", "itemid", "charttime", "valuenum").filter(positive & F.col("charttime").isNotNull()),
        src["d_labitems"],
        (F.lower("label") == CREATININE_LABEL) & (F.lower("fluid") == BLOOD),
    )
    readings = labs.groupBy("subject_id", "charttime").agg(F.min("valuenum").alias("creat"))
    stays = src["icustay_detail"].select("stay_id", F.col("subject_id").alias("patient"), "icu_intime", "icu_outtime").dropDuplicates(["stay_id"])
    during = (F.col("charttime") >= F.col("icu_intime")) & (F.col("icu_outtime").isNull() | (F.col("charttime") <= F.col("icu_outtime")))
    joined = lowest_before(readings).join(stays, (F.col("subject_id") == F.col("patient")) & during)
    return joined.select(
        "stay_id", "charttime", "creat", "low_48h", "low_7d",
        injury_stage(F.col("creat"), F.col("low_48h"), F.col("low_7d")).alias("aki_stage"),
    )
