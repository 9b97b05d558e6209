"""Source rows that the study's joins would lose, double or give to the wrong patient."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.sources.tables import SourceTables

AUDITED_TABLES = [
    "icustay_detail", "sepsis3", "labevents", "d_labitems", "rrt", "kdigo_stages", "prescriptions", "inputevents", "d_items",
    "diagnoses_icd", "ventilation", "first_day_summary", "procedures_icd", "d_icd_procedures",
]
#: Coded tables, their dictionaries and the columns that make up the code.
DICTIONARIES = {
    "labevents": ("d_labitems", ["itemid"]),
    "inputevents": ("d_items", ["itemid"]),
    "procedures_icd": ("d_icd_procedures", ["icd_code", "icd_version"]),
}
#: Pairs of columns of which the second must not come before the first.
PERIODS = [("icu_intime", "icu_outtime"), ("starttime", "stoptime"), ("starttime", "endtime")]


def _wrong_keys(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """Values of ``key`` in any table that no stay has (``unknown``), or none of the row's patient (``wrong``).

    Each pair of key and patient is judged once, however many rows hold it.
    """
    pairs = reduce(DataFrame.unionByName, [
        t.select(key, (F.col("subject_id") if "subject_id" in t.columns else F.lit(None)).cast("long").alias("subject_id")).distinct()
        for t in tables.values() if key in t.columns
    ]).where(F.col(key).isNotNull()).distinct()
    stays = tables["icustay_detail"]
    known = stays.select(key).distinct().withColumn("known", F.lit(True))
    owned = stays.select(key, "subject_id").distinct().withColumn("owned", F.lit(True))
    judged = pairs.join(known, key, "left").join(owned, [key, "subject_id"], "left").select(
        key, "subject_id", F.col("known").isNull().alias("unknown"),
        (F.col("known").isNotNull() & F.col("owned").isNull() & F.col("subject_id").isNotNull()).alias("wrong"),
    )
    return materialize(judged.where("unknown OR wrong"), f"wrong-{key}")


def source_findings(src: SourceTables) -> DataFrame:
    """Every faulty source row once for each of its problems.

    Returns ``table_name``, ``problem``, ``n_rows`` (how many rows equal to it count) and ``row`` as JSON.
    Of equal rows, all but one count as repeated.  A null in a checked column is no problem.
    The source tables are only read.
    """
    tables = {name: src[name] for name in AUDITED_TABLES}
    wrong = {key: _wrong_keys(tables, key) for key in ("stay_id", "hadm_id")}
    findings = []
    for name, table in tables.items():
        rows = table.select(F.struct("*").alias("row")).groupBy("row").agg(F.count("*").alias("n"))
        field = {c: F.col("row")[c] for c in table.columns}
        problems = {"repeated row": F.col("n") > 1}
        wrong_patient = F.lit(False)
        for key, bad in wrong.items():
            if key not in field or name == "icustay_detail":
                continue
            owner = field["subject_id"] if "subject_id" in field else F.lit(None).cast("long")
            bad = bad.select(F.col(key).alias(f"_{key}"), F.col("subject_id").alias(f"_of_{key}"), F.col("unknown").alias(f"no_{key}"), F.col("wrong").alias(f"wrong_{key}"))
            rows = rows.join(bad, (field[key] == F.col(f"_{key}")) & owner.eqNullSafe(F.col(f"_of_{key}")), "left")
            wrong_patient = wrong_patient | F.coalesce(f"wrong_{key}", F.lit(False))
            if key == "stay_id":
                problems["unknown stay"] = F.col("no_stay_id")
        problems["wrong patient"] = wrong_patient
        if name in DICTIONARIES:
            dictionary, code = DICTIONARIES[name]
            bad = table.select(*code).dropna().distinct().join(tables[dictionary].select(*code), code, "left_anti")
            bad = materialize(bad.select(*[F.col(c).alias(f"_{c}") for c in code], F.lit(True).alias("no_code")), f"unknown-codes-{name}")
            rows = rows.join(bad, reduce(lambda a, b: a & b, [field[c] == F.col(f"_{c}") for c in code]), "left")
            problems["unknown code"] = F.col("no_code")
        reversed_time = [field[end] < field[start] for start, end in PERIODS if start in field and end in field]
        if reversed_time:
            problems["reversed time"] = reduce(lambda a, b: a | b, reversed_time)
        found = F.array_compact(F.array(*[F.when(test, F.lit(problem)) for problem, test in problems.items()]))
        findings.append(rows.select("row", "n", F.explode(found).alias("problem")).select(
            F.lit(name).alias("table_name"), "problem",
            F.when(F.col("problem") == "repeated row", F.col("n") - 1).otherwise(F.col("n")).alias("n_rows"),
            F.to_json("row", {"ignoreNullFields": "false"}).alias("row"),
        ))
    return reduce(DataFrame.unionByName, findings)


def audit_summary(findings: DataFrame) -> DataFrame:
    """Number of rows with each problem, by table; only problems that occur."""
    return findings.groupBy("table_name", "problem").agg(F.sum("n_rows").alias("n_rows"))
