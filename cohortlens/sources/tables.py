"""Source tables of the study and the columns it reads from them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Columns the study reads from each source table, with their Spark types.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "icustay_detail": [
        ("subject_id", "bigint"),
        ("hadm_id", "bigint"),
        ("stay_id", "bigint"),
        ("gender", "string"),
        ("admission_age", "double"),
        ("icu_intime", "timestamp_ntz"),
        ("icu_outtime", "timestamp_ntz"),
        ("los_icu", "double"),
        ("hospital_expire_flag", "int"),
        ("dod", "date"),
        ("race", "string"),
        ("first_icu_stay", "boolean"),
        ("first_hosp_stay", "boolean"),
    ],
    "sepsis3": [
        ("stay_id", "bigint"),
        ("sofa_score", "int"),
        ("sepsis3", "boolean"),
    ],
    "labevents": [
        ("subject_id", "bigint"),
        ("itemid", "bigint"),
        ("charttime", "timestamp_ntz"),
        ("valuenum", "double"),
    ],
    "d_labitems": [("itemid", "bigint"), ("label", "string")],
    "rrt": [
        ("stay_id", "bigint"),
        ("charttime", "timestamp_ntz"),
        ("dialysis_active", "int"),
    ],
    "kdigo_stages": [
        ("stay_id", "bigint"),
        ("charttime", "timestamp_ntz"),
        ("aki_stage", "int"),
    ],
    "prescriptions": [
        ("hadm_id", "bigint"),
        ("starttime", "timestamp_ntz"),
        ("drug", "string"),
    ],
    "inputevents": [
        ("stay_id", "bigint"),
        ("itemid", "bigint"),
        ("starttime", "timestamp_ntz"),
    ],
    "d_items": [("itemid", "bigint"), ("label", "string")],
    "diagnoses_icd": [("hadm_id", "bigint"), ("icd_code", "string")],
    "ventilation": [
        ("stay_id", "bigint"),
        ("starttime", "timestamp_ntz"),
        ("ventilation_status", "string"),
    ],
    "first_day_summary": [
        ("stay_id", "bigint"),
        ("weight_admit", "double"),
        ("sofa", "int"),
        ("sapsii", "int"),
        ("congestive_heart_failure", "int"),
        ("myocardial_infarct", "int"),
        ("renal_disease", "int"),
        ("diabetes_without_cc", "int"),
        ("diabetes_with_cc", "int"),
        ("charlson_comorbidity_index", "int"),
        ("heart_rate_min", "double"),
        ("sbp_min", "double"),
        ("dbp_min", "double"),
        ("resp_rate_min", "double"),
        ("temperature_min", "double"),
        ("spo2_min", "double"),
        ("creatinine_min", "double"),
        ("bun_min", "double"),
        ("platelets_min", "double"),
        ("wbc_min", "double"),
        ("hemoglobin_min", "double"),
        ("hematocrit_min", "double"),
        ("glucose_min", "double"),
        ("calcium_min", "double"),
        ("bicarbonate_min", "double"),
        ("sodium_min", "double"),
        ("potassium_min", "double"),
        ("chloride_min", "double"),
        ("inr_min", "double"),
        ("pt_min", "double"),
        ("ptt_min", "double"),
        ("urineoutput", "double"),
    ],
}

# Tables each build stage reads.
COHORT_SOURCES = ("icustay_detail", "sepsis3", "labevents", "d_labitems", "rrt", "kdigo_stages")


class SourceError(ValueError):
    """A source table is missing or lacks a required column."""


@dataclass
class SourceTables:
    """Source tables stored as ``<folder>/<name>.parquet``.

    Tables are read lazily; Spark prunes columns and pushes filters into the
    Parquet scan, so naming a table here costs nothing until a job runs.
    """

    spark: SparkSession
    folder: str
    suffix: str = ".parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}{self.suffix}"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            try:
                self._cache[name] = self.spark.read.parquet(self.path(name))
            except AnalysisException as exc:
                raise SourceError(f"missing table {name} at {self.path(name)}") from exc
        return self._cache[name]

    def exists(self, name: str) -> bool:
        try:
            self[name]
        except SourceError:
            return False
        return True

    def require(self, names) -> None:
        """Fail when a table or a column the study reads is absent."""
        problems = schema_problems(self, names)
        if problems:
            text = "; ".join(f"{t}.{c}: {p}" for t, c, p, _, _ in problems)
            raise SourceError(f"source tables are not usable: {text}")


def schema_problems(sources: SourceTables, names=None) -> list[tuple[str, str, str, str, str]]:
    """List (table, column, problem, expected type, found type) for the inputs.

    Only table schemas are read (Parquet footers), never rows.
    """
    problems = []
    for table in names or REQUIRED_COLUMNS:
        required = REQUIRED_COLUMNS[table]
        if not sources.exists(table):
            problems.append((table, "", "missing table", "", ""))
            continue
        found = {f.name: f.dataType.simpleString() for f in sources[table].schema.fields}
        for column, expected in required:
            if column not in found:
                problems.append((table, column, "missing column", expected, ""))
            elif found[column] != expected:
                problems.append((table, column, "wrong type", expected, found[column]))
    return problems


PROBLEM_SCHEMA = (
    "table_name string, column_name string, problem string, expected_type string, found_type string"
)


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row per missing table, missing column or column of the wrong type."""
    problems = schema_problems(SourceTables(spark, folder))
    return spark.createDataFrame(problems, PROBLEM_SCHEMA)
