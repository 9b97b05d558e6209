"""Secret scanning with a ledger of texts that were scanned before.

Every text is a blob, named by its SHA-256.  The ledger holds one row for each
blob and rule version that was scanned, with the places found.  A scan reads
only blobs that a rule version has not seen, however many documents or earlier
versions of them hold the same text, and joins the findings back to all of them.
Ids are compared first, so that texts stay where they are when few are new.
Only DataFrame operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.columns import document_key, folder_of, materialize, table


@dataclass(frozen=True)
class Rule:
    """A pattern and the least length of one of its groups; a shorter match is consumed but not reported.

    Change ``version`` with the pattern, so that known blobs are scanned again.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
_SPANS = "array<struct<start:int,end:int>>"


def _places(rule: Rule, whole: Column, value: Column, between: Column) -> Column:
    """Where the matches lie, in code points: the texts between the matches add up to the offsets."""
    step = F.transform(
        whole, lambda m, i: F.struct(F.length(F.get(between, i)).alias("gap"), F.length(m).alias("n"), (F.length(F.get(value, i)) >= rule.least).alias("ok"))
    )
    walked = F.aggregate(
        step, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found")),
        lambda a, s: F.struct(
            (a["at"] + s["gap"] + s["n"]).alias("at"),
            F.when(s["ok"], F.array_append(a["found"], F.struct((a["at"] + s["gap"]).alias("start"), (a["at"] + s["gap"] + s["n"]).alias("end"))))
            .otherwise(a["found"]).alias("found"),
        ),
    )
    return F.when(F.size(whole) > 0, walked["found"]).otherwise(F.array().cast(_SPANS))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows: ``blob_id``, ``rule`` and ``spans``; none if nothing was scanned yet."""
    try:
        return spark.read.parquet(path).select("blob_id", "rule", "spans")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"blob_id string, rule string, spans {_SPANS}")


def _blob_id() -> Column:
    return F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)


def scan_new_blobs(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan each distinct text for the rule versions that have not seen it, and enter the findings."""
    spark = documents.sparkSession
    names = F.array(*[F.lit(r.name) for r in rules])
    seen = read_ledger(spark, ledger).groupBy("blob_id").agg(F.collect_set("rule").alias("seen"))
    # Copies are reduced to one document by their ids alone; only the keys of texts to scan go on.
    ids = documents.select(_blob_id().alias("blob_id"), document_key().alias("doc_key")).groupBy("blob_id").agg(F.min("doc_key").alias("doc_key"))
    missing = F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))
    unseen = materialize(ids.join(seen, "blob_id", "left").select("doc_key", missing.alias("missing")).where(F.size("missing") > 0), "unseen-texts")
    blobs = (
        documents.select(document_key().alias("doc_key"), F.coalesce("text", F.lit("")).alias("body"))
        .join(unseen, "doc_key").select(F.sha2("body", 256).alias("blob_id"), "body", "missing")
    )
    for i, rule in enumerate(rules):
        new = F.array_contains("missing", rule.name)
        blobs = blobs.withColumn(f"m{i}", F.when(new, F.regexp_extract_all("body", F.lit(rule.pattern), F.lit(0))))
    found = []
    for i, rule in enumerate(rules):
        whole, any_ = F.col(f"m{i}"), F.size(f"m{i}") > 0
        value = F.when(any_, F.regexp_extract_all("body", F.lit(rule.pattern), F.lit(rule.group))) if rule.group else whole
        blobs = blobs.withColumn(f"v{i}", value).withColumn(f"b{i}", F.when(any_, F.split("body", rule.pattern)))
        found.append(F.struct(F.lit(rule.name).alias("rule"), F.when(whole.isNotNull(), _places(rule, whole, F.col(f"v{i}"), F.col(f"b{i}"))).alias("spans")))
    rows = blobs.select("blob_id", F.explode(F.array(*found)).alias("f")).select("blob_id", "f.*").where("spans IS NOT NULL")
    rows.write.mode("append").parquet(ledger)  # a row that repeats with its id may enter its findings twice


def find_secrets(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start and end, by start and then by the order of the rules) of every row.

    Places count code points, the end is exclusive.  A null text is empty.  Repeated
    rows each get the same secrets, and an empty table has no rows.
    """
    scan_new_blobs(documents, ledger, rules)
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    current = read_ledger(documents.sparkSession, ledger).where(F.col("rule").isin([r.name for r in rules]) & (F.size("spans") > 0))
    by_blob = current.withColumn("nth", F.element_at(order, F.col("rule"))).groupBy("blob_id").agg(
        # A blob that two scans entered at the same time counts once.
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("nth"), s["end"].alias("end"))))))).alias("s")
    )
    secrets = F.transform("s", lambda s: F.struct(F.get(kinds, s["nth"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return documents.select("doc_id", _blob_id().alias("blob_id")).join(by_blob, "blob_id", "left").select(
        "doc_id", F.coalesce(secrets, F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("secrets")
    )


def secret_report(spark, folder: str) -> DataFrame:
    """The secrets of every document of the folder, counted by kind, from a ledger that starts empty."""
    ledger = f"{folder_of(spark)}/secret-ledger-{spark.sql('SELECT uuid()').first()[0]}"
    found = find_secrets(table(spark, folder, "documents"), ledger)
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(_of_kind(r.kind)).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"] == kind)
