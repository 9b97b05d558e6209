"""Structured Streaming jobs that keep study stages current as files arrive.

Each job reads a folder of Parquet files as a file stream (in arrival order,
up to ``maxFilesPerTrigger`` files per micro-batch) and folds every micro-batch into
a stored, keyed stage table with :mod:`cohortlens.streaming.incremental`.
Progress lives in the stream's checkpoint folder: a restart continues with
the first unprocessed file.  A micro-batch that is replayed after a failure
is merged again with the same idempotent merge, so rows are neither lost nor
counted twice.  Nothing is dropped for lateness: every merge is exact over
all rows seen, whatever their event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import cohort as C
from cohortlens.plans import outcome as O
from cohortlens.session import materialize
from cohortlens.sources.buckets import BucketStore
from cohortlens.sources.stages import StageStore
from cohortlens.streaming import incremental as I


#: Every batch rewrites the stage table once, so a batch takes many files.
FILES_PER_BATCH = 1000


def _file_stream(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    schema = spark.read.parquet(folder).schema
    # As a pattern that only this path fits, a single file can be streamed as well as a folder.
    if not set("*?[{") & set(folder):
        folder = f"{folder.rstrip('/')[:-1]}[{folder.rstrip('/')[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def maintain_outcome(spark: SparkSession, cohort: DataFrame, kdigo_folder: str, store: StageStore,
                     checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the incident kidney injury outcome current while staging rows stream in."""
    stream = _file_stream(spark, kdigo_folder, files_per_batch).select("stay_id", "charttime", "aki_stage")
    _run(stream, lambda batch, _id: I.fold_outcome(store, cohort, batch), checkpoint)
    return store.read("outcome")


def maintain_outcome_in_state(spark: SparkSession, cohort: DataFrame, kdigo_folder: str, store: BucketStore,
                              checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the incident kidney injury outcome current, with each stay's events in Spark's streaming state.

    The state holds one small row per stay with an event: its first time and highest stage.  A batch
    puts out the stays that it touches, and of the stored table only the buckets in which one of them
    differs are written again.  Late rows count like all others, and repeated ones change nothing.
    Stays without an event are in the table from the start, even if no staging row ever arrives.
    """
    name = "outcome"
    stream = _file_stream(spark, kdigo_folder, files_per_batch)

    def put(rows: DataFrame) -> None:
        snapshot = store.latest()
        if name in snapshot.tables:
            rows = rows.exceptAll(store.read(snapshot, name))
        rows = materialize(rows, "outcome-updates")
        if not rows.isEmpty() or name not in snapshot.tables:
            store.replace(snapshot, name, rows, rows, "stay_id")
            store.commit(snapshot)

    def handle(events: DataFrame, _id: int) -> None:
        events = materialize(events, "touched-outcomes")
        put(O.outcome_from_events(cohort.join(events, "stay_id", "left_semi"), events))

    if name not in store.latest().tables:
        put(O.outcome_from_events(cohort, O.aki_events(cohort, spark.createDataFrame([], stream.schema))))
    _run(O.aki_events(cohort, stream), handle, checkpoint, mode="update")
    return store.read(store.latest(), name)


def maintain_baseline_creatinine(spark: SparkSession, stays: DataFrame, lab_dictionary: DataFrame,
                                 labs_folder: str, store: StageStore, checkpoint: str,
                                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep each stay's baseline creatinine current while lab results stream in."""
    stream = _file_stream(spark, labs_folder, files_per_batch).select(
        "subject_id", "itemid", "charttime", "valuenum"
    )
    _run(stream, lambda batch, _id: I.fold_baseline_creatinine(store, stays, batch, lab_dictionary),
         checkpoint)
    return store.read("baseline_creatinine")


def maintain_exposure(spark: SparkSession, cohort: DataFrame, items: DataFrame, orders_folder: str,
                      infusions_folder: str, store: StageStore, checkpoint: str,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep baseline beta-blocker exposure flags current from two streams.

    Orders and infusions are unioned into one stream of tagged rows, so one
    checkpoint tracks the progress of both sources.
    """
    orders = _file_stream(spark, orders_folder, files_per_batch).select(
        F.lit("order").alias("kind"), "hadm_id", F.lit(None).cast("bigint").alias("stay_id"),
        F.lit(None).cast("bigint").alias("itemid"), "starttime", "drug",
    )
    infusions = _file_stream(spark, infusions_folder, files_per_batch).select(
        F.lit("infusion").alias("kind"), F.lit(None).cast("bigint").alias("hadm_id"), "stay_id",
        "itemid", "starttime", F.lit(None).cast("string").alias("drug"),
    )

    def handle(batch: DataFrame, _id: int) -> None:
        I.fold_exposure(
            store,
            cohort,
            batch.filter(F.col("kind") == "order").select("hadm_id", "starttime", "drug"),
            batch.filter(F.col("kind") == "infusion").select("stay_id", "itemid", "starttime"),
            items,
        )

    _run(orders.unionByName(infusions), handle, checkpoint)
    return store.read("exposure")


def maintain_funnel(spark: SparkSession, changelog_folder: str, store: StageStore, checkpoint: str,
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the attrition funnel current from a change log of flagged stays.

    The latest version of every stay (highest ``seq``) is kept; the funnel is
    recomputed from those versions with one aggregate after each micro-batch,
    so superseded rows never count.
    """
    stream = _file_stream(spark, changelog_folder, files_per_batch)

    def handle(batch: DataFrame, _id: int) -> None:
        latest = I.fold_flag_versions(store, batch)
        store.write("funnel", C.attrition_funnel(latest.where("NOT removed")))

    _run(stream, handle, checkpoint)
    return store.read("funnel")
