"""From raw documents to packed training sequences.

Each stage reads what the one before it stored.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.columns import materialize, table
from cohortlens.llm.decontamination import decontaminate
from cohortlens.llm.line_dedup import remove_repeated_lines
from cohortlens.llm.near_dedup import keep_one_of_each
from cohortlens.llm.packing import pack_sequences
from cohortlens.llm.quality import keep_good


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels table, accepts."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document or line has already."""
    return _counted(remove_repeated_lines(docs))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are alike by 0.8 or more."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages: contaminated ones go, single passages are cut out."""
    return _counted(decontaminate(docs, table(spark, sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all remaining documents, packed into sequences."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with n_chars brought up to date, if they have it."""
    return docs.selectExpr(*[f"length(text) AS {c}" if c == "n_chars" else f"`{c}`" for c in docs.columns]) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of the folder; the result of the last."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
