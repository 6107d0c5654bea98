"""Prepares a document corpus for language-model training, stage by stage.

Each stage works on all the documents its predecessor kept and is written as
Parquet before the next one starts, so a run that stops can be resumed there. The
last stage gives training windows in pieces, with token ids; ``packing.windows`` joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jobs, personal_data, quality_rules, repeats, secret_scan, simhash
from strata.llm.staging import corpus_table, finish_step, finished_steps
from strata.workspace import new_workspace


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there, brought up to date with the changed texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality_rules.passing(docs, jobs.trusted_documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, limit=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts strings of 200 bytes that occur twice out of the texts."""
    return _counted(repeats.drop_repeats(docs, width=200))


def personal_details(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and passwords and keys by ``<secret>``."""
    clean = personal_data.redacted(docs, personal_data.trained_judge(docs))
    return _counted(secret_scan.redacted(clean, secret_scan.evidence_limit(docs)))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the texts' tokens into training windows."""
    return jobs.sequence_pieces(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", personal_details),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over ``documents``; the last one's table.

    With a ``folder``, a run that stopped goes on after the last stage that finished
    there. Use one folder for one state of the tables.
    """
    folder = (folder or new_workspace(spark, "corpus")).rstrip("/")
    finished = finished_steps(spark, folder)
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = finished.get(name) or finish_step(stage(spark, docs, tables_dir), folder, name)
        docs = spark.read.parquet(path)
    return docs
