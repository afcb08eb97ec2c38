"""The corpus pipeline: each stage reads the table that the stage before it wrote.

Stages take (spark, documents, folder) and return a DataFrame; `run` stores every stage's result
as Parquet in the cluster's shared folder. A null text fails the quality rules; documents without a
doc_id are compared with nothing and stay; repeated rows are near copies of each other only if their
ids differ. Further columns pass through all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseclock.llm import benchmark, jobs, mixing, private, quality, similar
from caseclock.llm.membership import rows_without
from caseclock.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules or read unlike the trusted ones."""
    model = quality.fit_quality(docs, jobs.trusted_documents(spark, folder))
    return quality.keep_good(docs, model)


#: Near copies share four fifths of their five-word runs, such as a text and its copy with a fifth more added.
NEAR_COPIES = similar.JoinParameters(width=5, percent=80)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies."""
    groups = similar.similar_documents(docs.select("doc_id", "text"), NEAR_COPIES)
    return rows_without(docs, stored(groups.where("component_id != doc_id").select("doc_id").distinct(), "near-copies"), "doc_id")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a test item."""
    return benchmark.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind and counts characters anew."""
    found = stored(private.add_candidates(docs.select("doc_id", "text")).drop("text"), "private-candidates")
    out = private.redact(docs, private.fit_spans(found))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of every remaining document the training mix takes."""
    return mixing.mix_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_copies),
    ("private data", hide_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last stage's stored result."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
