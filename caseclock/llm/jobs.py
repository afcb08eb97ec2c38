"""The corpus operators applied to the shared tables: one function (spark, folder) -> DataFrame each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseclock.llm import (benchmark, hosts, language, mixing, neighbours, periodic, private, quality, secrets, similar, spans,
                           token_counts)
from caseclock.llm.storage import stored


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that reviewers marked as good and not toxic."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, rule result, likelihood score and verdict of every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = quality.fit_quality(docs, trusted_documents(spark, folder))
    return quality.judge_quality(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr_score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    return mixing.mix_documents(documents(spark, folder)).drop("source")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded lengths of all documents with running totals for every context limit."""
    return token_counts.length_histogram(token_counts.encoded_lengths(documents(spark, folder)))


#: The site lists' rules: whole suffixes first, then single sites and sections.
URL_RULES = [hosts.Rule("org/", "allow"), hosts.Rule("example.org/es/", "block"), hosts.Rule("example.org/en/1", "block"),
             hosts.Rule("com/fr/", "allow"), hosts.Rule("com/de/", "block")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return hosts.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_low")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document, with how many of them are copied examples or look live."""
    found = secrets.find_secrets(documents(spark, folder))
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind).alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "opaque")
    return found.select(
        "doc_id", *map(of_kind, secrets.KINDS[:3]),
        F.sha2(spans.joined_text(base), 256).alias("base_sha256"), spans.joined_text(F.col("secrets")).alias("spans"),
        count(lambda s: s["copied"]).alias("n_copied"), count(lambda s: ~s["copied"]).alias("n_live"))


def found_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data spans of every document."""
    found = stored(private.add_candidates(documents(spark, folder).select("doc_id", "text")).drop("text"), "private-candidates")
    chosen = found.select("doc_id", private.private_spans(private.fit_spans(found)).alias("all"))
    base = F.filter("all", lambda s: s["rank"] < len(private.KINDS))
    of_kind = lambda kind: F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return chosen.select(
        "doc_id", *map(of_kind, private.KINDS),
        F.sha2(spans.joined_text(base), 256).alias("base_sha256"), spans.joined_text(F.col("all")).alias("spans"))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    `accepted` is false where the text reads like none of the learned languages.
    """
    docs = documents(spark, folder).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    train = docs.where("not coalesce(held_out, true) and lang is not null").select("lang", "text")
    model = language.train_languages(train)
    return language.identify(docs.select("doc_id", "text", "held_out"), model).drop("text", "nats")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that copy a benchmark item, with the item, the score and the place."""
    return benchmark.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-identical documents that each document belongs to."""
    return similar.similar_documents(documents(spark, folder))


def summarised_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the most repetitive one, and digests of all runs and of the text without repeats."""
    stronger = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))
    best = F.col("best")
    return (periodic.collapse_runs(docs).withColumn("best", F.aggregate("runs", none, stronger))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.floor(1000 * best["length"] / best["period"]).cast("long").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
