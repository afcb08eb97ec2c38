"""Quality rules: simple text measures, then a likelihood ratio between trusted and raw text.

The verdict compares two multinomials over hashed words and word pairs: one counted over a
trusted sample, one over the whole corpus. A document's score is the mean log ratio per n-gram,
so long and short documents are judged alike, and every document gets the same threshold: the
lowest score of trusted documents that were not counted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseclock.llm.membership import probably_in
from caseclock.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Low bits of a packed window that hold its place; a text of more words does not fit a row.
PLACE_BITS = 26


@dataclass(frozen=True)
class QualityParameters:
    min_words: int = 50
    max_repeated_percent: int = 50
    buckets: int = 16_384
    #: Occurrences that a bucket must have for its ratio to count half.
    smoothing: float = 8.0
    #: How far below the lowest trusted score a document may lie and still be kept.
    margin: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    #: log(trusted share / corpus share) of each bucket.
    ratios: tuple[float, ...]
    #: Lowest mean log ratio (nats per n-gram) of a kept document.
    threshold: float


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE, -1), "")


def _measures(docs: DataFrame, text: str) -> DataFrame:
    """Adds `_q_words` and the count of symbols and repeated lines."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.withColumns({"_q_words": word_list(F.col(text)), "_q_lines": lines})
            .withColumns({
                "_q_hashes": F.transform("_q_words", lambda w: F.xxhash64(w)),
                "word_chars": F.length(F.array_join("_q_words", "")).cast("long"),
                "n_symbols": F.regexp_count(body, F.lit(SYMBOL)).cast("long"),
                "n_dup_lines": (F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))).cast("long")})
            .drop("_q_words", "_q_lines"))


def _run_hash(hashes: Column, first: Column, place: Column, width: int) -> Column:
    return F.xxhash64(first, *(F.get(hashes, place + k) for k in range(1, width)))


def _run_starts(hashes: Column, width: int) -> Column:
    """The word hashes that start a run of `width` words."""
    return F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds `n_repeat_words`: words inside any three-word window that occurs at least twice.

    Windows are packed as (hash prefix, place) and sorted, which puts equal ones side by side;
    neighbours count only if their words' hashes agree.
    """
    low = (1 << PLACE_BITS) - 1
    h, s = F.col("_q_hashes"), F.col("_q_sorted")
    packed = F.sort_array(F.transform(_run_starts(h, 3), lambda x, i: _run_hash(h, x, i, 3)
                                      .bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    place = lambda x: x.bitwiseAND(F.lit(low)).cast("int")
    alike = lambda x, y: F.slice(h, place(x) + 1, 3) == F.slice(h, place(y) + 1, 3)
    pairs = F.filter(F.transform(
        F.filter(F.sequence(F.lit(0), F.size(s) - 2), lambda i: F.shiftright(F.get(s, i).bitwiseXOR(F.get(s, i + 1)), PLACE_BITS) == 0),
        lambda i: F.array(F.get(s, i), F.get(s, i + 1))), lambda p: alike(F.get(p, F.lit(0)), F.get(p, F.lit(1))))
    places = F.sort_array(F.array_distinct(F.transform(F.flatten(pairs), place)))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate(
        places, start, lambda acc, p: F.struct((acc["n"] + F.least(F.lit(3), p - acc["last"])).alias("n"), p.alias("last")),
        lambda acc: acc["n"])
    return (docs.withColumn("_q_sorted", packed)
            .withColumn("n_repeat_words", F.when(F.size(s) > 1, covered).otherwise(0).cast("long"))
            .drop("_q_sorted"))


def _features(hashes: str, buckets: int) -> Column:
    """Bucket numbers of all words and word pairs."""
    h, n = F.col(hashes), F.lit(buckets).cast("long")
    return F.concat(F.transform(h, lambda x: F.pmod(x, n).cast("int")),
                    F.transform(_run_starts(h, 2), lambda x, i: F.pmod(_run_hash(h, x, i, 2), n).cast("int")))


def fit_quality(docs: DataFrame, trusted: DataFrame, p: QualityParameters = QualityParameters(),
                text: str = "text", key: str = "doc_id") -> QualityModel:
    """Counts both multinomials and finds the threshold.

    The corpus side counts every document. The trusted side counts all documents named by the key
    column of `trusted`, except every fifth by hash: those only set the threshold. Without trusted documents nothing is rejected by score.
    """
    names = stored(trusted.select(F.col(key).alias("_q_key")).where("_q_key is not null").distinct()
                   .withColumn("_q_held", F.pmod(F.xxhash64("_q_key"), F.lit(5)) == 0), "trusted-keys")
    body = docs.select(F.col(key).alias("_q_key"), F.col(text).alias("text"))
    good = body.where(probably_in(F.col("_q_key"), names)).join(names, "_q_key").select("text", "_q_held")
    good = stored(good, "trusted-texts")

    def count(texts: DataFrame, into: str) -> DataFrame:
        hashes = texts.select(F.transform(word_list(F.col("text")), lambda w: F.xxhash64(w)).alias("_q_hashes"))
        return hashes.select(F.explode(_features("_q_hashes", p.buckets)).alias("b")).groupBy("b").agg(F.count("*").alias(into))

    rows = (count(body, "raw").join(count(good.where("not _q_held"), "good"), "b", "left")
            .select("b", "raw", F.coalesce("good", F.lit(0)).alias("good")).collect())  # at most p.buckets rows
    share = sum(r["good"] for r in rows) / max(1, sum(r["raw"] for r in rows))
    out = [0.0] * p.buckets
    for r in rows:
        out[r["b"]] = math.log((r["good"] + p.smoothing) / (r["raw"] * share + p.smoothing))
    scores = judge_quality(good.where("_q_held"), QualityModel(tuple(out), -math.inf), p).select("base_failed", "llr_score")
    lowest = scores.agg(F.min(F.when(~F.col("base_failed"), F.col("llr_score")))).first()[0]
    return QualityModel(tuple(out), -math.inf if lowest is None else lowest - p.margin)


def judge_quality(docs: DataFrame, model: QualityModel, p: QualityParameters = QualityParameters(),
                  text: str = "text") -> DataFrame:
    """Adds the text measures, `base_failed`, `llr_score` and `kept` to every row.

    A null text has no words: it fails the length rule, scores 0 and is not kept. Rows are judged
    alone, so repeated rows get the same verdict. Added columns replace input columns of the same name.
    """
    table = F.split(F.lit(",".join(f"{x:.5g}" for x in model.ratios)), ",").cast("array<double>")  # folded to one constant
    scored = _repeated_words(_measures(docs, text)).withColumn("_q_slots", _features("_q_hashes", len(model.ratios)))
    total = F.aggregate("_q_slots", F.lit(0.0), lambda acc, b: acc + F.get(table, b))
    return (scored.withColumns({
                "n_words": F.size("_q_hashes").cast("long"),
                "llr_score": F.when(F.size("_q_slots") > 0, total / F.size("_q_slots")).otherwise(0.0)})
            .withColumn("base_failed", (F.col("n_words") < p.min_words)
                        | (100 * F.col("n_repeat_words") > p.max_repeated_percent * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("llr_score") >= F.lit(model.threshold)))
            .drop("_q_hashes", "_q_slots"))


def keep_good(docs: DataFrame, model: QualityModel, p: QualityParameters = QualityParameters(), text: str = "text") -> DataFrame:
    """The rows whose verdict is to keep them, with their own columns only."""
    judged = judge_quality(docs.withColumn("_q_row", F.struct(*docs.columns)), model, p, text)
    # Exploding instead of filtering: a filter would move below the measures and repeat them for each use.
    return judged.select("_q_row", F.explode(F.when(F.col("kept"), F.array(F.lit(1))))).select("_q_row.*")
