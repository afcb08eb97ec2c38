"""Quality measures against plain Python, and verdicts on made-up clean and junk texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from caseclock.llm import quality
from pyspark.sql import functions as F

WORD = re.compile("[^\x20\x09-\x0D]+")


def measures(t):
    t = t or ""
    w = WORD.findall(t)
    runs = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    repeated = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in t.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def corpus():
    r = random.Random(1)
    vocabulary = ["".join(r.choices("abcdeé", k=r.randint(1, 6))) for _ in range(300)]
    clean = [" ".join(r.choices(vocabulary, k=r.randint(60, 300))) for _ in range(200)]
    junk = [" | ".join(r.choices(vocabulary, k=100)) for _ in range(20)]
    odd = [None, "", " \n\r\t", "a a a a a a a", "x\n\nx\n x\nx\r\n", "a b c a b c a b", "é b " * 3000, "one\x0btwo\x0cthree"]
    return clean, junk, odd


def test_measures_and_verdicts(spark, corpus):
    clean, junk, odd = corpus
    texts = clean + junk + odd
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    trusted = docs.where("doc_id < 100").select("doc_id")
    model = quality.fit_quality(docs, trusted)
    rows = {r["doc_id"]: r for r in quality.judge_quality(docs, model).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, t in enumerate(texts):
        want = measures(t)
        assert tuple(rows[i][n] for n in names) == want, i
        assert rows[i]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert sum(rows[i]["kept"] for i in range(200)) >= 197
    assert not any(rows[i]["kept"] for i in range(200, len(texts)))
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in rows.items() if r["kept"]}


def test_no_trusted_documents_and_empty_table(spark, corpus):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(corpus[0][:5])], "doc_id long, text string")
    model = quality.fit_quality(docs, docs.limit(0))
    assert quality.judge_quality(docs, model).where("kept").count() == 5
    assert quality.judge_quality(docs.limit(0), quality.fit_quality(docs.limit(0), docs)).count() == 0


def test_threshold_covers_every_held_out_trusted_document(spark):
    ids = spark.range(24_000).select(F.col("id").alias("doc_id"))
    order = F.xxhash64("doc_id")
    odd = ids.where(F.pmod(order, F.lit(5)) == 0).orderBy(order.desc()).first()[0]
    words = lambda stem: F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit(stem), i.cast("string"))), " ")
    trusted = ids.withColumn("text", F.when(F.col("doc_id") == odd, words("rare")).otherwise(words("usual")))
    raw = spark.range(24_000, 24_400).select(F.col("id").alias("doc_id"), words("rare").alias("text"))
    docs = trusted.union(raw)
    model = quality.fit_quality(docs, ids)
    assert quality.judge_quality(docs.where(F.col("doc_id") == odd), model).first()["kept"]
