"""The whole corpus pipeline on made-up documents, and on empty tables."""

from __future__ import annotations

import random

import corpus_pipeline


def corpus(folder, spark, rows, items):
    write = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    write("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(r[0], 1, 0) for r in rows if r[0] is not None and r[0] < 60], "doc_id long, quality int, toxic int")
    write("benchmark", items, "item_id long, text string")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefghij", k=5)) for _ in range(3000)]
    text = lambda n: " ".join(r.choices(words, k=n))
    texts = [text(120) for _ in range(100)]
    item = text(40)
    texts += [texts[3] + " " + text(5), texts[4] + " " + item, text(100) + " mail jo.doe@example.com today", "too short", None, texts[3]]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    out = {x["doc_id"]: x for x in corpus_pipeline.run(spark, corpus(tmp_path, spark, rows, [(1, item)])).collect()}
    assert set(range(100)) - set(out) <= {4} and not set(out) & {100, 101, 103, 104, 105}
    assert out[102]["size"] == 103
    assert abs(sum(x["taken"] for x in out.values()) - sum(x["size"] for x in out.values())) < 200


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(tmp_path, spark, [], [])).count() == 0
