"""Length histogram, mix, URL rules and languages on small made-up rows."""

from __future__ import annotations

import base64
import random

from pyspark.sql import functions as F

from caseclock.llm import hosts, jobs, language, mixing, token_counts


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 7, 5000, 5000, 9000]
    h = token_counts.length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "length long"))
    for r in h.collect():
        assert r.n_longer == sum(n > r.length for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
    assert token_counts.totals_at(h, 10).first().truncated_tokens == sum(min(n, 10) for n in lengths)
    assert token_counts.length_quantile(h, 0.5).first()[0] == 7


def test_mix_comes_near_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 50)) if i % 97 else None, (None, "a", "b", "b", "b")[i % 5]) for i in range(2000)]
    out = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(out) == 2000 and (out["taken"] <= 3 * out["size"]).all()
    by = out.groupby(out["source"].fillna("none")).agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert ((by["taken"] - by["target"]).abs() <= 0.01 * by["target"] + 30).all() and (by["size"] == by["source_size"]).all()


def test_url_rules(spark):
    rules = [hosts.Rule("org/", "allow"), hosts.Rule("example.org/es/", "block")]
    urls = {"http://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "x://b.org/#t": ("b.org", "/", "org/", "allow"),
            "http://b.org": ("b.org", "", None, "allow"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert got == urls


def test_sites_under_one_public_suffix_earn_their_own_reputation(spark):
    pages = [("shop.bad.co.uk", True)] * 40 + [("a.good.co.uk", False)] * 40 + [("new.bad.co.uk", None), ("new.good.co.uk", None), ("co.uk", None), ("", None), ("x.net", None)]
    frame = spark.createDataFrame(pages, "host string, bad boolean")
    suffixes = spark.createDataFrame([("uk",), ("co.uk",), ("co.uk",)], "suffix string")
    domains = {r["host"]: (r["domain"], r["suffix"]) for r in hosts.with_domain(frame.select("host").distinct(), suffixes).collect()}
    assert domains == {"shop.bad.co.uk": ("bad.co.uk", "co.uk"), "new.bad.co.uk": ("bad.co.uk", "co.uk"), "a.good.co.uk": ("good.co.uk", "co.uk"),
                       "new.good.co.uk": ("good.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "": ("", ""), "x.net": ("x.net", "net")}
    apart = {r["host"]: r["bad_share"] for r in hosts.host_reputation(frame, suffixes=suffixes).collect()}
    assert apart["new.bad.co.uk"] > 0.8 and apart["new.good.co.uk"] < 0.2
    assert len(apart) == len(domains)
    together = {r["host"]: r["bad_share"] for r in hosts.host_reputation(frame, suffixes=suffixes.limit(0)).collect()}
    assert together["new.bad.co.uk"] == together["new.good.co.uk"]


def test_languages_are_told_apart(spark):
    words = {"xx": ["abra", "cada", "bara"], "yy": ["zolto", "moltz", "tolz"]}
    rows = [(k, " ".join(w[(i + j) % 3] for j in range(12))) for k, w in words.items() for i in range(30)]
    model = language.train_languages(spark.createDataFrame(rows, "lang string, text string"))
    docs = spark.createDataFrame([("xx", "BARA, cada!"), ("yy", "moltz zolto " * 60_000), ("und", None), ("und", "12 ..")], "want string, text string")
    assert language.identify(docs, model).where(F.col("want") != F.col("lang_pred")).count() == 0
    assert language.identify(docs, None).where("lang_pred = 'und'").count() == 4


def test_a_large_language_does_not_displace_a_small_one(spark):
    r = random.Random(5)
    large = [("xx", " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(200))) for _ in range(60)]
    small = [("yy", f"zolto moltz tolz {w}") for w in ("zolm", "motz", "lotz")]
    model = language.train_languages(spark.createDataFrame(large + small, "lang string, text string"), language.LanguageParameters(max_sequences=50))
    assert model.langs == ["xx", "yy"]
    docs = spark.createDataFrame([("xx", large[0][1]), ("yy", "moltz zolto")], "want string, text string")
    assert language.identify(docs, model).where("want != lang_pred").count() == 0


def test_texts_in_an_unknown_language_are_not_accepted(spark):
    r = random.Random(6)
    text = lambda words: " ".join(r.choices(words, k=40))
    known = {"xx": ["abra", "cada", "bara", "dabra"], "yy": ["zolto", "moltz", "tolz", "lomt"]}
    model = language.train_languages(spark.createDataFrame([(k, text(w)) for k, w in known.items() for _ in range(200)], "lang string, text string"))
    docs = spark.createDataFrame([(True, text(w)) for w in known.values() for _ in range(50)] + [(False, text(["quie", "pife", "weki"]))] * 5, "known boolean, text string")
    rows = language.identify(docs, model).collect()
    assert not any(x["accepted"] for x in rows if not x["known"]) and sum(x["accepted"] for x in rows if x["known"]) >= 90


def test_sources_smaller_than_a_block_come_near_their_targets(spark):
    sizes = [120, *(i % 7 + 2 for i in range(400))]
    docs = [(f"s{i:05d}", n) for i, n in enumerate(sizes) for _ in range(300 if i == 0 else 2)]
    rows = [(k, " ".join(["w"] * n), s) for k, (s, n) in enumerate(docs)]
    out = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), mixing.MixParameters(slots=500)).toPandas()
    total, weight = sum(n for _, n in docs), {f"s{i:05d}": i % 3 + 1 for i in range(len(sizes))}
    most = out.groupby("source")["size"].sum() * 3
    low, high = 0.0, 1e6  # the common level at which all targets together give the total
    for _ in range(100):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(most[s], level * w) for s, w in weight.items()) < total else (low, level)
    got = out.groupby("source")["taken"].sum()
    assert all(abs(got[s] - min(most[s], level * w)) <= max(1, 0.01 * most[s]) for s, w in weight.items())
    assert (out["taken"] <= 3 * out["size"]).all()


def test_token_counts_equal_plain_encoding():
    known = [bytes([b]) for b in range(256)] + [b"  ", b" x", b"\n ", b"    ", b"12"]
    ranks = b"\n".join(base64.b64encode(x) + b" %d" % i for i, x in enumerate(known))
    encoding, unsplit = token_counts.load_encoding(ranks), token_counts.load_encoding(ranks, r"[\s\S]+")
    r = random.Random(7)
    blank = lambda n: "".join(r.choices(" \n\t", k=n))
    for text in ("", "a", blank(10_001), "a b" + blank(12_000) + "c", "x " * 60_000 + blank(11_000) + " é", "a\n" + " " * 20_000 + "1 2"):
        assert token_counts.token_count(encoding, unsplit, text) == len(encoding.encode_ordinary(text))
    assert token_counts.token_count(encoding, unsplit, "a" + " " * 2_000_000 + "b") > 2


def test_site_rules_of_the_page_job(spark, tmp_path):
    urls = ["https://example.org/en/12", "https://www.example.org/en/2", "https://a.example.org/es/x", "http://x.com/fr/", "http://x.com/de/1?q", "http://y.net/en/1"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = sorted(jobs.judged_urls(spark, str(tmp_path)).collect())
    assert [(r["rule"], r["verdict"]) for r in rows[:5]] == [
        ("example.org/en/1", "block"), ("org/", "allow"), ("example.org/es/", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
    assert rows[5]["rule"] is None
