"""Periodic runs against a search over every start and period; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from caseclock.llm import jobs, periodic


def all_runs(words):
    n, found = len(words), {}
    for p in range(1, n // 3 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def collapsed(words, runs):
    dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    out = [None, "", " \n\t\x0b", "a " * 23, "a " * 24, "A a " * 12, "é b\x0cc\x1cd\n" * 9, "x y " * 40_000]
    for _ in range(300):
        letters, words = r.choice(("a", "ab", "abc", "abcdefghijklmnopqrstuvwxyz")), []
        while len(words) < r.choice((10, 60, 400)):
            part = [r.choice(letters) for _ in range(r.randint(1, r.choice((3, 12, 60))))]
            words += part * r.randint(1, 6) + part[:r.randrange(len(part))]
        out.append(r.choice((" ", "\n")).join(words))
    return out


def test_every_run_and_the_text_without_repeats(spark, texts):
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts * 2)], "doc_id long, text string, runs string, collapsed int")
    rows = {r["doc_id"]: r for r in periodic.collapse_runs(docs).collect()}
    assert len(rows) == 2 * len(texts)
    for i, t in enumerate(texts * 2):
        words = [w for w in (t or "").encode().split()]
        runs = all_runs(words) if len(words) < 10_000 else [(0, len(words), 2)]
        assert [tuple(r) for r in rows[i]["runs"]] == runs, i
        assert rows[i]["collapsed"] == collapsed([w.decode() for w in words], runs)
    assert sum(len(r["runs"]) for r in rows.values()) > 200


def test_digest_names_the_strongest_run(spark):
    docs = spark.createDataFrame([(1, "p q r " * 9 + "z " + "s " * 30), (2, "no run"), (3, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in jobs.summarised_runs(docs).collect()}
    assert rows[1][1:6] == (2, 28, 30, 1, 30_000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert rows[3]["runs_sha256"] == rows[3]["collapsed_sha256"]
    assert jobs.summarised_runs(docs.limit(0)).count() == 0
