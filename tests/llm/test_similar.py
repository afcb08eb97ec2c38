"""Similarity join, components and benchmark leaks against brute force. All texts are made up."""

from __future__ import annotations

import random
import re

import corpus_pipeline
import numpy as np

from caseclock.llm import benchmark, similar
from caseclock.operators.components import components

BLANK = re.compile("[^\x20\x09-\x0D]+")


def lower(t):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in t)


def shingles(t):
    w = BLANK.findall(lower(t or ""))
    return {tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) >= 4 else ({tuple(w)} if w else set())


def smallest_reachable(ids, links):
    out = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(out[a], out[b])
            if (out[a], out[b]) != (m, m):
                out[a] = out[b] = m
                changed = True
    return out


def corpus():
    r = random.Random(3)
    vocabulary = ["the", "of", "é", "and"] * 20 + ["".join(r.choices("abcdefg", k=r.randint(3, 9))) for _ in range(400)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one two three", "é b c d", "É b c d"]
    passage = " ".join(r.choices(vocabulary, k=30))
    for size in (12, 60, 200):
        for _ in range(8):
            base = r.choices(vocabulary, k=size)
            texts += [" ".join(base), "  ".join(base).upper(), " ".join(base) + "\n" + passage]
            for edits in (1, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[r.randrange(size)] = r.choice(vocabulary)
                texts.append(" ".join(copy))
    r.shuffle(texts)
    return texts


def test_components_match_every_pair(spark):
    texts = corpus()
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for p in (similar.JoinParameters(), similar.JoinParameters(block_shingles=4000, leaf=4, common_share=0.05)):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_documents(docs, p).collect()}
        assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_texts_go_only_to_the_groups_they_need(spark):
    met = [(1, 10, 200, 60), (2, 10, 200, 3), (3, 10, 200, 2), (4, 10, 200, 1), (1, 11, 200, 4), (1, 12, 8, 1), (2, 12, 8, 1)]
    got = similar._needed_groups(spark.createDataFrame(met, "home long, id long, n long, c long"))
    assert {(r["id"], r["home"]) for r in got.collect()} == {(10, 1), (10, 2), (12, 1), (12, 2)}


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (3, None)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys((90, 95, 100), 90)}


def test_alignment_matches_full_table():
    r = random.Random(5)
    for _ in range(60):
        a, b = ([r.randrange(4) for _ in range(r.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1][j + 1] = max(0, table[i][j] + (1 if a[i] == b[j] else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
        assert benchmark.align(np.array(a), np.array(b))[0] == max(map(max, table))


def test_edited_copies_are_found_and_clean_documents_stay(spark):
    r = random.Random(8)
    make = lambda n: ["".join(r.choices("abcdefghij", k=r.randint(1, 7))) for _ in range(n)]
    items = [make(n) for n in (15, 30, 60)]
    docs, want = [(0, None), (1, ""), (2, "a b")], set()
    for k, item in enumerate(items):
        for edits in (0, 1, 3):
            copy = [w for i, w in enumerate(item) if edits == 0 or i % (len(item) // edits) != 2]
            docs.append((len(docs), " ".join(make(50) + [w.upper() + "," for w in copy] + make(20))))
            want.add((len(docs) - 1, k))
        docs.append((len(docs), " ".join(make(300))))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(9, None), (10, "")], "item_id long, text string")
    for p in (benchmark.LeakParameters(), benchmark.LeakParameters(items_per_pass=2)):
        assert {(x["doc_id"], x["item_id"]) for x in benchmark.find_leaks(table, tests, p).collect()} == want
    kept = {x["doc_id"] for x in benchmark.without_leaks(table, tests).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in want}


def test_pipeline_drops_a_copy_with_a_fifth_more_text(spark):
    base, other = [f"word{i}" for i in range(100)], [f"other{i}" for i in range(100)]
    texts = [base, base + [f"more{i}" for i in range(20)], other, other + [f"more{i}" for i in range(40)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()} == {0, 2, 3}
