"""Conversation prefixes against a plain dictionary of all prefixes; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from caseclock.llm import prefixes


def plain_trie(conversations):
    """Every prefix with its members, then the sums by walking up from each node."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for p, own in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(own) - 1) * (len(p[-1][1]) if p else 0)
    ends = lambda p: ",".join(map(str, sorted(c for c in members[p] if len(conversations[c]) == len(p))))
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(ends(p).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("turns_per_tree", [40, 50_000])
def test_every_prefix(spark, monkeypatch, turns_per_tree):
    monkeypatch.setattr(prefixes, "TREE_TURNS", turns_per_tree)
    monkeypatch.setattr(prefixes, "ID_RANGE", 16)
    r = random.Random(turns_per_tree)
    talks = {0: [], 7: [], -3: [("user", "hi")]}
    for c in range(10, 260):
        other = talks[r.choice(list(talks))]
        new = [(r.choice(("user", "assistant")), r.choice(("", "é", "yes", "no", "why?"))) for _ in range(r.randint(0, 5))]
        talks[c] = other[:r.randint(0, len(other))] + new
    talks |= {300 + i: [("user", f"opening {i}")] for i in range(70)} | {400: [("user", "long")] * 150}
    rows = [(c, i, role, text or None, 0) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "nobody", 0)], "conv_id long, turn long, role string, text string, depth int")
    found = prefixes.prefix_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found.collect()) == plain_trie(talks)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_trie(turns).count() == 0
