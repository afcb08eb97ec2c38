"""Conversations rebuilt from quotes. All messages are made up."""

from __future__ import annotations

import re

from caseclock.llm.quotations import RANGES, _with_range, build_conversations
from pyspark.sql import functions as F


def quote(text):
    return re.sub("(?m)^", "> ", text)


def test_threads_come_back_in_order_without_quotes(spark):
    turns = {0: ["Hello", "Hi,\nwhat is it?", "A bill", "Paid"], 1: ["Hello", "Go away"], 2: ["No answer"], 3: [f"turn {i}" for i in range(30)]}
    rows, want = [], set()
    for c, own in turns.items():
        for i, t in enumerate(own):
            body = t + ("\n" + quote(own[i - 1]) if i else "") + ("\n" + quote(quote(own[i - 2])) if i > 1 else "")
            rows.append((c * 5000 + i, "u", body))
            want.add((c * 5000 + i, c * 5000, i, c * 5000 + i - 1 if i else None, t))
    rows += [(90_000, "u", None), (90_001, "u", "> never sent"), (None, "u", "Hello")]
    want |= {(90_000, 90_000, 0, None, None), (90_001, 90_001, 0, None, ""), (None, None, 0, None, "Hello")}
    table = spark.createDataFrame(rows, "message_id long, position string, text string")
    got = {(r["message_id"], r["conversation_id"], r["position"], r["parent_id"], r["text"]) for r in build_conversations(table).collect()}
    assert got == want


def test_partial_quotes_find_their_message(spark):
    rows = {1: "First point\n\nSecond point\n\nThird point", 2: "Other matter", 3: "Second point",
            10: "Yes\n" + quote("Second point\n\nThird point"),                       # part of 1, though 3 is later
            11: quote("First point") + "\nNo\n" + quote("Other matter"),               # two messages: the later one
            12: "Why?\n" + quote("Yes")}                                               # without the older quote
    table = spark.createDataFrame(list(rows.items()), "message_id long, text string")
    got = {r["message_id"]: r["parent_id"] for r in build_conversations(table).collect()}
    assert got == {1: None, 2: None, 3: None, 10: 1, 11: 2, 12: 10}


def test_ranges_hold_many_messages_whatever_their_distance(spark):
    rows = spark.range(20_000).select((F.col("id") * (1 << 20)).alias("message"))
    sizes = [r["count"] for r in _with_range(rows).groupBy("range").count().collect()]
    assert len(sizes) <= RANGES and max(sizes) < 3 * 20_000 / RANGES


def test_empty_table(spark):
    assert build_conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0
