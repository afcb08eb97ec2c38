"""Quotation linking: rebuilds conversations from messages that quote what they answer.

A reply repeats all or some paragraphs of the message it answers one quote level deeper. Hashes of
the normalised quoted paragraphs therefore name the original. Links between messages give the
conversations, and every message keeps only its own words.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseclock.llm.mixing import running_start
from caseclock.llm.storage import stored
from caseclock.operators.components import components

_MARKS = r"^(?:[\x20\t]*>)"

#: Messages are numbered within so many consecutive order numbers, then across them.
CHUNK = 4096
#: Messages are searched within so many ranges of about equally many passages, then across them.
RANGES = 512


def passage(text: Column, level: int) -> Column:
    """The lines behind exactly `level` quote marks, without the marks; empty if there are none."""
    lines = F.split(F.coalesce(text, F.lit("")), "\r?\n", -1)
    own = F.filter(lines, lambda x: x.rlike(f"{_MARKS}{{{level}}}(?![\\x20\\t]*>)"))
    return F.trim(F.array_join(F.transform(own, lambda x: F.regexp_replace(x, f"{_MARKS}{{{level}}}\\x20?", "")), "\n"))


def paragraph_hashes(text: Column, level: int) -> Column:
    """Hashes of the paragraphs behind exactly `level` quote marks, without regard to case and white space.

    Blank lines and lines of other levels end a paragraph.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\r?\n", -1)
    own = F.transform(lines, lambda x: F.when(x.rlike(f"{_MARKS}{{{level}}}(?![\\x20\\t]*>)"), F.regexp_replace(x, f"{_MARKS}{{{level}}}", "")).otherwise(""))
    plain = F.transform(F.split(F.array_join(own, "\n"), r"\n\s*\n", -1), lambda x: F.lower(F.regexp_replace(x, r"\s+", "")))
    return F.transform(F.filter(plain, lambda x: x != ""), lambda x: F.xxhash64(x))


def _runs(hashes: Column) -> Column:
    """One hash for every run of 1, 2, 4, 8 ... neighbouring paragraphs."""
    n = F.size(hashes)
    of_width = lambda w: F.transform(F.sequence(F.lit(1), n - w + 1), lambda i: F.xxhash64(F.slice(hashes, i, w)))
    widths = F.transform(F.sequence(F.lit(0), F.floor(F.log2(n)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.when(n > 0, F.array_distinct(F.flatten(F.transform(widths, of_width)))).otherwise(F.array().cast("array<bigint>"))


def _keys(own: Column, context: Column) -> Column:
    """Search keys of a passage: its runs alone, and together with what the passage answers."""
    runs = _runs(own)
    return F.when(F.size(context) > 0, F.concat(runs, F.transform(runs, lambda h: F.xxhash64(h, context)))).otherwise(runs)


def _with_range(rows: DataFrame) -> DataFrame:
    """Adds `range`, which grows with the message number; gaps between the numbers do not matter."""
    cuts = rows.agg(F.percentile_approx("message", [i / RANGES for i in range(1, RANGES)], 20 * RANGES)).first()[0]
    splits = [-math.inf, *sorted({float(c) for c in cuts or [0]}), math.inf]
    at = rows.withColumn("_at", F.col("message").cast("double"))
    return Bucketizer(splits=splits, inputCol="_at", outputCol="range").transform(at).drop("_at")


def quoted_messages(messages: DataFrame, order: str = "message_id", text: str = "text") -> DataFrame:
    """Rows (message, parent): each reply and the earlier message that it quotes.

    Every quoted run of paragraphs proposes the latest earlier message with the same words. The
    parent is the proposed message with the most quoted paragraphs; among equals, one whose own
    quotes stand at the second level, then the latest. Quotes of unknown messages give no row.
    Very common passages are searched range by range of the order, then over one row per range, so
    no task holds all messages with the same words.
    """
    levels = stored(messages.select(F.col(order).cast("long").alias("message"), *(paragraph_hashes(F.col(text), k).alias(f"l{k}") for k in range(3)))
                    .where("message is not null"), "paragraphs")
    rows = _with_range(stored(
        levels.select("message", F.explode(_keys(F.col("l0"), F.col("l1"))).alias("key"), F.lit(True).alias("original"))
        .union(levels.select("message", F.explode(_keys(F.col("l1"), F.col("l2"))), F.lit(False))), "passages"))
    last = F.max(F.when(F.col("original"), F.col("message")))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("key", "range").agg(last.alias("last")).select("key", "range", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy("key", "range").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    proposed = stored(rows.withColumn("near", last.over(within)).where("not original").join(carried, ["key", "range"])
                      .select("message", F.coalesce("near", "carried").alias("parent")).where("parent is not null")
                      .groupBy("message").agg(F.collect_set("parent").alias("parents")), "proposed-parents")
    rivals = (proposed.where(F.size("parents") > 1).select("message", F.explode("parents").alias("parent"))
              .join(levels.select("message", F.col("l1").alias("quoted"), F.col("l2").alias("deeper")), "message")
              .join(levels.select(F.col("message").alias("parent"), "l0", "l1"), "parent"))
    rank = F.struct(F.size(F.array_intersect("quoted", "l0")), F.arrays_overlap("deeper", "l1"), "parent")
    return (proposed.where(F.size("parents") == 1).select("message", F.get("parents", F.lit(0)).alias("parent"))
            .union(rivals.groupBy("message").agg(F.max_by("parent", rank).alias("parent"))))


def build_conversations(messages: DataFrame, order: str = "message_id", text: str = "text") -> DataFrame:
    """Adds conversation_id, position and parent_id to every message, and drops the quotes from its text.

    `order` is an integer that grows with time. A conversation is named by its first message;
    positions count from 0 in time order, so answers follow what they answer. Messages that quote
    nothing known start their own conversation. Null texts stay null; messages without an order number
    stay alone, with null conversation and position 0. Added columns replace input columns of the same name.
    """
    replies = stored(quoted_messages(messages, order, text), "replies")
    groups = components(replies.select(F.col("message").alias("a"), F.col("parent").alias("b")))
    at = F.col(order).cast("long")
    joined = (messages.drop("conversation_id", "position", "parent_id").withColumn("_c_at", at)
              .join(replies.select(F.col("message").alias("_c_at"), F.col("parent").alias("parent_id")), "_c_at", "left")
              .join(groups.select(F.col("id").alias("_c_at"), "component"), "_c_at", "left")
              .withColumns({"conversation_id": F.coalesce("component", "_c_at"), text: F.when(F.col(text).isNotNull(), passage(F.col(text), 0)),
                            "_c_chunk": F.coalesce(F.floor(F.col("_c_at") / CHUNK), F.lit(0)), "_c_one": F.lit(1).cast("long")}))
    return (running_start(joined, "conversation_id", "_c_chunk", ["_c_at"], "_c_one", "position")
            .withColumn("position", F.when(F.col("conversation_id").isNull(), 0).otherwise(F.col("position")))
            .drop("_c_at", "_c_chunk", "_c_one", "component"))
