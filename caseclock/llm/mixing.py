"""Mixing sources to target weights with a low-discrepancy schedule of equal-token blocks.

Slot k of the schedule falls on the fractional part of k times the golden ratio, mapped through
the sources' cumulative shares, so every prefix of the mix holds each source close to its share.
The r-th slot of a source takes its r-th block of shuffled documents, starting over when all
blocks were used. Where whole blocks end short of a source's target, as for sources smaller than a
block, the words that follow make up the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseclock.llm.storage import stored

GOLDEN = 0.6180339887498949


@dataclass(frozen=True)
class MixParameters:
    #: The schedule's length; a block holds the corpus's tokens divided by it, at least `min_block`.
    slots: int = 1 << 18
    min_block: int = 8
    max_repeats: int = 3
    seed: int = 20
    #: Weights given to the sources in code-point order, repeated; the null source comes last.
    weights: tuple[float, ...] = (1.0, 2.0, 3.0)
    #: Documents and slots are numbered within chunks of about so many rows, then chunk by chunk.
    chunk_rows: int = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab and line breaks; 0 for null."""
    body = F.coalesce(text, F.lit(""))
    return F.size(F.array_remove(F.split(body, r"[\x20\x09-\x0D]+", -1), "")).cast("long")


def capped_targets(sizes: list[int], weights: list[float], max_repeats: int) -> list[float]:
    """Shares the total size by weight; what a source cannot take within `max_repeats` is shared anew."""
    caps = [float(max_repeats * s) for s in sizes]
    out, free = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    left = float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > caps[i]]
        for i in full or free:
            out[i] = caps[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(caps[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return out


def running_start(df: DataFrame, group: str, chunk: str, order: list[str], amount: str, into: str) -> DataFrame:
    """Adds the sum of `amount` over all earlier rows of the same group, in order of chunk, then `order`.

    Rows are summed per chunk first, so no task holds more than one chunk's rows and no group
    is gathered, whatever its share of the table.
    """
    per_chunk = df.groupBy(group, chunk).agg(F.sum(amount).alias("_r_sum"))
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(F.col(group).alias("_r_group"), F.col(chunk).alias("_r_chunk"),
                               F.coalesce(F.sum("_r_sum").over(before), F.lit(0)).alias("_r_before"))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_r_own", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(offsets, F.col(group).eqNullSafe(F.col("_r_group")) & (F.col(chunk) == F.col("_r_chunk")), "left")
            .withColumn(into, F.col("_r_before") + F.col("_r_own"))
            .drop("_r_own", "_r_group", "_r_chunk", "_r_before"))


def schedule(spark: SparkSession, targets: list[float], sizes: list[int], block: int,
             p: MixParameters = MixParameters()) -> DataFrame:
    """The mix as rows (slot, component, block, epoch); `component` is the place in `targets`.

    A slot that would start a source over more than `p.max_repeats` times stays empty.
    """
    total, edges, at = sum(targets), [], 0.0
    for t in targets[:-1]:
        at += t
        edges.append(at / total if total else 1.0)
    point = (F.col("slot") + 0.5) * GOLDEN
    shares = spark.sparkContext.broadcast(np.array(edges))  # eight bytes for each source

    def choose(batches):
        for batch in batches:
            own = np.searchsorted(shares.value, batch["_m_point"].to_numpy(), "right")
            yield pa.RecordBatch.from_arrays([batch["slot"], pa.array(own, pa.int32())], ["slot", "component"])

    slots = (spark.range(-(-sum(sizes) // block)).select(F.col("id").alias("slot"))
             .select("slot", (point - F.floor(point)).alias("_m_point")).mapInArrow(choose, "slot long, component int")
             .withColumns({"_m_chunk": F.floor(F.col("slot") / p.chunk_rows), "_m_one": F.lit(1).cast("long")}))
    of = spark.createDataFrame([(i, max(1, -(-s // block))) for i, s in enumerate(sizes)], "component int, _m_blocks long")
    blocks = F.col("_m_blocks")
    return (running_start(slots, "component", "_m_chunk", ["slot"], "_m_one", "_m_rank").join(of, "component")
            .withColumns({"block": F.pmod("_m_rank", blocks), "epoch": F.floor(F.col("_m_rank") / blocks)})
            .where(F.col("epoch") < p.max_repeats).select("slot", "component", "block", "epoch"))


def mix_documents(docs: DataFrame, p: MixParameters = MixParameters(), text: str = "text",
                  source: str = "source", key: str = "doc_id") -> DataFrame:
    """One row per document: key, source, size in words, source_size, target and taken words.

    Sources are the components of the mix: one row each goes through the driver. A null text has
    no words and is never taken; documents without a source form one component of their own.
    Repeated rows are mixed as separate documents. Documents are shuffled by a hash of key and
    size, so reruns agree.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
                  .withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    totals = sorted(((r["source"], r["size"], r["n"]) for r in
                     rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()),
                    key=lambda t: (t[0] is None, t[0] or ""))
    sizes = [t[1] for t in totals]
    targets = capped_targets(sizes, [p.weights[i % len(p.weights)] for i in range(len(sizes))], p.max_repeats)
    block = max(p.min_block, -(-sum(sizes) // p.slots))
    chunks = max(1, sum(t[2] for t in totals) // p.chunk_rows)
    components = spark.createDataFrame(
        [(t[0], i, t[1], g) for i, (t, g) in enumerate(zip(totals, targets))],
        "source string, component int, source_size long, target double")
    shuffled = F.xxhash64(F.lit(p.seed), "key", "size")
    known = (rows.join(components.withColumnRenamed("source", "_m_name"),
                       F.col("source").eqNullSafe(F.col("_m_name"))).drop("_m_name")
             .withColumn("_m_hash", shuffled)
             .withColumn("_m_chunk", F.pmod(F.shiftright("_m_hash", 8), F.lit(chunks).cast("long"))))
    placed = running_start(known, "component", "_m_chunk", ["_m_hash", "key", "row"], "size", "_m_start")
    first, last = F.floor(F.col("_m_start") / block), F.floor((F.col("_m_start") + F.col("size") - 1) / block)
    pieces = (placed.where("size > 0").select("row", "component", "_m_start", "size", F.explode(F.sequence(first, last)).alias("block"))
              .withColumn("words", F.least(F.col("_m_start") + F.col("size"), (F.col("block") + 1) * block)
                          - F.greatest(F.col("_m_start"), F.col("block") * block)))
    uses = stored(schedule(spark, targets, sizes, block, p).groupBy("component", "block").agg(F.count("*").alias("uses")), "mix-blocks")
    taken = (pieces.join(uses, ["component", "block"]).groupBy("row")
             .agg(F.sum(F.col("words") * F.col("uses")).alias("taken")))
    # A source's slots take its words in order, over and over, so its last place follows from their number.
    slots = uses.groupBy("component").agg(F.sum("uses").alias("_m_slots"))
    blocks, s = F.ceil(F.col("source_size") / block), F.coalesce("_m_slots", F.lit(0))
    reached = F.floor(s / blocks) * F.col("source_size") + F.least(s % blocks * block, "source_size")
    up_to = lambda words: (F.floor(words / F.col("source_size")) * F.col("size")
                           + F.least(F.greatest(words % F.col("source_size") - F.col("_m_start"), F.lit(0)), "size"))
    goal = F.round("target").cast("long")
    rest = (placed.where("size > 0").join(slots, "component", "left")
            .where(reached < goal).select("row", (up_to(goal) - up_to(reached)).alias("rest")).where("rest > 0"))
    taken = taken.union(rest).groupBy("row").agg(F.sum("taken").alias("taken"))
    return (known.join(taken, "row", "left")
            .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
