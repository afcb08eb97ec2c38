"""N-gram Jaccard join: links all documents whose word-shingle sets are similar enough.

Texts with equal sets are joined first. Two sets above the threshold must share several of their
rarest shingles, so documents that share enough of them meet in groups named by these shingles. Inside a group a
signature tree holds OR-combined bitmaps and size ranges; walking it against itself prunes node
pairs whose largest possible overlap is too small, and what is left is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseclock.llm import words
from caseclock.llm.membership import rows_without
from caseclock.llm.storage import stored
from caseclock.operators.components import components


#: Size of the bitmap that keeps unconcerned texts out of the last join: 2 MB.
FILTER_BITS = 24


@dataclass(frozen=True)
class JoinParameters:
    width: int = 4
    #: Link when 100 * intersection >= percent * union.
    percent: int = 85
    #: Shingles in at least this share of all documents count as common and are compared last.
    common_share: float = 0.001
    #: A group with more shingles is dealt out as pairs of blocks of about this size.
    block_shingles: int = 2_000_000
    leaf: int = 64


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text, longest wording first.

    The high byte falls with a shingle's length in bytes: long wordings are rare, so sorting brings
    the telling shingles to the front. A text of fewer words is one shingle; without words, none.
    """
    for _, data, starts in words.text_blocks(column):
        hashes, lengths, at = words.word_hashes(data, starts)
        total = np.concatenate([[0], np.cumsum(lengths)])
        joined = words.runs(hashes, width)
        rank = np.uint64(127) - np.minimum(total[width:] - total[:-width], 508)[:len(joined)].astype(np.uint64) // np.uint64(4) if len(joined) else joined
        joined = (rank << np.uint64(56)) | (joined >> np.uint64(8))
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= width:
                s = np.sort(joined[a:b - width + 1])
                yield s[np.concatenate([[True], s[1:] != s[:-1]])]
            else:
                yield words.runs(hashes[a:b], b - a) >> np.uint64(8) | np.uint64(int(b - a) << 56) if b > a else np.zeros(0, np.uint64)


def _common_shingles(docs: DataFrame, n_docs: int, p: JoinParameters) -> np.ndarray:
    """Shingles of at least `common_share` of the documents, sorted.

    A shingle that frequent overall is as frequent in some part of the corpus, so each part reports
    only its own frequent ones. There are at most (mean set size / common_share) of them.
    """
    def count(batches):
        held, n = [], 0
        def report():
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(3, p.common_share * len(held))
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])
        for batch in batches:
            for s in shingle_sets(batch.column(0), p.width):
                held.append(s)
                n += len(s)
                if n >= 2_000_000:
                    yield report()
                    held, n = [], 0
        if held:
            yield report()

    least = max(8, p.common_share * n_docs)
    rows = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def least_shared(n):
    """How many of its first shingles a set of `n` shares with every similar one; works on columns too."""
    return 1 + (F.floor(n / 20) if isinstance(n, Column) else n // 20)


def _signatures(docs: DataFrame, common: np.ndarray, p: JoinParameters) -> DataFrame:
    """Per document: set size, a 128-bit key of its set, and the shingles one of which a similar set must share."""
    known = docs.sparkSession.sparkContext.broadcast(common)
    top = np.uint64(1 << 63)

    def sign(batches):
        index = words.HashIndex(known.value)
        for batch in batches:
            sizes, one, two, heads = [], [], [], []
            for s in shingle_sets(batch.column(1), p.width):
                n = len(s)
                sizes.append(n)
                mixed = words.mix(s)
                one.append(np.add.reduce(mixed, dtype=np.uint64))
                two.append(np.bitwise_xor.reduce(words.mix(mixed + np.uint64(n))) if n else np.uint64(0))
                keep = n + p.percent * n // -100 + least_shared(n) if n else 0
                usual, _ = index.find(s)
                if len(usual):
                    s = s.copy()
                    s[usual] |= top
                    s.sort()
                heads.append(s[:keep].view(np.int64))
            ends = np.cumsum([0, *map(len, heads)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)), pa.array(np.array(two, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(heads)))], ["id", "n", "k1", "k2", "head"])

    return docs.select("id", "text").mapInArrow(sign, "id long, n long, k1 long, k2 long, head array<long>")


class SignatureTree:
    """Documents' bitmaps in leaves of similar size; upper nodes OR four nodes and span their sizes."""

    def __init__(self, sets: list[np.ndarray], leaf: int):
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(np.ceil(np.log2(4 * self.sizes.max())), 9, 16))
        self.maps = np.zeros((len(sets), bits), bool)
        for row, s in zip(self.maps, sets):
            row[(s % np.uint64(bits)).astype(np.int64)] = True
        self.maps = np.packbits(self.maps, axis=1).view(np.uint64)
        self.lost = self.sizes - np.bitwise_count(self.maps).sum(axis=1, dtype=np.int64)  # shingles that share a bit
        cuts = range(0, len(sets), leaf)
        level = [(i, min(i + leaf, len(sets)), ()) for i in cuts]
        while len(level) > 1:
            level = [(g[0][0], g[-1][1], tuple(g)) for g in (level[i:i + 4] for i in range(0, len(level), 4))]
        self.root = level[0]
        self.summaries: dict = {}

    def summary(self, node):
        key = node[:2]
        if key not in self.summaries:
            a, b = key
            self.summaries[key] = (np.bitwise_or.reduce(self.maps[a:b]), int(self.sizes[a]), int(self.sizes[b - 1]), int(self.lost[a:b].max()))
        return self.summaries[key]

    def may_link(self, x, y, percent: int) -> bool:
        """False if no two documents under the nodes can overlap enough. `sets` come sorted by size."""
        mx, lo_x, hi_x, lost_x = self.summary(x)
        my, lo_y, hi_y, lost_y = self.summary(y)
        if 100 * hi_x < percent * lo_y or 100 * hi_y < percent * lo_x:
            return False
        most = int(np.bitwise_count(mx & my).sum()) + min(lost_x, lost_y)
        return (100 + percent) * most >= percent * (lo_x + lo_y)

    def forest(self, percent: int) -> np.ndarray:
        """The component number of each document; pairs that are connected already are not compared."""
        group = np.arange(len(self.sets))
        todo = [(self.root, self.root)]
        while todo:
            x, y = todo.pop()
            members = np.r_[group[x[0]:x[1]], group[y[0]:y[1]]]
            if (members == members[0]).all() or not self.may_link(x, y, percent):
                continue
            if x[2] or y[2]:
                xs, ys = x[2] or (x,), y[2] or (y,)
                todo += [(a, b) for a in xs for b in ys if a[0] <= b[0]] if x is y else [(a, b) for a in xs for b in ys]
                continue
            i, j = np.arange(x[0], x[1]), np.arange(y[0], y[1])
            shared = np.bitwise_count(self.maps[i][:, None] & self.maps[j][None]).sum(axis=2, dtype=np.int64)
            most = shared + np.minimum(self.lost[i][:, None], self.lost[j][None])
            enough = (100 + percent) * most >= percent * (self.sizes[i][:, None] + self.sizes[j][None])
            a, b = np.nonzero(enough & (group[i][:, None] != group[j][None]))
            order = np.argsort(-shared[a, b], kind="stable")
            for u, v in zip(i[a[order]], j[b[order]]):
                if group[u] == group[v]:
                    continue
                s, t = self.sets[u], self.sets[v]
                both = np.concatenate([s, t])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(both) - common):
                    group[group == group[v]] = group[u]
        return group


def _probably_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Leaves out most rows whose id is not in `ids`, by a bitmap of fixed size that goes to every task.

    Each id sets one of 2**FILTER_BITS bits, so the rows that stay hold all rows with a listed id.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(1 << FILTER_BITS).cast("long"))
    packed = (ids.select(slot.alias("s")).distinct().groupBy(F.shiftright("s", 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(s & 63 as int))")).alias("bits")).toPandas())
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[packed["word"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.int64)
    known = rows.sparkSession.sparkContext.broadcast(table)

    def search(batches):
        for batch in batches:
            s = batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array((known.value[s >> 6] >> (s & 63) & 1).astype(bool)))

    return rows.where("id is not null").select("id", "text", slot.alias("s")).mapInArrow(search, "id long, text string")


def _needed_groups(met: DataFrame) -> DataFrame:
    """The groups (home, id, n) in which a document has to be compared, of those that it shares `c` shingles with.

    Similar sets meet in at least `least_shared` shingles of the larger one. Each of the two may leave its
    smallest groups while these hold less than half of that, and both still meet in another group.
    """
    own = Window.partitionBy("id", "n")
    return (met.withColumn("all", F.sum("c").over(own)).withColumn("upto", F.sum("c").over(own.orderBy("c", "home").rowsBetween(Window.unboundedPreceding, 0)))
            .where((F.col("all") >= least_shared(F.col("n"))) & (2 * F.col("upto") >= least_shared(F.col("n")))).select("home", "id", "n"))


def _links_in_group(p: JoinParameters):
    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [s for chunk in table["text"].chunks for s in shingle_sets(chunk, p.width)]
        order = np.lexsort((ids, [len(s) for s in sets]))
        ids, tree = ids[order], SignatureTree([sets[i] for i in order], p.leaf)
        group = tree.forest(p.percent)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        linked = least[group] != ids
        return pa.table({"a": ids[linked], "b": least[group][linked]})
    return link


def similar_documents(docs: DataFrame, p: JoinParameters = JoinParameters(), text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_shingles and component_id, the smallest key reachable by links.

    Null texts and texts without words have no shingles and are linked with nothing. Keys are
    integers; rows that repeat a key all stay and count as one document. Null keys are not linked.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(_signatures(rows, _common_shingles(rows, rows.count(), p), p), "shingle-signatures")
    sets = signed.where("n > 0 and id is not null").withColumn("set", F.struct("id", "n", "k1", "k2"))
    classes = stored(sets.groupBy("n", "k1", "k2").agg(F.min("id").alias("rep")), "equal-sets")
    copies = stored(sets.drop("head").join(classes, ["n", "k1", "k2"]).where("id != rep").select("set"), "copied-sets")
    heads = rows_without(sets, copies, "set").select("id", "n", F.explode("head").alias("shingle"))
    shared = stored(heads.groupBy("shingle").agg(F.count("*").alias("c"), F.min("id").alias("home")).where("c > 1").select("shingle", "home"), "shared-shingles")
    met = stored(heads.join(shared, "shingle").groupBy("home", "id", "n").agg(F.count("*").alias("c")), "groups")
    met = stored(_needed_groups(met), "near-groups")
    blocks = (met.groupBy("home").agg(F.ceil(F.sum(F.col("n") + 500) / p.block_shingles).alias("m"), F.count("*").alias("c"))
              .where("c > 1").drop("c"))
    dealt = (met.join(blocks, "home").withColumn("own", F.pmod(F.xxhash64("id"), "m"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("m") - 1)))
             .select("id", "home", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = (dealt.join(_probably_in(rows, met), "id").groupBy("home", "i", "j").applyInArrow(_links_in_group(p), "a long, b long"))
    joined = components(links).withColumnRenamed("id", "rep")
    found = stored(classes.join(joined, "rep", "left").select("n", "k1", "k2", F.coalesce("component", "rep").alias("component")), "set-components")
    return (signed.select("id", "n", "k1", "k2").join(found, ["n", "k1", "k2"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")))
