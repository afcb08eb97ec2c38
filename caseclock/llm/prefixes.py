"""Conversation prefix trie: which openings conversations share, and how much text that saves.

Every turn becomes a fixed-width id, so a conversation is a byte string. Distinct ones are dealt by range
to adaptive radix trees, which compress unshared stretches and emit a node only where a whole turn ends.
Neighbouring ranges share the prefixes of the strings at their border; those nodes' sums are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseclock.llm.storage import stored

#: Bytes of a turn id: a digest of role and text.
WIDTH = 16
#: Turns that one tree holds on average.
TREE_TURNS = 50_000
#: Conversation ids are first joined within ranges of so many, then range by range.
ID_RANGE = 4096

NOTHING = hashlib.sha256(b"").hexdigest()
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, shared binary, parent_shared binary")


class Node:
    """A tree node behind the bytes `edge`. Its layout grows with its children.

    Up to 16 children are found in a list of their bytes, up to 48 through a table of places, and more
    lie in 256 slots.
    """

    __slots__ = ("edge", "row", "keys", "below", "found")

    def __init__(self, edge: bytes, row: int = -1):
        self.edge, self.row, self.keys, self.below, self.found = edge, row, bytearray(), [], None

    def child(self, byte: int) -> Node | None:
        if len(self.below) == 256:
            return self.below[byte]
        place = self.keys.find(byte) if len(self.keys) <= 16 else self.keys[byte] - 1
        return self.below[place] if place >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        if len(self.below) == 256:
            self.below[byte] = node
        elif len(self.below) < 16:
            self.keys.append(byte)
            self.below.append(node)
        else:
            if len(self.below) == 16:
                table = bytearray(256)
                for place, key in enumerate(self.keys):
                    table[key] = place + 1
                self.keys = table
            if len(self.below) < 48:
                self.below.append(node)
                self.keys[byte] = len(self.below)
            else:
                self.below = [self.below[place - 1] if place else None for place in self.keys]
                self.below[byte] = node

    def children(self) -> list[Node]:
        return [x for x in self.below if x is not None]


def shared_bytes(a: bytes, at: int, b: bytes) -> int:
    """How many bytes `a` from `at` on and `b` have in common."""
    if a.startswith(b, at):
        return len(b)
    n, most = 0, min(len(a) - at, len(b))
    while n + 64 <= most and a[at + n:at + n + 64] == b[n:n + 64]:
        n += 64
    while n < most and a[at + n] == b[n]:
        n += 1
    return n


def build_tree(paths: list[bytes]) -> Node:
    """The radix tree of distinct byte strings; a node's `row` is the place of the string that ends there."""
    root = Node(b"")
    for row, path in enumerate(paths):
        node, at = root, 0
        while True:
            edge = node.edge
            common = shared_bytes(path, at, edge)
            if common < len(edge):
                lower = Node(edge[common + 1:], node.row)
                lower.keys, lower.below = node.keys, node.below
                node.edge, node.row, node.keys, node.below = edge[:common], -1, bytearray(), []
                node.add(edge[common], lower)
            at += common
            if at == len(path):
                node.row = row
                break
            below = node.child(path[at])
            if below is None:
                node.add(path[at], Node(path[at + 1:], row))
                break
            node, at = below, at + 1
    return root


def _prefix_digests(path: bytes, turns: int) -> list[bytes]:
    """Digests of the first 0 to `turns` turns."""
    state = hashlib.md5()
    out = [state.digest()]
    for k in range(turns):
        state.update(path[k * WIDTH:(k + 1) * WIDTH])
        out.append(state.digest())
    return out


def tree_nodes(paths: list[bytes], lengths: list[list[int]], counts: list[int], first_ids: list[int], ends: list[str],
               before: bytes | None, after: bytes | None) -> dict[str, list]:
    """One entry per distinct prefix of the sorted, distinct `paths`, with sums over the conversations below it.

    `before` and `after` are the strings that come next to `paths` in the whole table. Prefixes shared with
    them get a digest; what the neighbour before counts is left out here, so the entries can be added up.
    """
    common = lambda a, b: shared_bytes(a, 0, b) // WIDTH
    known = -1 if before is None else common(before, paths[0])
    goes_on = -1 if after is None else common(after, paths[-1])
    digests = (_prefix_digests(paths[0], known), _prefix_digests(paths[-1], goes_on))
    sums = np.concatenate([[0], np.cumsum(np.concatenate([np.asarray(x, np.int64) for x in lengths]))])
    offset = np.concatenate([[0], np.cumsum([len(x) for x in lengths])])[:-1]

    order, todo = [], [(build_tree(paths), -1)]
    while todo:
        node, above = todo.pop()
        end = above + 1 + len(node.edge) if above >= 0 else len(node.edge)
        order.append((node, above, end))
        todo += [(x, end) for x in node.children()]
    names = ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "shared")
    out, parent = {n: [] for n in names}, []
    for node, above, end in reversed(order):  # children come before their parents
        below = [x.found for x in node.children()]
        # Conversations, smallest id, all their text, text of distinct nodes, leaves, own children, their entries, any string, first one, last one.
        n, least, text, fresh, leaves, kids = (sum(b[i] for b in below) if i != 1 else min((b[1] for b in below), default=None) for i in range(6))
        entries = [e for b in below for e in b[6]]
        row = node.row if node.row >= 0 else below[0][7]
        first, last = any(b[8] for b in below) or node.row == 0, any(b[9] for b in below) or node.row == len(paths) - 1
        if node.row >= 0:
            r = node.row
            n, least = n + counts[r], first_ids[r] if least is None else min(least, first_ids[r])
            text += counts[r] * int(sums[offset[r] + len(lengths[r])] - sums[offset[r]])
        for depth in range(end // WIDTH, above // WIDTH, -1):
            mine = not (first and depth <= known)
            shared_next = last and depth <= goes_on
            start = int(offset[row])
            earlier = int(sums[start + max(depth - 1, 0)] - sums[start])
            own = int(sums[start + depth] - sums[start]) - earlier
            fresh += own if mine else 0
            leaves += 0 if entries or shared_next else 1
            ending = node.row >= 0 and depth * WIDTH == end
            values = (least, depth, n, kids, leaves, text - n * earlier - fresh, ends[node.row] if ending else None,
                      digests[0][depth] if not mine else digests[1][depth] if shared_next else None)
            here = len(parent)
            for name, v in zip(names, values):
                out[name].append(v)
            parent.append(None)
            for e in entries:
                parent[e] = here
            entries, kids = [here], int(mine)
        node.found = (n, least, text, fresh, leaves, kids, entries, row, first, last)
        for x in node.children():
            x.found = None
    out["parent_conv_id"] = [None if p is None else out["conv_id"][p] for p in parent]
    out["parent_shared"] = [None if p is None else out["shared"][p] for p in parent]
    return out


def _joined_ids(paths: DataFrame) -> DataFrame:
    """Distinct paths with how many conversations take each, the smallest id, and a digest of all their ids.

    Ids are sorted and joined within ranges, then digested range by range, so a path that very many
    conversations share never needs all of them at once.
    """
    ranges = (paths.groupBy(F.unhex(F.md5("path")).alias("key"), F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.any_value("path").alias("path"), F.any_value("lengths").alias("lengths"), F.count("*").alias("n"),
                   F.min("conv_id").alias("conv_id"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "lengths", "n", "conv_id", "ends_sha256"]
        types = [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
        key, kept, n, digest = None, None, 0, None
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if r["key"] != key:
                    if key is not None:
                        done.append((*kept[:2], n, kept[2], digest.hexdigest()))
                    key, kept, n, digest = r["key"], (r["path"], r["lengths"], r["conv_id"]), 0, hashlib.sha256()
                else:
                    digest.update(b",")
                n += r["n"]
                digest.update(r["ids"].encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*done)) or [[]] * 5, types)], names)
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((*kept[:2], n, kept[2], digest.hexdigest()), types)], names)

    return (ranges.repartition("key").sortWithinPartitions("key", "range")
            .mapInArrow(fold, "path binary, lengths array<int>, n long, conv_id long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    `turns` holds conv_id, turn, role and text; turns follow their number, null first, equal ones their
    digest. Null roles and texts count as empty, rows without conv_id are ignored. `members` may name further
    conversations (conv_id) without any turn. Columns: conv_id (the smallest that starts so), depth in turns,
    parent_conv_id (null for the empty sequence), n_convs, n_children, n_leaves (sequences below that nothing
    continues), saved_tokens (characters below that copies repeat) and ends_sha256, a digest of the ids of the
    conversations that end here. Repeated rows are turns of their own; an empty table gives no rows. One
    conversation's turn ids, not its texts, must fit a row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    name = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", name.alias("id"), F.length(text).alias("length")).alias("t"))
    if members is not None:
        rows = rows.union(members.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType)))
    paths = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
             .select(F.col("conv_id").cast("long"), F.unhex(F.array_join("t.id", "")).alias("path"), F.col("t.length").alias("lengths")))
    distinct = stored(_joined_ids(paths), "distinct-paths")
    total = distinct.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    ranges = stored(distinct.repartitionByRange(max(1, total // TREE_TURNS), "path").withColumn("part", F.spark_partition_id()), "path-ranges")
    by_part = Window.orderBy("part")  # a row per tree
    borders = (ranges.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
               .select("part", F.lag("high").over(by_part).alias("before"), F.lead("low").over(by_part).alias("after")))

    def grow(own: pa.Table, border: pa.Table) -> pa.Table:
        own = own.sort_by("path")
        column = lambda c: own[c].to_pylist()
        found = tree_nodes(column("path"), column("lengths"), column("n"), column("conv_id"), column("ends_sha256"),
                           border["before"][0].as_py(), border["after"][0].as_py())
        return pa.table({f.name: pa.array(found[f.name], f.type) for f in node_type})

    text_columns, bytes_columns = ("ends_sha256",), ("shared", "parent_shared")
    node_type = [pa.field(c, pa.string() if c in text_columns else pa.binary() if c in bytes_columns else pa.int64())
                 for c in (x.split()[0] for x in _NODE.split(", "))]
    nodes = stored(ranges.groupBy("part").cogroup(borders.groupBy("part")).applyInArrow(grow, _NODE), "trie-nodes")
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    split = stored(nodes.where("shared is not null").groupBy("shared", "depth")
                   .agg(F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *totals,
                        F.max("ends_sha256").alias("ends_sha256"), F.max("parent_shared").alias("parent_shared")), "border-nodes")
    whole = nodes.where("shared is null").unionByName(split)
    above = split.select(F.col("shared").alias("parent_shared"), F.col("conv_id").alias("parent_conv_id"))
    linked = whole.where("parent_shared is null").unionByName(whole.where("parent_shared is not null").drop("parent_conv_id").join(above, "parent_shared"))
    return linked.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
