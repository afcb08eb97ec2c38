"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised on their own, so few centroids name very many cells. A query walks
the centroid pairs in order of their summed distance, from a heap, until the cells behind it hold a share of
all vectors; their entries are ranked by exact distance. The share is measured on a sample: it is small where
vectors form groups and large where they fill the space evenly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseclock.llm.storage import stored


@dataclass(frozen=True)
class NeighbourParameters:
    count: int = 10
    #: Centroids of each half; the index has the square of it as cells.
    centroids: int = 64
    #: Vectors that the centroids and the walked share are fitted on. All vectors are indexed.
    sample: int = 10_000
    trial_queries: int = 500
    #: Share of the sample's true neighbours that the walk must reach.
    reached: float = 0.97
    #: Fewest vectors that a walk covers; smaller tables are searched whole.
    min_entries: int = 2_000
    #: Vectors, and queries, that one task compares; further ones are dealt to further tasks.
    block: int = 50_000


@dataclass(frozen=True)
class MultiIndex:
    left: np.ndarray
    right: np.ndarray
    #: Share of all vectors that a walk covers.
    share: float

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return squared_distances(vectors[:, :half], self.left), squared_distances(vectors[:, half:], self.right)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(d.argmin(axis=1) if d.shape[1] else np.zeros(len(vectors), np.int64) for d in self.distances(vectors))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


def walk(left: np.ndarray, right: np.ndarray, held: np.ndarray, entries: float) -> Iterator[tuple[int, int]]:
    """Centroid pairs by summed distance, until their cells hold so many entries; empty cells are passed over."""
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    near, far = left[a].tolist(), right[b].tolist()
    a, b = a.tolist(), b.tolist()
    heap, seen = [(near[0] + far[0], 0, 0)], 0
    while heap and seen < entries:
        _, i, j = heapq.heappop(heap)
        if j + 1 < len(b):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
        if n := int(held[a[i], b[j]]):
            seen += n
            yield a[i], b[j]


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centres by k-means; a centre that loses all its points stays where it is."""
    distinct = np.unique(points, axis=0)
    centres = np.random.default_rng(3).permutation(distinct)[:count].copy()
    for _ in range(rounds):
        own = squared_distances(points, centres).argmin(axis=1)
        for k in np.unique(own):
            centres[k] = points[own == k].mean(axis=0)
    return centres


def fit_index(sample: np.ndarray, p: NeighbourParameters = NeighbourParameters()) -> MultiIndex:
    """Centroids of both halves, and the share that trial queries from the sample must walk."""
    half = sample.shape[1] // 2
    index = MultiIndex(_centroids(sample[:, :half], p.centroids), _centroids(sample[:, half:], p.centroids), 1.0)
    i, j = index.cells(sample)
    held = np.zeros((len(index.left), len(index.right)), np.int64)
    np.add.at(held, (i, j), 1)
    tried = sample[:p.trial_queries]
    needed = []
    for at, (row, left, right) in enumerate(zip(squared_distances(tried, sample), *index.distances(tried))):
        row[at] = np.inf
        nearest = np.argsort(row)[:min(p.count, len(sample) - 1)]
        reach = (left[:, None] + right)[i[nearest], j[nearest]]
        before = np.sort((left[:, None] + right)[i, j])
        needed.append(np.searchsorted(before, reach, "right") / len(sample))
    needed = np.concatenate(needed) if needed else np.zeros(0)
    return MultiIndex(index.left, index.right, float(np.quantile(needed, p.reached)) if len(needed) else 1.0)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest_in_block(count: int):
    """Ranks the vectors of one left centroid's block for the queries that walk through it."""
    def rank(key, entries: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"k1": [], "k2": [], "score": [], "ids": []}
        if entries.num_rows and queries.num_rows:
            x, right, ids = _matrix(entries["vector"]), entries["j"].to_numpy(), entries["ids"].to_pylist()
            least = np.array([i[0] for i in ids])
            order = np.argsort(right, kind="stable")
            x, right, least = x[order], right[order], least[order]
            squares = (x * x).sum(axis=1)
            q, keys = _matrix(queries["vector"]), (queries["k1"].to_numpy(), queries["k2"].to_numpy())
            for at, cells in enumerate(queries["cells"].to_pylist()):
                bounds = zip(np.searchsorted(right, cells), np.searchsorted(right, cells, "right"))
                rows = np.concatenate([np.arange(a, b) for a, b in bounds])
                if not len(rows):
                    continue
                about = squares[rows] - 2 * x[rows] @ q[at]
                if len(rows) > count:  # rounding must not decide, so all that are about as near stay
                    limit = np.partition(about, count - 1)[count - 1]
                    rows = rows[about <= limit + 1e-9 * (abs(limit) + q[at] @ q[at])]
                gap = x[rows] - q[at]
                score = np.sqrt((gap * gap).sum(axis=1))
                for k in np.lexsort((least[rows], score))[:count]:
                    for name, v in zip(out, (keys[0][at], keys[1][at], score[k], ids[order[rows[k]]])):
                        out[name].append(v)
        return pa.table({n: pa.array(v, t) for (n, v), t in zip(out.items(), (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64())))})
    return rank


def nearest_neighbours(vectors: DataFrame, is_query: Column, p: NeighbourParameters = NeighbourParameters(),
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, key, score): for each row that `is_query` selects, its nearest other rows.

    The score is the Euclidean distance in double precision; ties go to the smaller key. Keys are integers.
    Equal vectors are searched once, whatever their number, and every copy gets its answers. Null keys, and
    vectors that are null, zero, hold null or non-finite numbers, or have another length than most, take no
    part. Small tables give all there are; an empty one gives none.
    """
    spark, more = vectors.sparkSession, p.count + 1  # one more than asked for, as a query may find itself
    v = F.col(vector)
    rows = vectors.where(F.col(key).isNotNull() & _usable(v)).select(F.col(key).cast("long").alias("id"), v.alias("vector"), is_query.alias("asks"))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = sizes["n"] if sizes else 0
    rows = rows.where(F.size("vector") == width).withColumns({"k1": F.xxhash64("vector"), "k2": F.xxhash64(F.lit(1), "vector")})
    first = F.row_number().over(Window.partitionBy("k1", "k2").orderBy("id"))
    classes = stored(rows.withColumn("place", first).where(F.col("place") <= more).groupBy("k1", "k2")
                     .agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    queries = rows.where("asks").select(F.col("id").alias("query_id"), "k1", "k2")
    sample = classes.select("vector").orderBy(F.xxhash64("k1", "k2")).limit(p.sample).toArrow()["vector"]
    if not len(sample):
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    index = fit_index(_matrix(sample), p)
    known = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i, j = known.value.cells(_matrix(batch["vector"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(i, pa.int32()), pa.array(j, pa.int32())], [*batch.schema.names, "i", "j"])

    indexed = stored(classes.mapInArrow(place, f"{_fields(classes)}, i int, j int"), "multi-index")
    held = np.zeros((len(index.left), len(index.right)), np.int64)
    for r in indexed.groupBy("i", "j").count().collect():  # at most one row per centroid pair
        held[r["i"], r["j"]] = r["count"]
    entries = max(p.min_entries, index.share * held.sum())

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {n: [] for n in ("row", "i", "cells")}
            for row, (left, right) in enumerate(zip(*known.value.distances(_matrix(batch["vector"])))):
                cells: dict[int, list[int]] = {}
                for i, j in walk(left, right, held, entries):
                    cells.setdefault(i, []).append(j)
                found["row"] += [row] * len(cells)
                found["i"] += cells
                found["cells"] += map(sorted, cells.values())
            chosen = batch.take(pa.array(found["row"], pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(found["i"], pa.int32()), pa.array(found["cells"], pa.list_(pa.int32()))],
                                             ["k1", "k2", "vector", "i", "cells"])

    asked = indexed.join(queries.select("k1", "k2").distinct(), ["k1", "k2"], "left_semi").select("k1", "k2", "vector")
    routes = stored(asked.mapInArrow(route, f"{_fields(asked)}, i int, cells array<int>"), "query-routes")
    blocks = lambda counts: F.create_map(*(F.lit(int(x)) for i, n in enumerate(counts) for x in (i, -(-n // p.block) or 1)))[F.col("i")]
    asks = np.zeros(len(index.left), np.int64)
    for r in routes.groupBy("i").count().collect():
        asks[r["i"]] = r["count"]
    entry_blocks, query_blocks = blocks(held.sum(axis=1)), blocks(asks)
    own = lambda n: F.pmod(F.xxhash64("k1"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = indexed.withColumn("b", own(entry_blocks)).withColumn("c", every(query_blocks)).select("i", "b", "c", "j", "vector", "ids")
    right = routes.withColumn("c", own(query_blocks)).withColumn("b", every(entry_blocks)).select("i", "b", "c", "k1", "k2", "vector", "cells")
    near = (left.groupBy("i", "b", "c").cogroup(right.groupBy("i", "b", "c"))
            .applyInArrow(_nearest_in_block(more), "k1 long, k2 long, score double, ids array<long>"))
    best = F.row_number().over(Window.partitionBy("k1", "k2").orderBy("score", F.get("ids", F.lit(0))))
    answers = (near.withColumn("place", best).where(F.col("place") <= more).groupBy("k1", "k2")
               .agg(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(F.col("score").alias("score"), i.alias("id"))))).alias("found"))
               .select("k1", "k2", F.slice(F.sort_array("found"), 1, more).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, p.count)
    return (queries.join(answers, ["k1", "k2"]).select("query_id", F.posexplode(others).alias("place", "x"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("x.id").alias(key), "x.score"))


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
