"""Seamless polygon layers: thins every common border once and keeps all shapes valid.

Borders are cut where more than two of them meet. Both neighbours hold the same run of vertices between two
such places, so it is thinned once. A straight line may replace part of a run only if no vertex of another
border lies between the two. Then lines can't cross, wherever else the layer is thinned, because each keeps to
its side of all others' vertices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseclock.config import TransverseMercator
from caseclock.functions.geo import grid_to_lonlat, to_web_mercator
from caseclock.operators.geometry import mercator, segment_distances
from caseclock.operators.nearest import distance_to_piece, finite_vertices, tiled
from caseclock.session import fresh_folder
from caseclock.sources.tables import publish

#: Tiles in which borders meet the vertices near them, in web-Mercator metres.
TILE = 500.0

_RUN = "key long, part int, ring int, k int, forward boolean, id binary, x array<double>, y array<double>"


def _encloses(run: np.ndarray, points: np.ndarray) -> bool:
    """Whether any point lies between the run and the straight line from its end to its start, or on that line."""
    a, b = run, np.roll(run, -1, axis=0)
    x, y = points[:, :1], points[:, 1:]
    side = (b[:, 0] - a[:, 0]) * (y - a[:, 1]) - (x - a[:, 0]) * (b[:, 1] - a[:, 1])
    turns = ((a[:, 1] <= y) & (b[:, 1] > y) & (side > 0)).sum(axis=1) - ((a[:, 1] > y) & (b[:, 1] <= y) & (side < 0)).sum(axis=1)
    return bool((turns != 0).any() or (segment_distances(points, run[0], run[-1]) < 1e-6).any())


def thin_run(points: np.ndarray, others: np.ndarray, tolerance: float, least: int) -> np.ndarray:
    """Mask of the kept vertices: both ends and, recursively, the farthest one from each line that may not stay.

    A line may not stay if it is farther than the tolerance from a vertex it replaces, or if `others` or the
    rest of the run come between. At least `least` vertices are kept, if there are so many.
    """
    n = len(points)
    keep = np.zeros(n, bool)
    keep[[0, -1]] = True
    todo = [(0, n - 1)]
    while todo or keep.sum() < min(least, n):
        forced = not todo
        if forced:
            kept = np.flatnonzero(keep)
            todo = [max(((i, j) for i, j in zip(kept, kept[1:]) if j > i + 1), key=lambda p: segment_distances(points[p[0] + 1:p[1]], points[p[0]], points[p[1]]).max())]
        i, j = todo.pop()
        if j <= i + 1:
            continue
        away = segment_distances(points[i + 1:j], points[i], points[j])
        middle = i + 1 + int(away.argmax())
        if not forced and away.max() <= tolerance:
            run = points[i:j + 1]
            around = np.concatenate([others, points[:i], points[j + 1:]])
            inside = ((around >= run.min(axis=0)) & (around <= run.max(axis=0))).all(axis=1)
            inside &= (around != run[0]).any(axis=1) & (around != run[-1]).any(axis=1)
            if not inside.any() or not _encloses(run, around[inside]):
                continue
        keep[middle] = True
        todo += [(i, middle), (middle, j)]
    return keep


def _clean_rings(shapes: DataFrame, key: str, grid: TransverseMercator) -> DataFrame:
    """Closed rings in degrees (key, part, ring, v) without immediate repeats; those under three distinct vertices go."""
    def degrees(v: Column) -> Column:
        lon, lat = grid_to_lonlat(v["x"], v["y"], grid)
        return F.struct(lon.alias("x"), lat.alias("y"))
    plain = F.transform(finite_vertices(F.col("v")), lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y")))
    none = F.lit(None).cast("struct<x:double,y:double>")
    steps = F.arrays_zip(F.col("v").alias("p"), F.concat(F.array(none), "v").alias("before"))
    moved = F.filter(steps, lambda s: s["p"].isNotNull() & (s["before"].isNull() | (s["p"] != s["before"])))
    return (shapes.select(F.col(key).cast("long").alias("key"), F.posexplode("coords").alias("part", "rings"))
            .select("key", "part", F.posexplode("rings").alias("ring", "v")).withColumn("v", plain)
            .withColumn("v", F.concat("v", F.slice("v", 1, 1))).withColumn("v", F.transform(moved, lambda s: s["p"]))
            .where(F.size(F.array_distinct("v")) >= 3).withColumn("v", F.transform("v", degrees)))


def _meeting_places(rings: DataFrame) -> DataFrame:
    """Vertices (p) where other than two distinct border lines end."""
    n = F.size("v")
    ends = rings.select(F.explode(F.arrays_zip(F.slice("v", F.lit(1), n - 1).alias("a"), F.slice("v", F.lit(2), n - 1).alias("b"))).alias("e"))
    lines = ends.select(F.least("e.a", "e.b").alias("a"), F.greatest("e.a", "e.b").alias("b")).distinct()
    return lines.select(F.explode(F.array("a", "b")).alias("p")).groupBy("p").count().where("count != 2").select("p")


def _split_ring(points: list[tuple], cuts: list[int]) -> Iterator[tuple[bool, list[tuple]]]:
    """The runs of a ring (its closing vertex left out) between the cuts, each in the direction all its users give it."""
    first = cuts[0] if cuts else points.index(min(points))
    turned = points[first:] + points[:first + 1]
    places = [c - first for c in cuts or [first]] + [len(points)]
    for a, b in zip(places, places[1:]):
        run = turned[a:b + 1]
        back = run[::-1]
        forward = (run[0], run[1:-1]) <= (back[0], back[1:-1])
        yield forward, run if forward else back


def _border_runs(rings: DataFrame) -> DataFrame:
    """All runs of all rings in order; equal runs of neighbours have the same id."""
    at = rings.select("key", "part", "ring", F.posexplode(F.slice("v", F.lit(1), F.size("v") - 1)).alias("at", "p"))
    cuts = at.join(_meeting_places(rings), "p").groupBy("key", "part", "ring").agg(F.sort_array(F.collect_list("at")).alias("cuts"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                points = [(p["x"], p["y"]) for p in r["v"][:-1]]
                for k, (forward, run) in enumerate(_split_ring(points, r["cuts"] or [])):
                    x, y = map(list, zip(*run))
                    name = hashlib.blake2b(np.array([x, y]).tobytes(), digest_size=16).digest()
                    out.append({"key": r["key"], "part": r["part"], "ring": r["ring"], "k": k, "forward": forward, "id": name, "x": x, "y": y})
            yield pa.RecordBatch.from_pylist(out, schema)

    numbers = pa.list_(pa.float64())
    schema = pa.schema([("key", pa.int64()), ("part", pa.int32()), ("ring", pa.int32()), ("k", pa.int32()), ("forward", pa.bool_()), ("id", pa.binary()), ("x", numbers), ("y", numbers)])
    return rings.join(cuts, ["key", "part", "ring"], "left").select("key", "part", "ring", "v", "cuts").mapInArrow(split, _RUN)


def _thinned_runs(runs: DataFrame, tolerance: float) -> DataFrame:
    """Each distinct run once: id and its kept vertices (v)."""
    distinct = runs.groupBy("id").agg(F.any_value("x").alias("x"), F.any_value("y").alias("y"))
    ends = lambda c: (F.get(c, F.lit(0)), F.get(c, F.size(c) - 1))
    (x0, x1), (y0, y1) = ends("x"), ends("y")
    distinct = publish(distinct.withColumn("ends", F.array_sort(F.array(F.struct(x0.alias("x"), y0.alias("y")), F.struct(x1.alias("x"), y1.alias("y"))))),
                       fresh_folder(runs.sparkSession, "border-runs"))
    # Two runs between the same places would both become the line between them, so each keeps a vertex more.
    twins = distinct.groupBy("ends").agg((F.count("*") > 1).alias("twin"))
    vertices = distinct.select("id", F.posexplode(F.arrays_zip("x", "y")).alias("at", "p"))
    mx, my = to_web_mercator(F.col("p.x"), F.col("p.y"))
    n = F.size("m")
    lines = (distinct.select("id", F.transform(F.arrays_zip("x", "y"), lambda p: F.struct(*(c.alias(a) for c, a in zip(to_web_mercator(p["x"], p["y"]), "xy")))).alias("m"))
             .select("id", F.explode(F.arrays_zip(F.slice("m", F.lit(1), n - 1).alias("a"), F.slice("m", F.lit(2), n - 1).alias("b"))).alias("e"))
             .select("id", F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"), F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2")))
    reach = 2 * tolerance
    tiles = lambda c: F.explode(F.sequence(F.floor((F.col(c) - reach) / TILE), F.floor((F.col(c) + reach) / TILE)))
    points = vertices.select("p").distinct().select("p", mx.alias("px"), my.alias("py")).withColumn("tx", tiles("px")).withColumn("ty", tiles("py"))
    near = (tiled(lines, TILE).join(points, ["tx", "ty"]).where(distance_to_piece(F.col("px"), F.col("py")) <= reach)
            .groupBy("id").agg(F.collect_set("p").alias("near")))
    rows = distinct.join(twins, "ends").join(near, "id").select("id", "x", "y", "twin", "near")

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kept = [], []
            for r in batch.to_pylist():
                own = set(zip(r["x"], r["y"]))
                others = np.array([q for q in ((p["x"], p["y"]) for p in r["near"]) if q not in own]).reshape(-1, 2)
                x, y = np.array(r["x"]), np.array(r["y"])
                closed = x[0] == x[-1] and y[0] == y[-1]
                keep = thin_run(mercator(x, y), mercator(others[:, 0], others[:, 1]), tolerance, 4 if closed else 3 if r["twin"] else 2)
                ids.append(r["id"])
                kept.append([{"x": a, "y": b} for a, b in zip(x[keep].tolist(), y[keep].tolist())])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(kept, pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))], ["id", "v"])

    return rows.mapInArrow(thin, "id binary, v array<struct<x:double,y:double>>")


def inner_point(rings: list[np.ndarray]) -> tuple[float, float]:
    """A point inside the outer ring and outside the holes: the middle of the widest stretch at one height.

    The height lies in the largest gap between the vertices' heights, so no vertex touches it.
    """
    heights = np.unique(np.concatenate([r[:, 1] for r in rings]))
    gap = int(np.diff(heights).argmax())
    y = (heights[gap] + heights[gap + 1]) / 2
    crossings = []
    for r in rings:
        a, b = r[:-1], r[1:]
        over = (a[:, 1] > y) != (b[:, 1] > y)
        a, b = a[over], b[over]
        crossings.append(a[:, 0] + (b[:, 0] - a[:, 0]) * (y - a[:, 1]) / (b[:, 1] - a[:, 1]))
    x = np.sort(np.concatenate(crossings))
    widest = int((x[1::2] - x[::2]).argmax())
    return float(x[2 * widest] + x[2 * widest + 1]) / 2, float(y)


def _with_label(layer: DataFrame) -> DataFrame:
    """Adds label_lon and label_lat, a point inside the part with the most vertices."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [inner_point([np.array([(p["x"], p["y"]) for p in r]) for r in max(parts, key=lambda part: len(part[0]))]) for parts in batch["coords"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([p[0] for p in at], pa.float64()), pa.array([p[1] for p in at], pa.float64())],
                                             [*batch.schema.names, "label_lon", "label_lat"])
    return layer.mapInArrow(place, "key long, coords array<array<array<struct<x:double,y:double>>>>, label_lon double, label_lat double")


def seamless_layer(shapes: DataFrame, grid: TransverseMercator, key: str, tolerance: float = 8.0) -> DataFrame:
    """Polygons (key, coords, label_lon, label_lat) in degrees, thinned in web-Mercator metres without gaps or crossings.

    Rings under three distinct vertices are dropped, parts with their outer ring, and shapes without a part.
    """
    rings = publish(_clean_rings(shapes, key, grid), fresh_folder(shapes.sparkSession, "rings"))
    runs = publish(_border_runs(rings), fresh_folder(shapes.sparkSession, "ring-runs"))
    v = F.when(F.col("forward"), F.col("v")).otherwise(F.reverse("v"))
    vertices = F.flatten(F.transform("runs", lambda r: F.slice(r["v"], F.lit(1), F.size(r["v"]) - 1)))
    thin = (runs.select("key", "part", "ring", "k", "forward", "id").join(_thinned_runs(runs, tolerance), "id")
            .groupBy("key", "part", "ring").agg(F.sort_array(F.collect_list(F.struct("k", v.alias("v")))).alias("runs"))
            .select("key", "part", "ring", vertices.alias("v")).withColumn("v", F.concat("v", F.slice("v", 1, 1))))
    parts = (thin.groupBy("key", "part").agg(F.sort_array(F.collect_list(F.struct("ring", "v"))).alias("rings"))
             .where(F.get("rings", F.lit(0))["ring"] == 0))
    layer = parts.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("part", F.col("rings.v").alias("rings"))))["rings"].alias("coords"))
    return _with_label(layer).withColumnRenamed("key", key)
