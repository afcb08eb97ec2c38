"""Areas, cut lengths and contents of shapes whose figures are known."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from caseclock.config import BOGOTA_GRID
from caseclock.functions.geo import grid_to_lonlat
from caseclock.operators import watersheds

COORDS = "coords array<array<array<struct<x:double,y:double,z:double>>>>"
X, Y = 830_000.0, 1_170_000.0


def ring(*points):
    return [(X + x, Y + y, None) for x, y in points]


def square(x, y, side):
    return ring((x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y))


@pytest.fixture(scope="module")
def report(spark):
    shapes = {
        1: [[square(0, 0, 3000), square(1000, 1000, 1000)]],  # with a hole
        2: [[square(1000, 1000, 1000)]],  # fills the hole
        3: [[ring((3000, 0), (6000, 0), (3000, 3000))], [[(math.nan, 0.0, None)] + square(9000, 0, 100)]],  # open ring, two parts
        4: [], 5: None, 6: [[ring((5, 5))]],
    }
    lines = [
        (1, [[ring((-500, 1500), (7000, 1500))]]),  # through 1, the hole, and 3
        (1, [[ring((-500, 1500), (7000, 1500))]]),  # a repeated line counts again
        (None, [[ring((500, 500), (2500, 2500))]]),  # through two corners of the hole
        (0, [[ring((100, 100))], [ring((9050, -50), (9050, 50))]]),
    ]
    points = [(500, 500), (1500, 1500), (1500, 1500), (3500, 100), (-10, 50)]
    lon, lat = grid_to_lonlat(F.col("x"), F.col("y"), BOGOTA_GRID)
    cases = spark.createDataFrame([(X + x, Y + y) for x, y in points], "x double, y double").select(lon.alias("longitud"), lat.alias("latitud"))
    rows = watersheds.subbasin_water_report(spark.createDataFrame(list(shapes.items()), f"subbasin_id long, {COORDS}"),
                                            spark.createDataFrame(lines, f"RIO long, {COORDS}"), cases, BOGOTA_GRID).collect()
    assert len(rows) == len(shapes)
    return {r["subbasin_id"]: r for r in rows}


def test_known_figures(report):
    root = math.sqrt(2)
    for key, area, river, stream, cases in ((1, 8.0, 4.0, root, 1), (2, 1.0, 2.0, root, 2), (3, 4.51, 3.0, 0.05, 1), (4, 0, 0, 0, 0), (5, 0, 0, 0, 0), (6, 0, 0, 0, 0)):
        r = report[key]
        assert (r["area_km2"], r["rio_km"], r["quebrada_km"]) == pytest.approx((area, river, stream), abs=1e-6), key
        assert r["casos"] == cases


def test_lengths_equal_a_walk_along_every_line(spark, medium_folder):
    shapes = spark.read.parquet(f"{medium_folder}/subbasin_shapes.parquet").select("subbasin_id", watersheds.closed_rings(F.col("coords")).alias("coords"))
    rings = {r["subbasin_id"]: [[[(v["x"], v["y"]) for v in ring] for ring in part] for part in r["coords"]] for r in shapes.collect()}
    segments = spark.read.parquet(f"{medium_folder}/river_segments.parquet")
    none = spark.createDataFrame([], "longitud double, latitud double")
    found = {r["subbasin_id"]: r["rio_km"] + r["quebrada_km"]
             for r in watersheds.subbasin_water_report(spark.read.parquet(f"{medium_folder}/subbasin_shapes.parquet"), segments, none, BOGOTA_GRID).collect()}
    lines = [[(v["x"], v["y"]) for v in run if math.isfinite(v["x"]) and math.isfinite(v["y"])]
             for r in segments.collect() for part in r["coords"] or [] for run in part]

    def cuts(p, q, ring):
        d = (q[0] - p[0], q[1] - p[1])
        for a, b in zip(ring, ring[1:]):
            e = (b[0] - a[0], b[1] - a[1])
            turn = d[0] * e[1] - d[1] * e[0]
            if turn:
                o = (a[0] - p[0], a[1] - p[1])
                t, u = (o[0] * e[1] - o[1] * e[0]) / turn, (o[0] * d[1] - o[1] * d[0]) / turn
                if 0 < t < 1 and -1e-9 <= u <= 1 + 1e-9:
                    yield t

    def inside(x, y, ring):
        return sum((a[1] > y) != (b[1] > y) and x < a[0] + (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) for a, b in zip(ring, ring[1:])) % 2

    for key in sorted(rings)[:6]:
        total = 0.0
        for line in lines:
            for p, q in zip(line, line[1:]):
                ts = sorted([0.0, 1.0, *(t for part in rings[key] for ring in part for t in cuts(p, q, ring))])
                for s, t in zip(ts, ts[1:]):
                    m = (s + t) / 2
                    x, y = p[0] + m * (q[0] - p[0]), p[1] + m * (q[1] - p[1])
                    if any(inside(x, y, part[0]) and not any(inside(x, y, h) for h in part[1:]) for part in rings[key]):
                        total += (t - s) * math.hypot(q[0] - p[0], q[1] - p[1])
        assert found[key] == pytest.approx(total / 1000, abs=1e-6), key


def test_tiles_hold_only_the_edges_near_them(spark):
    n = 2000
    circle = ring(*((5000 * math.cos(2 * math.pi * i / n), 5000 * math.sin(2 * math.pi * i / n)) for i in range(n)))
    shapes = spark.createDataFrame([(1, [[circle]])], f"subbasin_id long, {COORDS}").withColumn("coords", watersheds.closed_rings(F.col("coords")))
    sizes = watersheds.shapes_on_tiles(shapes, "subbasin_id").select(F.size(F.flatten(F.flatten("parts"))).alias("n"))
    assert sizes.agg(F.max("n")).first()[0] < n / 4
