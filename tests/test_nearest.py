"""Nearest lines against the distance to every piece of every line."""

from __future__ import annotations

import math
import random

import pytest

from caseclock.operators import nearest

SCHEMA = "segment_id long, coords array<array<array<struct<x:double,y:double,z:double>>>>"


def to_piece(px, py, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    n = dx * dx + dy * dy
    t = max(0.0, min(1.0, ((px - a[0]) * dx + (py - a[1]) * dy) / n)) if n else 0.0
    return math.hypot(px - a[0] - t * dx, py - a[1] - t * dy)


def to_line(p, parts):
    runs = [[v for v in run if all(map(math.isfinite, v))] for part in parts for run in part]
    return min((to_piece(*p, a, b) for r in runs if r for a, b in (zip(r, r[1:]) if len(r) > 1 else [(r[0], r[0])])), default=math.inf)


@pytest.fixture(scope="module")
def lines():
    r = random.Random(8)
    out = {}
    for i in range(60):
        x, y, run = r.uniform(0, 20_000), r.uniform(0, 20_000), []
        for _ in range(r.randint(1, 12)):
            run.append((x, y))
            x, y = x + r.uniform(-900, 900), y + r.uniform(-900, 900)
        out[i] = [[run], [[(x + 50, y)]]]
    out[60] = [[[(0.0, -9_000.0), (200_000.0, -9_000.0)]]]
    out[61] = out[5]  # equally near: the lower id wins
    out[62], out[63] = [], [[[(math.nan, 1.0), (math.inf, 2.0)]]]
    return out


def frame(spark, lines):
    return spark.createDataFrame([(i, [[[(x, y, None) for x, y in run] for run in part] for part in parts]) for i, parts in lines.items()], SCHEMA)


def test_every_point_gets_its_nearest_line(spark, lines):
    r = random.Random(9)
    points = [(r.uniform(-5_000, 25_000), r.uniform(-5_000, 25_000)) for _ in range(150)] + [(150_000.0, 60_000.0), (-70_000.0, 5.0), lines[3][0][0][0]]
    found = {(x["x"], x["y"]): x for x in nearest.nearest_lines(spark.createDataFrame(points * 2, "x double, y double"), frame(spark, lines)).collect()}
    assert len(found) == len(points)
    for p in points:
        all_lines = {i: to_line(p, parts) for i, parts in lines.items()}
        least = min(all_lines.values())
        assert found[p]["distance"] == pytest.approx(least, abs=1e-3)
        assert found[p]["segment_id"] == min(i for i, d in all_lines.items() if d <= least + 0.01)


def test_no_usable_line(spark, lines):
    points = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert nearest.nearest_lines(points, frame(spark, {62: lines[62], 63: lines[63]})).count() == 0
