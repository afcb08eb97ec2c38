"""Thinned polygon layers: no crossings, gaps or overlaps, few vertices, all input vertices close by."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from caseclock.config import BOGOTA_GRID
from caseclock.operators import coverage
from caseclock.operators.geometry import douglas_peucker, mercator, segment_distances


def rings_of(row):
    return {(row[0], p, r): [(v["x"], v["y"]) for v in ring] for p, part in enumerate(row[1]) for r, ring in enumerate(part)}


def edges(rings):
    return Counter(tuple(sorted(e)) for r in rings.values() for e in zip(r, r[1:]))


def crossings(lines):
    """Pairs of lines that meet anywhere but at a common end."""
    e = np.array([[*a, *b] for a, b in lines])
    cross = lambda ax, ay, bx, by: ax * by - ay * bx
    side = lambda p, q, r: np.sign(cross(q[0] - p[0], q[1] - p[1], r[0] - p[0], r[1] - p[1]))
    a, b = (e[:, :2].T, e[:, 2:].T)
    found = 0
    for i, (x1, y1, x2, y2) in enumerate(e[:-1]):
        p, q, c, d = (x1, y1), (x2, y2), a[:, i + 1:], b[:, i + 1:]
        shared = sum(((c == np.array([s]).T).all(axis=0) | (d == np.array([s]).T).all(axis=0)).astype(int) for s in (p, q))
        found += int(((side(p, q, c) * side(p, q, d) <= 0) & (side(c, d, p) * side(c, d, q) <= 0) & (shared == 0)).sum())
    return found


@pytest.fixture(scope="module")
def layers(spark, medium_folder):
    shapes = spark.read.parquet(f"{medium_folder}/subbasin_shapes.parquet")
    rings = coverage._clean_rings(shapes, "subbasin_id", BOGOTA_GRID).collect()
    before = {(r["key"], r["part"], r["ring"]): [(v["x"], v["y"]) for v in r["v"]] for r in rings}
    rows = coverage.seamless_layer(shapes, BOGOTA_GRID, "subbasin_id").collect()
    return before, {k: v for r in rows for k, v in rings_of(r).items()}, rows


def test_shapes_stay_valid_and_seamless(layers):
    before, after, _ = layers
    assert set(before) == set(after)
    for k, ring in after.items():
        assert ring[0] == ring[-1] and len(ring) >= 4 and len(set(ring)) == len(ring) - 1 and set(ring) <= set(before[k])
        points, line = mercator(*np.array(before[k]).T), mercator(*np.array(ring).T)
        near = np.min([segment_distances(points, a, b) for a, b in zip(line, line[1:])], axis=0)
        assert near.max() <= 8 + 1e-6
    assert crossings(list(edges(after))) == 0
    outer = {v for e, n in edges(before).items() if n == 1 for v in e}
    assert max(edges(after).values()) == 2 and {v for e, n in edges(after).items() if n == 1 for v in e} <= outer


def test_layer_is_hardly_larger_than_its_borders_thinned_alone(layers):
    before, after, _ = layers
    degree = Counter(v for e in edges(before) for v in e)
    runs = {tuple(run) for r in before.values() for _, run in coverage._split_ring(r[:-1], [i for i, v in enumerate(r[:-1]) if degree[v] != 2])}
    alone = sum(int(douglas_peucker(mercator(*np.array(r).T), 8.0).sum()) for r in runs)
    kept = {v for r in after.values() for v in r}
    assert len(kept) <= 1.25 * alone


def test_labels_lie_inside(layers):
    for r in layers[2]:
        turns = [sum((a["y"] > r["label_lat"]) != (b["y"] > r["label_lat"])
                     and r["label_lon"] < a["x"] + (b["x"] - a["x"]) * (r["label_lat"] - a["y"]) / (b["y"] - a["y"]) for a, b in zip(ring, ring[1:])) % 2
                 for part in r["coords"] for ring in part]
        assert sum(turns) == 1, r[0]


def test_a_line_does_not_jump_over_an_island():
    run = np.array([[0.0, 0.0], [50.0, 5.0], [100.0, 0.0]])
    none = np.zeros((0, 2))
    assert coverage.thin_run(run, none, 8.0, 2).tolist() == [True, False, True]
    assert coverage.thin_run(run, np.array([[50.0, 3.0]]), 8.0, 2).tolist() == [True, True, True]
    assert coverage.thin_run(run, np.array([[50.0, -3.0]]), 8.0, 2).tolist() == [True, False, True]
    assert coverage.thin_run(run, none, 8.0, 3).all() and not math.isnan(run.sum())
