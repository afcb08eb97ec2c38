"""Sites against a search over all pairs of cases."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from caseclock.config import BOGOTA_GRID
from caseclock.functions.geo import grid_to_lonlat
from caseclock.operators import sites


def all_pairs(cases, reach=100.0):
    site = {c: c for c in cases}

    def root(c):
        while site[c] != c:
            c = site[c]
        return c

    for a, (ax, ay, _) in cases.items():
        for b, (bx, by, _) in cases.items():
            if a < b and math.hypot(ax - bx, ay - by) <= reach:
                low, high = sorted((root(a), root(b)))
                site[high] = low
    return {c: root(c) for c in cases}


def test_sites_equal_all_pairs(spark):
    r = random.Random(3)
    cases = {i: (830_000 + r.uniform(0, 4_000), 1_170_000 + r.uniform(0, 4_000), r.random() < 0.5) for i in range(900)}
    cases |= {1_000 + i: (840_000 + 95.0 * i, 1_170_000.0, True) for i in range(40)}  # a long chain
    cases |= {2_000 + i: cases[5] for i in range(20)}  # many cases at one point
    cases |= {3_000 + i: (850_000 + 150.0 * (i % 2) + r.uniform(0, 20), 1_170_000 + r.uniform(0, 20), False) for i in range(80)}  # two dense, separate places
    rows = spark.createDataFrame([(i, x, y, done) for i, (x, y, done) in cases.items()], "tramite_id long, x double, y double, done boolean")
    lon, lat = grid_to_lonlat(F.col("x"), F.col("y"), BOGOTA_GRID)
    end = F.when(F.col("done"), F.lit("2024-01-01").cast("timestamp_ntz"))
    mart = rows.select("tramite_id", lon.alias("longitud"), lat.alias("latitud"), end.alias("fecha_fin_tramite"))
    without = spark.createDataFrame([(9_999, None, 6.2, None)], mart.schema)
    found = {f["tramite_id"]: f for f in sites.permit_sites(mart.union(without), BOGOTA_GRID).collect()}
    expected = all_pairs(cases)
    assert {c: f["sitio"] for c, f in found.items()} == expected
    for c, f in found.items():
        same = [o for o, s in expected.items() if s == expected[c]]
        assert (f["casos"], f["abiertos"]) == (len(same), sum(not cases[o][2] for o in same))


def test_no_located_case(spark):
    empty = spark.createDataFrame([], "tramite_id long, longitud double, latitud double, fecha_fin_tramite timestamp_ntz")
    assert sites.permit_sites(empty, BOGOTA_GRID).count() == 0
