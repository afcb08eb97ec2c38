"""Map layers are thinned in one pass over each geometry."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from caseclock.config import BOGOTA_GRID, NATIONAL_GRID
from caseclock.operators import geometry
from caseclock.tables import read_table


def test_thinned_lines_keep_ends_and_stay_within_tolerance(spark):
    # Made-up lines in degrees: a noisy one, a single vertex, an empty part, no geometry.
    rng = np.random.default_rng(5)
    wavy = [(-75.5 + i * 1e-4, 6.2 + float(rng.normal(0, 2e-4))) for i in range(300)]
    rows = [(1, "a", [[wavy]]), (2, None, [[[(-75.4, 6.3)]], [[]]]), (3, "c", []), (4, "d", None), (5, "e", [[wavy[:50]], [wavy[50:90]]])]
    df = spark.createDataFrame(rows, "id long, name string, coords array<array<array<struct<x:double,y:double>>>>")
    got = {r.id: r for r in geometry.simplify(df, F.lit(20.0), closed_rings=False).collect()}
    assert {k: r.name for k, r in got.items()} == {1: "a", 2: None, 3: "c", 4: "d", 5: "e"}
    assert got[2].coords == [[[(-75.4, 6.3)]]] and got[3].coords == [] and got[4].coords == []
    assert len(got[5].coords) == 2 and got[5].kept + got[5].dropped == 90
    kept = [tuple(v) for v in got[1].coords[0][0]]
    assert kept[0] == wavy[0] and kept[-1] == wavy[-1] and 2 < len(kept) == got[1].kept < 300
    xy = geometry.mercator(*np.array(wavy).T)
    places = [wavy.index(v) for v in kept]
    for i, j in zip(places, places[1:]):
        if j > i + 1:
            assert geometry.segment_distances(xy[i + 1:j], xy[i], xy[j]).max() <= 20.0


def test_layers_scan_each_geometry_once_without_a_join(spark, small_folder):
    shapes, rivers = (read_table(spark, small_folder, t) for t in ("boundary_shapes", "river_segments"))
    for layer in (geometry.polygon_layer(shapes, "municipio", ["MpNombre", "MpCodigo"], NATIONAL_GRID), geometry.river_layer(rivers, BOGOTA_GRID)):
        plan = layer._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and plan.count("FileScan") == 1
        assert layer.count() > 0
