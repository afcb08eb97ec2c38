"""Operators against brute-force versions and the project's worked examples."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseclock.config import NATIONAL_GRID
from caseclock.functions.geo import from_web_mercator, grid_to_lonlat, lonlat_to_grid, tile_xy, to_web_mercator
from caseclock.operators import geometry, kpis, timeline, worktime


def _calendar(spark, days):
    return spark.createDataFrame([(d,) for d in days], "fecha_no_laborable date")


def test_month_end_series_matches_row_per_month_replay(spark, small_folder):
    from caseclock.plans import inputs
    staged = inputs.staged_tasks(spark, small_folder)
    index = inputs.holidays(spark, small_folder)
    fast = {(r.anio, r.mes): (r.abiertas, r.horas, r.casos)
            for r in timeline.as_of_open_hours_series(staged, index).collect()}
    # Brute force: every (row, month end) pair, hours priced by the business clock directly.
    months = timeline.months(spark, date(2016, 1, 1), 119)
    pairs = staged.where(F.col("fecha_inicia_tarea").isNotNull()).crossJoin(F.broadcast(months)).where(
        (F.col("fecha_inicia_tarea") < F.col("m"))
        & (F.col("fecha_finaliza_tarea").isNull() | (F.col("fecha_finaliza_tarea") > F.col("m"))))
    priced = worktime.business_hours(pairs, "fecha_inicia_tarea", "m", index, "h", None)
    slow = {(r.anio, r.mes): (r.n, r.h, r.c) for r in priced.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("n"), F.sum("h").alias("h"), F.count_distinct("tramite_id").alias("c")).collect()}
    for key, (n, h, c) in fast.items():
        if n == 0:
            assert key not in slow and h is None and c == 0
        else:
            assert slow[key] == (n, h, c), key


def test_dominant_group_tie_takes_last_row(spark):
    # Made-up cases: A,A,B,B,C in order gives C; a clear winner wins; only 'Sin grupo' stays.
    rows = [(1, i, i, g) for i, g in enumerate(["A", "A", "B", "B", "C"], start=1)]
    rows += [(2, 1, 10, "A"), (2, 2, 11, "A"), (2, 3, 12, "B")]
    rows += [(3, 1, 20, "Sin grupo")]
    rows += [(4, None, 30, "A"), (4, 1, 31, "B")]
    df = spark.createDataFrame(rows, "tramite_id long, tarea_orden long, tarea_id long, grupo_lbl string")
    got = {r.tramite_id: r.grupo for r in kpis.dominant_group(df).collect()}
    assert got == {1: "C", 2: "A", 3: "Sin grupo", 4: "A"}


def test_modal_unit_first_seen_tie_and_fallback(spark):
    rows = [(1, 2, 2, "Beta"), (1, 1, 1, "Alfa"), (1, 3, 3, "Beta"), (1, 4, 4, "Alfa"),
            (2, 1, 5, "Sin unidad SGC")]
    labels = spark.createDataFrame(rows, "tramite_id long, tarea_orden long, tarea_id long, sgc_lbl string")
    cases = spark.createDataFrame([(1, "x"), (2, "LICENCIAS Y PERMISOS"), (3, None)],
                                  "tramite_id long, agrupacion_sgc string")
    got = {r.tramite_id: r.unidad for r in kpis.modal_unit(labels, cases).collect()}
    assert got == {1: "Alfa", 2: "Licencias y Permisos", 3: None}


def test_grid_control_point_and_round_trip(spark):
    df = spark.createDataFrame([(5000000.0, 2000000.0), (4850000.0, 1180000.0), (4820000.0, 1250000.0)], "x double, y double")
    lon, lat = grid_to_lonlat(F.col("x"), F.col("y"), NATIONAL_GRID)
    back = df.select("x", "y", lon.alias("lon"), lat.alias("lat"))
    bx, by = lonlat_to_grid(F.col("lon"), F.col("lat"), NATIONAL_GRID)
    rows = back.select("x", "y", "lon", "lat", bx.alias("bx"), by.alias("by")).collect()
    assert abs(rows[0].lon + 73) < 1e-12 and abs(rows[0].lat - 4) < 1e-12
    for r in rows:
        assert abs(r.bx - r.x) < 1e-6 and abs(r.by - r.y) < 1e-6


def test_web_mercator_example_and_tiles(spark):
    df = spark.createDataFrame([(-75.56, 6.25)], "lon double, lat double")
    x, y = to_web_mercator(F.col("lon"), F.col("lat"))
    r = df.select(x.alias("x"), y.alias("y")).first()
    assert abs(r.x + 8411300.724) < 1e-3 and abs(r.y - 697130.732) < 1e-3
    lon, lat = from_web_mercator(F.lit(r.x), F.lit(r.y))
    back = df.select(lon.alias("lon"), lat.alias("lat")).first()
    assert abs(back.lon + 75.56) < 1e-9 and abs(back.lat - 6.25) < 1e-9
    tx, ty = tile_xy(F.col("lon"), F.col("lat"), 14)
    t = df.select(tx.alias("x"), ty.alias("y")).first()
    assert 4748 <= t.x <= 4764 and 7897 <= t.y <= 7915


def test_douglas_peucker_properties():
    rng = np.random.default_rng(3)
    pts = np.cumsum(rng.normal(size=(300, 2)) * 10, axis=0)
    for tol in (1.0, 8.0, 50.0):
        keep = geometry.douglas_peucker(pts, tol)
        assert keep[0] and keep[-1]
        kept = np.flatnonzero(keep)
        for i, j in zip(kept[:-1], kept[1:]):
            if j > i + 1:
                assert geometry.segment_distances(pts[i + 1:j], pts[i], pts[j]).max() <= tol
    ring = np.array([[0, 0], [10, 0.1], [10, 10], [0.1, 10], [0, 0]], dtype=float)
    mask = geometry.douglas_peucker(ring, 1000.0, min_points=4)
    assert mask.sum() == 4 and mask[0] and mask[-1]


def test_river_layer_invariants(spark, medium_folder):
    from caseclock.plans import reports
    layer = reports.river_layer(spark, medium_folder)
    for r in layer.collect():
        assert r.RIO in (0, 1)
        assert r.N_QUEBRADA not in ("", "None")
        for part in r.coords:
            for ring in part:
                assert len(ring) >= 1


def test_grouped_rows_equal_stored_map_join(spark, small_folder):
    from collections import Counter

    from caseclock.operators import groups
    from caseclock.plans.context import CaseLayers
    p = CaseLayers(spark, small_folder, store=False)
    joined = groups.attach_groups(p.task_mart, p.group_map, p.rules)
    cols = ["tramite_id", "tarea_id", "tarea_orden", "tarea_nombre", "grupo_lbl"]
    assert Counter(tuple(r) for r in p.grouped_mart.select(*cols).collect()) == \
        Counter(tuple(r) for r in joined.select(*cols).collect())


def test_covering_tiles_of_a_box(spark):
    from caseclock.functions.geo import tiles_covering
    # The study area's tile box at zoom 14.
    tiles = tiles_covering(spark, -75.70, 6.04, -75.35, 6.42, 14)
    stats = tiles.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count(F.lit(1))).first()
    assert stats[4] == (stats[1] - stats[0] + 1) * (stats[3] - stats[2] + 1)


def test_holiday_helpers_match_calendar(spark):
    from caseclock.operators.worktime import holiday_index, holidays_between, is_business_day
    index = holiday_index(_calendar(spark, [date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 13)]))
    df = spark.createDataFrame([(date(2023, 12, 29), date(2024, 1, 9)), (date(2024, 1, 8), date(2024, 1, 13)),
                                (None, date(2024, 1, 2))], "a date, b date")
    got = df.select(holidays_between(F.col("a"), F.col("b"), index).alias("n"),
                    is_business_day(F.col("a"), index).alias("ba"), is_business_day(F.col("b"), index).alias("bb")).collect()
    assert [r.n for r in got] == [2, 0, 0]
    assert [r.bb for r in got] == [True, False, True]
    assert got[0].ba is True and got[1].ba is False


def test_open_case_aging_matches_day_count(spark):
    from caseclock.operators.kpis import open_case_aging
    from caseclock.operators.worktime import holiday_index
    index = holiday_index(_calendar(spark, [date(2024, 1, 1)]))
    # Made-up open and closed cases in two municipalities.
    cases = spark.createDataFrame([
        (1, "Alfa", datetime(2024, 1, 2, 7, 30), None),
        (2, "Alfa", datetime(2024, 1, 4, 12, 0), None),
        (3, "Beta", datetime(2024, 1, 2, 7, 30), datetime(2024, 1, 3)),
        (4, "Beta", datetime(2024, 1, 20, 8, 0), None),
    ], "tramite_id long, label string, fecha_inicio_tramite timestamp_ntz, fecha_fin_tramite timestamp_ntz")
    got = {r.municipio: r for r in open_case_aging(cases, index, datetime(2024, 1, 5, 17, 30)).collect()}
    assert got["Alfa"].abiertos == 2 and float(got["Alfa"].dias_max) == 4.0
    assert str(got["Alfa"].dias_prom) == "2.78"
    assert got["Beta"].abiertos == 1 and float(got["Beta"].dias_max) == 0.0


def test_no_personal_column_in_written_tables(spark, small_folder, tmp_path):
    from caseclock.operators import groups
    from caseclock.sources.extract import PERSONAL_COLUMNS, ingest_task_extract
    from caseclock.tables import read_table
    raw = read_table(spark, small_folder, "task_log")
    bronze = ingest_task_extract(raw, str(tmp_path / "bronze"))
    rules = groups.prepare_rules(read_table(spark, small_folder, "group_rules"),
                                 read_table(spark, small_folder, "signer_roster"))
    stored = groups.store_group_map(groups.group_map(raw, rules), str(tmp_path / "group_map"))
    for df in (bronze, stored):
        assert not {c.upper() for c in df.columns} & set(PERSONAL_COLUMNS)
    assert bronze.count() == raw.count()


def test_display_labels_equal_row_wise_title_case(spark, small_folder):
    from caseclock.functions.text import title_case
    from caseclock.operators import labels
    from caseclock.plans import inputs
    staged = inputs.staged_tasks(spark, small_folder)
    got = labels.display_labels(staged)
    want = staged.select(
        "tramite_id", "tarea_orden", "tarea_nombre", title_case(F.col("tarea_nombre")).alias("nombre_lbl"),
        F.coalesce(title_case(F.col("agrupacion_sgc")), F.lit("Sin agrupación")).alias("agr_lbl"),
        F.coalesce(title_case(F.col("estado_sgc")), F.lit("Sin unidad SGC")).alias("sgc_lbl"),
        title_case(F.col("proceso")).alias("proceso_lbl"), title_case(F.col("estado_tarea")).alias("estado_lbl"))
    from collections import Counter
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_approximate_queries_meet_their_bounds(spark, medium_folder):
    from caseclock.plans import dashboard, reports
    exact = {r.g: r.ntr for r in dashboard.group_kpis(spark, medium_folder).collect()}
    approx = {r.g: r.ntr_aprox for r in reports.approx_cases_per_group(spark, medium_folder).collect()}
    assert set(exact) == set(approx)
    for g, n in exact.items():
        assert abs(approx[g] - n) <= 0.05 * n
    from caseclock.plans import inputs
    cm = inputs.case_mart(spark, medium_folder).where(F.col("dias_habiles_sgc").isNotNull())
    values = {}
    for r in cm.select("clasificacion_permiso", "dias_habiles_sgc").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in reports.approx_case_days_quantiles(spark, medium_folder).collect():
        vals = sorted(values[r.clasificacion_permiso])
        n = len(vals)
        assert r.casos == n and r.p50 in vals and r.p90 in vals
        lo50, hi50 = vals.index(r.p50), n - 1 - vals[::-1].index(r.p50)
        assert min(abs(k + 1 - 0.5 * n) for k in range(lo50, hi50 + 1)) <= 0.01 * n + 1
        lo90, hi90 = vals.index(r.p90), n - 1 - vals[::-1].index(r.p90)
        assert min(abs(k + 1 - 0.9 * n) for k in range(lo90, hi90 + 1)) <= 0.01 * n + 1


def test_unit_learning_meets_its_bar(spark, medium_folder):
    from caseclock.functions.text import fold
    from caseclock.operators import learn
    from caseclock.plans.context import CaseLayers
    p = CaseLayers(spark, medium_folder, store=False)
    examples = learn.unit_examples(p.raw, p.rules, p.table("group_rules"))
    preds, report = learn.learn_units(examples)
    used = report["holdout_accuracy"] if report["used"] == "back-off model" else report["baseline_accuracy"]
    assert used >= report["baseline_accuracy"]
    assert 0.0 <= report["baseline_accuracy"] <= 1.0
    blank = p.raw.where(fold(F.col("ESTADOSGC")) == "").count()
    assert preds.count() == blank
    names = {r[0] for r in p.table("group_rules").select("group_name").distinct().collect()}
    assert {r[0] for r in preds.select("grupo_predicho").distinct().collect()} <= names


def test_duration_forecast_covers_open_cases(spark, small_folder):
    from caseclock.operators import learn
    from caseclock.plans.context import CaseLayers
    p = CaseLayers(spark, small_folder, store=False)
    preds, report = learn.predict_case_duration(learn.case_features(p.case_mart, p.task_mart))
    open_ids = {r[0] for r in p.case_mart.where(F.col("fecha_decide").isNull()).select("tramite_id").collect()}
    rows = preds.collect()
    assert {r.tramite_id for r in rows} == open_ids
    assert all(r.dias_predichos >= 0 for r in rows)
    assert report["used"] in ("gradient-boosted trees", "segment means")


def test_weekly_refresh_exports_feeds_when_checks_pass(spark, small_folder, tmp_path):
    from caseclock.plans.refresh import weekly_refresh
    from caseclock.sources.releases import open_release
    tables = tmp_path / "tables"
    raw = spark.read.parquet(f"{small_folder}/task_log.parquet")
    raw.where(F.col("CODTRAMITE").isNotNull() & F.col("ORDEN").isNotNull()).write.parquet(
        str(tables / "task_log.parquet"))
    cal = spark.read.parquet(f"{small_folder}/nonworking_days.parquet")
    cal.withColumn("__d", F.to_date("D_DIA")).dropDuplicates(["__d"]).drop("__d").write.parquet(
        str(tables / "nonworking_days.parquet"))
    for name in ("group_rules", "signer_roster", "label_spellings"):
        spark.read.parquet(f"{small_folder}/{name}.parquet").write.parquet(str(tables / f"{name}.parquet"))
    report = {r.output_name: r for r in weekly_refresh(spark, str(tables), str(tmp_path / "wh")).collect()}
    assert all(r.published for r in report.values()), report
    open_release(spark, str(tmp_path / "wh"))
    cases = spark.table("case_mart").count()
    assert report["case_feed"].rows_written == report["task_feed"].rows_written == cases > 0
    again = {r.output_name: r.rows_written for r in weekly_refresh(spark, str(tables), str(tmp_path / "wh")).collect()}
    assert again == {k: v.rows_written for k, v in report.items()}


def test_river_label_points_lie_on_their_lines(spark, medium_folder):
    from caseclock.plans import reports
    river = {r.segment_id: r for r in reports.river_layer(spark, medium_folder).collect()}
    labels = reports.river_label_points(spark, medium_folder).collect()
    candidates = sorted(k for k, r in river.items() if r.RIO == 1 and r.N_QUEBRADA is not None)
    assert sorted(r.segment_id for r in labels) == candidates[:60]
    for lab in labels:
        verts = [(v.x, v.y) for part in river[lab.segment_id].coords for ring in part for v in ring]
        assert min(abs(x - lab.lon) + abs(y - lab.lat) for x, y in verts) <= 2e-6


def test_vertex_conversion_keeps_every_vertex(spark, medium_folder):
    from caseclock.plans import reports
    from tests.compare import duck
    con = duck(medium_folder)
    want = con.sql("""
        select count(*) from (
            select unnest(r) as v from (
                select unnest(p) as r from (select unnest(coords) as p from boundary_shapes)))""").fetchall()[0][0]
    out = reports.grid_vertices_to_lonlat(spark, medium_folder)
    assert out.count() == want
    assert out.where(F.col("lon").isNull() | F.col("lat").isNull()).count() == 0
    assert out.select("shape_id", "part", "ring", "vertex").distinct().count() == want


def test_municipality_layer_rings_stay_valid(spark, medium_folder):
    from caseclock.plans import reports
    layer = reports.municipality_layer(spark, medium_folder).collect()
    source = {(r.shape_id, round(r.lon, 9), round(r.lat, 9))
              for r in reports.grid_vertices_to_lonlat(spark, medium_folder).collect()}
    assert layer
    for f in layer:
        for part in f.coords:
            for ring in part:
                pts = [(v.x, v.y) for v in ring]
                assert pts[0] == pts[-1] and len(pts) >= 4
                assert all((f.shape_id, round(x, 9), round(y, 9)) in source for x, y in pts)


def test_line_simplification_counts_and_ends(spark, medium_folder):
    from caseclock.plans import reports
    out = {r.segment_id: r for r in reports.simplify_lines_iterative(spark, medium_folder).collect()}
    raw = {r.segment_id: r for r in spark.read.parquet(f"{medium_folder}/river_segments.parquet").collect()}
    assert out
    for sid, r in out.items():
        parts_in = [ring for part in raw[sid].coords for ring in part if ring]
        assert r.kept + r.dropped == sum(len(p) for p in parts_in)
        assert r.kept == sum(len(p) for p in r.parts)
        for p_in, p_out in zip(parts_in, r.parts):
            assert len(p_out) == (1 if len(p_in) == 1 else max(2, len(p_out)))
