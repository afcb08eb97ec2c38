"""Task order, overlap, case versions and point location against brute-force versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from caseclock.config import NATIONAL_GRID
from caseclock.functions.geo import lonlat_to_grid
from caseclock.operators import places, process, versions, worktime
from caseclock.plans import inputs, reports
from caseclock.session import fresh_folder

TASKS = ("tramite_id long, tarea_id long, tarea_orden long, tarea_nombre string, "
         "fecha_inicia_tarea timestamp_ntz, fecha_finaliza_tarea timestamp_ntz")


def _tasks(spark):
    """Made-up tasks: one long case over many months, overlaps, repeats, missing and reversed times."""
    at = datetime(2024, 1, 1, 8)
    rows = [(1, i, i % 97 or None, f"Paso {i % 5}", at + timedelta(hours=7 * i), at + timedelta(hours=7 * i + i % 40)) for i in range(600)]
    rows += rows[:50]
    rows += [(2, 1, 1, "A", at, None), (2, 2, 2, None, None, at), (3, 1, 1, "A", at + timedelta(hours=3), at),
             (4, 1, 1, "A", at, at + timedelta(hours=2)), (4, 2, 2, "Á ", at + timedelta(hours=4), at + timedelta(hours=5)),
             (None, 1, 1, "A", at, at + timedelta(hours=2))]
    return spark.createDataFrame(rows, TASKS), rows


def _holidays(spark):
    return worktime.holiday_index(spark.createDataFrame([(date(2024, 1, 8),), (date(2024, 3, 25),)], "fecha_no_laborable date"))


def _working_minutes(a: datetime, b: datetime):
    """Every working minute from a to b, one by one."""
    while a < b:
        if a.weekday() < 5 and a.date() not in (date(2024, 1, 8), date(2024, 3, 25)) and 450 <= a.hour * 60 + a.minute < 1050:
            yield a
        a += timedelta(minutes=1)


def test_active_hours_counts_every_moment_once(spark):
    df, rows = _tasks(spark)
    total, moments, ends = defaultdict(int), defaultdict(set), {}
    for case, _, _, _, a, b in rows:
        if case and a and b and b > a:
            minutes = list(_working_minutes(a, b))
            total[case] += len(minutes)
            moments[case].update(minutes)
            lo, hi = ends.get(case, (a, b))
            ends[case] = min(lo, a), max(hi, b)
    got = {r.tramite_id: r for r in process.active_hours(df, _holidays(spark)).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[2].horas_suma is None and got[3].horas_activas is None
    for case in (1, 4):
        idle = len(set(_working_minutes(*ends[case])) - moments[case])
        want = [round(n / 60, 4) for n in (total[case], len(moments[case]), idle)]
        assert [float(x) for x in got[case][1:]] == want


def test_transitions_follow_the_order_of_each_case(spark):
    df, rows = _tasks(spark)
    names = {"A": "a", "Á ": "a", None: ""}
    last = lambda v: (v is None, v if v is not None else 0)
    cases = defaultdict(set)
    for case, task, order, name, a, b in rows:
        if case:
            cases[case].add((last(order), last(task), a, b, names.get(name, (name or "").lower())))
    steps = defaultdict(lambda: [0, set()])
    for case, lines in cases.items():
        lines = sorted(lines, key=lambda r: (r[0], r[1]))
        for x, y in zip(lines, lines[1:]):
            steps[x[4], y[4]][0] += 1
            steps[x[4], y[4]][1].add(case)
    found = process.task_steps(df, _holidays(spark), fresh_folder(spark, "steps"))
    got = {(r.desde, r.hacia): r for r in process.task_transitions(found).collect()}
    assert {k: (v[0], len(v[1])) for k, v in steps.items()} == {k: (r.pasos, r.casos) for k, r in got.items()}
    # Case 4 waits from 10:00 to 12:00 on a working day; case 2 has no complete pair of times.
    assert float(got["a", "a"].espera_horas) == 2.0
    assert got["a", ""].espera_horas is None


def test_parts_of_task_hours_add_up(spark, small_folder):
    parts = reports.task_hours_breakdown(spark, small_folder)
    total = (F.col("seg_primer_dia") + F.col("seg_ultimo_dia") + 36000 * (F.col("dias_lv_medio") - F.col("festivos_lv_medio"))) / 3600
    assert parts.count() == inputs.staged_tasks(spark, small_folder).count()
    assert parts.where(F.abs(total - F.col("horas_habiles")) > 0.00006).count() == 0
    assert parts.where("horas_habiles is null and seg_primer_dia is not null").count() == 0
    assert parts.where("horas_habiles > 0 and seg_ultimo_dia > 0 and not fin_habil").count() == 0


def test_case_versions_end_at_changes_and_gaps(spark):
    # Made-up snapshots: case 1 changes once, case 2 is missing from the second extract, case 3 is withdrawn.
    days = [date(2025, m, 1) for m in (1, 2, 3, 4)]
    rows = [(days[0], 1, 5), (days[1], 1, 5), (days[2], 1, 6), (days[3], 1, 6),
            (days[0], 2, 1), (days[2], 2, 1), (days[3], 2, 1), (days[0], 3, None), (days[1], 3, None)]
    marts = spark.createDataFrame(rows, "fecha date, tramite_id long, n_tareas long").selectExpr(
        "*", "0L n_tareas_sgc", "null dias_habiles_sgc", "null fecha_fin_tramite", "null fecha_decide")
    got = {(r.tramite_id, r.desde): r.hasta for r in versions.case_versions(marts, marts.select("fecha")).collect()}
    assert got == {(1, days[0]): days[2], (1, days[2]): None, (2, days[0]): days[1], (2, days[2]): None, (3, days[0]): days[2]}


def test_each_snapshot_gives_its_own_case_mart(spark, small_folder):
    from caseclock.operators import cases, staging
    from caseclock.tables import read_table
    extracts = read_table(spark, small_folder, "task_extracts")
    index = inputs.holidays(spark, small_folder)
    alone = staging.stage_tasks(extracts.where(F.col("source_file").contains("extract_20251031")))
    want = cases.case_mart(cases.task_mart(worktime.task_hours(alone, index)))
    got = versions.snapshot_marts(extracts, index).where("fecha = date'2025-10-31'").select(*want.columns)
    assert want.count() > 0 and want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_point_in_polygon_with_hole_and_open_ring(spark):
    # A made-up square with a square hole, as an open ring, and a second part without one.
    square = lambda x, y, size: [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]
    parts = [[square(-75.6, 6.1, 0.2), square(-75.55, 6.15, 0.1)], [square(-75.35, 6.5, 0.04)]]
    flat = [(p, r, v, *xy) for p, part in enumerate(parts) for r, ring in enumerate(part) for v, xy in enumerate(ring)]
    x, y = lonlat_to_grid(F.col("lon"), F.col("lat"), NATIONAL_GRID)
    on_grid = {tuple(r)[:3]: (r.x, r.y, None) for r in spark.createDataFrame(flat, "p int, r int, v int, lon double, lat double")
               .select("p", "r", "v", x.alias("x"), y.alias("y")).collect()}
    coords = [[[on_grid[p, r, v] for v in range(len(ring))] for r, ring in enumerate(part)] for p, part in enumerate(parts)]
    coords[0][0].insert(1, (float("nan"), 0.0, None))
    schema = "shape_id long, layer string, MpNombre string, coords array<array<array<struct<x:double,y:double,z:double>>>>"
    shapes = spark.createDataFrame([(7, "municipio", "VALLE", coords), (8, "municipio", "VACIO", []), (9, "otro", "VALLE", coords)], schema)
    points = [(1, "M1 - VALLE", 6.12, -75.58), (2, "VALLE", 6.2, -75.5), (3, None, 6.52, -75.33), (4, "VALLE", 6.4, -75.4), (5, "VALLE", None, None)]
    cases = spark.createDataFrame(points, "tramite_id long, municipio string, latitud double, longitud double")
    names = spark.createDataFrame([("Valle", "Valle")], "label_text string, display_label string")
    got = {r.tramite_id: (r.shape_id, r.coincide) for r in places.municipality_by_location(cases, shapes, names, NATIONAL_GRID).collect()}
    assert got == {1: (7, True), 2: (None, False), 3: (7, False), 4: (None, False)}
