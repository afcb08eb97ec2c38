"""Business hours: the project's golden intervals, edge cases and algebraic laws."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseclock.functions.clock import weekdays_between
from caseclock.operators import worktime

GOLDEN = [
    ("T1", "2024-01-10 08:00:00", "2024-01-10 16:00:00", "8.0000"),
    ("T2", "2024-01-10 07:30:00", "2024-01-10 17:30:00", "10.0000"),
    ("T3", "2024-01-13 10:00:00", "2024-01-13 16:00:00", "0.0000"),
    ("T4", "2024-01-01 08:00:00", "2024-01-01 16:00:00", "0.0000"),
    ("T5", "2024-01-11 16:00:00", "2024-01-12 09:00:00", "3.0000"),
    ("T6", "2024-01-12 16:00:00", "2024-01-15 09:00:00", "3.0000"),
    ("T7", "2023-12-29 16:00:00", "2024-01-02 09:00:00", "3.0000"),
    ("T8", "2024-01-10 16:00:00", "2024-01-10 08:00:00", "0.0000"),
    ("T9", "2024-01-10 08:00:00", None, None),
]

EDGE = [
    ("2024-01-05 17:00:00", "2024-01-16 08:00:00", "51.0000", "5.1000"),
    ("2024-01-10 18:00:00", "2024-01-11 07:00:00", "0.0000", "0.0000"),
    ("2024-01-10 08:00:00", "2024-01-10 08:00:09", "0.0025", "0.0003"),
    ("2024-01-10 08:00:00.9", "2024-01-10 08:00:01.1", "0.0003", "0.0000"),
    ("2024-04-05 16:30:00", "2024-04-08 08:30:00", "2.0000", "0.2000"),
    ("2024-01-06 12:00:00", "2024-01-09 09:30:00", "2.0000", "0.2000"),
]


def _calendar(spark, dates):
    return spark.createDataFrame([(d,) for d in dates], "d string").select(
        F.to_date("d").alias("fecha_no_laborable"))


def _tasks(spark, rows):
    df = spark.createDataFrame(rows, "tramite_id string, s string, e string")
    return df.select("tramite_id", F.col("s").cast("timestamp_ntz").alias("fecha_inicia_tarea"),
                     F.col("e").cast("timestamp_ntz").alias("fecha_finaliza_tarea"))


def test_golden_intervals(spark):
    index = worktime.holiday_index(_calendar(spark, ["2024-01-01"]))
    tasks = _tasks(spark, [(c, s, e) for c, s, e, _ in GOLDEN])
    got = {r.tramite_id: r.horas_habiles for r in worktime.task_hours(tasks, index).collect()}
    for case, _, _, hours in GOLDEN:
        assert got[case] == (Decimal(hours) if hours is not None else None), case


def test_edge_intervals(spark):
    index = worktime.holiday_index(_calendar(spark, ["2024-01-01", "2024-01-08", "2024-01-13", "2024-03-25"]))
    tasks = _tasks(spark, [(str(i), s, e) for i, (s, e, _, _) in enumerate(EDGE)])
    got = {r.tramite_id: (r.horas_habiles, r.dias_habiles) for r in worktime.task_hours(tasks, index).collect()}
    for i, (_, _, hours, days) in enumerate(EDGE):
        assert got[str(i)] == (Decimal(hours), Decimal(days)), EDGE[i]


def test_as_of_caps_open_and_future_ends(spark):
    index = worktime.holiday_index(_calendar(spark, []))
    tasks = _tasks(spark, [("open", "2024-01-10 08:00:00", None),
                           ("future", "2024-01-10 08:00:00", "2024-01-12 17:30:00")])
    out = {r.tramite_id: r for r in worktime.task_hours(tasks, index, as_of=datetime(2024, 1, 11, 12, 0)).collect()}
    assert out["open"].horas_habiles is None
    assert out["open"].horas_habiles_hasta_hoy == Decimal("14.0000")
    assert out["open"].dias_habiles_mix == Decimal("1.4000")
    assert out["future"].horas_habiles == Decimal("29.5000")
    assert out["future"].horas_habiles_hasta_hoy == Decimal("14.0000")
    assert out["future"].dias_habiles_mix == Decimal("2.9500")


def test_weekdays_between(spark):
    df = spark.createDataFrame([("2024-01-08", "2024-01-14"), ("2024-01-13", "2024-01-14"),
                                ("2024-01-10", "2024-01-09"), (None, "2024-01-09")], "a string, b string")
    got = [r.n for r in df.select(weekdays_between(F.to_date("a"), F.to_date("b")).alias("n")).collect()]
    assert got == [5, 0, 0, 0]


def _day_by_day(s: datetime, e: datetime, holidays: set) -> int:
    """Brute force: walk the days of [s, e) and add each business day's overlap with the shift."""
    from datetime import timedelta
    s, e = s.replace(microsecond=0), e.replace(microsecond=0)
    if e <= s:
        return 0
    total, d = 0, s.date()
    while d <= e.date():
        if d.weekday() < 5 and d not in holidays:
            lo = max(s, datetime.combine(d, datetime.min.time()) + timedelta(hours=7, minutes=30))
            hi = min(e, datetime.combine(d, datetime.min.time()) + timedelta(hours=17, minutes=30))
            total += max(0, int((hi - lo).total_seconds()))
        d += timedelta(days=1)
    return total


_instants = st.datetimes(min_value=datetime(2023, 12, 1), max_value=datetime(2024, 3, 1))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(_instants, _instants, _instants), min_size=60, max_size=60))
def test_matches_day_by_day_and_laws(spark, triples):
    from datetime import date
    holidays = {date(2024, 1, 1), date(2024, 1, 8), date(2024, 2, 14), date(2024, 1, 13)}
    index = worktime.holiday_index(_calendar(spark, [d.isoformat() for d in holidays]))
    rows = []
    for i, (a, b, c) in enumerate(triples):
        s, m, e = sorted([a, b, c])
        rows += [(f"{i}:se", s, e), (f"{i}:sm", s, m), (f"{i}:me", m, e), (f"{i}:es", e, s)]
    tasks = spark.createDataFrame(rows, "tramite_id string, fecha_inicia_tarea timestamp_ntz, "
                                        "fecha_finaliza_tarea timestamp_ntz")
    secs = F.col("horas_habiles") * 3600
    out = {r.tramite_id: r.h for r in worktime.task_hours(tasks, index).select("tramite_id", secs.alias("h")).collect()}
    weekday_holidays = {d for d in holidays if d.weekday() < 5}
    for key, s, e in rows:
        exact = _day_by_day(s, e, weekday_holidays)
        assert abs(float(out[key]) - exact) <= 0.18, (key, s, e)
    for i in range(len(triples)):
        assert out[f"{i}:es"] == 0 or triples[i][0] == triples[i][1] == triples[i][2]
        assert out[f"{i}:se"] >= out[f"{i}:sm"]
        assert abs(float(out[f"{i}:se"]) - float(out[f"{i}:sm"]) - float(out[f"{i}:me"])) <= 0.36


def test_plan_has_no_nested_loop_or_python(spark, small_folder):
    from caseclock.plans import inputs
    plan = inputs.case_mart(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mart_plans_have_no_window_over_tasks(spark, small_folder):
    from caseclock.plans import inputs
    for df in (inputs.task_hours(spark, small_folder), inputs.task_mart(spark, small_folder),
               inputs.case_mart(spark, small_folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan and "NestedLoopJoin" not in plan and "EvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark, small_folder):
    from caseclock.plans import inputs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = inputs.case_mart(spark, small_folder).repartition(int(n) + 2)
            results.append(sorted(tuple(r) for r in df.collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
