"""Odd values that must not stop a job. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from caseclock.functions.timeparse import coerce_timestamp
from caseclock.operators import groups, learn, worktime
from caseclock.session import warehouse_path
from caseclock.sources.tables import publish
from caseclock.streaming.ledger import with_row_key


def test_decision_dates_out_of_range_are_null(spark):
    raw = ["1e25", "9" * 26, "1e300", "3e20", "45301.5", "2024-01-02"]
    got = {r.v: r.t for r in spark.createDataFrame([(v,) for v in raw], "v string").select("v", coerce_timestamp(F.col("v")).alias("t")).collect()}
    assert [got[v] for v in raw[:4]] == [None] * 4
    assert got["45301.5"] == datetime(2024, 1, 10, 12) and got["2024-01-02"] == datetime(2024, 1, 2)


def test_calendar_with_a_mistyped_year(spark):
    days = spark.createDataFrame([(datetime(1900, 1, 1),), (datetime(2024, 1, 1),), (datetime(2024, 1, 8),)], "fecha_no_laborable timestamp_ntz")
    index = worktime.holiday_index(days)
    row = spark.range(1).select(
        worktime.is_business_day(F.lit(date(2024, 1, 8)), index).alias("listed"), worktime.is_business_day(F.lit(date(2024, 1, 9)), index).alias("open"),
        worktime.holidays_between(F.lit(date(2023, 12, 31)), F.lit(date(2024, 1, 9)), index).alias("n")).first()
    assert (row.listed, row.open, row.n) == (False, True, 2)


def test_many_substring_rules_keep_their_order(spark):
    rules = [(i, "task_contains", f"palabra{i}x", f"G{i}") for i in range(1500)] + [(1500, "task_contains", "final", "late"), (1501, "task_contains", "final", "later")]
    prepared = groups.prepare_rules(spark.createDataFrame(rules, "rule_id long, rule_kind string, match_text string, group_name string"), None)
    rows = spark.createDataFrame([("una PALABRA1499x", None), ("Final", None), ("otra", None)], "TAREA string, ESTADOSGC string")
    got = {r.TAREA: r.grupo_sgc for r in groups.classify(rows, prepared, with_signers=False).collect()}
    assert got == {"una PALABRA1499x": "G1499", "Final": "late", "otra": "Sin grupo"}


def test_duration_forecast_with_many_classes(spark):
    rows = [(i, f"class {i % 200}", "t", "u", 1.0, 2.0, 2024.0, datetime(2024, 1, 1) if i % 4 else None, float(i % 200) if i % 4 else None) for i in range(800)]
    features = spark.createDataFrame(rows, "tramite_id long, clase string, tipo string, unidad string, early_hours double, early_tasks double, "
                                           "anio double, fecha_decide timestamp_ntz, dias double")
    preds, _ = learn.predict_case_duration(features)
    assert preds.count() == 200


def test_lines_a_microsecond_apart_differ(spark):
    rows = [(datetime(2024, 1, 1, 1, 1, 1, 5), "f", 1), (datetime(2024, 1, 1, 1, 1, 1, 6), "f", 2)]
    assert with_row_key(spark.createDataFrame(rows, "t timestamp_ntz, source_file string, source_row long")).select("__line").distinct().count() == 2


def test_published_versions_stay_readable(spark):
    first = publish(spark.range(3), warehouse_path(spark, "odd"))
    second = publish(spark.range(5), warehouse_path(spark, "odd"))
    assert (first.count(), second.count()) == (3, 5)
