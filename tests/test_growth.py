"""Jobs whose cost per task row must not grow with the task log."""

from __future__ import annotations

import re
from contextlib import contextmanager

from caseclock.operators import audits, groups
from caseclock.plans import inputs, learning
from caseclock.plans.context import CaseLayers
from caseclock.tables import TASK_LOG


@contextmanager
def large_tables(spark):
    """Joins are planned as for tables that Spark does not broadcast of itself."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_task_rows_are_not_shuffled_by_case(spark, small_folder):
    with large_tables(spark):
        assert "SortMergeJoin" not in plan(inputs.task_mart(spark, small_folder))


def test_task_rows_are_not_shuffled_for_their_group(spark, small_folder):
    with large_tables(spark):
        rows = CaseLayers(spark, small_folder, store=False).grouped_rows
        assert not re.search(r"SortMergeJoin \[[^\]]*CODTRAMITE", plan(rows))


def test_forecasts_read_stored_features(spark, small_folder):
    assert not [f for f in learning.predict_case_duration(spark, small_folder).inputFiles() if "task_log" in f]


def test_copies_are_found_by_digest(spark):
    row = {"CODTRAMITE": 1, "CODTAREA": 2, "ORDEN": 3, "TAREA": "x", "source_file": "a", "source_row": 1}
    rows = [row | {"LATITUD": 0.0}, row | {"LATITUD": -0.0, "source_row": 2}, row | {"LATITUD": -0.0, "source_row": 2},
            row | {"LATITUD": None}, row | {"LATITUD": 0.0, "TAREA": "X"}]
    raw = spark.createDataFrame([tuple(r.get(c) for c in TASK_LOG.names) for r in rows], TASK_LOG)
    found = audits.duplicate_task_lines(raw)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 3, 3, 1, 2)]
    assert not re.search(r"hashpartitioning\([^)]*TAREA#\d+, PROCESOTRAMITE", plan(found))


def test_groups_are_found_without_combining_texts(spark, small_folder):
    layers = CaseLayers(spark, small_folder, store=False)
    rows = groups.classify(layers.raw, layers.rules, folded_task="norm", out_without_signer="unsigned")
    assert not re.search(r"hashpartitioning\(\w+#\d+, \w+#", plan(rows))
    assert rows.columns == [*layers.raw.columns, "grupo_sgc", "norm", "unsigned"]
