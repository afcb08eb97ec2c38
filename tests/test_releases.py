"""Releases switch all tables at once; a run that stops leaves the previous one whole."""

from __future__ import annotations

import pytest

from caseclock.operators import cases
from caseclock.plans import refresh
from caseclock.sources.releases import Release, open_release


def test_readers_see_one_release_until_the_next_is_complete(spark, tmp_path):
    def write(values, publish):
        new = Release(spark, str(tmp_path))
        for layer, view in (("SILVER", "first"), ("GOLD", "second")):
            new.add(layer, view, spark.createDataFrame([(v,) for v in values], "v int"))
        if publish:
            new.publish()

    seen = lambda: (open_release(spark, str(tmp_path)).count(), spark.table("first").count(), spark.table("second").count())
    write([1], True)
    assert seen() == (2, 1, 1)
    write([1, 2], False)
    assert seen() == (2, 1, 1)
    write([1, 2, 3], True)
    assert seen() == (2, 3, 3)


def test_marts_agree_and_survive_a_stopped_run(spark, small_folder, tmp_path, monkeypatch):
    report = {r["vista"]: r for r in refresh.publish_marts(spark, small_folder, str(tmp_path)).collect()}
    tasks = [report[v] for v in ("stg_permisos", "int_horas_habiles", "mart_tareas_sgc")]
    assert len({t["filas"] for t in tasks}) == 1
    assert {t["casos"] for t in tasks} == {report["mart_tramites_geo"]["casos"]} == {report["mart_tramites_geo"]["filas"]}
    assert report["stg_dias_nolaborables"]["casos"] is None
    assert not {"CODFUNCIONARIO", "FUNCIONARIO", "TERCERO"} & {c.upper() for v in report for c in spark.table(v).columns}

    def fail(mart):
        raise OSError("made up for the test")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(cases, "case_mart", fail)
        refresh.publish_marts(spark, small_folder, str(tmp_path))
    open_release(spark, str(tmp_path))
    assert spark.table("mart_tramites_geo").count() == report["mart_tramites_geo"]["filas"]
