"""Feed dictionaries and coded rows decode back to the labels they were made from."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from caseclock.plans import dashboard


def _codes(table):
    out = {}
    for r in table.collect():
        out.setdefault(r.dictionary, {})[r.code] = r.label
    return out


def test_case_feed_codes_decode_to_labels(spark, small_folder):
    dicts = _codes(dashboard.case_feed_dictionaries(spark, small_folder))
    assert set(dicts) == set("mgaceo")
    assert all(sorted(d) == list(range(len(d))) and len(set(d.values())) == len(d) for d in dicts.values())
    rows = sorted(dashboard.case_feed_rows(spark, small_folder).collect(), key=lambda r: r.id)
    groups = {r.tramite_id: r.grupo for r in dashboard.dominant_group_per_case(spark, small_folder).collect()}
    units = {r.tramite_id: r.unidad for r in dashboard.modal_unit_per_case(spark, small_folder).collect()}
    assert rows and {r.id: dicts["g"][r.g] for r in rows} == groups
    assert {r.id: dicts["a"].get(r.a) for r in rows} == units
    for k in "mgaceo":
        seen = list(dict.fromkeys(r[k] for r in rows if r[k] is not None))
        assert seen == list(range(len(seen))), k


def test_task_feed_rows_decode_to_the_task_history(spark, small_folder):
    rows = dashboard.task_feed_rows(spark, small_folder)
    shared = _codes(dashboard.case_feed_dictionaries(spark, small_folder))
    history = dashboard.task_history(spark, small_folder).select("tramite_id", F.explode("tareas").alias("t")).select("tramite_id", "t.*").collect()
    got = Counter((r.id, r.orden, r.inicio, r.fin, r.horas, r.dias, r.contar, shared["g"].get(r.grupo), shared["a"].get(r.agrupacion)) for r in rows.collect())
    assert got == Counter((r.tramite_id, r.orden, r.inicio, r.fin, r.horas, r.dias, r.contar, r.grupo, r.agrupacion) for r in history)
    # Names are told apart by their codes alone: as many names as codes, one code for each.
    pairs = {(r.nombre, r.proceso, r.estado) for r in rows.collect()}
    assert len(pairs) == len({(r.nombre, r.proceso, r.estado) for r in history})


def test_modal_unit_needs_no_group_rules(spark, small_folder, tmp_path):
    for name in ("task_log", "nonworking_days"):
        spark.read.parquet(f"{small_folder}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert dashboard.modal_unit_per_case(spark, str(tmp_path)).count() > 0
