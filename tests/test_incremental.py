"""The incremental case mart against full rebuilds and a plain comparison of the extracts' rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from caseclock.operators.staging import stage_tasks
from caseclock.operators.versions import extract_date
from caseclock.plans import inputs, reports


def test_equals_a_rebuild_and_recomputes_only_changes(spark, small_folder):
    found = reports.incremental_case_mart(spark, small_folder)
    raw = spark.read.parquet(f"{small_folder}/task_extracts.parquet")
    staged = stage_tasks(raw, keep=("source_file",)).withColumn("fecha", extract_date(F.col("source_file"))).drop("source_file")
    lines = defaultdict(lambda: defaultdict(Counter))
    for r in staged.where("fecha is not null and tramite_id is not null").collect():
        lines[r["fecha"]][r["tramite_id"]][tuple(repr(v) for v in r[:-1])] += 1
    last, before = {}, {}
    for day in sorted(lines):
        last = {c: last[c] if before.get(c) == own else day for c, own in lines[day].items()}
        before = lines[day]
    assert {r["tramite_id"]: r["recalculado"] for r in found.collect()} == last
    assert len(set(last.values())) > 1

    from caseclock.operators import cases, worktime
    newest = staged.where(F.col("fecha") == max(lines)).drop("fecha")
    whole = cases.case_mart(cases.task_mart(worktime.task_hours(newest, inputs.holidays(spark, small_folder))))
    columns = [c for c in found.columns if c != "recalculado"]
    assert sorted(map(repr, found.select(*columns).collect())) == sorted(map(repr, whole.where("tramite_id is not null").select(*columns).collect()))
