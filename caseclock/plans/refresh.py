"""The scheduled rebuild as one Spark application.

Order: optional bronze load, calendar load, task hours, task mart and case
mart, the data checks, then both feeds -- exported only when every check
reports zero violations. Each run writes a release of its own and publishes
it in one step, so a run that stops anywhere leaves the previous one in place.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseclock.config import DEFAULT_AS_OF
from caseclock.operators import cases, feeds, quality, worktime
from caseclock.operators.staging import stage_calendar, stage_tasks
from caseclock.plans.context import CaseLayers
from caseclock.session import checkpoint_root, fresh_folder
from caseclock.sources import extract
from caseclock.sources.releases import Release, open_release
from caseclock.tables import read_table

log = logging.getLogger(__name__)

REPORT = T.StructType([T.StructField("output_name", T.StringType()),
                       T.StructField("rows_written", T.LongType()),
                       T.StructField("published", T.BooleanType())])


#: Layer, view and distinct-case column of the tables in a warehouse release.
TABLES = (("SILVER", "stg_permisos", True), ("SILVER", "stg_dias_nolaborables", False), ("SILVER", "int_horas_habiles", True),
          ("GOLD", "mart_tareas_sgc", True), ("GOLD", "mart_tramites_geo", True))


def publish_marts(spark: SparkSession, folder: str, warehouse: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Builds the silver and gold tables from the raw ones and publishes them as one release.

    Returns a row per view, read through it: layer (capa), view (vista), rows (filas) and distinct cases (casos).
    """
    new = Release(spark, warehouse)
    staged = new.add("SILVER", "stg_permisos", stage_tasks(read_table(spark, folder, "task_log")))
    calendar = new.add("SILVER", "stg_dias_nolaborables", stage_calendar(read_table(spark, folder, "nonworking_days")))
    hours = new.add("SILVER", "int_horas_habiles", worktime.task_hours(staged, worktime.holiday_index(calendar), as_of))
    mart = new.add("GOLD", "mart_tareas_sgc", cases.task_mart(hours))
    new.add("GOLD", "mart_tramites_geo", cases.case_mart(mart))
    new.publish()
    open_release(spark, warehouse)
    sizes = [spark.table(view).agg(F.count("*").alias("filas"), (F.count_distinct("tramite_id") if has_cases else F.lit(None)).cast("long").alias("casos"))
             .select(F.lit(layer).alias("capa"), F.lit(view).alias("vista"), "filas", "casos") for layer, view, has_cases in TABLES]
    return reduce(DataFrame.union, sizes)


def publish_release(spark: SparkSession, folder: str) -> DataFrame:
    """The silver and gold tables as one release, in the warehouse folder under the checkpoint root."""
    return publish_marts(spark, folder, f"{checkpoint_root(spark).rstrip('/')}/marts")


def weekly_refresh(spark: SparkSession, folder: str, warehouse: str, ingest: bool = True,
                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the warehouse under ``warehouse`` from the raw tables in ``folder``.

    Tables and feeds become visible together, as one release. Returns one row per output:
    output_name, rows_written (cases, for the feeds) and published.
    """
    new = Release(spark, warehouse)
    report: list[tuple[str, int | None, bool]] = []

    def keep(layer: str, name: str, rows: DataFrame | None = None) -> DataFrame:
        stored = new.include(layer, name) if rows is None else new.add(layer, name, rows)
        report.append((name, stored.count(), True))
        return stored

    raw = source = read_table(spark, folder, "task_log")
    if ingest:
        extract.ingest_task_extract(raw, new.path("bronze_tasks"))
        source = keep("BRONZE", "bronze_tasks")
    cal = keep("SILVER", "calendar", stage_calendar(read_table(spark, folder, "nonworking_days")))
    hours = keep("SILVER", "task_hours", worktime.task_hours(stage_tasks(source), worktime.holiday_index(cal), as_of))
    mart = keep("GOLD", "task_mart", cases.task_mart(hours))
    case = keep("GOLD", "case_mart", cases.case_mart(mart))

    tables = {"calendar": cal, "staged": mart, "task_hours": mart, "task_mart": mart, "case_mart": case}
    summary = quality.run_checks(tables).collect()
    failed = [r["check_name"] for r in summary if r["violations"]]
    quality.write_violations(tables, summary, new.path("violations"))
    if failed:
        log.warning("feeds not exported; failed checks: %s", ", ".join(failed))
        report += [("case_feed", None, False), ("task_feed", None, False)]
    else:
        p = CaseLayers(spark, folder, as_of, raw=raw, calendar=cal, task_mart=mart)
        feeds.write_feed(p.case_feed, new.path("feeds/case_feed"))
        feeds.write_feed(feeds.task_feed(p.task_feed_rows, p.task_dictionaries), new.path("feeds/task_feed"))
        n_cases = spark.read.text(f"{new.path('feeds/case_feed')}/section=t").count()
        n_task_cases = p.history.agg(F.count_distinct("tramite_id")).first()[0]
        report += [("case_feed", n_cases, True), ("task_feed", n_task_cases, True)]
    new.publish()
    return spark.createDataFrame(report, REPORT)


def weekly_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rebuild into a fresh warehouse folder under the checkpoint root."""
    return weekly_refresh(spark, folder, fresh_folder(spark, "warehouse"))
