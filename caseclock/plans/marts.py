"""Jobs of the silver and gold layers and their acceptance summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseclock.operators import summaries
from caseclock.plans import inputs
from caseclock.session import warehouse_path
from caseclock.sources import calendar as calendar_source
from caseclock.sources.tables import publish
from caseclock.tables import read_table


def stage_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """The 28-column staged task table."""
    return inputs.staged_tasks(spark, folder)


def load_nonworking_days(spark: SparkSession, folder: str) -> DataFrame:
    """The typed calendar of non-working dates, replacing the published calendar table."""
    return calendar_source.load_calendar(read_table(spark, folder, "nonworking_days"),
                                         warehouse_path(spark, "calendar"))


def task_business_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Closed and as-of business hours and days of every staged task."""
    return inputs.task_hours(spark, folder).select(
        "tramite_id", "tarea_id", "tarea_orden", "tarea_nombre", "fecha_inicia_tarea",
        "fecha_finaliza_tarea", "horas_habiles", "horas_habiles_hasta_hoy", "dias_habiles",
        "dias_habiles_hasta_hoy", "dias_habiles_mix")


def task_counting_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Task hours with the case's anchor order, the counting flag and the case start month."""
    return inputs.task_mart(spark, folder).select(
        "tramite_id", "tarea_id", "tarea_orden", "tarea_nombre", "horas_habiles", "dias_habiles",
        "dias_habiles_mix", "orden_inicio_conteo", "contar_dias_habiles", "anio_inicio", "mes_inicio")


def case_mart(spark: SparkSession, folder: str) -> DataFrame:
    """One row per case: counted business time, counts, last-task attributes and map point.

    Published as the gold case table, replacing the previous one.
    """
    return publish(inputs.case_mart(spark, folder), warehouse_path(spark, "case_mart"))


def hours_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.hours_summary(inputs.task_hours(spark, folder))


def case_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.case_summary(inputs.case_mart(spark, folder))


def sample_worked_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.sample_worked_tasks(inputs.task_hours(spark, folder))


def decision_lag(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.decision_lag(inputs.case_mart(spark, folder), inputs.holidays(spark, folder))


def case_decision_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How long cases wait for a decision, per permit class; undecided ones count for as long as they have waited."""
    return summaries.decision_curve(inputs.case_mart(spark, folder), inputs.holidays(spark, folder))
