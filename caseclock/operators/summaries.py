"""Acceptance summaries and spot checks over the marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseclock.config import DEFAULT_AS_OF, DEFAULT_SHIFT
from caseclock.functions.clock import business_seconds
from caseclock.operators import worktime


def mean2(c) -> F.Column:
    """Mean rounded half-up once to two decimals, as decimal(20,2); NULL when no value."""
    return ratio2(F.sum(c), F.count(c))


def ratio2(total: F.Column, n: F.Column) -> F.Column:
    """A sum over a count, rounded half-up to two decimals; NULL for no values."""
    return F.round(F.try_divide(total.cast("decimal(28,4)"), n.cast("decimal(18,0)")), 2).cast("decimal(20,2)")


def hours_summary(task_hours: DataFrame) -> DataFrame:
    """Rows, rows with closed business hours, and their mean hours."""
    return task_hours.agg(
        F.count(F.lit(1)).alias("filas"),
        F.count("horas_habiles").alias("con_horas"),
        mean2(F.col("horas_habiles")).alias("avg_horas_habiles"),
    )


def case_summary(case_mart: DataFrame) -> DataFrame:
    """Cases, located cases, distinct raw municipalities and mean counted days."""
    return case_mart.agg(
        F.count(F.lit(1)).alias("tramites"),
        F.count("latitud").alias("con_coordenadas"),
        F.count_distinct("municipio").alias("municipios"),
        mean2(F.col("dias_habiles_sgc")).alias("avg_dias_habiles_sgc"),
    )


def sample_worked_tasks(task_hours: DataFrame, n: int = 5) -> DataFrame:
    """``n`` tasks with positive closed hours, as a spot check (a top-n by key)."""
    return (task_hours.where(F.col("horas_habiles") > 0)
            .select("tramite_id", "tarea_orden", "tarea_nombre", "fecha_inicia_tarea",
                    "fecha_finaliza_tarea", "horas_habiles", "dias_habiles")
            .orderBy("tramite_id", "tarea_orden", "fecha_inicia_tarea", "fecha_finaliza_tarea")
            .limit(n))


def decision_lag(case_mart: DataFrame, index: worktime.HolidayIndex) -> DataFrame:
    """Business hours and days from case start to decision for every decided case."""
    decided = case_mart.where(F.col("fecha_inicio_tramite").isNotNull() & F.col("fecha_decide").isNotNull())
    return worktime.business_hours(decided.select("tramite_id", "fecha_inicio_tramite", "fecha_decide"),
                                   "fecha_inicio_tramite", "fecha_decide", index).select(
        "tramite_id", "horas", "dias")


def decision_curve(case_mart: DataFrame, index: worktime.HolidayIndex, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of cases still undecided after so many business days, per permit class (a product-limit estimate).

    A case without a decision by `as_of` counts as waiting until it ended or until `as_of`, and then leaves the
    cases at risk. One row per class and number of days at which a case was decided.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    decided = F.coalesce(F.col("fecha_decide") <= now, F.lit(False))
    end = F.when(decided, F.col("fecha_decide")).otherwise(F.least(F.coalesce("fecha_fin_tramite", now), now))
    rows = case_mart.where("fecha_inicio_tramite is not null").select(
        "clasificacion_permiso", "fecha_inicio_tramite", decided.alias("decided"), end.alias("end"))
    rows = worktime.with_clock(worktime.with_clock(rows, F.col("fecha_inicio_tramite"), "b0", index), F.col("end"), "b1", index)
    seconds = business_seconds(F.col("fecha_inicio_tramite"), F.col("end"), F.col("b0"), F.col("b1"))
    by_days = (rows.groupBy("clasificacion_permiso", F.floor(seconds / DEFAULT_SHIFT.length).alias("dias"))
               .agg(F.count("*").alias("n"), F.count(F.when(F.col("decided"), 1)).alias("decididos")))
    of_class = Window.partitionBy("clasificacion_permiso")  # one row per class and number of days
    later = of_class.orderBy(F.desc("dias")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = of_class.orderBy("dias").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (by_days.withColumn("en_riesgo", F.sum("n").over(later)).where("decididos > 0")
            .withColumn("pendiente", F.product(1 - F.col("decididos") / F.col("en_riesgo")).over(earlier))
            .select("clasificacion_permiso", "dias", "en_riesgo", "decididos", "pendiente"))
