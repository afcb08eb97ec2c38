"""Per-case modes and per-group / headline KPIs.

Modes are computed as counts per (case, label) -- partial aggregates -- and the
small per-case candidate tables are ranked afterwards, so a huge case is never
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseclock.config import NO_GROUP, NO_UNIT
from caseclock.functions.text import title_case
from caseclock.operators.summaries import mean2, ratio2


def ascending_key(order: str = "tarea_orden", task: str = "tarea_id") -> Column:
    """Row position by order ascending with NULL last, then task id ascending with NULL last."""
    return F.struct(F.col(order).isNull(), F.col(order), F.col(task).isNull(), F.col(task))


def dominant_group(tasks: DataFrame, group: str = "grupo_lbl") -> DataFrame:
    """Most frequent group per case, ignoring 'Sin grupo'.

    No group left gives 'Sin grupo'; a tie gives the group of the case's last
    row (order ascending, NULL last, then task id), whatever that group is.
    """
    rows = tasks.where(F.col("tramite_id").isNotNull())
    last = rows.groupBy("tramite_id").agg(
        F.max(F.struct(ascending_key().alias("k"), F.col(group).alias("g"))).alias("__last"))
    counts = (rows.where(F.col(group) != NO_GROUP).groupBy("tramite_id", group)
              .agg(F.count(F.lit(1)).alias("n")))
    per_case = Window.partitionBy("tramite_id")
    top = (counts.withColumn("__top", F.max("n").over(per_case)).where(F.col("n") == F.col("__top"))
           .groupBy("tramite_id").agg(F.count(F.lit(1)).alias("__ties"), F.max(group).alias("__winner")))
    return (last.join(top, "tramite_id", "left").select(
        "tramite_id",
        F.when(F.col("__ties").isNull(), F.lit(NO_GROUP))
        .when(F.col("__ties") == 1, F.col("__winner"))
        .otherwise(F.coalesce(F.col("__last.g"), F.lit(NO_GROUP))).alias("grupo")))


def modal_unit(labels: DataFrame, case_mart: DataFrame) -> DataFrame:
    """Most frequent unit label per case; ties go to the label seen first.

    With no label the case's grouping from the case mart is title-cased.
    """
    counts = (labels.where(F.col("tramite_id").isNotNull() & (F.col("sgc_lbl") != NO_UNIT))
              .groupBy("tramite_id", "sgc_lbl")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.min(F.struct(F.col("tarea_orden").isNull(), F.col("tarea_orden"),
                                  F.col("tarea_id").isNull(), F.col("tarea_id"))).alias("first")))
    best = counts.groupBy("tramite_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("first"), F.col("sgc_lbl"))).alias("b"))
    return (case_mart.select("tramite_id", "agrupacion_sgc").join(best, "tramite_id", "left")
            .select("tramite_id", F.coalesce(F.col("b.sgc_lbl"), title_case(F.col("agrupacion_sgc"))).alias("unidad")))


def group_kpis(tasks: DataFrame, case_mart: DataFrame) -> DataFrame:
    """Per work group: tasks, cases, located cases, mean hours and days, ranked by cases.

    ``tasks`` carries grupo_lbl, horas_habiles, dias_habiles and the counting flag. They are summed per
    group and case first, so distinct cases are a plain count; a missing case id counts as one case.
    """
    measures = {"ah": F.col("horas_habiles"), "ad": F.col("dias_habiles")}
    counted = F.col("contar_dias_habiles") == "SI"
    measures |= {f"{k}s": F.when(counted, c) for k, c in measures.items()}
    per_case = tasks.groupBy(F.col("grupo_lbl").alias("g"), "tramite_id").agg(
        F.count(F.lit(1)).alias("nt"),
        *(f(c).alias(f"{name}_{k}") for k, c in measures.items() for name, f in (("sum", F.sum), ("n", F.count))))
    located = case_mart.where(F.col("latitud").isNotNull()).select("tramite_id", F.lit(True).alias("located"))
    kpi = per_case.join(located, "tramite_id", "left").groupBy("g").agg(
        F.sum("nt").alias("nt"), F.count(F.lit(1)).alias("ntr"), F.count("located").alias("gps"),
        *(ratio2(F.sum(f"sum_{k}"), F.sum(f"n_{k}")).alias(k) for k in ("ah", "ad", "ahs", "ads")))
    # One row per group: a global ranking over a table as small as the group list.
    rank = Window.orderBy(F.desc("ntr"), F.asc("g"))
    return kpi.withColumn("pos", F.row_number().over(rank).cast("int"))


def headline_kpis(case_mart_labelled: DataFrame, task_mart: DataFrame, kpis: DataFrame) -> DataFrame:
    """One row of dashboard headline figures, each a scalar subquery over its source."""
    spark = case_mart_labelled.sparkSession
    cm = case_mart_labelled
    return spark.range(1).select(
        cm.agg(F.count(F.lit(1))).scalar().alias("n"),
        cm.agg(F.count("latitud")).scalar().alias("gps"),
        cm.agg(F.count_distinct("label")).scalar().alias("mun"),
        cm.agg(mean2(F.col("dias_habiles_sgc"))).scalar().alias("avg_d"),
        cm.agg(mean2(F.col("horas_habiles_sgc"))).scalar().alias("avg_h"),
        task_mart.agg(F.count(F.lit(1))).scalar().alias("nt"),
        kpis.agg(F.count(F.when(F.col("g") != NO_GROUP, 1))).scalar().alias("ng"),
    )


def municipality_case_kpis(case_mart_labelled: DataFrame) -> DataFrame:
    """Per clean municipality label: cases, located cases, mean counted days and hours."""
    return case_mart_labelled.groupBy(F.col("label").alias("municipio")).agg(
        F.count(F.lit(1)).alias("casos"),
        F.count("latitud").alias("con_punto"),
        mean2(F.col("dias_habiles_sgc")).alias("avg_dias"),
        mean2(F.col("horas_habiles_sgc")).alias("avg_horas"),
    )


def permit_class_cycle_time(case_mart: DataFrame) -> DataFrame:
    """Counted business days per permit class and case start year."""
    return case_mart.groupBy("clasificacion_permiso", "anio_inicio").agg(
        F.count(F.lit(1)).alias("casos"),
        F.count("fecha_decide").alias("decididos"),
        mean2(F.col("dias_habiles_sgc")).alias("avg_dias"),
        F.max("dias_habiles_sgc").alias("max_dias"),
    )


def group_monthly_workload(tasks: DataFrame) -> DataFrame:
    """Tasks started, counted tasks, their hours and open tasks per group and month."""
    counted = F.col("contar_dias_habiles") == "SI"
    return (tasks.where(F.col("fecha_inicia_tarea").isNotNull())
            .groupBy(F.col("grupo_lbl").alias("grupo"), F.year("fecha_inicia_tarea").alias("anio"),
                     F.month("fecha_inicia_tarea").alias("mes"))
            .agg(F.count(F.lit(1)).alias("tareas"),
                 F.count(F.when(counted, 1)).alias("tareas_sgc"),
                 F.sum("horas_habiles").alias("horas"),
                 F.sum(F.when(counted, F.col("horas_habiles"))).alias("horas_sgc"),
                 F.count(F.when(F.col("fecha_finaliza_tarea").isNull(), 1)).alias("abiertas")))


def open_task_aging(tasks: DataFrame) -> DataFrame:
    """Open tasks per group as of the hours' as-of date: count, mean and max age in days."""
    open_rows = tasks.where(F.col("fecha_finaliza_tarea").isNull() & F.col("fecha_inicia_tarea").isNotNull())
    return open_rows.groupBy(F.col("grupo_lbl").alias("grupo")).agg(
        F.count(F.lit(1)).alias("abiertas"),
        mean2(F.col("dias_habiles_hasta_hoy")).alias("dias_prom"),
        F.max("dias_habiles_hasta_hoy").alias("dias_max"),
        F.count_distinct("tramite_id").alias("casos"),
    )


def task_name_hours(task_mart: DataFrame) -> DataFrame:
    """Business hours per folded task name, over all tasks and over counted tasks."""
    from caseclock.functions.text import fold
    return task_mart.groupBy(fold(F.col("tarea_nombre")).alias("tarea_norm")).agg(
        F.count(F.lit(1)).alias("tareas"),
        F.count("horas_habiles").alias("con_horas"),
        mean2(F.col("horas_habiles")).alias("horas_prom"),
        F.max("horas_habiles").alias("horas_max"),
        F.count(F.when(F.col("fecha_finaliza_tarea").isNull(), 1)).alias("abiertas"),
        F.count(F.when(F.col("contar_dias_habiles") == "SI", 1)).alias("tareas_sgc"),
    )


def open_case_aging(cases_labelled: DataFrame, index, as_of) -> DataFrame:
    """Per clean municipality label: open cases (no end date) and their business days since start.

    Age is the business clock from the case start to ``as_of``, in days of one
    shift; a case starting after ``as_of`` has age 0.
    """
    from caseclock.operators import worktime
    open_cases = (cases_labelled.where(F.col("fecha_fin_tramite").isNull() & F.col("fecha_inicio_tramite").isNotNull())
                  .select("tramite_id", "label", "fecha_inicio_tramite",
                          F.lit(as_of).cast("timestamp_ntz").alias("__as_of")))
    aged = worktime.business_hours(open_cases, "fecha_inicio_tramite", "__as_of", index, "__h", "dias")
    return aged.groupBy(F.col("label").alias("municipio")).agg(
        F.count(F.lit(1)).alias("abiertos"),
        mean2(F.col("dias")).alias("dias_prom"),
        F.max("dias").alias("dias_max"))
