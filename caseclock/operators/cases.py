"""Task mart (anchor order and counting flag) and the one-row-per-case mart.

Skew: one umbrella case may hold a large share of all task rows, so nothing
here is a window partitioned by case, and task rows are never shuffled by case.
Per-case values are partial aggregates (map-side combined before the shuffle);
they are stored and joined back by broadcast up to MAX_BROADCAST_CASES cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseclock.config import FALLBACK_ANCHOR, POINT_BOX, PRIMARY_ANCHOR, Box
from caseclock.functions.text import anchor_key
from caseclock.operators.groups import bounded_broadcast
from caseclock.session import fresh_folder
from caseclock.sources.tables import publish

# Per-case tables of a few numbers are broadcast up to this many cases (about 64 bytes each in memory).
MAX_BROADCAST_CASES = 4_000_000

LAST_TASK_ATTRIBUTES = ("municipio", "codigo_municipio", "clasificacion_permiso", "tipo_tramite",
                        "estado_tramite", "decision", "estado_sgc", "agrupacion_sgc", "anio_inicio")

CASE_MART_COLUMNS = (
    "tramite_id", *LAST_TASK_ATTRIBUTES, "fecha_inicio_tramite", "fecha_fin_tramite", "fecha_decide",
    "n_tareas", "n_tareas_sgc", "horas_habiles_sgc", "dias_habiles_sgc", "horas_habiles_todas",
    "latitud", "longitud", "origen_coordenada",
)


def anchor_orders(tasks: DataFrame, case: str = "tramite_id", order: str = "tarea_orden",
                  name: str = "tarea_nombre") -> DataFrame:
    """Per case: least order of the primary anchor task, else of the fallback anchor.

    NULL case ids form one group, as in a GROUP BY.
    """
    key = anchor_key(F.col(name))
    return (tasks.groupBy(case).agg(
        F.min(F.when(key == PRIMARY_ANCHOR, F.col(order))).alias("__primary"),
        F.min(F.when(key == FALLBACK_ANCHOR, F.col(order))).alias("__fallback"),
    ).select(case, F.coalesce("__primary", "__fallback").alias("orden_inicio_conteo")))


def counting_flag(anchor: Column, order: Column, start: Column, end: Column, decided: Column) -> Column:
    """'SI' when a task counts towards its case's time, first match wins.

    No anchor: NO. Order below the anchor: NO (a NULL order goes on). This
    row's decision date NULL: SI. Start and end both present with both dates on
    or before the decision date: SI. Otherwise NO.
    """
    dd = F.to_date(decided)
    return (F.when(anchor.isNull(), F.lit("NO"))
            .when(order < anchor, F.lit("NO"))
            .when(decided.isNull(), F.lit("SI"))
            .when(start.isNotNull() & end.isNotNull() & (F.to_date(start) <= dd) & (F.to_date(end) <= dd),
                  F.lit("SI"))
            .otherwise(F.lit("NO")))


def task_mart(task_hours: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
    """Task hours plus orden_inicio_conteo, contar_dias_habiles, anio_inicio, mes_inicio.

    The anchor table is computed from three columns only (pruned at the scan) and stored.
    ``anchors`` may supply it (anchor_orders of the same rows) from a cheaper lineage.
    """
    table = anchors if anchors is not None else anchor_orders(task_hours)
    table = publish(table.where("orden_inicio_conteo is not null"), fresh_folder(table.sparkSession, "anchor-orders"))
    known = bounded_broadcast(table.where("tramite_id is not null")
                              .select(F.col("tramite_id").alias("__case"), F.col("orden_inicio_conteo").alias("__anchor")), MAX_BROADCAST_CASES)
    without_case = table.where("tramite_id is null").select("orden_inicio_conteo").scalar()
    joined = task_hours.join(known, F.col("tramite_id") == F.col("__case"), "left")
    anchor = F.when(F.col("tramite_id").isNull(), without_case).otherwise(F.col("__anchor"))
    return joined.withColumn("orden_inicio_conteo", anchor).drop("__case", "__anchor").withColumns({
        "contar_dias_habiles": counting_flag(F.col("orden_inicio_conteo"), F.col("tarea_orden"),
                                             F.col("fecha_inicia_tarea"), F.col("fecha_finaliza_tarea"),
                                             F.col("fecha_decide")),
        "anio_inicio": F.year("fecha_inicio_tramite"),
        "mes_inicio": F.month("fecha_inicio_tramite"),
    })


def in_box(lat: Column, lon: Column, box: Box = POINT_BOX) -> Column:
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)


def valid_point(box: Box = POINT_BOX) -> Column:
    """The row's map point: the case pair if inside the box, else the visit pair, else NULL."""
    case_ok = F.coalesce(in_box(F.col("latitud"), F.col("longitud"), box), F.lit(False))
    visit_ok = F.coalesce(in_box(F.col("latitud_visita"), F.col("longitud_visita"), box), F.lit(False))
    return (F.when(case_ok, F.struct(F.col("latitud").alias("lat"), F.col("longitud").alias("lon"),
                                     F.lit("TRAMITE").alias("origin")))
            .when(visit_ok, F.struct(F.col("latitud_visita").alias("lat"),
                                     F.col("longitud_visita").alias("lon"), F.lit("VISITA").alias("origin"))))


def last_task_key(order: str = "tarea_orden", task: str = "tarea_id") -> Column:
    """Ranking key whose maximum is the last task: order desc, then task id desc, NULL first in both."""
    return F.struct(F.col(order).isNull(), F.col(order), F.col(task).isNull(), F.col(task))


def case_mart(mart: DataFrame, box: Box = POINT_BOX) -> DataFrame:
    """One row per non-NULL case id.

    Totals are numbers and dates only, which are summed up without sorting the rows. They include
    the last order of the case and of its rows with a valid point; the last-task attributes and
    the latest point are then looked for among the rows of these orders alone.
    """
    counted = F.col("contar_dias_habiles") == "SI"
    order = F.col("tarea_orden")
    rows = mart.where(F.col("tramite_id").isNotNull()).withColumn("__point", valid_point(box))
    located = F.col("__point").isNotNull()
    totals = rows.groupBy("tramite_id").agg(
        F.min("fecha_inicio_tramite").alias("fecha_inicio_tramite"),
        F.max("fecha_fin_tramite").alias("fecha_fin_tramite"),
        F.max("fecha_decide").alias("fecha_decide"),
        F.count(F.lit(1)).alias("n_tareas"),
        F.count(F.when(counted, F.lit(1))).alias("n_tareas_sgc"),
        F.sum(F.when(counted, F.col("horas_habiles"))).alias("horas_habiles_sgc"),
        F.sum(F.when(counted, F.col("dias_habiles"))).alias("dias_habiles_sgc"),
        F.sum("horas_habiles").alias("horas_habiles_todas"),
        # A missing order ranks above all others.
        F.when(F.count(order) == F.count(F.lit(1)), F.max(order)).alias("__end"),
        F.when(F.count(F.when(located, order)) == F.count(F.when(located, 1)), F.max(F.when(located, order))).alias("__located_end"))
    totals = publish(totals, fresh_folder(mart.sparkSession, "case-totals"))
    ends = bounded_broadcast(totals.select(F.col("tramite_id").alias("__case"), "__end", "__located_end"), MAX_BROADCAST_CASES)
    # Rows tied on the ranking key are settled by the attribute values themselves,
    # so the result does not depend on partitioning or task order.
    key = last_task_key()
    attrs = F.struct(*[F.col(c) for c in LAST_TASK_ATTRIBUTES])
    last = (rows.join(ends, F.col("tramite_id") == F.col("__case"))
            .where(order.eqNullSafe(F.col("__end")) | (located & order.eqNullSafe(F.col("__located_end"))))
            .groupBy("__case").agg(
                F.max(F.struct(key.alias("k"), attrs.alias("v"))).alias("__last"),
                F.max(F.when(located, F.struct(key.alias("k"), F.col("__point").alias("v")))).alias("__pt")))
    return totals.join(last, F.col("tramite_id") == F.col("__case")).select(
        "tramite_id", *[F.col(f"__last.v.{c}").alias(c) for c in LAST_TASK_ATTRIBUTES],
        "fecha_inicio_tramite", "fecha_fin_tramite", "fecha_decide", "n_tareas", "n_tareas_sgc",
        "horas_habiles_sgc", "dias_habiles_sgc", "horas_habiles_todas",
        F.col("__pt.v.lat").alias("latitud"), F.col("__pt.v.lon").alias("longitud"),
        F.col("__pt.v.origin").alias("origen_coordenada"),
    )
