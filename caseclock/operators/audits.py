"""Data audits over the raw extract, the staged tasks and the calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseclock.config import FALLBACK_ANCHOR, POINT_BOX, PRIMARY_ANCHOR
from caseclock.functions.text import anchor_key
from caseclock.functions.timeparse import decision_form
from caseclock.operators.cases import in_box
from caseclock.streaming.ledger import with_row_key

SOURCE_COLUMNS = ("source_file", "source_row")


def _labels(spark: SparkSession, name: str, values: tuple[str, ...]) -> DataFrame:
    """A fixed list of output labels (so zero counts still appear)."""
    arr = F.array(*[F.lit(v) for v in values])
    return spark.range(len(values)).select(F.element_at(arr, (F.col("id") + 1).cast("int")).alias(name))


def _complete(spark: SparkSession, counts: DataFrame, name: str, values: tuple[str, ...],
              metrics: tuple[str, ...]) -> DataFrame:
    out = _labels(spark, name, values).join(counts, name, "left")
    return out.select(name, *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in metrics])


BRANCHES = ("primary", "fallback", "none")


def anchor_coverage(staged: DataFrame) -> DataFrame:
    """Cases (and their rows) counting from the primary anchor, only the fallback, or none."""
    key = anchor_key(F.col("tarea_nombre"))
    per_case = (staged.where(F.col("tramite_id").isNotNull()).groupBy("tramite_id").agg(
        F.max((key == PRIMARY_ANCHOR).cast("int")).alias("p"),
        F.max((key == FALLBACK_ANCHOR).cast("int")).alias("f"),
        F.count(F.lit(1)).alias("n")))
    rama = F.when(F.col("p") == 1, "primary").when(F.col("f") == 1, "fallback").otherwise("none")
    counts = per_case.groupBy(rama.alias("rama")).agg(F.count(F.lit(1)).alias("casos"), F.sum("n").alias("tareas"))
    return _complete(staged.sparkSession, counts, "rama", BRANCHES, ("casos", "tareas"))


def calendar_gaps(raw_calendar: DataFrame, first: date = date(2016, 1, 1),
                  last: date = date(2025, 11, 30)) -> DataFrame:
    """Per year: weekends missing from the calendar, weekday holidays, repeated dates, rows."""
    spark = raw_calendar.sparkSession
    listed = raw_calendar.select(F.to_date("D_DIA").alias("d"))
    per_date = listed.where(F.col("d").isNotNull()).groupBy("d").agg(F.count(F.lit(1)).alias("n"))
    days = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("d"))
    weekend = F.dayofweek("d").isin(1, 7)
    missing = (days.where(weekend).join(per_date, "d", "left_anti")
               .groupBy(F.year("d").alias("anio")).agg(F.count(F.lit(1)).alias("fines_faltantes")))
    stats = per_date.groupBy(F.year("d").alias("anio")).agg(
        F.count(F.when(~F.dayofweek("d").isin(1, 7), 1)).alias("festivos"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repetidas"),
        F.sum("n").alias("filas"))
    years = spark.range(first.year, last.year + 1).select(F.col("id").cast("int").alias("anio"))
    out = years.join(missing, "anio", "left").join(stats, "anio", "left")
    return out.select("anio", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ("fines_faltantes", "festivos", "repetidas", "filas")])


def duplicate_task_lines(raw: DataFrame) -> DataFrame:
    """Sets of task lines equal in every column but the source ones, with more than one member.

    Lines are compared by a 256-bit digest, so only digests and places are shuffled.
    """
    # Zero and minus zero are equal, but not as text.
    signless = {f.name: F.col(f.name) + F.lit(0.0) for f in raw.schema if f.dataType.typeName() == "double"}
    lines = with_row_key(raw.withColumns(signless)).withColumn("__line", F.unhex("__line"))
    line = ("__line", "CODTRAMITE", "CODTAREA", "ORDEN")
    places = lines.groupBy(*line, *SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    files = places.groupBy(*line, "source_file").agg(
        F.sum("k").alias("k"), F.sum(F.when(F.col("k") > 1, F.col("k")).otherwise(0)).alias("exactos"))
    sets = files.groupBy(*line).agg(F.sum("k").alias("veces"), F.count("source_file").alias("archivos"), F.sum("exactos").alias("exactos"))
    return sets.where(F.col("veces") > 1).select(*line[1:], "veces", "archivos", "exactos")


def reversed_task_intervals(staged: DataFrame) -> DataFrame:
    """Cases holding tasks that end before they start."""
    rev = (F.col("fecha_finaliza_tarea") < F.col("fecha_inicia_tarea"))
    per_case = staged.where(F.col("tramite_id").isNotNull()).groupBy("tramite_id").agg(
        F.count(F.when(rev, 1)).alias("invertidas"),
        F.min(F.when(rev, F.col("tarea_orden"))).alias("primera_orden"),
        F.count(F.lit(1)).alias("tareas"))
    return per_case.where(F.col("invertidas") > 0)


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Cases with rows in workbooks after the case's first workbook."""
    per_file = (raw.where(F.col("CODTRAMITE").isNotNull()).groupBy("CODTRAMITE", "source_file")
                .agg(F.count(F.lit(1)).alias("n")))
    per_case = per_file.groupBy("CODTRAMITE").agg(
        F.count(F.lit(1)).alias("archivos"), F.sum("n").alias("__all"),
        F.min(F.struct("source_file", "n")).alias("__first"), F.max("source_file").alias("ultimo"))
    return per_case.where(F.col("archivos") > 1).select(
        "CODTRAMITE", "archivos", (F.col("__all") - F.col("__first.n")).alias("tardias"), "ultimo")


POINT_CLASSES = ("tramite", "visita", "cero", "fuera", "sin")


def point_quality(staged: DataFrame) -> DataFrame:
    """Rows whose case or visit point is usable, zero, outside the study box or missing."""
    case_in = F.coalesce(in_box(F.col("latitud"), F.col("longitud"), POINT_BOX), F.lit(False))
    visit_in = F.coalesce(in_box(F.col("latitud_visita"), F.col("longitud_visita"), POINT_BOX), F.lit(False))
    zero = F.coalesce((F.col("latitud") == 0) & (F.col("longitud") == 0), F.lit(False))
    some = ((F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
            | (F.col("latitud_visita").isNotNull() & F.col("longitud_visita").isNotNull()))
    clase = (F.when(case_in, "tramite").when(visit_in, "visita").when(zero, "cero")
             .when(some, "fuera").otherwise("sin"))
    counts = staged.groupBy(clase.alias("clase")).agg(
        F.count(F.lit(1)).alias("filas"), F.count_distinct("tramite_id").alias("casos"))
    return _complete(staged.sparkSession, counts, "clase", POINT_CLASSES, ("filas", "casos"))


DECISION_FORMS = ("null", "serial", "epoch_ns", "text", "unparsable")


def decision_date_forms(raw: DataFrame) -> DataFrame:
    """Rows per recognised form of the raw decision date."""
    counts = raw.groupBy(decision_form(F.col("FECHADECIDE")).alias("forma")).agg(
        F.count(F.lit(1)).alias("filas"), F.count_distinct("CODTRAMITE").alias("casos"))
    return _complete(raw.sparkSession, counts, "forma", DECISION_FORMS, ("filas", "casos"))
