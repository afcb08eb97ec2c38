"""Distinct cases over any run of months, from one small stored summary per work group and month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseclock.operators.timeline import month_index

#: log2 of a sketch's slots: about 0.8 % standard error in at most some 16 kB.
SKETCH_BITS = 14


def add_summaries(tasks: DataFrame, path: str) -> None:
    """Adds the cases of tasks by group and start month to the summaries at `path`.

    Earlier summaries are neither read nor changed. Adding rows again changes no answer, so a repeated run does no harm.
    """
    start = F.col("fecha_inicia_tarea")
    (tasks.where(start.isNotNull() & F.col("tramite_id").isNotNull())
     .groupBy(F.col("grupo_lbl").alias("grupo"), F.year(start).alias("anio"), F.month(start).alias("mes"))
     .agg(F.hll_sketch_agg("tramite_id", F.lit(SKETCH_BITS)).alias("casos"))
     .write.mode("append").parquet(path))


def rolling_cases(spark: SparkSession, path: str, months: int = 12, first: date = date(2016, 1, 1), last: date = date(2025, 11, 1)) -> DataFrame:
    """Per group and month, about how many distinct cases had a task started in the `months` months up to it.

    Every summary is dealt to the periods that it belongs to and merged there; periods without a task have no row.
    """
    n = (last.year - first.year) * 12 + last.month - first.month
    k = month_index(F.make_date("anio", "mes", F.lit(1)), first)
    begin, end = F.greatest(k, F.lit(0)), F.least(k + (months - 1), F.lit(n))
    period = F.add_months(F.lit(first.replace(day=1)), F.col("k"))
    return (spark.read.parquet(path).where(begin <= end).select("grupo", "casos", F.explode(F.sequence(begin, end)).alias("k"))
            .groupBy("grupo", "k").agg(F.hll_sketch_estimate(F.hll_union_agg("casos")).cast("double").alias("casos_aprox"))
            .select("grupo", F.year(period).alias("anio"), F.month(period).alias("mes"), "casos_aprox"))
