"""The most tasks that a work group had open at one moment, month by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseclock.functions.clock import CLOCK_ORIGIN, SECONDS_PER_DAY, day_number, whole_seconds
from caseclock.operators.timeline import month_index
from caseclock.session import fresh_folder
from caseclock.sources.tables import publish


def _instant(seconds: Column) -> Column:
    """The inverse of `whole_seconds`."""
    days = F.floor(seconds / SECONDS_PER_DAY).cast("int")
    return F.lit(CLOCK_ORIGIN).cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), F.lit(0), F.pmod(seconds, F.lit(SECONDS_PER_DAY)))


def group_peak_load(tasks: DataFrame, first: date = date(2016, 1, 1), last: date = date(2025, 11, 1)) -> DataFrame:
    """Per group and month: the peak of open tasks and its earliest moment, the month's start if none is open.

    A task is open from its start until before its end, in whole seconds; tasks without a start or with an end
    not after it are left out, and those without an end stay open. Starts and ends are summed per group and
    second first. Each month then runs on its own from the number open when it begins, so no task of the job
    sees more rows than a month has seconds.
    """
    n = (last.year - first.year) * 12 + last.month - first.month + 1
    begin, end = F.col("fecha_inicia_tarea"), F.col("fecha_finaliza_tarea")
    s, e = whole_seconds(begin), whole_seconds(end)
    counts = s.isNotNull() & (e.isNull() | (e > s))

    def change(ts: Column, seconds: Column, by: int) -> Column:
        k = month_index(ts, first)
        return F.struct(F.greatest(k, F.lit(-1)).alias("k"), F.when(k >= 0, seconds).alias("s"), F.when(counts & ts.isNotNull(), by).otherwise(0).alias("d"))

    known = F.struct(F.lit(-1).alias("k"), F.lit(None).cast("long").alias("s"), F.lit(0).alias("d"))  # keeps groups without open tasks
    changes = (tasks.select(F.col("grupo_lbl").alias("grupo"), F.explode(F.array(change(begin, s, 1), change(end, e, -1), known)).alias("c"))
               .select("grupo", "c.*").where((F.col("k") < n) & ((F.col("d") != 0) | F.col("s").isNull()))
               .groupBy("grupo", "k", "s").agg(F.sum("d").alias("d")))
    changes = publish(changes, fresh_folder(tasks.sparkSession, "open-task-changes"))

    month = changes.select("grupo").distinct().withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    month_start = F.add_months(F.lit(first.replace(day=1)), F.col("k"))
    starts = month.select("grupo", "k", (day_number(month_start) * SECONDS_PER_DAY).alias("s"), F.lit(0).cast("long").alias("d"))
    before = Window.partitionBy("grupo").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    carried = (changes.select("grupo", "k", "d").union(starts.select("grupo", "k", "d")).groupBy("grupo", "k").agg(F.sum("d").alias("d"))
               .select("grupo", "k", F.coalesce(F.sum("d").over(before), F.lit(0)).alias("carried")))
    so_far = Window.partitionBy("grupo", "k").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    levels = (changes.where("k >= 0").unionByName(starts).groupBy("grupo", "k", "s").agg(F.sum("d").alias("d"))
              .select("grupo", "k", "s", F.sum("d").over(so_far).alias("open")))
    peak = levels.groupBy("grupo", "k").agg(F.max(F.struct("open", (-F.col("s")).alias("s"))).alias("p"))
    return peak.join(carried, ["grupo", "k"]).select(
        "grupo", F.year(month_start).alias("anio"), F.month(month_start).alias("mes"),
        (F.col("carried") + F.col("p.open")).alias("pico"), _instant(-F.col("p.s")).alias("momento"))
