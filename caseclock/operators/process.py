"""How a case's tasks follow and overlap each other, and what makes up a task's hours.

One case may hold a large share of all rows, so no step orders a whole case in one task: rows are
cut into blocks, each block is worked on alone, and a small table of one row per case and block
carries over what a block must know of the ones beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseclock.config import DEFAULT_SHIFT, Shift
from caseclock.functions.clock import second_of_day, seconds_in_shift, weekdays_between, whole_seconds
from caseclock.functions.text import fold
from caseclock.operators import worktime

#: Working days that one block of a case's task intervals spans.
BLOCK_DAYS = 20


def exact_hours(seconds: Column, digits: int = 4) -> Column:
    """Seconds to hours, rounded half-up once; for sums too large for `seconds_to_hours`."""
    return F.round(seconds.cast("decimal(24,0)") / F.lit(3600), digits).cast(f"decimal(28,{digits})")


def hours_breakdown(staged: DataFrame, index: worktime.HolidayIndex, shift: Shift = DEFAULT_SHIFT) -> DataFrame:
    """Per task row: business seconds on its first and last day, and the weekdays and holidays in between.

    The parts add up to the task's business hours. They are NULL without both times and 0 when the
    end is not after the start; on a single day all time counts to the first day.
    """
    start, end = F.col("fecha_inicia_tarea"), F.col("fecha_finaliza_tarea")
    d0, d1 = F.to_date(start), F.to_date(end)
    same = d0 == d1
    open0, open1 = worktime.is_business_day(d0, index), worktime.is_business_day(d1, index)

    def part(value: Column) -> Column:
        return (F.when(start.isNull() | end.isNull(), F.lit(None).cast("long"))
                .when(whole_seconds(end) <= whole_seconds(start), F.lit(0).cast("long")).otherwise(value))

    midnight = F.lit(86400).cast("long")
    first = seconds_in_shift(second_of_day(start), F.when(same, second_of_day(end)).otherwise(midnight), shift)
    last = seconds_in_shift(F.lit(0).cast("long"), second_of_day(end), shift)
    priced = worktime.business_hours(staged, "fecha_inicia_tarea", "fecha_finaliza_tarea", index, "horas_habiles", None, shift)
    return priced.select(
        "tramite_id", "tarea_id", "tarea_orden", open0.alias("inicio_habil"), open1.alias("fin_habil"),
        part(weekdays_between(F.date_add(d0, 1), F.date_sub(d1, 1))).alias("dias_lv_medio"),
        part(worktime.holidays_between(d0, d1, index)).alias("festivos_lv_medio"),
        part(F.when(open0, first).otherwise(F.lit(0).cast("long"))).alias("seg_primer_dia"),
        part(F.when(open1 & ~same, last).otherwise(F.lit(0).cast("long"))).alias("seg_ultimo_dia"),
        "horas_habiles")


def active_hours(staged: DataFrame, index: worktime.HolidayIndex, shift: Shift = DEFAULT_SHIFT) -> DataFrame:
    """Per case: hours of all tasks added up, hours with at least one task running, and idle hours between.

    On the business clock an interval is a pair of readings, so covered time is the length of their
    union. Each interval adds what lies beyond the furthest end reached before it. Cases without an
    interval have NULL in all three columns.
    """
    start, end = F.col("fecha_inicia_tarea"), F.col("fecha_finaliza_tarea")
    rows = staged.where(F.col("tramite_id").isNotNull()).select("tramite_id", start, end)
    timed = rows.where(whole_seconds(end) > whole_seconds(start))
    timed = worktime.with_clock(worktime.with_clock(timed, start, "b0", index, shift), end, "b1", index, shift)
    spans = (timed.groupBy("tramite_id", "b0").agg(F.max("b1").alias("b1"), F.sum(F.col("b1") - F.col("b0")).alias("total"))
             .withColumn("block", F.floor(F.col("b0") / (shift.length * BLOCK_DAYS))))
    before = Window.partitionBy("tramite_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    reached = (spans.groupBy("tramite_id", "block").agg(F.max("b1").alias("furthest"))
               .select("tramite_id", "block", F.max("furthest").over(before).alias("earlier")))
    inside = Window.partitionBy("tramite_id", "block").orderBy("b0").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("b1") - F.greatest("b0", "here", "earlier")
    totals = (spans.withColumn("here", F.max("b1").over(inside)).join(reached, ["tramite_id", "block"])
              .groupBy("tramite_id").agg(
                  F.sum(F.col("total").cast("decimal(24,0)")).alias("total"),
                  F.sum(F.greatest(new, F.lit(0))).alias("active"),
                  (F.max("b1") - F.min("b0")).alias("span")))
    return (rows.select("tramite_id").distinct().join(totals, "tramite_id", "left").select(
        "tramite_id", exact_hours(F.col("total")).alias("horas_suma"), exact_hours(F.col("active")).alias("horas_activas"),
        exact_hours(F.col("span") - F.col("active")).alias("horas_espera")))


def task_steps(staged: DataFrame, index: worktime.HolidayIndex, path: str, shift: Shift = DEFAULT_SHIFT) -> DataFrame:
    """Each task of a case with the task after it: tramite_id, desde, hacia and the business seconds waited.

    Repeated lines count once. Tasks are ordered by position, task id, start, end and folded name, NULL
    last. The rows are stored at `path`, cut into ranges of that order. The wait is 0 where the next
    task starts before this one ends, and NULL where either time is missing.
    """
    spark = staged.sparkSession
    order = ["tarea_orden", "tarea_id", "fecha_inicia_tarea", "fecha_finaliza_tarea", "nombre"]
    rows = (staged.where(F.col("tramite_id").isNotNull())
            .withColumn("nombre", F.coalesce(fold(F.col("tarea_nombre")), F.lit(""))).select("tramite_id", *order).distinct())
    rows = worktime.with_clock(rows, F.col("fecha_inicia_tarea"), "b0", index, shift)
    rows = worktime.with_clock(rows, F.col("fecha_finaliza_tarea"), "b1", index, shift)
    last_null = [F.col(c).asc_nulls_last() for c in order]
    (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "tramite_id", *last_null)
     .withColumn("block", F.spark_partition_id()).write.parquet(path))
    rows = spark.read.parquet(path)

    begins = F.struct("nombre", F.when(F.col("fecha_inicia_tarea").isNotNull(), F.col("b0")).alias("b0"))
    place = F.struct(*(x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    next_block = (rows.groupBy("tramite_id", "block").agg(F.min_by(begins, place).alias("first"))
                  .withColumn("beyond", F.lead("first").over(Window.partitionBy("tramite_id").orderBy("block"))).drop("first"))
    inside = Window.partitionBy("tramite_id", "block").orderBy(*last_null)
    steps = (rows.withColumn("next", F.lead(begins).over(inside)).join(next_block, ["tramite_id", "block"])
             .withColumn("next", F.coalesce("next", "beyond")).where(F.col("next").isNotNull()))
    wait = F.when(F.col("fecha_finaliza_tarea").isNotNull() & F.col("next.b0").isNotNull(),
                  F.greatest(F.col("next.b0") - F.col("b1"), F.lit(0)))
    return steps.select("tramite_id", F.col("nombre").alias("desde"), F.col("next.nombre").alias("hacia"), wait.alias("espera"))


def task_transitions(steps: DataFrame) -> DataFrame:
    """Per pair of task names: steps, distinct cases and mean business hours waited, from `task_steps`."""
    per_case = steps.groupBy("desde", "hacia", "tramite_id").agg(
        F.count("*").alias("n"), F.count("espera").alias("timed"), F.sum("espera").alias("s"))
    seconds = F.sum("s").cast("decimal(24,0)")
    return per_case.groupBy("desde", "hacia").agg(
        F.sum("n").alias("pasos"), F.count("*").alias("casos"),
        F.round(F.try_divide(seconds, (F.sum("timed") * 3600).cast("decimal(14,0)")), 2).cast("decimal(20,2)").alias("espera_horas"))
