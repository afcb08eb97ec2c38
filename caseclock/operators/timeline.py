"""Month-end series: open-case backlog and the as-of clock replayed at each month end.

Both are expressed as interval counts over a month index: a row or case
contributes +1 where its open interval starts and -1 where it ends, and a
running sum over the (bounded) month axis gives every month at once. No row is
ever repeated per month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseclock.config import DEFAULT_SHIFT, Shift
from caseclock.functions.clock import clock_reading
from caseclock.operators import worktime


def month_index(ts: Column, first: date) -> Column:
    """Months from ``first``'s month to the month of ``ts``."""
    return ((F.year(ts) - first.year) * 12 + F.month(ts) - first.month).cast("int")


def months(spark, first: date, count: int) -> DataFrame:
    """Month axis: index k, its year and month; the month ends at the first instant of month k + 1."""
    start = F.lit(first)
    return spark.range(count).select(
        F.col("id").cast("int").alias("k"),
        F.year(F.add_months(start, F.col("id").cast("int"))).alias("anio"),
        F.month(F.add_months(start, F.col("id").cast("int"))).alias("mes"),
        F.add_months(start, (F.col("id") + 1).cast("int")).cast("timestamp_ntz").alias("m"))


def _month_count(first: date, last: date) -> int:
    return (last.year - first.year) * 12 + last.month - first.month + 1


def _running(df: DataFrame, cols: list[str]) -> DataFrame:
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.sum(c).over(w) for c in cols})


def case_backlog_by_month(case_mart: DataFrame, first: date = date(2016, 1, 1),
                          last: date = date(2025, 11, 1)) -> DataFrame:
    """Open cases at each month end, with cases started and closed in the month.

    Open at month end m: started before m and not ended before m.
    """
    spark = case_mart.sparkSession
    n = _month_count(first, last)
    s, e = F.col("fecha_inicio_tramite"), F.col("fecha_fin_tramite")
    si, ei = month_index(s, first), month_index(e, first)
    gone = month_index(F.greatest(s, e), first)
    events = case_mart.select(F.explode(F.array(
        F.struct(F.lit("opened").alias("kind"), F.when(s.isNotNull(), F.greatest(si, F.lit(0))).alias("k")),
        F.struct(F.lit("gone").alias("kind"),
                 F.when(s.isNotNull() & e.isNotNull(), F.greatest(gone, F.lit(0))).alias("k")),
        F.struct(F.lit("iniciados").alias("kind"), si.alias("k")),
        F.struct(F.lit("cerrados").alias("kind"), ei.alias("k")),
    )).alias("ev")).select("ev.*")
    events = events.where(F.col("k").isNotNull() & (F.col("k") < n))
    counts = (events.groupBy("k").pivot("kind", ["opened", "gone", "iniciados", "cerrados"])
              .agg(F.count(F.lit(1))))
    axis = months(spark, first, n).join(counts, "k", "left").fillna(0, ["opened", "gone", "iniciados", "cerrados"])
    run = _running(axis, ["opened", "gone"])
    return run.select("anio", "mes", (F.col("opened") - F.col("gone")).cast("long").alias("abiertos"),
                      F.col("iniciados").cast("long"), F.col("cerrados").cast("long")).orderBy("anio", "mes")


def _open_interval(start: Column, end: Column, first: date, n: int) -> tuple[Column, Column]:
    """[a, b) month indices at whose end a task is open: start < m and (end NULL or end > m)."""
    a = F.greatest(month_index(start, first), F.lit(0))
    at_month_start = (F.dayofmonth(end) == 1) & (F.to_date(end).cast("timestamp_ntz") == end)
    c = month_index(end, first) - F.when(at_month_start, 1).otherwise(0)
    b = F.least(F.coalesce(c, F.lit(n)), F.lit(n))
    return a, b


def as_of_open_hours_series(staged: DataFrame, index: worktime.HolidayIndex,
                            first: date = date(2016, 1, 1), last: date = date(2025, 11, 1),
                            shift: Shift = DEFAULT_SHIFT) -> DataFrame:
    """Open task rows, their as-of business hours and open cases at every month end.

    At a month end m the clock reads B(m) = L * W(m) (midnight, L the shift
    length), so the rounded hours of an open row, (50 (B(m) - B(s)) + 9) div 18
    ten-thousandths, split exactly into 100000 L/36000 * W(m) plus a per-row
    term that does not depend on m. Sums over open rows become running sums.
    """
    if (50 * shift.length) % 18:
        raise ValueError("shift length must be a multiple of 9 seconds for the month-end series")
    spark = staged.sparkSession
    n = _month_count(first, last)
    start, end = F.col("fecha_inicia_tarea"), F.col("fecha_finaliza_tarea")
    rows = staged.where(start.isNotNull()).select("tramite_id", "fecha_inicia_tarea", "fecha_finaliza_tarea")
    a, b = _open_interval(start, end, first, n)
    rows = rows.withColumns({"a": a, "b": b}).where(F.col("a") < F.col("b"))
    rows = worktime.with_clock(rows, start, "__bs", index, shift)
    rows = rows.withColumn("g", F.floor((F.lit(9) - F.col("__bs") * 50) / 18).cast("long"))
    deltas = rows.select(F.explode(F.array(
        F.struct(F.col("a").alias("k"), F.lit(1).alias("dn"), F.col("g").alias("dg")),
        F.struct(F.col("b").alias("k"), F.lit(-1).alias("dn"), (-F.col("g")).alias("dg")),
    )).alias("d")).select("d.*").groupBy("k").agg(F.sum("dn").alias("dn"), F.sum("dg").alias("dg"))
    # Distinct open cases: merge each case's intervals (at most one per start month) into islands.
    per_start = (rows.where(F.col("tramite_id").isNotNull()).groupBy("tramite_id", "a")
                 .agg(F.max("b").alias("b")))
    w = Window.partitionBy("tramite_id").orderBy("a")
    prev_end = F.max("b").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (per_start.withColumn("__new", F.when(prev_end.isNull() | (F.col("a") >= prev_end), 1).otherwise(0))
               .withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("tramite_id", "__island").agg(F.min("a").alias("a"), F.max("b").alias("b")))
    case_deltas = islands.select(F.explode(F.array(
        F.struct(F.col("a").alias("k"), F.lit(1).alias("dc")),
        F.struct(F.col("b").alias("k"), F.lit(-1).alias("dc")),
    )).alias("d")).select("d.*").groupBy("k").agg(F.sum("dc").alias("dc"))
    axis = months(spark, first, n)
    axis = worktime.with_clock(axis, F.col("m"), "__bm", index, shift)
    axis = (axis.join(deltas, "k", "left").join(case_deltas, "k", "left")
            .fillna(0, ["dn", "dg", "dc"]))
    run = _running(axis, ["dn", "dg", "dc"])
    per_shift = 50 * shift.length // 18
    tenk = F.lit(per_shift) * (F.col("__bm") / shift.length).cast("long") * F.col("dn") + F.col("dg")
    return run.select(
        "anio", "mes", F.col("dn").cast("long").alias("abiertas"),
        F.when(F.col("dn") > 0, (tenk.cast("decimal(28,0)") / F.lit(10000)).cast("decimal(28,4)")).alias("horas"),
        F.col("dc").cast("long").alias("casos")).orderBy("anio", "mes")
