"""Business hours per task (closed and as of a date) from the business clock.

Plan shape: the calendar becomes a dense date-keyed lookup of weekday-holiday
running counts. Its row count is bounded by the calendar's span in days and is
checked before it is broadcast, so every task row is priced with a few
broadcast hash joins and constant work: no range join, no shuffle of tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseclock.config import DEFAULT_AS_OF, DEFAULT_SHIFT, Shift
from caseclock.functions.clock import (
    business_seconds,
    clock_reading,
    hours_to_days,
    is_weekday,
    day_number,
    seconds_to_hours,
)

# A dense lookup of 400 years is about 146,000 rows of three small columns,
# a few megabytes: safe to broadcast. Longer spans are joined without the hint.
MAX_BROADCAST_DAYS = 400 * 366
# Up to this span (about 60 years) the running counts travel inside the plan as a
# literal integer array (tens of kilobytes), so a clock reading is one array index.
MAX_LITERAL_DAYS = 60 * 366

DURATION_COLUMNS = ("horas_habiles", "horas_habiles_hasta_hoy", "dias_habiles",
                    "dias_habiles_hasta_hoy", "dias_habiles_mix")


@dataclass(frozen=True)
class HolidayIndex:
    """Dense lookup date -> (weekday holidays strictly before, is listed).

    It covers the day before the first weekday holiday to the day after the
    last; dates outside are clamped onto those two ends, which carry the
    right counts (0 and the total) and are never holidays themselves.
    """

    table: DataFrame | None
    lo: date | None
    hi: date | None
    counts: tuple[int, ...] | None = None
    #: The listed dates themselves, kept where the span is too long for a count per day.
    days: tuple[str, ...] = ()

    def lookup(self) -> DataFrame | None:
        if self.table is None:
            return None
        span = (self.hi - self.lo).days + 1
        return F.broadcast(self.table) if span <= MAX_BROADCAST_DAYS else self.table


def weekday_holidays(calendar: DataFrame, date_col: str = "fecha_no_laborable") -> DataFrame:
    """Distinct Monday-to-Friday calendar dates (weekends are excluded by weekday)."""
    d = F.to_date(F.col(date_col))
    return (calendar.select(d.alias("d")).where(F.col("d").isNotNull())
            .where(is_weekday(day_number(F.col("d")))).distinct())


def holiday_index(calendar: DataFrame, date_col: str = "fecha_no_laborable") -> HolidayIndex:
    """Build the dense weekday-holiday lookup from a calendar DataFrame.

    The bounding dates reach the driver first; when the span is at most
    MAX_LITERAL_DAYS the distinct weekday holidays follow (at most one per day
    of the span) and the running counts travel in the plan as one array.
    Longer spans use a dense date table whose running count is a window over
    the span, joined by broadcast.
    """
    hol = weekday_holidays(calendar, date_col)
    bounds = hol.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return HolidayIndex(None, None, None)
    lo, hi = bounds["lo"] - timedelta(days=1), bounds["hi"] + timedelta(days=1)
    span = (hi - lo).days + 1
    if span <= MAX_LITERAL_DAYS:
        # At most one date per day of the span reaches the driver: a proven bound.
        days = sorted(r["d"] for r in hol.collect())
        counts, k = [], 0
        for i in range(span + 1):
            counts.append(k)
            if k < len(days) and days[k] == lo + timedelta(days=i):
                k += 1
        return HolidayIndex(None, lo, hi, tuple(counts))
    spark = calendar.sparkSession
    dense = spark.range(0, (hi - lo).days + 1).select(
        F.date_add(F.lit(lo), F.col("id").cast("int")).alias("d"))
    flagged = dense.join(hol.withColumn("is_holiday", F.lit(True)), "d", "left")
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    table = flagged.select(
        "d",
        F.coalesce(F.count("is_holiday").over(running), F.lit(0)).cast("long").alias("holidays_before"),
        F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
    )
    return HolidayIndex(table, lo, hi, days=tuple(sorted(r["d"].isoformat() for r in hol.collect())))


def with_clock(df: DataFrame, ts: Column, name: str, index: HolidayIndex,
               shift: Shift = DEFAULT_SHIFT) -> DataFrame:
    """Add column ``name`` = B(ts), the business-clock reading of ``ts``."""
    key = f"__{name}_d"
    if index.counts is not None:
        return df.withColumn(name, clock_expression(ts, index, shift))
    lookup = index.lookup()
    if lookup is None:
        return df.withColumn(name, clock_reading(ts, F.lit(0).cast("long"), F.lit(False), shift))
    clamped = F.least(F.greatest(F.to_date(ts), F.lit(index.lo)), F.lit(index.hi))
    hb, ih = f"__{name}_hb", f"__{name}_ih"
    right = lookup.select(F.col("d").alias(key), F.col("holidays_before").alias(hb),
                          F.col("is_holiday").alias(ih))
    out = df.withColumn(key, clamped).join(right, key, "left")
    return (out.withColumn(name, clock_reading(ts, F.coalesce(F.col(hb), F.lit(0).cast("long")),
                                               F.coalesce(F.col(ih), F.lit(False)), shift))
            .drop(key, hb, ih))


def clock_expression(ts: Column, index: HolidayIndex, shift: Shift = DEFAULT_SHIFT) -> Column:
    """B(ts) with the holiday counts read from the literal array (no join)."""
    # One string literal split into the array: constant-folded to a single array literal.
    counts = F.split(F.lit(",".join(map(str, index.counts))), ",").cast("array<int>")
    last = len(index.counts) - 2
    i = F.least(F.greatest(F.datediff(F.to_date(ts), F.lit(index.lo)), F.lit(0)), F.lit(last))
    before = F.get(counts, i)
    listed = (F.get(counts, i + 1) - before) == 1
    return clock_reading(ts, before.cast("long"), listed, shift)


def business_hours(df: DataFrame, start: str, end: str, index: HolidayIndex,
                   hours_col: str = "horas", days_col: str | None = "dias",
                   shift: Shift = DEFAULT_SHIFT) -> DataFrame:
    """Working hours between two timestamp columns, four decimals, plus days if asked."""
    out = with_clock(df, F.col(start), "__b0", index, shift)
    out = with_clock(out, F.col(end), "__b1", index, shift)
    secs = business_seconds(F.col(start), F.col(end), F.col("__b0"), F.col("__b1"))
    out = out.withColumn(hours_col, seconds_to_hours(secs, shift))
    if days_col:
        out = out.withColumn(days_col, hours_to_days(F.col(hours_col), shift))
    return out.drop("__b0", "__b1")


def task_hours(tasks: DataFrame, index: HolidayIndex, as_of: datetime = DEFAULT_AS_OF,
               start: str = "fecha_inicia_tarea", end: str = "fecha_finaliza_tarea",
               shift: Shift = DEFAULT_SHIFT) -> DataFrame:
    """Add the five duration columns to every task row (repeats kept).

    horas_habiles: closed business hours; horas_habiles_hasta_hoy: the end capped
    at ``as_of`` (open tasks end at ``as_of``); dias_*: hours / shift length;
    dias_habiles_mix: the closed value, else the as-of value.
    """
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    capped = F.least(F.coalesce(F.col(end), as_of_col), as_of_col)
    out = with_clock(tasks, F.col(start), "__bs", index, shift)
    out = with_clock(out, F.col(end), "__be", index, shift)
    out = with_clock(out.withColumn("__asof_end", capped), F.col("__asof_end"), "__ba", index, shift)
    closed = business_seconds(F.col(start), F.col(end), F.col("__bs"), F.col("__be"))
    open_ = business_seconds(F.col(start), F.col("__asof_end"), F.col("__bs"), F.col("__ba"))
    out = out.withColumns({
        "horas_habiles": seconds_to_hours(closed, shift),
        "horas_habiles_hasta_hoy": seconds_to_hours(open_, shift),
    })
    out = out.withColumns({
        "dias_habiles": hours_to_days(F.col("horas_habiles"), shift),
        "dias_habiles_hasta_hoy": hours_to_days(F.col("horas_habiles_hasta_hoy"), shift),
    })
    out = out.withColumn("dias_habiles_mix", F.coalesce("dias_habiles", "dias_habiles_hasta_hoy"))
    return out.drop("__bs", "__be", "__ba", "__asof_end")


def holidays_before(d: Column, index: HolidayIndex) -> Column:
    """Weekday calendar dates strictly before date ``d`` (0 for an empty calendar).

    Long spans hold no count per day; their listed dates are compared instead.
    """
    if index.lo is None:
        return F.lit(0).cast("long")
    if index.counts is None:
        listed = F.split(F.lit(",".join(index.days)), ",").cast("array<date>")
        return F.size(F.filter(listed, lambda x: x < d)).cast("long")
    counts = F.split(F.lit(",".join(map(str, index.counts))), ",").cast("array<int>")
    i = F.least(F.greatest(F.datediff(d, F.lit(index.lo)), F.lit(0)), F.lit(len(index.counts) - 2))
    return F.get(counts, i).cast("long")


def is_business_day(d: Column, index: HolidayIndex) -> Column:
    """Monday to Friday and not a listed calendar date."""
    listed = holidays_before(F.date_add(d, 1), index) - holidays_before(d, index) == 1
    return is_weekday(day_number(d)) & ~listed


def holidays_between(d0: Column, d1: Column, index: HolidayIndex) -> Column:
    """Weekday calendar dates strictly between two dates; 0 when either is NULL or none lie between."""
    n = holidays_before(d1, index) - holidays_before(F.date_add(d0, 1), index)
    return F.when(d0.isNull() | d1.isNull(), F.lit(0).cast("long")).otherwise(F.greatest(n, F.lit(0).cast("long")))
