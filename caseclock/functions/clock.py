"""Business-calendar Column functions.

The core idea is a business clock: B(t) counts working seconds from a fixed
Monday up to instant t. Working time between two instants is then a difference
of two clock readings, computed per row with no range join. The only input that
depends on the calendar is the running count of weekday holidays before a date,
which comes from a small, dense, date-keyed lookup (see operators.worktime).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseclock.config import DEFAULT_SHIFT, Shift

# 1970-01-05 is a Monday; day numbers count from it so pmod(n, 7) < 5 is Mon-Fri.
CLOCK_ORIGIN = date(1970, 1, 5)
SECONDS_PER_DAY = 86400


def day_number(d: Column) -> Column:
    """Days from the clock origin (a Monday) to date ``d``."""
    return F.datediff(d, F.lit(CLOCK_ORIGIN)).cast("long")


def weekday_index(n: Column) -> Column:
    """0 = Monday ... 6 = Sunday for a day number."""
    return F.pmod(n, F.lit(7))


def is_weekday(n: Column) -> Column:
    return weekday_index(n) < 5


def weekdays_before(n: Column) -> Column:
    """Monday-to-Friday days strictly before day number ``n`` since the origin."""
    r = weekday_index(n)
    return F.lit(5) * ((n - r) / 7).cast("long") + F.least(r, F.lit(5))


def weekdays_between(d0: Column, d1: Column) -> Column:
    """Monday-to-Friday days from d0 to d1, both included; 0 if NULL or reversed."""
    n0, n1 = day_number(d0), day_number(d1)
    return (F.when(d0.isNull() | d1.isNull() | (n1 < n0), F.lit(0).cast("long"))
            .otherwise(weekdays_before(n1 + 1) - weekdays_before(n0)))


def second_of_day(ts: Column) -> Column:
    """Whole seconds since midnight; fractional seconds are truncated."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long")


def whole_seconds(ts: Column) -> Column:
    """Whole seconds since the clock origin, for ordering two instants."""
    return day_number(F.to_date(ts)) * SECONDS_PER_DAY + second_of_day(ts)


def seconds_in_shift(s0: Column, s1: Column, shift: Shift = DEFAULT_SHIFT) -> Column:
    """Seconds of the span from s0 to s1 (seconds of one day) that fall inside the shift; 0 when empty."""
    return F.greatest(F.least(s1, F.lit(shift.end_seconds)) - F.greatest(s0, F.lit(shift.start_seconds)), F.lit(0)).cast("long")


def shift_overlap(t0: Column, t1: Column, shift: Shift = DEFAULT_SHIFT) -> Column:
    """Hours of a same-day span [t0, t1) that fall inside the shift.

    0 when the span is empty or any input is NULL (least/greatest would
    otherwise skip NULLs).
    """
    secs = seconds_in_shift(second_of_day(t0), second_of_day(t1), shift)
    return F.when(t0.isNull() | t1.isNull(), F.lit(0.0)).otherwise(secs / 3600.0)


def clock_reading(ts: Column, holidays_before: Column, is_holiday: Column,
                  shift: Shift = DEFAULT_SHIFT) -> Column:
    """B(ts): working seconds from the origin to ``ts``.

    ``holidays_before`` is the number of weekday calendar dates strictly before
    the date of ``ts``; ``is_holiday`` says whether that date is itself listed.
    """
    n = day_number(F.to_date(ts))
    full_days = weekdays_before(n) - holidays_before
    in_shift = F.least(F.greatest(second_of_day(ts) - shift.start_seconds, F.lit(0)),
                       F.lit(shift.length))
    business_day = is_weekday(n) & ~is_holiday
    return (full_days * shift.length
            + F.when(business_day, in_shift).otherwise(F.lit(0)).cast("long"))


def business_seconds(start: Column, end: Column, clock_start: Column, clock_end: Column) -> Column:
    """Working seconds from start to end given both clock readings.

    NULL if either end is NULL, 0 if the end is at or before the start.
    """
    return (F.when(start.isNull() | end.isNull(), F.lit(None).cast("long"))
            .when(whole_seconds(end) <= whole_seconds(start), F.lit(0).cast("long"))
            .otherwise(clock_end - clock_start))


def seconds_to_hours(seconds: Column, shift: Shift = DEFAULT_SHIFT) -> Column:
    """Seconds to hours, rounded half-up to four decimals, as decimal(18,4).

    Works in integer ten-thousandths of an hour: round(s / 0.36) is
    floor((50 s + 9) / 18), so no floating point is involved.
    """
    tenk = F.floor((seconds * 50 + 9) / 18)
    return (tenk.cast("decimal(18,0)") / F.lit(10000)).cast("decimal(18,4)")


def hours_to_days(hours: Column, shift: Shift = DEFAULT_SHIFT) -> Column:
    """Business hours to business days of one shift, rounded half-up to four decimals."""
    per_day = shift.length / 3600
    return F.round(hours / F.lit(per_day).cast("decimal(10,4)"), 4).cast("decimal(18,4)")
