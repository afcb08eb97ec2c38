"""Timestamp coercion for raw extract columns.

Spreadsheet extracts deliver dates as text, as day serials (days since
1899-12-30) or as epoch counts. These functions decide the form and convert it
to a wall-clock ``timestamp_ntz``; anything unparsable becomes NULL.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIAL_EPOCH = datetime(1899, 12, 30)
UNIX_EPOCH = datetime(1970, 1, 1)

# A plain decimal number, optionally signed and with an exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Dates written as YYYY-MM-DD, optionally with a time HH:MM:SS after a space or T.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def as_number(text: Column) -> Column:
    """Text to double when it is written as a decimal number, else NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def plus_micros(base: datetime, micros: Column) -> Column:
    """``base`` plus a whole number of microseconds, NULL outside the years 1 to 9999."""
    n = micros.try_cast("long")
    first, last = ((t - base) // timedelta(microseconds=1) for t in (datetime.min, datetime.max))
    return F.timestamp_add("MICROSECOND", F.when(n.between(first, last), n), F.lit(base).cast("timestamp_ntz"))


def plus_seconds(base: datetime, seconds: Column) -> Column:
    """``base`` plus a whole number of seconds, NULL when out of range."""
    return plus_micros(base, seconds * 1e6)


def serial_to_timestamp(days: Column) -> Column:
    """Spreadsheet day serial to timestamp, rounded to whole seconds; NaN gives NULL."""
    d = F.when(~F.isnan(days), days)
    return plus_seconds(SERIAL_EPOCH, F.round(d * 86400.0))


def epoch_to_timestamp(value: Column, seconds_per_unit: float) -> Column:
    """Epoch count in a given unit to timestamp at microsecond precision."""
    micros = F.round(value.cast("double") * (seconds_per_unit * 1e6))
    return plus_micros(UNIX_EPOCH, micros)


def decision_form(text: Column) -> Column:
    """Form of a raw date cell: null, serial, epoch_ns, text or unparsable."""
    num = as_number(text)
    return (F.when(text.isNull(), F.lit("null"))
            .when(num.isNotNull() & (num >= 1) & (num <= 100000), F.lit("serial"))
            .when(num.isNotNull() & (num > 1e15), F.lit("epoch_ns"))
            .when(num.isNull() & text.rlike(DATE_TEXT_PATTERN)
                  & text.try_cast("timestamp_ntz").isNotNull(), F.lit("text"))
            .otherwise(F.lit("unparsable")))


def coerce_timestamp(text: Column) -> Column:
    """Raw text cell to timestamp, testing for a number first.

    A number in [1, 100000] is a day serial and a number above 1e15 is epoch
    nanoseconds, both rounded to whole seconds; other numbers give NULL. Text in
    the form YYYY-MM-DD[( |T)HH:MM:SS] is read as written; anything else is NULL.
    """
    num = as_number(text)
    return (F.when(num.isNotNull() & (num >= 1) & (num <= 100000),
                   plus_seconds(SERIAL_EPOCH, F.round(num * 86400.0)))
            .when(num.isNotNull() & (num > 1e15),
                  plus_seconds(UNIX_EPOCH, F.round(num / 1e9)))
            .when(num.isNull() & text.rlike(DATE_TEXT_PATTERN),
                  text.try_cast("timestamp_ntz")))


# Unit thresholds for whole numeric columns: (largest magnitude above, seconds per unit).
EPOCH_UNITS = ((1e17, 1e-9), (1e14, 1e-6), (1e11, 1e-3), (1e9, 1.0))


def unit_for_magnitude(m: Column) -> Column:
    """Seconds per unit for a column whose largest absolute value is ``m``; 0 means day serial."""
    out = F.lit(0.0)
    for threshold, unit in reversed(EPOCH_UNITS):
        out = F.when(m > threshold, F.lit(unit)).otherwise(out)
    return out


def infer_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Convert numeric date columns with one unit per column.

    The unit comes from the largest absolute non-NaN value of the column over
    the whole input: one global aggregate for all columns (a single row), joined
    back by broadcast. Non-numeric (already typed) columns are left alone.
    """
    numeric = [c for c in columns if c in df.columns
               and df.schema[c].dataType.typeName() in ("long", "integer", "double", "float", "decimal", "short")]
    if not numeric:
        return df
    # One scalar per column: a global partial aggregate, never the rows themselves.
    row = df.agg(*[
        unit_for_magnitude(F.max(F.when(~F.isnan(F.col(c).cast("double")), F.abs(F.col(c).cast("double")))))
        .alias(c) for c in numeric
    ]).first()
    converted = {}
    for c in numeric:
        v = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        unit = row[c] if row is not None else 0.0
        if unit:
            converted[c] = epoch_to_timestamp(v, unit)
        else:
            converted[c] = plus_micros(SERIAL_EPOCH, F.round(v * 86400e6))
    return df.withColumns(converted)
