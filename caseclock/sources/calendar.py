"""Calendar load: the typed table of non-working dates replaces the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseclock.operators.staging import stage_calendar


def load_calendar(raw: DataFrame, path: str) -> DataFrame:
    """Overwrite the calendar table at ``path`` with the typed rows and read it back."""
    stage_calendar(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)
