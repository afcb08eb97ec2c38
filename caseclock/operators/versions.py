"""A dated history of the case mart over successive full extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseclock.config import DEFAULT_AS_OF
from caseclock.operators import cases, staging, worktime

#: A case gets a new version when one of these changes.
TRACKED = ("n_tareas", "n_tareas_sgc", "dias_habiles_sgc", "fecha_fin_tramite", "fecha_decide")


def extract_date(source_file: Column) -> Column:
    """The date in a workbook name such as extract_20250930_01.xlsx; NULL without a valid one."""
    digits = F.regexp_extract(source_file, "extract_([0-9]{8})", 1)
    return F.to_date(F.try_to_timestamp(F.when(digits != "", digits), F.lit("yyyyMMdd")))


def snapshot_marts(extracts: DataFrame, index: worktime.HolidayIndex, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The case mart of every extract date, each from that date's rows alone, with the date as `fecha`.

    The date is part of the case id while the mart is built, so one plan serves all snapshots.
    """
    dated = staging.stage_tasks(extracts, keep=("source_file",)).withColumn("fecha", extract_date(F.col("source_file")))
    keyed = (dated.where(F.col("fecha").isNotNull() & F.col("tramite_id").isNotNull())
             .withColumn("tramite_id", F.struct("fecha", "tramite_id")).drop("source_file", "fecha"))
    mart = cases.case_mart(cases.task_mart(worktime.task_hours(keyed, index, as_of)))
    return mart.select("tramite_id.fecha", F.col("tramite_id.tramite_id").alias("tramite_id"), *mart.columns[1:])


def case_versions(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per case version: the longest runs of extract dates on which the tracked columns stay equal.

    `dates` lists all extract dates (`fecha`). A run ends where the case is missing from an extract.
    `hasta` is the next extract date after the run, NULL while the version is current.
    """
    # One row per extract date: the two ordered windows below see as many rows as there were extracts.
    calendar = dates.where(F.col("fecha").isNotNull()).distinct().select(
        "fecha", F.row_number().over(Window.orderBy("fecha")).alias("place"), F.lead("fecha").over(Window.orderBy("fecha")).alias("next"))
    of_case = Window.partitionBy("tramite_id").orderBy("place")
    state = F.struct(*TRACKED)
    goes_on = (F.lag("place").over(of_case) == F.col("place") - 1) & F.lag(state).over(of_case).eqNullSafe(state)
    return (snapshots.select("fecha", "tramite_id", *TRACKED).join(calendar, "fecha")
            .withColumn("begins", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
            .withColumn("version", F.sum("begins").over(of_case))
            .groupBy("tramite_id", "version", *TRACKED)
            .agg(F.min("fecha").alias("desde"), F.max_by("next", "place").alias("hasta"))
            .select("tramite_id", "desde", "hasta", *TRACKED))
