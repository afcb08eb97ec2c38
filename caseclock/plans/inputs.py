"""Shared building blocks of the named jobs: raw tables to staged tasks, calendar and marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseclock.config import DEFAULT_AS_OF
from caseclock.operators import cases, staging, worktime
from caseclock.tables import read_table


def raw_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "task_log")


def staged_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_tasks(raw_tasks(spark, folder))


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_calendar(read_table(spark, folder, "nonworking_days"))


def holidays(spark: SparkSession, folder: str) -> worktime.HolidayIndex:
    return worktime.holiday_index(calendar(spark, folder))


def task_hours(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return worktime.task_hours(staged_tasks(spark, folder), holidays(spark, folder), as_of)


def task_mart(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return cases.task_mart(task_hours(spark, folder, as_of))


def case_mart(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return cases.case_mart(task_mart(spark, folder, as_of))
