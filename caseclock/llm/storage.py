"""Intermediate tables that survive a lost executor, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseclock.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes `df` under spark.checkpoint.dir and reads it back, which cuts its lineage."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
