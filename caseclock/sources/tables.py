"""Publishing layers: named views for consumers and replaced Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df``, read it back and optionally name it as a view."""
    df.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    if view:
        stored.createOrReplaceTempView(view)
    return stored
