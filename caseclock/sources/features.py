"""Geometry tables as map-layer input: 2-D vertices, chosen properties, no empty shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseclock.functions.geo import map_vertices


def read_features(spark: SparkSession, path: str, key: str, keep: list[str], schema=None) -> DataFrame:
    """Scan a geometry table keeping ``key``, the ``keep`` properties, geom_type and 2-D coords.

    Properties that are NULL or a 'nan' placeholder become NULL; rows whose
    geometry has no vertex are dropped.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    props = [F.when(F.col(p).isNotNull() & (F.lower(F.trim(F.col(p).cast("string"))) != "nan"), F.col(p)).alias(p)
             for p in keep]
    flat = map_vertices(F.col("coords"), lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y")))
    out = df.select(key, *props, "geom_type", flat.alias("coords"))
    return out.where(F.size(F.flatten(F.flatten("coords"))) > 0)
