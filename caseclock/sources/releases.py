"""Releases: sets of tables that readers see together, all old or all new.

A run writes its tables into a folder of its own. One row in the warehouse's release list then names them
all; Spark adds it as a single file, so the switch is one step. Until then, and after a run that stopped,
readers get the previous release. Folders of earlier releases stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST = "release string, tables array<struct<layer:string,view:string,path:string>>"


class Release:
    """A set of tables under `warehouse` that is not visible before `publish`."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.warehouse = spark, warehouse.rstrip("/")
        self.name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # names grow with time
        self.tables: list[tuple[str, str, str]] = []

    def path(self, view: str) -> str:
        return f"{self.warehouse}/{self.name}/{view}"

    def add(self, layer: str, view: str, rows: DataFrame) -> DataFrame:
        """Writes a table and returns it as stored, for the tables that build on it."""
        rows.write.parquet(self.path(view))
        return self.include(layer, view)

    def include(self, layer: str, view: str) -> DataFrame:
        """Takes a table in that was written to `path(view)` already."""
        self.tables.append((layer, view, self.path(view)))
        return self.spark.read.parquet(self.path(view))

    def publish(self) -> None:
        self.spark.createDataFrame([(self.name, self.tables)], _LIST).coalesce(1).write.mode("append").json(f"{self.warehouse}/releases")


def open_release(spark: SparkSession, warehouse: str) -> DataFrame:
    """Points this session's named views at the newest release; returns its rows (layer, view, path).

    All views follow one row of the release list, so they never mix releases. Fails where nothing was published.
    """
    listed = spark.read.schema(_LIST).json(f"{warehouse.rstrip('/')}/releases")
    tables = listed.agg(F.max_by("tables", "release")).first()[0]
    for t in tables:
        spark.read.parquet(t["path"]).createOrReplaceTempView(t["view"])
    return spark.createDataFrame([tuple(t) for t in tables], "layer string, view string, path string")
