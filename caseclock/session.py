"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "caseclock") -> SparkSession:
    """A session with adaptive execution, skew-join splitting, UTC wall clock and JIT-sized codegen.

    On a cluster pass the master through spark-submit instead and size
    spark.sql.shuffle.partitions to the data; AQE coalesces small partitions.
    """
    return (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # HotSpot does not JIT methods above 8000 bytes; wide task rows produce such
        # whole-stage methods, so fall back to per-operator code instead.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    The cluster names it. Where it is unset, a local session uses a folder of its own under the
    system's temporary directory; a cluster session fails, since executors share no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    context = spark.sparkContext
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(os.path.join(tempfile.gettempdir(), "caseclock-checkpoints"))
    return context.getCheckpointDir().removeprefix("file:")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def warehouse_path(spark: SparkSession, name: str) -> str:
    """A new version folder of a published table under the checkpoint root.

    Earlier versions stay readable, and a failed write leaves them as they are. Folder names grow
    with time; the newest one with a _SUCCESS file is the current version.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{checkpoint_root(spark).rstrip('/')}/warehouse/{name}/{version}"
